import random

import pytest

from roomtide.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def add_typos(phrase, num_edits, rng):
    """Apply up to ``num_edits`` random character edits to the phrase and normalize its whitespace."""
    for _ in range(num_edits):
        index = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:index]
            + rng.choice(["", "x", "e", " "])
            + phrase[index + rng.randint(0, 1) :]
        )
    return " ".join(phrase.split())


def test_notice_matches_iff_a_word_span_is_within_max_edit_distance(spark):
    rng = random.Random(6)
    cases = [
        (
            notice,
            " ".join(
                [
                    *["see"][: i % 2],
                    add_typos(notice.phrase, i % 6, rng),
                    *["v2"][: i % 3],
                ]
            ),
        )
        for notice in LICENSE_NOTICES
        for i in range(36)
    ]
    rows = (
        scan_licenses(documents(spark, make_document_rows(text for _, text in cases)))
        .orderBy("doc_id")
        .collect()
    )
    for (notice, text), row in zip(cases, rows, strict=True):
        words = text.split()
        spans = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        candidates = [
            span
            for span in spans
            if abs(len(span) - len(notice.phrase)) <= notice.max_edits
        ]
        min_distance = min(
            (edit_distance(span, notice.phrase) for span in candidates), default=99
        )
        matches = [match for match in row.matches if match.phrase == notice.phrase]
        assert [match.edits for match in matches] == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), text
        assert all(
            edit_distance(text[match.start : match.stop], notice.phrase) == match.edits
            for match in matches
        ), text


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 Über:  the GNU\nGeneral -- Public Licence; MIT License, (MIT) license. Admit licenses? acc by"
    row = scan_licenses(documents(spark, make_document_rows([text]))).first()
    assert [
        (match.label, match.edits, match.word, text[match.start : match.stop])
        for match in row.matches
    ] == [
        ("gpl", 1, 3, "GNU\nGeneral -- Public Licence"),
        ("mit", 0, 7, "MIT License"),
        ("mit", 0, 9, "MIT) license"),
    ]
    assert (row.labels, row.score) == (["gpl", "mit"], 1.0)


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, generate_text(1, 200_000) + " Apache Licence"]
        ),
        *[(None, "cc by", None)] * 2,
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert [row.labels for row in results] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["apache"],
        ["cc-by"],
        ["cc-by"],
    ]
    assert (results[0].n_words, results[0].score) == (0, 0.0)
    assert (results[-3].matches[0].word, results[-3].score) == (
        200_000,
        pytest.approx(13 / 14),
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_unnormalized_phrase():
    with pytest.raises(ValueError, match="lower-case words"):
        LicenseNotice("mit", "MIT-License")
