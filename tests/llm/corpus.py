"""Small test corpora and brute-force reference helpers. All texts in this test package are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtide.llm.frames import arrow_schema
from roomtide.session import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>, label int",
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept score count size pool draw row_key text_key copies repeats host weight target root node cell row_no "
    "fingerprint first_id n_words matches payload header height leaf_id is_training odd.name"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nTwo  WORDS\n",
    "no\xa0break\u2003space\x1cand\x85others \x00 stay inside words",
    "ÄÖ İ ẞ 😀 naïve 日本語 <a|b> #1 100% $5 & *",
    "line\nline\n line\nline\r\n \n \nline",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, sentences = random.Random(seed), []
    while num_words:
        length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + "." + rng.choice("   \n"))
        num_words -= length
    return "".join(sentences).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_document_rows(
    texts: Iterable[str | None], source: str | None = "web", first_id: int = 0
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, first_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create an input DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMAS[name]))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def shuffle_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Return the same documents with a different row order and partitioning."""
    return documents(spark, random.Random(1).sample(rows, len(rows))).repartition(5)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def smallest_reached(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the minimum node ID in its connected component, using set unions."""
    components: dict[int, set[int]] = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
