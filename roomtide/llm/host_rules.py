"""Document-level and host-level quality rules.

A host with mostly low-quality pages rarely has good ones, even among those that pass the rules. Raw failure rates
would reject a small host based on one or two pages, so they are shrunk towards a beta prior fitted to all hosts: the
higher the true variance between hosts, the fewer pages are needed to evaluate one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from roomtide.llm.frames import (
    TextMetricsFn,
    map_texts,
    text_metrics_struct,
    select_text_columns,
)
from roomtide.llm.membership import anti_join
from roomtide.llm.text_statistics import TextStatistics
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.sources.workspace import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Lower and upper bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 4.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are always rejected; any failure counts against the host.

    A host is rejected if its shrunk failure rate exceeds ``max_host_rate`` and is more than ``host_margin`` above the
    corpus failure rate. The margin prevents a uniformly low-quality corpus from losing its good documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_dup_line_percent: int = 30
    max_symbols_per_word: float = 0.25
    word_length_range: tuple[float, float] = (2.0, 15.0)
    max_host_rate: float = 0.5
    host_margin: float = 0.1

    def failures(self, get_metric: Callable[[str], Column] = col) -> dict[str, Column]:
        """Return each rule's failure condition. ``get_metric`` resolves a name in ``METRIC_COLUMNS`` to a column."""
        n_words = get_metric("n_words")
        min_length, max_length = self.word_length_range
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * get_metric("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "repeats_lines": 100 * get_metric("n_dup_lines")
            > self.max_dup_line_percent * get_metric("n_lines"),
            "symbol_heavy": get_metric("n_symbols")
            > self.max_symbols_per_word * n_words,
            "odd_word_length": ~get_metric("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }

    def fails_outright(self, get_metric: Callable[[str], Column] = col) -> Column:
        """Return whether a document is rejected regardless of host. Needs only ``n_words`` and ``n_repeat_words``."""
        failures = self.failures(get_metric)
        return failures["too_short"] | failures["repetitive"]


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, parameterised by its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> BetaPrior:
        """Fit to the ``failed`` and ``documents`` counts by the method of moments, using unbalanced one-way ANOVA."""
        n = col("documents").cast("double")
        k = col("failed").cast("double")
        sums = hosts.agg(
            count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
        ).first()
        n_hosts, n_docs, n_failed, sum_sq_sizes, sum_sq_rates = (
            value or 0 for value in sums
        )
        mean = n_failed / max(n_docs, 1)
        if not 1 < n_hosts < n_docs:
            return cls(mean, STRONGEST_PRIOR)
        ms_between = (sum_sq_rates - n_failed * mean) / (n_hosts - 1)
        ms_within = (n_failed - sum_sq_rates) / (n_docs - n_hosts)
        adjusted_size = (n_docs - sum_sq_sizes / n_docs) / (n_hosts - 1)
        strength = (
            adjusted_size * ms_within / (ms_between - ms_within)
            if ms_between > ms_within
            else STRONGEST_PRIOR
        )
        return cls(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))

    def shrunk_rate(self) -> Column:
        return (col("failed") + self.mean * self.strength) / (
            col("documents") + self.strength
        )


@dataclass(frozen=True)
class QualityResults:
    """Per-host failure counts by rule, ``host_rate`` and ``host_kept``, plus per-row metrics and pass/fail flags."""

    prior: BetaPrior
    hosts: DataFrame
    documents: DataFrame


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> QualityResults:
    """Compute metrics once over each full ``text``, evaluate the hosts in ``host_col``, and join the results back.

    A null or empty text has no words and fails as too short. Rows with a null host are evaluated individually and
    excluded from host statistics. Duplicate rows are each counted and returned. A value exactly at a threshold passes.
    Other columns are ignored, and empty input returns empty results. Only counts are shuffled, after partial
    aggregation within each task.
    """
    metrics = materialize(_compute_document_metrics(docs, host_col))
    prior, hosts = _evaluate_hosts(metrics, rules)
    documents = (
        metrics.withColumns(rules.failures())
        .join(
            broadcast_if_small(
                hosts.select("host", "host_rate", "host_kept"), hosts.count()
            ),
            "host",
            "left",
        )
        .fillna({"host_kept": True})
        .withColumns(
            {
                "failed": greatest(*rules.failures()),
                "base_failed": rules.fails_outright(),
            }
        )
        .withColumn("kept", ~col("base_failed") & col("host_kept"))
    )
    return QualityResults(prior, hosts, documents)


def drop_rejected(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`evaluate_quality_rules`, with all their columns.

    ``doc_id`` may be null or duplicated. Only the rejected hosts are joined back. The base rules are applied map-side,
    which recomputes their metrics but avoids shuffling the texts, regardless of how many are rejected.
    """
    _, hosts = _evaluate_hosts(_compute_document_metrics(docs, host_col), rules)
    rejected_hosts = materialize(hosts.filter(~col("host_kept")).select("host"))
    metrics = text_metrics_struct(
        docs["text"], *_build_metrics_fn(["n_words", "n_repeat_words"])
    )
    host_filtered_docs = anti_join(
        docs, {"host": docs[host_col].cast("string")}, rejected_hosts
    )
    return host_filtered_docs.filter(~rules.fails_outright(metrics.getField))


def _compute_document_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    return map_texts(
        select_text_columns(docs, docs[host_col].cast("string").alias("host")),
        *_build_metrics_fn(METRIC_COLUMNS),
    )


def _build_metrics_fn(names: Sequence[str]) -> tuple[TextMetricsFn, str]:
    """Return a function that computes the named metrics, along with its output schema."""

    def compute_metrics(texts: pa.StringArray) -> dict[str, np.ndarray]:
        statistics = TextStatistics(texts)
        return {name: getattr(statistics, name) for name in names}

    return compute_metrics, ", ".join(f"{name} long" for name in names)


def _evaluate_hosts(
    metrics: DataFrame, rules: QualityRules
) -> tuple[BetaPrior, DataFrame]:
    failures = {"failed": greatest(*rules.failures().values()), **rules.failures()}
    counts = (count_if(condition).alias(name) for name, condition in failures.items())
    hosts = materialize(
        metrics.dropna(subset="host")
        .groupBy("host")
        .agg(count("*").alias("documents"), *counts)
    )
    prior = BetaPrior.fit(hosts)
    threshold = max(rules.max_host_rate, prior.mean + rules.host_margin)
    return prior, hosts.withColumns(
        {
            "host_rate": prior.shrunk_rate(),
            "host_kept": prior.shrunk_rate() <= threshold,
        }
    )
