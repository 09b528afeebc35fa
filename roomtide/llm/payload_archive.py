"""A content-addressed web archive that deduplicates payloads and can rebuild every record byte for byte.

The archive consists of two Parquet tables. ``payloads`` stores each distinct payload keyed by its SHA-256 digest, and
``headers`` stores each record's exact header with that digest. Writes check for digest collisions; reads check that
every payload exists and still matches its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, lower, raise_error, when

from roomtide.llm import warc
from roomtide.llm.membership import split_by_bloom_filter
from roomtide.sources.workspace import materialize

TABLE_SCHEMAS = {
    "headers": "header binary, payload_key binary",
    "payloads": "payload_key binary, payload binary",
}


class PayloadArchive:
    """A write-once archive in the directory ``path``. Writing to an existing archive fails and leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    def write_pages(
        self,
        pages: DataFrame,
        date: str = warc.UNKNOWN_DATE,
        min_revisit_bytes: int = warc.MIN_REVISIT_BYTES,
    ) -> None:
        """Write a record for each row of ``page_id, url, html``, as described in :func:`warc.build_page_headers`.

        A null or empty ``html`` is an empty payload, and pages are never truncated. Duplicate rows each produce a
        record, other columns are ignored, and empty input gives an empty archive.
        """
        self._write(
            warc.build_page_headers(pages, date, min_revisit_bytes),
            pages.select(warc.page_payload().alias("payload")),
        )

    def write_records(self, records: DataFrame) -> None:
        """Write WARC records of any type from the binary column ``record``. Null records are skipped."""
        parts = warc.split_records(records)
        headers = parts.select(
            "header", warc.payload_key(col("payload")).alias("payload_key")
        )
        self._write(headers, parts.select("payload"))

    def records(self) -> DataFrame:
        """Return the original records in no particular order. Adaptive execution handles skew from common payloads."""
        headers = self._read("headers")
        key = col("payload_key")
        payload = col("payload")
        error_message = concat(
            lit(f"{self.path} lacks an intact payload with the digest "),
            lower(F.hex(key)),
        )
        verified_payload = when(warc.payload_key(payload) == key, payload).otherwise(
            raise_error(error_message)
        )
        joined = headers.filter(key.isNotNull()).join(
            self._read("payloads"), "payload_key", "left"
        )
        blocks = joined.select(concat("header", verified_payload)).union(
            headers.filter(key.isNull()).select("header")
        )
        return blocks.toDF("block").select(
            concat("block", lit(warc.BLANK_LINE.encode())).alias("record")
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        keyed = payloads.filter(length("payload") > 0)
        keyed = keyed.select(
            warc.payload_key(col("payload")).alias("payload_key"), "payload"
        )
        key_counts = materialize(keyed.groupBy("payload_key").count())
        # Payloads known to be unique skip the deduplication shuffle and are written directly.
        unique, possible_duplicates = split_by_bloom_filter(
            keyed, {"payload_key": keyed["payload_key"]}, key_counts.filter("count > 1")
        )
        unique.union(possible_duplicates.distinct()).write.parquet(
            f"{self.path}/payloads", compression="zstd"
        )
        num_payloads = self._read("payloads").count()
        num_keys = key_counts.count()
        if num_payloads != num_keys:
            raise ValueError(
                f"{num_payloads} different payloads have {num_keys} digests; did the input change?"
            )
        # Write the headers last, so that their presence marks the archive as complete.
        headers.write.parquet(f"{self.path}/headers", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.path}/{table}"
        )
