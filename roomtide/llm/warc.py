"""Build headers for WARC 1.1 records, parse records, and read and write WARC files.

A record consists of a ``header`` (the WARC fields plus any HTTP headers), a ``payload``, and two trailing CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    least,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unhex,
    when,
)

from roomtide.llm.frames import SLICE_BYTES, join_to_documents
from roomtide.operators.partitioning import skew_safe_join
from roomtide.sources.workspace import materialize

LINE_END = "\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_FILE = 2_000


def page_payload() -> Column:
    """Return the ``html`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("html").cast("string"), lit("")).cast("binary")


def payload_key(payload: Column) -> Column:
    """Return the SHA-256 digest used as the payload's storage key, or null for an empty payload."""
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def build_page_headers(
    pages_df: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a record ``header`` and ``payload_key`` for each ``page_id, url, html`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the response
    record and the others become revisit records without a payload. Null ids sort first, ties are broken by URL (via
    the record id hash), and identical rows produce identical records. A null URL becomes ``about:blank``, and line
    breaks in URLs are percent-encoded.
    """
    payload = page_payload()
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
            "url"
        ),
        length(payload).alias("size"),
        sha1(payload).alias("sha1"),
        payload_key(payload).alias("payload_key"),
    )
    captures_df = materialize(
        captures_df.withColumn(
            "record_id", md5(to_json(struct("page_id", "url", "payload_key")))
        )
    )
    originals_df = (
        captures_df.filter(col("size") >= max(min_revisit_bytes, 1))
        .groupBy(col("payload_key").alias("shared_key"))
        .agg(
            F.max(struct("page_id", "record_id"))["record_id"].alias("original_id"),
            count("*").alias("uses"),
        )
    )
    joined_df = join_to_documents(
        captures_df,
        {"shared_key": captures_df["payload_key"]},
        materialize(originals_df.filter("uses > 1")),
        "left",
    )

    is_revisit = coalesce(col("original_id") != col("record_id"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _md5_to_uuid_urn("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Refers-To": when(is_revisit, _md5_to_uuid_urn("original_id")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return joined_df.select(
        header.alias("header"),
        when(~is_revisit, col("payload_key")).alias("payload_key"),
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Split each non-null ``record`` into WARC ``fields`` (decoded as Latin-1) and raw ``header`` and ``payload`` bytes."""
    decoded_df = records_df.dropna(subset="record").select(
        "record", decode("record", "ISO-8859-1").alias("text")
    )
    decoded_df = decoded_df.withColumn("fields", substring_index("text", BLANK_LINE, 1))
    header_text = when(
        _extract_field("Content-Type").startswith("application/http"),
        substring_index("text", BLANK_LINE, 2),
    )
    block_end = length("record") - len(BLANK_LINE)
    header_end = least(
        length(header_text.otherwise(col("fields"))) + len(BLANK_LINE), block_end
    )
    return decoded_df.withColumn("cut", header_end).select(
        "fields",
        substring("record", 1, col("cut")).alias("header"),
        substring("record", col("cut") + 1, block_end - col("cut")).alias("payload"),
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to``.

    Size and digest are computed from the payload bytes. A revisit takes them from the record it refers to, and they are
    null if that record is not in ``records_df``.
    """
    parsed_df = split_records(records_df).select(
        _extract_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        _extract_field("WARC-Type").alias("record_type"),
        _extract_field("WARC-Record-ID").alias("record_id"),
        _extract_field("WARC-Refers-To").alias("original_id"),
    )
    parsed_df = materialize(parsed_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = parsed_df.filter(~is_revisit)
    revisits_df = parsed_df.filter(is_revisit).select(
        "page_id", "record_type", "original_id"
    )
    originals_df = non_revisits_df.groupBy(col("record_id").alias("original_id")).agg(
        F.max(
            struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
        ).alias("original")
    )
    resolved_df = skew_safe_join(
        revisits_df,
        originals_df.select("original_id", "original.*"),
        "original_id",
        "left",
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id", "original_id"
    )


def write_warc_files(
    records_df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the records byte for byte to gzip files in the directory ``path``, which must not exist yet."""
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    lines_df = records_df.dropna(subset="record").select(unterminated)
    lines_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a ``record`` column.

    A task loads each file into memory in full. A corrupt file fails the task.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records, buffered_bytes = [], 0
                for record in _iter_records(file_path.as_py(), content.as_py()):
                    records.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) > SLICE_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, "record binary")
    )


def _iter_records(file_path: str, content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(terminator)
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(terminator)) != terminator:
            raise ValueError(
                f"{file_path} has a damaged or incomplete WARC record that starts {header[:80]!r}"
            )
        yield header + block + terminator


def _format_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header as the start line, the non-null fields, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(start_line), *lines), lit(BLANK_LINE))


def _extract_field(name: str) -> Column:
    return nullif(
        regexp_extract("fields", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _md5_to_uuid_urn(digest_col: str) -> Column:
    """Format a hex MD5 digest as a name-based (version 3) UUID URN."""
    return regexp_replace(
        digest_col, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
