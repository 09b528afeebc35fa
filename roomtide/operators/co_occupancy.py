"""Group sensors that fire in the same hours, using an exact set similarity join.

Two devices are linked if the Jaccard similarity of their active hours reaches a threshold. To avoid a cross join per
building, devices with identical hours are deduplicated, and the resulting sets are joined only on their rarest hours
(the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), and only within
the size bands that can still reach the threshold at that hour. No filter produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from roomtide.functions.clock import floor_div
from roomtide.operators.activity import build_day_masks, active_hours
from roomtide.operators.components import find_component_roots
from roomtide.operators.partitioning import skew_safe_join, repartition_by_keys
from roomtide.sources.workspace import materialize

SIGNATURE_WORDS = [f"word_{number}" for number in range(8)]
# Set sizes within one band differ by less than this factor.
BAND_RATIO = 1.125
POSTING_LIST = ["building_id", "hour", "band"]


def co_occupancy_groups(
    readings: DataFrame,
    places: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    devices_per_salt: int = 2_000,
) -> DataFrame:
    """Return each active device in ``places`` with its direct link count in its building and its connected component."""
    days = repartition_by_keys(build_day_masks(readings), "device").join(
        places.select("device", "building_id"), "device"
    )
    devices = materialize(
        active_hours(days)
        .groupBy("device", "building_id")
        .agg(
            sort_array(collect_list(col("hour").cast("int"))).alias("hours"),
            *_signature(),
        )
        .withColumn("digest", sha2(col("hours").cast("string"), 256))
    )
    # Deduplicate into patterns: distinct sets of hours per building, each identified by its smallest device ID.
    patterns = materialize(
        devices.groupBy("building_id", "digest").agg(
            F.min("device").alias("pattern"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ["hours", *SIGNATURE_WORDS]),
        )
    )
    larger, smaller = _build_salted_postings(
        materialize(_build_prefixes(patterns, threshold)), threshold, devices_per_salt
    )
    links = materialize(
        _verify_candidates(_candidates(larger, smaller, threshold), patterns, threshold)
    )

    endpoints = links.selectExpr("a AS pattern", "b_copies AS linked").union(
        links.select("b", "a_copies")
    )
    roots = find_component_roots(links, "a", "b").withColumnRenamed("node", "pattern")
    pattern_groups = materialize(
        patterns.join(
            endpoints.groupBy("pattern").agg(F.sum("linked").alias("linked")),
            "pattern",
            "left",
        )
        .join(roots, "pattern", "left")
        .select(
            "building_id",
            "digest",
            "copies",
            (coalesce("linked", lit(0)) + col("copies") - 1).alias("links"),
            coalesce("root", "pattern").alias("group_device"),
        )
    )
    group_sizes = pattern_groups.groupBy("group_device").agg(
        F.sum("copies").alias("group_size")
    )
    members = skew_safe_join(
        devices.join(pattern_groups, ["building_id", "digest"]),
        group_sizes,
        "group_device",
    )
    return members.select(
        "device", "building_id", "links", "group_device", "group_size"
    )


def _signature() -> list[Column]:
    """Hash a device's hours into 512 bits. Hamming distance is a lower bound on the sets' symmetric difference size."""
    position = pmod(xxhash64("hour"), 64 * len(SIGNATURE_WORDS)).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), position % 64)
    return [
        bit_xor(when(shiftright(position, 6) == index, bit).otherwise(0)).alias(word)
        for index, word in enumerate(SIGNATURE_WORDS)
    ]


def _build_prefixes(patterns: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each pattern's prefix: enough of its rarest hours to guarantee an overlap with every linked pattern."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    hours = patterns.select(
        "building_id",
        "pattern",
        F.size("hours").alias("size"),
        *SIGNATURE_WORDS,
        explode("hours").alias("hour"),
    )
    frequencies = hours.groupBy("building_id", "hour").agg(
        count("*").alias("frequency")
    )
    frequency_window = Window.partitionBy("pattern").orderBy("frequency", "hour")
    # ``remaining`` is an upper bound on the overlap of two patterns if this is their rarest common hour.
    return (
        hours.join(frequencies, ["building_id", "hour"])
        .withColumn("remaining", col("size") - row_number().over(frequency_window) + 1)
        .filter(
            (col("remaining") * denominator >= col("size") * numerator)
            & (col("frequency") > 1)
        )
        .drop("frequency")
    )


def _build_salted_postings(
    prefixes: DataFrame, threshold: Fraction, devices_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``band`` and ``salt`` join keys to the prefixes, returning the larger-pattern and smaller-pattern sides.

    The smaller side uses its own size band and one salt, which splits long posting lists. The larger side is replicated
    across all salts of every band it can match; that range of bands narrows as ``remaining`` decreases.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")
    min_size = floor_div(size * numerator + denominator - 1, denominator)
    max_size = least(
        size, floor_div(col("remaining") * (denominator + numerator), numerator) - size
    )
    larger = prefixes.withColumn(
        "band", explode(sequence(_size_band(min_size), _size_band(max_size)))
    )
    smaller = prefixes.filter(max_size == size).withColumn("band", _size_band(size))
    salt_counts = materialize(
        smaller.groupBy(*POSTING_LIST).agg(
            ceil(count("*") / devices_per_salt).alias("salts")
        )
    )
    return (
        larger.join(salt_counts, POSTING_LIST).withColumn(
            "salt", explode(sequence(lit(0), col("salts") - 1))
        ),
        smaller.join(salt_counts, POSTING_LIST).withColumn(
            "salt", pmod(xxhash64("pattern"), col("salts"))
        ),
    )


def _size_band(size: Column) -> Column:
    return floor(log(BAND_RATIO, size))


def _candidates(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs ``a, b`` that share a posting list and pass the size, positional and signature filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    join_keys = [*POSTING_LIST, "salt"]
    size_a, size_b = col("a.size"), col("b.size")
    is_ordered = (size_a > size_b) | (
        (size_a == size_b) & (col("a.pattern") > col("b.pattern"))
    )
    positional_filter = (
        least("a.remaining", "b.remaining") * (denominator + numerator)
        >= (size_a + size_b) * numerator
    )
    hamming = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}")))
        for word in SIGNATURE_WORDS
    )
    distance_filter = greatest(hamming, size_a - size_b) * (
        denominator + numerator
    ) <= (size_a + size_b) * (denominator - numerator)
    return (
        repartition_by_keys(larger, *join_keys)
        .alias("a")
        .join(smaller.alias("b"), join_keys)
        .filter(is_ordered & positional_filter & distance_filter)
        .selectExpr("a.pattern AS a", "b.pattern AS b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, patterns: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        side_df = patterns.selectExpr(
            f"pattern AS {side}", f"hours AS {side}_hours", f"copies AS {side}_copies"
        )
        candidates = candidates.join(side_df, side)
    numerator = threshold.numerator
    denominator = threshold.denominator
    overlap = F.size(array_intersect("a_hours", "b_hours"))
    meets_threshold = (
        overlap * (denominator + numerator)
        >= (F.size("a_hours") + F.size("b_hours")) * numerator
    )
    return candidates.filter(meets_threshold).select("a", "b", "a_copies", "b_copies")
