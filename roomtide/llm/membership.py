"""Semi and anti joins of wide rows against a key table that avoid shuffling unmatched rows.

A key table that is too large to broadcast is summarised as a blocked Bloom filter, which stores all bits of a key in
one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is a
table of at most ``MAX_FILTER_WORDS`` rows, so it can always be broadcast. Only rows that pass the filter reach the
exact join. A saturated filter produces more false positives but never changes the result.

In all functions, ``key_table`` must be materialized, ``keys`` maps its columns to expressions over ``rows``, and key
comparison is null-safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from roomtide.llm.frames import join_to_documents
from roomtide.operators import partitioning

MAX_FILTER_WORDS = 1 << 21
# Together these give a false positive rate of about 0.5%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4


def semi_join(
    rows: DataFrame, keys: Mapping[str, Column], key_table: DataFrame
) -> DataFrame:
    """Return the rows whose keys are in ``key_table``."""
    if key_table.count() > partitioning.MAX_BROADCAST_ROWS:
        _, rows = split_by_bloom_filter(rows, keys, key_table)
    return join_to_documents(rows, keys, key_table, "left_semi")


def anti_join(
    rows: DataFrame, keys: Mapping[str, Column], key_table: DataFrame
) -> DataFrame:
    """Return the rows whose keys are not in ``key_table``. A large key table requires a second scan of ``rows``."""
    if key_table.count() <= partitioning.MAX_BROADCAST_ROWS:
        return join_to_documents(rows, keys, key_table, "left_anti")
    unmatched, candidates = split_by_bloom_filter(rows, keys, key_table)
    return unmatched.union(join_to_documents(candidates, keys, key_table, "left_anti"))


def split_by_bloom_filter(
    rows: DataFrame, keys: Mapping[str, Column], key_table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those definitely not in ``key_table`` and possible matches."""
    n_words = min(key_table.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index, mask = _bloom_word_and_mask((key_table[name] for name in keys), n_words)
    bloom_filter = broadcast(
        key_table.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = _bloom_word_and_mask(
        (key.cast(key_table.schema[name].dataType) for name, key in keys.items()),
        n_words,
    )
    might_contain = (word_index == bloom_filter["word"]) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_anti"), rows.join(
        bloom_filter, might_contain, "left_semi"
    )


def _bloom_word_and_mask(key: Iterable[Column], words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit position uses six hash bits; the word index uses the rest."""
    digest = xxhash64(*key)
    positions = (
        shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return shiftrightunsigned(digest, 6 * BITS_PER_KEY) % words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
