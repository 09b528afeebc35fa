"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Identical shingle sets are deduplicated, regardless of the number of copies.
2. Each set is indexed under every (coordinate, value) of its signature. Two sets that match on T of K coordinates
   co-occur in one of the K - T + 1 shortest posting lists of either set, called its prefix. All lists are therefore
   counted, but only prefixes are joined (prefix filtering). Boilerplate has long lists that are rarely in a prefix.
3. Prefix lists with the same first member form a group. Groups are clustered in blocks of bounded size: first on
   signatures alone, to determine which full sets are needed, then with Jaccard verification on those sets. Only
   spanning links are emitted.
4. A multi-block group is hash-partitioned into blocks twice, independently, which connects a large cluster of near
   duplicates in linear time. Members still outside its largest component are then compared with all other members, so
   no link is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from roomtide.llm.frames import (
    arrow_schema,
    as_matrix,
    assign_buckets,
    map_texts,
    select_text_columns,
)
from roomtide.llm.linking import (
    LINKS_SCHEMA,
    find_connected_components,
    with_components,
)
from roomtide.llm.membership import semi_join, anti_join
from roomtide.llm.signatures import (
    JaccardVerifier,
    MinHashConfig,
    merge_component_labels,
)
from roomtide.llm.tally import with_corpus_counts
from roomtide.llm.words import splitmix64
from roomtide.operators.partitioning import skew_safe_join
from roomtide.sources.workspace import unique_name, materialize

PROFILES = (
    "set_no long, first_id long, fingerprint binary, n_shingles long, "
    "codes array<short>, prefix array<short>, values array<long>"
)
POSTINGS_PER_POOL = 500_000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Words are compared after lowercasing (ASCII only), and shingles by 64-bit hashes. A text shorter than the shingle
    size yields one shingle; a null or blank text yields none and is never linked. The similarity threshold is
    inclusive. Rows with the same id are treated as one document and each get its result. A row with a null id is never
    linked, has no component and is kept. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_text_columns(docs)
    sketches = materialize(
        map_texts(
            texts,
            minhash.sketches,
            "fingerprint binary, n_shingles long, signature array<long>",
        )
    )
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = linkable.groupBy("fingerprint", "n_shingles", "signature").agg(
        F.min("doc_id").alias("first_id")
    )
    sets = materialize(sets.withColumn("set_no", monotonically_increasing_id()))
    doc_sets = linkable.select("fingerprint", "doc_id").join(
        sets.select("fingerprint", "first_id"), "fingerprint"
    )
    exact_links = doc_sets.filter("doc_id != first_id").select(
        col("doc_id").alias("node"), col("first_id").alias("root")
    )

    profiles = materialize(_build_prefix_profiles(sets, minhash))
    members = _filter_candidate_members(profiles, minhash)
    candidates = materialize(
        _with_shingles(profiles.join(members, "set_no", "left_semi"), texts, minhash)
    )
    links = _confirmed_links(
        _assign_blocks(members),
        candidates.withColumn("label", col("first_id")),
        minhash,
    )
    roots = find_connected_components(exact_links.union(links))

    large_groups = members.filter("blocks > 1").drop("blocks")
    if not large_groups.isEmpty():
        roots = find_connected_components(
            roots.union(
                _find_cross_block_links(large_groups, candidates, roots, minhash)
            )
        )
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", roots)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, with all their columns.

    Rows with the same id and text are deduplicated to one row. Rows with a null id are all kept.
    """
    id_counts = (
        find_near_duplicates(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    unflagged_rows = anti_join(docs, {"doc_id": docs["doc_id"]}, flagged_ids)
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unflagged_rows
    row_col = unique_name("row")
    duplicate_rows = semi_join(
        docs, {"doc_id": docs["doc_id"]}, duplicate_ids
    ).withColumn(row_col, struct("*"))
    deduped_rows = duplicate_rows.groupBy("doc_id", "text").agg(
        min_by(row_col, to_json(row_col)).alias(row_col)
    )
    return unflagged_rows.union(deduped_rows.select(f"`{row_col}`.*"))


def _build_prefix_profiles(sets: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the sets that share enough coordinates with other sets, with their ``prefix`` coordinates and values.

    ``codes`` is the signature truncated to 16 bits per coordinate. Collisions can add candidates but never remove any.
    """
    schema = arrow_schema(PROFILES)
    prefix_length = minhash.coordinates - minhash.min_matches + 1

    def hash_postings(bucket: pa.Table) -> np.ndarray:
        return splitmix64(
            as_matrix(bucket["signature"]) + np.arange(minhash.coordinates)
        ).ravel()

    def count_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(hash_postings(bucket), return_counts=True)

    def select_prefixes(bucket: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        lengths = corpus_counts[
            np.unique(hash_postings(bucket), return_inverse=True)[1]
        ].reshape(len(bucket), -1)
        is_candidate = (
            np.count_nonzero(lengths > 1, axis=1) > minhash.coordinates - prefix_length
        )
        lengths, signatures = (
            lengths[is_candidate],
            as_matrix(bucket["signature"])[is_candidate],
        )
        rarest_coords = np.argsort(lengths, axis=1, kind="stable")[
            :, :prefix_length
        ].astype(np.int16)
        prefixes = [
            coords[row_lengths[coords] > 1]
            for coords, row_lengths in zip(rarest_coords, lengths)
        ]
        values = [signature[prefix] for signature, prefix in zip(signatures, prefixes)]
        keys = bucket.select(
            ["set_no", "first_id", "fingerprint", "n_shingles"]
        ).filter(is_candidate)
        return pa.table(
            [*keys.columns, list(signatures.astype(np.int16)), prefixes, values],
            schema=schema,
        )

    bucketed, n_buckets = assign_buckets(
        sets, lit(minhash.coordinates), POSTINGS_PER_POOL
    )
    return with_corpus_counts(
        bucketed, n_buckets, count_postings, select_prefixes, PROFILES
    )


def _group_by_prefix(profiles: DataFrame) -> DataFrame:
    """Return ``group, set_no`` for the members of each shared prefix list, using its smallest member as the group."""
    postings = profiles.select(
        "set_no", inline(arrays_zip("prefix", "values")).alias("coordinate", "value")
    )
    lists = postings.groupBy("value", "coordinate").agg(
        count("*").alias("length"), F.min("set_no").alias("group")
    )
    return (
        skew_safe_join(postings, lists.filter("length > 1"), ["value", "coordinate"])
        .select("group", "set_no")
        .distinct()
    )


def _filter_candidate_members(profiles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``group, set_no, n_shingles, blocks``, narrowing single-block groups to matching signature clusters."""
    min_matches = minhash.min_matches

    def cluster_signatures(block: pa.Table) -> pa.Table:
        labels = merge_component_labels(block, min_matches)
        _, cluster_ids, sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        members = pa.table(
            {
                "group": labels,
                "set_no": block["label"],
                "n_shingles": block["n_shingles"],
            }
        )
        return members.filter(sizes[cluster_ids] > 1)

    members = _group_by_prefix(profiles).join(
        profiles.select("set_no", "n_shingles", "codes", "prefix"), "set_no"
    )
    members = _with_block_counts(members, minhash)
    small_groups = members.filter("blocks = 1").withColumnRenamed("set_no", "label")
    clustered = small_groups.groupBy("group").applyInArrow(
        cluster_signatures, "group long, set_no long, n_shingles long"
    )
    filtered = clustered.union(
        members.filter("blocks > 1").select(*clustered.columns)
    ).distinct()
    return _with_block_counts(filtered, minhash)


def _block_fraction(minhash: MinHashConfig) -> Column:
    """Return the fraction of a block's capacity that a document uses."""
    return greatest(
        col("n_shingles") / minhash.block_shingles, lit(1 / minhash.block_documents)
    )


def _with_block_counts(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Add the number of ``blocks`` each member's group needs. The join is isolated so skewed groups can be split."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum(_block_fraction(minhash))).alias("blocks")
    )
    return materialize(
        skew_safe_join(members, groups.filter("size > 1").drop("size"), "group")
    )


def _with_shingles(
    profiles: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Recompute shingles for the candidates; storing them for all documents would take more space than the corpus."""
    candidate_texts = semi_join(
        texts, {"first_id": texts["doc_id"]}, materialize(profiles.select("first_id"))
    )
    sets = map_texts(
        candidate_texts,
        minhash.shingle_sets,
        "fingerprint binary, shingles array<long>",
    ).drop("doc_id")
    return (
        sets.dropDuplicates(["fingerprint"])
        .join(profiles, "fingerprint")
        .drop("fingerprint", "values")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return ``set_no`` with its block keys. Sets in multi-block groups get two independent hash assignments."""
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    block = pmod(xxhash64("group", "deal", "set_no"), col("blocks"))
    return replicated.select("set_no", "group", "deal", block.alias("block"))


def _confirmed_links(
    blocks: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return verified links between candidate labels that connect all similar pairs within each block."""
    min_matches = minhash.min_matches

    def link_block(block: pa.Table) -> pa.Table:
        merged = merge_component_labels(
            block, min_matches, JaccardVerifier(block["shingles"], minhash.min_percent)
        )
        labels, first_indices = np.unique(block["label"].to_numpy(), return_index=True)
        return pa.table({"node": labels, "root": merged[first_indices]}).filter(
            labels != merged[first_indices]
        )

    block_members = blocks.join(
        candidates.select("set_no", "label", "codes", "prefix", "shingles"), "set_no"
    )
    return block_members.groupBy(*blocks.drop("set_no").columns).applyInArrow(
        link_block, LINKS_SCHEMA
    )


def _find_cross_block_links(
    large_groups: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Find links missed by blocking: compare each set outside its group's largest component with all other members."""
    labelled = with_components(
        candidates.join(large_groups, "set_no", "left_semi"), "first_id", roots
    )
    labelled = materialize(labelled.withColumnRenamed("component_id", "label"))
    members = large_groups.join(
        materialize(_count_shared_shingles(labelled, minhash)), "set_no"
    )
    members = skew_safe_join(
        members,
        large_groups.groupBy("group").agg(F.min("n_shingles").alias("smallest")),
        "group",
    )
    # A set with too many unique shingles cannot reach the Jaccard threshold. This prunes most unconnected sets.
    min_union_size = col("n_shingles") + greatest("smallest", "shared") - col("shared")
    members = materialize(
        members.filter(100 * col("shared") >= minhash.min_percent * min_union_size)
    )

    components = members.groupBy("group", "label").agg(
        F.sum(_block_fraction(minhash)).alias("share")
    )
    layouts = components.groupBy("group").agg(
        max_by("label", struct("share", "label")).alias("main_label"),
        ceil(F.max("share")).alias("main_blocks"),
        ceil(F.sum("share") - F.max("share")).alias("other_blocks"),
    )
    is_main = col("label") == col("main_label")
    set_hash = xxhash64("set_no")
    n_other = col("other_blocks")
    block_id = when(is_main, n_other + pmod(set_hash, col("main_blocks"))).otherwise(
        pmod(set_hash, n_other)
    )
    paired_block_ids = sequence(
        lit(0), n_other + when(is_main, 0).otherwise(col("main_blocks")) - 1
    )
    block_pairs = (
        skew_safe_join(members, layouts.filter(n_other > 0), "group")
        .select(
            "set_no",
            "group",
            block_id.alias("own"),
            explode(paired_block_ids).alias("partner"),
        )
        .select(
            "set_no",
            "group",
            least("own", "partner").alias("low"),
            greatest("own", "partner").alias("high"),
        )
    )
    return _confirmed_links(block_pairs, labelled, minhash)


def _count_shared_shingles(labelled: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``set_no, label, shared``, where ``shared`` counts a set's shingles that occur in another input set."""

    def flatten_shingles(bucket: pa.Table) -> np.ndarray:
        return pc.list_flatten(bucket["shingles"]).to_numpy().view(np.uint64)

    def count_shingles(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(flatten_shingles(bucket), return_counts=True)

    def count_shared(bucket: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        is_shared = (
            corpus_counts[np.unique(flatten_shingles(bucket), return_inverse=True)[1]]
            > 1
        )
        row_indices = pc.list_parent_indices(bucket["shingles"]).to_numpy()
        shared_counts = np.bincount(row_indices[is_shared], minlength=len(bucket))
        return pa.table(
            {
                "set_no": bucket["set_no"],
                "label": bucket["label"],
                "shared": shared_counts,
            }
        )

    sets = labelled.select("set_no", "label", "shingles")
    bucketed, n_buckets = assign_buckets(sets, size("shingles"), minhash.block_shingles)
    return with_corpus_counts(
        bucketed,
        n_buckets,
        count_shingles,
        count_shared,
        "set_no long, label long, shared long",
    )
