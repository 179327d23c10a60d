"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are collapsed into one *node*. Nodes that share a band are candidates, but the
candidate pairs are never materialized. Overlapping LSH buckets are merged into a *neighbourhood*, whose nodes are
compared on their full shingle sets in *tiles* of at most two blocks. Each tile runs union-find, verifying only the
candidates that are not already connected, and overlapping groups from different tiles are then merged.

A neighbourhood with more than two blocks is *oversized*. Each of its blocks is first compared only with the next one,
which merges a large group of duplicates in linear time. A second, exact pass then finds the remaining matches. It
reassigns the nodes to new neighbourhoods by their rarest shingles, which separates pages that share only a template.
Within each new neighbourhood, all nodes outside the largest group are compared with all blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logkiln.llm import superminhash
from logkiln.llm.corpus import (
    annotate,
    doc_key,
    select_kept_documents,
    join_document_text,
)
from logkiln.llm.texts import Texts, to_list_array, counts_to_offsets, concat_ranges
from logkiln.operators.graphs import connected_components
from logkiln.operators.membership import bloom_might_contain
from logkiln.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    threshold: float = 0.8
    """Minimum Jaccard similarity for two shingle sets to match."""
    shingle_words: int = 5
    band_slots: int = 5
    miss_chance: float = 1e-8
    """Maximum probability that two sets exactly at the threshold share no band. Determines the number of bands."""
    block_documents: int = 1000
    block_shingles: int = 1_000_000
    """With ``block_documents``, sets the average block size. Both bound task memory and do not affect results."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - self.threshold**self.band_slots, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_probability))


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Matching documents form connected components. Each component takes the id of its first document, which is the only
    one marked ``kept``. Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. A null or blank text has no shingles and matches nothing, not even another such text.
    Texts are never truncated, and a pair exactly at the threshold matches. Duplicate rows get the same result,
    rows with a null id sort last, other columns are dropped, and an empty corpus returns no rows.
    """
    sketches = materialize(
        _compute_sketches(docs, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    first_doc = F.min(struct("doc_key", "node", "n_shingles", "bands")).alias("first")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )

    members = nodes.join(_cluster_candidates(docs, nodes, similarity), "node", "left")
    members = materialize(
        members.select("digest", "doc_key", coalesce("group", "node").alias("group"))
    )
    canonical_docs = materialize(
        members.groupBy("group").agg(F.min("doc_key").alias("leader"))
    )
    canonical_key = coalesce("leader", "doc_key")
    return sketches.join(
        members.drop("doc_key").join(canonical_docs, "group"), "digest", "left"
    ).select(
        "doc_key",
        "doc_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each near-duplicate group, unchanged. Identical rows are deduplicated too."""
    return select_kept_documents(docs, near_duplicate_groups(docs, similarity))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: Texts) -> dict:
        offsets, shingles = superminhash.build_shingle_sets(
            texts, similarity.shingle_words
        )
        signatures = superminhash.compute_signatures(
            offsets, shingles, similarity.bands * similarity.band_slots
        )
        band_keys = superminhash.compute_band_keys(signatures, similarity.band_slots)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "bands": to_list_array(
                np.arange(len(texts) + 1) * similarity.bands, band_keys.reshape(-1)
            ),
        }

    keyed_docs = docs.select(doc_key(), "text")
    return annotate(
        keyed_docs,
        sketch_batch,
        "n_shingles bigint, digest binary, bands array<bigint>",
    ).drop("text")


def _assign_neighbourhoods(nodes: DataFrame, keys_col: str) -> DataFrame:
    """Return each ``node`` with its ``neighbourhoods``. Nodes that share a key in ``keys_col`` share a neighbourhood.

    Each bucket is assigned to the smallest node in any bucket that overlaps it. This co-locates a group's buckets, so
    each shingle set is shuffled about once, without merging a long chain of collisions into one huge neighbourhood.
    """
    entries = nodes.select("node", explode(keys_col).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("smallest"), count("*").alias("nodes")
    )
    buckets, num_shared_buckets = materialize_with_count(
        buckets.filter("nodes > 1").drop("nodes")
    )
    entries = entries.filter(
        bloom_might_contain(col("bucket"), buckets.select("bucket"), num_shared_buckets)
    )
    by_node = entries.join(buckets, "bucket").groupBy("node")
    by_node = by_node.agg(
        F.min("smallest").alias("nearest"), collect_list("bucket").alias("buckets")
    )
    entries = materialize(by_node).select(
        "node", "nearest", explode("buckets").alias("bucket")
    )
    assignments = materialize(
        entries.groupBy("bucket").agg(F.min("nearest").alias("neighbourhood"))
    )
    return (
        entries.join(assignments, "bucket")
        .groupBy("node")
        .agg(collect_set("neighbourhood").alias("neighbourhoods"))
    )


def _cluster_candidates(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``group`` (a representative node) for every node that shares a band with another."""

    def compute_shingles(texts: Texts) -> dict:
        offsets, shingles = superminhash.build_shingle_sets(
            texts, similarity.shingle_words
        )
        return {"shingles": to_list_array(offsets, shingles.view(np.int64))}

    def explode_neighbourhoods(df: DataFrame) -> DataFrame:
        return df.withColumn("neighbourhood", explode("neighbourhoods"))

    candidate_docs = join_document_text(
        docs, nodes.drop("digest").join(_assign_neighbourhoods(nodes, "bands"), "node")
    )
    candidates = materialize(
        annotate(candidate_docs, compute_shingles, "shingles array<bigint>").drop(
            "doc_key", "text"
        )
    )
    load = greatest(
        lit(1 / similarity.block_documents),
        col("n_shingles") / similarity.block_shingles,
    )
    candidates = candidates.withColumn("load", least(load, lit(1.0)))

    sizes = (
        explode_neighbourhoods(candidates)
        .groupBy("neighbourhood")
        .agg(ceil(F.sum("load")).alias("blocks"))
    )
    oversized, num_oversized = materialize_with_count(sizes.filter("blocks > 2"))
    tiles = _adjacent_block_tiles(
        explode_neighbourhoods(candidates).join(oversized, "neighbourhood", "left")
    )
    groups = _joined_groups(tiles, similarity).toDF("node", "group")
    if not num_oversized:
        return groups

    groups = materialize(groups)
    pending = candidates.join(
        explode_neighbourhoods(candidates).join(oversized, "neighbourhood"),
        "node",
        "left_semi",
    )
    pending = materialize(pending.drop("neighbourhoods").join(groups, "node"))
    reassigned = pending.join(
        _assign_neighbourhoods(_rarest_shingles(pending, similarity.ratio), "rarest"),
        "node",
    )
    merged = _joined_groups(
        _remaining_tiles(explode_neighbourhoods(materialize(reassigned))), similarity
    )
    return groups.join(merged, "group", "left").select(
        "node", coalesce("joined", "group").alias("group")
    )


def _rarest_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough of each ``node``'s ``rarest`` shingles that any two matching nodes have one in common.

    A node shares at least the threshold fraction of its set with any match, so the rarest shared shingle falls in
    this prefix (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Shingles unique to one node are excluded.
    """
    shingles = nodes.select("node", "n_shingles", explode("shingles").alias("shingle"))
    counts = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    shared = shingles.join(counts, "shingle").groupBy("node", "n_shingles")
    shared = shared.agg(
        expr("sort_array(collect_list(struct(count, shingle))).shingle as shared")
    )
    suffix_length = (
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator}"
    )
    return materialize(
        shared.selectExpr(
            "node",
            f"slice(shared, 1, greatest(size(shared) - {suffix_length}, 0)) as rarest",
        )
    )


def _joined_groups(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``group`` in the tiles to the ``joined`` group it belongs to after merging verified matches."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _union_find(tile, similarity.ratio)

    tiles = tiles.select("neighbourhood", "tile", "side", "group", "bands", "shingles")
    roots = tiles.groupBy("neighbourhood", "tile").applyInArrow(
        verify_tile, "group bigint, root bigint"
    )
    roots = materialize(
        roots.groupBy("group").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    components = connected_components(
        roots.selectExpr("root as source", "explode(roots) as target")
    )
    resolved = roots.join(components.toDF("root", "joined"), "root", "left")
    return resolved.select("group", coalesce("joined", "root").alias("joined"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _adjacent_block_tiles(candidates: DataFrame) -> DataFrame:
    """Assign blocks n and n + 1 to tile n. A neighbourhood with a null ``blocks`` count fits in a single tile."""
    num_blocks = coalesce("blocks", lit(2))
    block = _assign_block(num_blocks)
    tiles = array_distinct(
        array(greatest(block - 1, lit(0)), least(block, num_blocks - 2))
    )
    return candidates.withColumns({"group": col("node"), "side": lit(0)}).withColumn(
        "tile", explode(tiles)
    )


def _remaining_tiles(candidates: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks, unless both hold only nodes of their neighbourhood's largest ``group``.

    Nodes within a block only need to be compared once. In the block's other tiles, ``side`` is 1 for one block and -1
    for the other, so only cross-block pairs are compared.
    """
    groups = candidates.groupBy("neighbourhood", "group").agg(
        F.sum("load").alias("load")
    )
    layout = groups.groupBy("neighbourhood").agg(
        max_by("group", "load").alias("largest"),
        ceil(F.max("load")).alias("inside"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("outside"),
        count("*").alias("groups"),
    )
    with_layout = candidates.join(
        materialize(layout.filter("groups > 1")), "neighbourhood"
    )
    in_largest = expr("group = largest")
    num_outside = col("outside")
    num_blocks = expr("outside + inside")
    block = when(in_largest, num_outside + _assign_block(col("inside"))).otherwise(
        _assign_block(num_outside)
    )
    partner_blocks = array_remove(
        sequence(lit(0), when(in_largest, num_outside).otherwise(num_blocks) - 1), block
    )
    paired = with_layout.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    lower = least("block", "partner")
    higher = greatest("block", "partner")
    side = when(higher == num_outside, 0).when(col("block") == lower, 1).otherwise(-1)
    return paired.withColumns({"tile": lower * num_blocks + higher, "side": side})


def _union_find(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge the tile's nodes that share a band and meet the threshold, and return each ``group`` with its ``root``."""
    input_groups = tile["group"].to_numpy()
    sides = tile["side"].to_numpy()
    groups = input_groups.copy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(groups), -1)
    sizes = (
        tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )
    shingles = (
        tile["shingles"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Only shingles that occur in more than one node can be part of an intersection.
    frequencies = np.bincount(shingles)
    is_shared = frequencies[shingles] > 1
    offsets = counts_to_offsets(is_shared)[counts_to_offsets(sizes)]
    shingles = shingles[is_shared]
    shared_counts = np.diff(offsets)
    in_current = np.zeros(len(frequencies), bool)

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return threshold.denominator * intersection >= threshold.numerator * union

    for i in np.flatnonzero(meets_threshold(shared_counts, sizes)):
        max_overlap = np.minimum(shared_counts[:i], shared_counts[i])
        is_eligible = (groups[:i] != groups[i]) & (sides[:i] * sides[i] <= 0)
        candidates = np.flatnonzero(
            is_eligible
            & meets_threshold(max_overlap, sizes[i] + sizes[:i] - max_overlap)
        )
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        current_shingles = shingles[offsets[i] : offsets[i + 1]]
        in_current[current_shingles] = True
        hits = in_current[
            shingles[concat_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        in_current[current_shingles] = False
        overlap = np.add.reduceat(
            hits, counts_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            meets_threshold(overlap, sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            groups[np.isin(groups, groups[matches])] = groups[i]
    group_ids, first_index = np.unique(input_groups, return_index=True)
    # Use the smallest member as the root so that different tiles choose the same root where possible.
    _, root_index, inverse = np.unique(
        groups[first_index], return_index=True, return_inverse=True
    )
    return pa.table({"group": group_ids, "root": group_ids[root_index[inverse]]})
