"""Merkle manifests: a root digest for the dataset, a digest per source, and a short inclusion proof per row.

Each source's rows, sorted by key, are the leaves of a tree whose root is the source's *subroot*. The subroots, sorted
by source, are the leaves of the dataset tree. Trees are stored as aligned blocks (see ``merkle_blocks``), and the
roots of one *tier* of blocks are the leaves of the next, so a source of any size can be distributed across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from logkiln.functions.columns import ColumnOrName
from logkiln.llm.merkle_blocks import Block
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_running_aggregates
from logkiln.paths import Location, literal_path
from logkiln.scratch import materialize, materialize_with_metric, create_scratch_folder
from logkiln.workers import map_partition_rows

# Source tree IDs are "=<source>", or "-" for a null source. They sort in source order, after the dataset tree ID.
_DATASET_TREE = ""
_CHILD_SCHEMA = "struct<tier int, tree string, block bigint>"
_BLOCKS_SCHEMA = f"""tree string, block bigint, blocks bigint, width int, height int, root binary, nodes binary,
    children array<{_CHILD_SCHEMA}>"""
_PROOF_SCHEMA = "array<struct<before string, after string>>"
_MANIFEST_FILENAME = "manifest.json"


@dataclass(frozen=True)
class MerkleConfig:
    """Configures the ``fields`` hashed into each leaf, the grouping and sort columns, and the tree shape.

    ``block_height`` affects only the storage layout.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    source: str = "source"
    key: str = "doc_id"
    arity: int = 16
    block_height: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and blocks a height of at least 1"
            )

    @property
    def block_width(self) -> int:
        return self.arity**self.block_height

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return unhex(sha2(concat(*encoded), 256))


def _to_hex(digest: ColumnOrName) -> Column:
    return lower(F.hex(digest))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof. This is sufficient to verify a row against a known root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    rows: DataFrame, folder: str | None = None, scheme: MerkleConfig = MerkleConfig()
) -> Manifest:
    """Write the manifest of ``rows`` to a new ``folder`` (a scratch folder by default). Only digests are shuffled.

    Sources sort as strings. Null sources and null keys sort first, and ties on key are broken by leaf digest. Each
    duplicate row gets its own leaf. Null and empty fields hash differently, and texts are not truncated. The root of a
    single-leaf tree is that leaf, and an empty table has no root. Other columns are ignored.
    """
    return _write_manifest(_hash_leaves(rows, scheme), folder, scheme)


def _hash_leaves(rows: DataFrame, scheme: MerkleConfig) -> DataFrame:
    tree_id = coalesce(concat(lit("="), col(scheme.source).cast("string")), lit("-"))
    return rows.select(
        tree_id.alias("tree"),
        col(scheme.key).alias("key"),
        scheme.leaf().alias("digest"),
    )


def _write_manifest(
    leaves_df: DataFrame, folder: str | None, scheme: MerkleConfig
) -> Manifest:
    spark = leaves_df.sparkSession
    location = Location(spark, folder or create_scratch_folder(spark, "manifest"))
    entries_df = materialize(
        _with_leaf_positions(leaves_df, ["key", "digest"]), (location / "entries").path
    )

    tiers: list[DataFrame] = []
    subroots_df = _write_upper_tiers(
        entries_df.withColumn("child", lit(None).cast(_CHILD_SCHEMA)),
        tiers,
        location,
        scheme,
    )
    subroots_df = subroots_df.withColumns(
        {"source": col("tree"), "tree": lit(_DATASET_TREE)}
    )
    root_row = (
        _write_upper_tiers(
            _with_leaf_positions(subroots_df, ["source"]), tiers, location, scheme
        )
        .select(_to_hex("digest"))
        .first()
    )
    (location / _MANIFEST_FILENAME).write_text(
        json.dumps(
            {"root": root_row and root_row[0], "tiers": len(tiers), **asdict(scheme)}
        )
    )
    return Manifest(spark, location.path)


def _with_leaf_positions(leaves_df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each leaf's zero-based ``position`` within its tree and the tree's leaf ``count``."""
    numbered_df = with_running_aggregates(
        leaves_df, ["tree"], order_by, {"position": (F.sum, lit(1))}, {"count": lit(1)}
    )
    return numbered_df.withColumn("position", col("position") - 1)


def _write_upper_tiers(
    leaves_df: DataFrame,
    tiers: list[DataFrame],
    location: Location,
    scheme: MerkleConfig,
) -> DataFrame:
    """Write and append to ``tiers`` until each tree has one root. Return the roots as ``digest`` and ``child``."""
    tree_roots = []
    pending = True
    width = scheme.block_width
    while pending:
        block_id = expr(f"position div {width} as block")
        num_blocks = expr(f"(count - 1) div {width} + 1 as blocks")
        sorted_leaves = sort_array(collect_list(struct("position", "digest", "child")))
        grouped_df = leaves_df.groupBy("tree", block_id, num_blocks).agg(
            sorted_leaves.alias("leaves")
        )
        grouped_df = grouped_df.select(
            "*", "leaves.digest", array_compact("leaves.child").alias("children")
        ).drop("leaves")
        blocks_df = map_partition_rows(
            grouped_df,
            partial(_build_blocks, scheme=scheme),
            _BLOCKS_SCHEMA,
            batch_rows=32,
        )
        tier = len(tiers)
        blocks_df, pending = materialize_with_metric(
            blocks_df, count_if(col("blocks") > 1), (location / f"tier-{tier}").path
        )
        tiers.append(blocks_df)
        block_roots_df = blocks_df.selectExpr(
            "*", "root as digest", f"struct({tier} as tier, tree, block) as child"
        )
        tree_roots.append(
            block_roots_df.filter("blocks = 1").select("tree", "digest", "child")
        )
        leaves_df = block_roots_df.filter("blocks > 1").selectExpr(
            "tree", "block as position", "blocks as count", "digest", "child"
        )
    return reduce(DataFrame.union, tree_roots)


def _build_blocks(groups: Iterable[dict], scheme: MerkleConfig) -> Iterator[dict]:
    for group in groups:
        leaves, height = group["digest"], scheme.block_height
        # A tree's root block stops once a single node remains. Other blocks are hashed to full height, even if partial.
        if group["blocks"] == 1:
            height = next(
                level
                for level in range(height + 1)
                if scheme.arity**level >= len(leaves)
            )
        block = Block.build(leaves, height, scheme.arity)
        yield group | {
            "width": len(leaves),
            "height": height,
            "root": block.root,
            "nodes": block.nodes.tobytes(),
        }


class Manifest:
    """A Merkle manifest stored in ``folder``. The ``root`` and all returned digests are hex-encoded."""

    def __init__(self, spark: SparkSession, folder: str):
        self._place = Location(spark, folder)
        metadata = json.loads((self._place / _MANIFEST_FILENAME).read_text())
        self.root: str | None = metadata.pop("root")
        self._tiers = range(metadata.pop("tiers"))
        self.scheme = MerkleConfig(**metadata)

    def subroots(self) -> DataFrame:
        """Return each ``source`` (as a string) and its ``subroot``. Comparing these shows which sources differ."""
        blocks_df = reduce(DataFrame.union, map(self._blocks, self._tiers))
        root_blocks_df = blocks_df.filter(
            (col("blocks") == 1) & (col("tree") != _DATASET_TREE)
        )
        return root_blocks_df.select(
            expr("substr(nullif(tree, '-'), 2) as source"),
            _to_hex("root").alias("subroot"),
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify any subset of the dataset's rows, possibly modified, against the root.

        Returns each distinct row's key, its number of ``copies``, and the manifest's ``leaf``, ``subroot``, ``root``
        and ``proof`` for it. The proof lists the sibling digests ``before`` and ``after`` the node at each level.
        ``folded_root`` is recomputed from the proof and the current row, and ``verified`` is true if it equals the root.

        Each row is matched to an identical entry, falling back to the first entry with the same key. An unmatched row,
        such as a modified row with a null key, has no proof and fails verification. Empty input gives empty output, and
        other columns are ignored. To detect rows missing from a copy, build its manifest and call ``changes_since`` on
        it with this manifest.
        """
        entries_df = self._entries()
        first_entry = F.min(struct("tree", "position", "digest"))
        exact_matches_df = entries_df.groupBy(struct("key", "digest").alias("row")).agg(
            first_entry.alias("equal")
        )
        key_matches_df = entries_df.groupBy("key").agg(first_entry.alias("same_key"))
        join_key = struct(
            col(self.scheme.key).alias("key"), self.scheme.leaf().alias("digest")
        ).alias("row")
        matched_df = (
            rows.select(join_key)
            .groupBy("row")
            .count()
            .join(exact_matches_df, "row", "left")
        )
        matched_df = matched_df.join(
            key_matches_df, col("row.key") == col("key"), "left"
        )
        requests_df = matched_df.withColumn(
            "entry", coalesce("equal", "same_key")
        ).selectExpr(
            "entry.tree",
            "entry.position",
            "struct(row, count, entry.digest as leaf) as request",
        )
        root = lit(self.root).cast("string")
        proofs_df = self._with_proofs(requests_df, 0, self._block_proofs()).select(
            col("request.row.key").alias(self.scheme.key),
            col("request.count").alias("copies"),
            _to_hex("request.leaf").alias("leaf"),
            "subroot",
            root.alias("root"),
            "proof",
            compute_root_from_proof(_to_hex("request.row.digest"), "proof").alias(
                "folded_root"
            ),
        )
        return proofs_df.withColumn(
            "verified", coalesce(col("folded_root") == root, lit(False))
        )

    def updated(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        folder: str | None = None,
    ) -> Manifest:
        """Write a manifest to a new ``folder`` with the ``removed`` keys deleted and ``rows`` upserted.

        The result equals ``build_manifest`` on the full updated dataset, but only ``rows`` are read and hashed. Other
        leaves are reused from this manifest, which is not modified. All rows sharing a key, including a null key, are
        replaced or deleted together. A key in both inputs is upserted, and deleting an unknown key is a no-op. Either
        input may be empty or contain duplicates, and other columns are ignored.
        """
        upserts_df = materialize(_hash_leaves(rows, self.scheme))
        stale_keys_df = (
            upserts_df.select("key")
            if removed is None
            else upserts_df.select("key").union(removed.select(self.scheme.key))
        )
        # Wrap the key in a struct to make the join null-safe.
        join_key = struct("key").alias("row")
        retained_df = lookup(
            self._entries().select("*", join_key),
            stale_keys_df.select(join_key).distinct(),
            ["row"],
            "left_anti",
        )
        return _write_manifest(
            retained_df.select(*upserts_df.columns).union(upserts_df),
            folder,
            self.scheme,
        )

    def changes_since(self, earlier: Manifest) -> DataFrame:
        """Return the keys whose rows differ from an ``earlier`` manifest with the same ``scheme``.

        Each key has ``rows_added`` and ``rows_removed`` counts and a ``change`` type: added, removed, or changed if
        both counts are nonzero. Duplicate rows are counted individually, and rows with a null key form one group.
        Either manifest may describe an empty table.

        Neither dataset is read. Blocks with matching roots contain identical rows, so only the entries in the remaining
        blocks are compared.
        """
        if self.scheme != earlier.scheme:
            raise ValueError(
                f"the manifests have different schemes: {earlier.scheme} and {self.scheme}"
            )
        current_df = self._entries_unlike(earlier)
        previous_df = earlier._entries_unlike(self)
        deltas_df = current_df.withColumn("rows", lit(1)).union(
            previous_df.withColumn("rows", lit(-1))
        )
        net_deltas_df = (
            deltas_df.groupBy("key", "digest")
            .agg(F.sum("rows").alias("rows"))
            .filter("rows != 0")
        )
        count_exprs = [
            "sum(greatest(rows, 0)) as rows_added",
            "sum(greatest(-rows, 0)) as rows_removed",
        ]
        change_expr = "case when rows_removed = 0 then 'added' when rows_added = 0 then 'removed' else 'changed' end"
        changes_df = (
            net_deltas_df.groupBy("key")
            .agg(*map(expr, count_exprs))
            .withColumn("change", expr(change_expr))
        )
        return changes_df.withColumnRenamed("key", self.scheme.key)

    def _entries(self) -> DataFrame:
        return self._place.spark.read.parquet(
            literal_path((self._place / "entries").path)
        )

    def _entries_unlike(self, other: Manifest) -> DataFrame:
        """Return the ``key`` and ``digest`` of entries in leaf blocks that have no match in the ``other`` manifest."""
        blocks_df, other_blocks_df = (
            manifest._blocks(0).select("tree", "block", "root")
            for manifest in (self, other)
        )
        entries_df = self._entries().withColumn(
            "block", expr(f"position div {self.scheme.block_width}")
        )
        unmatched_df = blocks_df.join(
            other_blocks_df, blocks_df.columns, "left_anti"
        ).drop("root")
        return lookup(entries_df, unmatched_df, ["tree", "block"], "left_semi").select(
            "key", "digest"
        )

    def _blocks(self, tier: int) -> DataFrame:
        return self._place.spark.read.schema(_BLOCKS_SCHEMA).parquet(
            literal_path((self._place / f"tier-{tier}").path)
        )

    def _block_proofs(self) -> DataFrame | None:
        """Compute the proof of each block's root top-down, so proofs are shuffled per block rather than per row."""
        proofs_df = None
        for tier in reversed(self._tiers[1:]):
            children_df = self._blocks(tier).select(
                "tree", "block", posexplode("children").alias("index", "request")
            )
            requests_df = children_df.selectExpr(
                "tree",
                f"block * {self.scheme.block_width} + index as position",
                "request",
            )
            child_proofs_df = materialize(
                self._with_proofs(requests_df, tier, proofs_df).select(
                    "request.*", "subroot", "proof"
                )
            )
            proofs_df = (
                child_proofs_df
                if proofs_df is None
                else proofs_df.union(child_proofs_df)
            )
        return proofs_df

    def _with_proofs(
        self, requests_df: DataFrame, tier: int, block_proofs_df: DataFrame | None
    ) -> DataFrame:
        """Return each ``request`` with the ``subroot`` and ``proof`` of the tier's leaf at ``tree`` and ``position``."""
        blocks_df = self._blocks(tier)
        if block_proofs_df is not None:
            blocks_df = blocks_df.join(
                block_proofs_df.filter(col("tier") == tier).drop("tier"),
                ["tree", "block"],
                "left",
            )
        # Hash requests with a null position to nonexistent block IDs to avoid partition skew.
        block_id = expr(
            f"coalesce(position div {self.scheme.block_width}, xxhash64(request))"
        )
        combined_df = requests_df.withColumn("block", block_id).unionByName(
            blocks_df.drop("children"), allowMissingColumns=True
        )
        combined_df = combined_df.repartition("tree", "block").sortWithinPartitions(
            "tree", "block", "position"
        )
        schema = f"request {requests_df.schema['request'].dataType.simpleString()}, subroot string, proof {_PROOF_SCHEMA}"
        return map_partition_rows(
            combined_df,
            partial(_generate_proofs, scheme=self.scheme),
            schema,
            batch_rows=512,
        )


def _generate_proofs(rows: Iterable[dict], scheme: MerkleConfig) -> Iterator[dict]:
    """Yield the proof for each request. Each block row must immediately precede the requests for its leaves."""
    for row in rows:
        if row["nodes"]:
            block = Block(row["nodes"], row["width"], row["height"], scheme.arity)
            block_proof = [
                (step["before"], step["after"]) for step in row.get("proof") or []
            ]
            subroot = (
                None
                if row["tree"] == _DATASET_TREE
                else row["subroot"] or block.root.hex()
            )
        elif row["position"] is None:
            yield {"request": row["request"]}
        else:
            proof = block.siblings(row["position"] % scheme.block_width) + block_proof
            yield {"request": row["request"], "subroot": subroot, "proof": proof}
