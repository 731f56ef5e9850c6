"""A Merkle manifest: one root hash for a corpus, and a short inclusion proof for each document.

A leaf is the SHA-256 of a row's fields. Each source's leaves are sorted by id, then every group
of ``fanout`` nodes (the last may be smaller) is replaced by the hash of their hex digests until
only the source's subroot remains. The subroots, sorted by source, form the root in the same way.

Each level is partitioned into aligned blocks. A block is one row that stores each of its levels
as a string of concatenated hex digests, so a parent is the hash of a fixed-width substring and a
node's siblings are the adjacent substrings. Block roots are partitioned into blocks recursively.
No group or join key has more rows than a block, however large a source is, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    expr,
    floor,
    isnull,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from pennantry.llm.frames import unit_weight, prefix_sums, quote_identifier
from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize_as_table, temporary_tables

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEX_DIGITS = 64
LEAF_COLUMNS = ["source", "doc_id", "node"]
BLOCK_KEY = ["tree", "block"]
PROOF_TYPE = "array<struct<before string, after string>>"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout. ``block_levels`` (levels per block) affects row size but not digests."""

    fanout: int = 3
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(f"Impossible parameters: {self}")

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = HASHED_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the manifest table to store alongside the corpus (about 100 bytes per document).

    It has one row per leaf block, with its ``source``, ``doc_ids`` and ``levels``, the inclusion
    proof of the block root in ``above``, and the ``subroot`` and ``root``.

    Every input row, including duplicates, becomes a leaf covering its full text. Null and empty
    fields hash differently. Null sources and ids sort first, and rows with the same id are ordered
    by leaf hash. Empty input gives an empty manifest. Only the columns in ``fields`` are hashed.
    """
    return _build_manifest_from_leaves(_hash_leaves(docs, fields), shape)


def update_manifest(
    manifest: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = HASHED_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Delete the ``removed`` ids and insert ``added``, matching a full ``build_manifest`` run.

    Only the added texts are read; all other leaves come from ``manifest``. ``removed`` only needs
    ``doc_id``, and deletes every leaf with a matching id (null-safe). To update a document,
    include it in both.
    """
    retained = _explode_nodes(manifest).select(LEAF_COLUMNS)
    if removed is not None:
        removed_ids = removed.select(col("doc_id").cast("long")).distinct()
        retained = join_group_values(retained, removed_ids, ["doc_id"], "left_anti")
    return _build_manifest_from_leaves(
        retained.union(_hash_leaves(added, fields)), shape
    )


def recompute_root(manifest: DataFrame) -> str | None:
    """Recompute the root from the manifest's leaves, or return None if empty. No text is read.

    Compare the result with the published root: proofs alone can't detect that a manifest was
    rebuilt, or that whole blocks were deleted along with their documents.
    """
    if (block := manifest.select("fanout").first()) is None:
        return None
    with temporary_tables(manifest.sparkSession):
        rebuilt = _build_manifest_from_leaves(
            _explode_nodes(manifest).select(LEAF_COLUMNS), TreeShape(block.fanout)
        )
        return rebuilt.select("root").first().root


def inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """Return each ``leaf`` with its ``doc_id``, ``source``, ``position``, ``proof`` and roots.

    ``position`` is the index within the source. A proof lists the siblings ``before`` and
    ``after`` the node at each level from the leaf to the root.
    """
    leaves = _explode_nodes(manifest).withColumnRenamed("node", "leaf")
    return leaves.select(
        "doc_id", "source", "position", "leaf", "proof", "subroot", "root"
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = HASHED_FIELDS
) -> DataFrame:
    """Return the ``inclusion_proofs`` with the verification status of each document in ``docs``.

    ``folded_root`` is the root computed from the current document and its proof, and ``verified``
    is whether it equals ``root``. ``status`` is ``intact`` if any row matches the manifest leaf.
    Otherwise it is ``changed`` if a row not in the manifest has the same id (the lowest leaf hash
    is used if there are several), or else ``missing``. Other rows not in the manifest are appended
    as ``added``, with only their id and leaf. A row with more copies than the manifest records is
    also appended as ``added``, and one with fewer copies as ``missing``.

    Only leaves are shuffled. Differences are joined to their blocks before proofs are extracted.
    """
    expected = _explode_nodes(manifest).select(*BLOCK_KEY, "doc_id", "node")
    actual = docs.select(col("doc_id").cast("long"), leaf_hash(fields).alias("node"))
    expected_count = col("listed")
    actual_count = col("present")
    diffs = materialize_as_table(
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("doc_id", "node")
        .agg(F.count("tree").alias("listed"), count_if(isnull("tree")).alias("present"))
        .where(expected_count != actual_count)
    )
    unexpected = diffs.where(expected_count == 0).select(
        "doc_id", col("node").alias("leaf")
    )
    replacements = unexpected.groupBy("doc_id").agg(F.min("leaf").alias("leaf"))
    stale = join_group_values(
        diffs.where(actual_count == 0), replacements, ["doc_id"], "left"
    )
    changes = (
        join_group_values(expected, stale.select("node", "leaf"), ["node"])
        .groupBy(*BLOCK_KEY)
        .agg(map_from_entries(collect_set(struct("node", "leaf"))).alias("successors"))
    )

    node, current = col("node"), col("now")
    is_stale = map_contains_key("successors", node)
    status = (
        when(current == node, "intact")
        .when(current.isNull(), "missing")
        .otherwise("changed")
    )
    checked = (
        _explode_nodes(manifest.join(changes, BLOCK_KEY, "left"))
        .withColumn("now", when(is_stale, col("successors")[node]).otherwise(node))
        .select(
            *(
                "doc_id",
                "source",
                "position",
                node.alias("leaf"),
                "proof",
                "subroot",
                "root",
            ),
            compute_root_from_proof(current, col("proof")).alias("folded_root"),
            status.alias("status"),
        )
    )
    added = unexpected.join(stale.select("leaf").distinct(), "leaf", "left_anti")
    count_status = when(actual_count > expected_count, "added").otherwise("missing")
    unmatched = (
        diffs.where(least(expected_count, actual_count) > 0)
        .select("doc_id", node.alias("leaf"), count_status.alias("status"))
        .unionByName(added.withColumn("status", lit("added")))
    )
    verified = coalesce(col("folded_root") == col("root"), lit(False))
    return checked.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "verified", verified
    )


def leaf_hash(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (col(quote_identifier(name)).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _hash(*(coalesce(field, lit("-")) for field in encoded))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: _hash(step["before"], node, step["after"])
    )


def proof_hash(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return _hash(array_join(siblings, ""))


def _hash(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select("source", col("doc_id").cast("long"), leaf_hash(fields)).toDF(
        *LEAF_COLUMNS
    )


def _build_manifest_from_leaves(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    with temporary_tables(leaves.sparkSession):
        numbered = prefix_sums(leaves, LEAF_COLUMNS, {"number": unit_weight()}).rows
        sizes = numbered.groupBy("source").agg(F.count("*").alias("width"))
        sources, totals = prefix_sums(
            sizes, ["source"], {"tree": unit_weight(), "first": col("width")}
        )
        position = col("number") - col("first")
        indexed = join_group_values(numbered, sources, ["source"]).withColumn(
            "position", position
        )
        source_tiers = _build_tiers(
            indexed, sources.agg(zeroifnull(F.max("width"))).first()[0], shape
        )

        # A source's tree index is also its subroot's position in the top-level tree.
        swap = {"tree": col("position"), "position": col("tree")}
        subroots = _extract_block_roots(source_tiers[-1], shape).withColumns(
            {**swap, "width": lit(totals["tree"])}
        )
        top_tiers = _build_tiers(subroots, totals["tree"], shape)
        root = _extract_block_roots(top_tiers[-1], shape).withColumnRenamed(
            "node", "root"
        )
        root = root.withColumn("proof", array().cast(PROOF_TYPE))
        proofs = _explode_nodes(
            _propagate_proofs(top_tiers, root, ["root"])
        ).withColumns(swap)
        blocks = _propagate_proofs(
            source_tiers,
            proofs.withColumnRenamed("node", "subroot"),
            ["subroot", "root"],
        )
        return materialize_as_table(blocks.drop("width"), lasting=True)


def _build_tiers(nodes: DataFrame, max_width: int, shape: TreeShape) -> list[DataFrame]:
    """Group nodes into blocks, recursing on the block roots until each ``tree`` has one block."""
    blocks = materialize_as_table(_build_blocks(nodes, shape))
    if max_width <= shape.block_nodes:
        return [blocks]
    return [
        blocks,
        *_build_tiers(
            _extract_block_roots(blocks, shape),
            math.ceil(max_width / shape.block_nodes),
            shape,
        ),
    ]


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks and compute each block's hash levels.

    The height depends on ``width``, the node count of the whole tree, so a block's only node is
    still hashed into a parent as long as the tree has several nodes at that level.
    """
    stride = shape.fanout * HEX_DIGITS

    def add_parents(levels: Column, _: Column) -> Column:
        level = element_at(levels, -1)
        starts = sequence(lit(1), octet_length(level), lit(stride))
        parents = transform(
            starts, lambda start: _hash(substring(level, start, stride))
        )
        return concat(levels, array(array_join(parents, "")))

    height = sum(
        (col("width") > shape.fanout**n).cast("int") for n in range(shape.block_levels)
    )
    base_level = array(array_join("members.node", "")).cast("array<string>")
    members = sort_array(collect_list(struct("position", "node", "doc_id")))
    return (
        nodes.withColumn("block", expr(f"position div {shape.block_nodes}"))
        .groupBy(*BLOCK_KEY, "source", "width")
        .agg(members.alias("members"), F.min("position").alias("first_position"))
        .select(
            *(*BLOCK_KEY, "source", "width", "first_position"),
            lit(shape.fanout).alias("fanout"),
            col("members.doc_id").alias("doc_ids"),
            aggregate(array_repeat(lit(0), height), base_level, add_parents).alias(
                "levels"
            ),
        )
    )


def _extract_block_roots(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    return blocks.select(
        "tree",
        ceil(col("width") / shape.block_nodes).alias("width"),
        col("block").alias("position"),
        element_at("levels", -1).alias("node"),
        lit(None).cast("long").alias("doc_id"),
        lit(None).cast("string").alias("source"),
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Propagate proofs down from the top tier; return the bottom blocks with their root proofs."""
    for tier in reversed(tiers):
        root_proofs = proofs.select("tree", "position", "proof", *extra_cols)
        blocks = tier.join(
            root_proofs.toDF(*BLOCK_KEY, "above", *extra_cols), BLOCK_KEY
        )
        proofs = _explode_nodes(blocks)
    return blocks


def _explode_nodes(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per bottom-level ``node``, with ``position`` and ``proof``."""
    slot, fanout = col("slot"), col("fanout")

    def slice_digests(level: Column, start: Column, count: Column | int) -> Column:
        return substring(level, start * HEX_DIGITS + 1, count * HEX_DIGITS)

    def get_siblings(level: Column, height: Column) -> Column:
        index = floor(slot / F.pow(fanout, height)).cast("int")
        return struct(
            slice_digests(level, index - index % fanout, index % fanout).alias(
                "before"
            ),
            slice_digests(level, index + 1, fanout - 1 - index % fanout).alias("after"),
        )

    non_root_levels = F.slice("levels", 1, size("levels") - 1)
    return blocks.select(
        "*", posexplode("doc_ids").alias("slot", "doc_id")
    ).withColumns(
        {
            "position": col("first_position") + slot,
            "node": slice_digests(col("levels")[0], slot, 1),
            "proof": concat(transform(non_root_levels, get_siblings), "above"),
        }
    )
