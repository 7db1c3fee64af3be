"""A Merkle manifest for a dataset: a single root hash over all rows, and an inclusion proof for each row.

The rows of each group, such as a language, are the leaves of one tree, and the groups' subroots are the leaves of a
top-level tree. Trees are built in *tiers*. Each tier partitions its nodes into aligned blocks, and each block is a
whole subtree stored in one row, with every level encoded as a string of concatenated hex digests. A parent is the
hash of a fixed-width substring of the level below, and a node's siblings are the substrings on either side of it.
The block roots become the nodes of the next tier.

The implementation is pure Spark SQL. No row holds more than one block, regardless of group size, and the upper part
of a proof is shuffled once per block rather than once per leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from shelfledger.functions.columns import ColumnOrName, first_matching_label
from shelfledger.llm.corpus import checkpoint_to_storage
from shelfledger.operators.joins import lookup, unlisted
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.sequencing import with_row_number, with_group_row_number
from shelfledger.session import release

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_EMPTY_PROOF_SQL = "cast(array() as array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: `fanout` children per parent, and a block height `block_levels` that affects only performance."""

    fanout: int = 2
    block_levels: int = 6

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1 or self.block_nodes > 4096:
            raise ValueError(
                "a block needs a fanout of at least 2, at least one level, and at most 4096 nodes"
            )

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    strings = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in strings
    ]
    return sha2(concat(*encoded), 256)


def folded_root(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof. The result matches the manifest root only for the recorded leaf."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def concat_proof_digests(proof: ColumnOrName) -> Column:
    """Concatenate all digests of a proof into one string, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


def with_proofs(
    leaves: DataFrame, group_col: str, order_col: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Add the group's `subroot`, the overall `root` and a `proof` to rows whose `leaf` column holds a `leaf_digest`.

    Leaves are sorted by `order_col` and groups by `group_col`, ascending with nulls first; null is its own group.
    Ties are broken by leaf digest, and each duplicate row is a separate leaf. The last sibling set of a level is
    hashed even if it has only one node, but a single leaf is its own subroot. A proof lists the `left` and `right`
    sibling digests at each level, from the leaf up.

    Other columns pass through, but existing columns with the three new names are replaced. Empty input returns an
    empty result.
    """
    passthrough_cols = [
        leaves[f"`{name}`"] for name in leaves.drop("subroot", "root", "proof").columns
    ]
    # Checkpoint first: sorting samples its input, which would otherwise hash every text twice.
    packed = checkpoint_to_storage(
        leaves.select(
            struct(group_col).alias("tree"), struct(*passthrough_cols).alias("payload")
        )
    )
    numbered = with_group_row_number(
        packed, "tree", [f"payload.{order_col}", "payload.leaf"], "place"
    )
    release(packed)
    group_tiers = _build_tiers(
        numbered.withColumn("digest", col("payload.leaf")), shape
    )
    subroots = with_row_number(_get_block_roots(group_tiers[-1]), "tree", "rank")
    top_tiers = _build_tiers(
        subroots.selectExpr("0 as tree", "rank as place", "digest", "tree as payload"),
        shape,
    )

    root_df = _get_block_roots(top_tiers[-1]).selectExpr(
        "tree", "digest as root", f"{_EMPTY_PROOF_SQL} as proof"
    )
    group_proofs = _propagate_proofs(top_tiers, root_df, shape).selectExpr(
        "payload as tree", "digest as subroot", "root", "proof"
    )
    return _propagate_proofs(group_tiers, group_proofs, shape).select(
        "payload.*", "subroot", "root", "proof"
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each document's `doc_id`, group, `leaf` digest of its full `fields`, and the `with_proofs` columns.

    Null and empty texts produce different leaves. Texts of any length are read once and never shuffled.
    """
    return with_proofs(
        docs.select("doc_id", group_col, leaf_digest(*fields).alias("leaf")),
        group_col,
        "doc_id",
        shape,
    )


def build_and_verify_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build the manifest as `build_manifest` does, and verify a second version of each document in the same pass.

    The `presented` struct holds the second version's fields, or null to verify the document itself. Adds
    `folded_root`, the root recomputed from that version's leaf and the document's proof, and `verified`, which is
    true if it matches `root`.
    """
    presented_leaf = when(
        isnotnull("presented"),
        leaf_digest(*[col("presented")[name] for name in fields]),
    )
    leaves = docs.select(
        "doc_id",
        group_col,
        leaf_digest(*fields).alias("leaf"),
        presented_leaf.alias("other"),
    )
    manifest = with_proofs(leaves, group_col, "doc_id", shape)
    recomputed = manifest.withColumn(
        "folded_root", folded_root(coalesce("other", "leaf"), "proof")
    )
    return recomputed.withColumn("verified", expr("folded_root = root")).drop("other")


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify a copy of the dataset against a trusted root, returning one `status` per `doc_id` in either input.

    The status is 'intact' if all rows with that id verify against the root, 'altered' if any does not, 'unlisted' if
    the id is not in the manifest, and 'missing' if it is not in the copy. The manifest's own leaves and roots are not
    trusted. Null is treated as a regular id, and duplicate rows count once.
    """
    join_key = struct("doc_id").alias("id")
    doc_leaves = checkpoint_to_storage(
        docs.select(join_key, leaf_digest(*fields).alias("leaf")).distinct()
    )
    entries = manifest.select(
        join_key, "leaf", (folded_root("leaf", "proof") == trusted_root).alias("sound")
    )
    leaf_checks = entries.groupBy("id", "leaf").agg(F.max("sound").alias("sound"))
    doc_checks = (
        lookup(doc_leaves, leaf_checks, ["id", "leaf"])
        .groupBy("id")
        .agg(expr("every(sound is true) as intact"))
    )
    flagged = doc_checks.join(
        entries.select("id", lit(True).alias("known")).distinct(), "id", "left"
    )
    status = first_matching_label(
        {"unlisted": "known is null", "intact": "intact", "altered": "true"}
    )
    missing = unlisted(entries.select("id").distinct(), doc_leaves, "id").select(
        "id.doc_id", lit("missing")
    )
    return flagged.select("id.doc_id", status.alias("status")).union(missing)


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two releases using only their manifests, returning each changed `doc_id` with its `change` type.

    The change is 'added' if the id only gained rows, 'removed' if it only lost rows, and 'altered' if it did both.
    Duplicate rows are counted individually, and null is treated as a regular id. Leaves under a subroot present in
    both manifests are skipped. Identical manifests, including empty ones, return an empty result.
    """
    columns = ["doc_id", "leaf", "subroot"]
    combined = old.selectExpr(*columns, "-1 as side").union(
        new.selectExpr(*columns, "1 as side")
    )
    unchanged_subroots = checkpoint_to_storage(
        combined.groupBy("subroot").agg(F.sum("side").alias("gain")).filter("gain = 0")
    )
    leaf_deltas = (
        unlisted(combined, unchanged_subroots, "subroot")
        .groupBy("doc_id", "leaf")
        .agg(F.sum("side").alias("gain"))
    )
    change_type = first_matching_label(
        {"added": "min(gain) > 0", "removed": "max(gain) < 0", "altered": "true"}
    )
    return (
        leaf_deltas.filter("gain != 0")
        .groupBy("doc_id")
        .agg(change_type.alias("change"))
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build all tiers bottom-up from (`tree`, `place`, `digest`, `payload`) nodes. The last has one block per tree."""
    tiers = [checkpoint_to_storage(_build_blocks(nodes, shape))]
    while not tiers[-1].filter("block > 0").isEmpty():
        tiers.append(
            checkpoint_to_storage(
                _build_blocks(
                    _get_block_roots(tiers[-1]).withColumn("payload", lit(False)), shape
                )
            )
        )
    return tiers


def _get_block_roots(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "tree", "block as place", "element_at(levels, -1) as digest"
    )


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per `tree` and `block`, with its nodes' `payloads` and its `levels` from those nodes to its root.

    If a tree has only one block, hashing stops at the first level with a single node. Otherwise each block is hashed
    to full height, so that all block roots are on the same level. To tell these cases apart, the first block also
    receives the first node of the second block, if there is one.
    """
    block_size = shape.block_nodes
    children_length = shape.fanout * _DIGEST_HEX_LENGTH
    block_ids = expr(
        f"explode(if(place = {block_size}, array(0L, 1L), array(place div {block_size}))) as block"
    )
    grouped = (
        nodes.select("*", block_ids)
        .groupBy("tree", "block")
        .agg(
            F.slice(
                collect_ordered_list("struct(digest, payload)", "place"), 1, block_size
            ).alias("members"),
            expr(f"max(place) < {block_size} as alone"),
        )
    )
    top_level = "element_at(levels, -1)"
    parent_level = f"""array_join(
        transform(sequence(1, octet_length({top_level}), {children_length}), start -> sha2(substr({top_level}, start, {children_length}), 256)), '')"""
    levels_expr = f"""aggregate(
        sequence(1, {shape.block_levels}),
        cast(array(array_join(members.digest, '')) as array<string>),
        (levels, height) -> if(alone and octet_length({top_level}) = {_DIGEST_HEX_LENGTH}, levels, array_append(levels, {parent_level})))"""
    return grouped.selectExpr(
        "tree", "block", "members.payload as payloads", f"{levels_expr} as levels"
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the lowest tier's nodes with their root's columns, and each `proof` extended by the root's own proof."""
    inherited_cols = [name for name in roots.columns if name not in ("tree", "proof")]
    subtree_sizes = ", ".join(
        str(shape.fanout**height) for height in range(shape.block_levels)
    )
    node_index = f"int(slot div array({subtree_sizes})[height])"
    n_left_siblings = f"({node_index} % {shape.fanout})"
    steps_expr = f"""transform(slice(levels, 1, size(levels) - 1), (level, height) -> struct(
        substr(level, ({node_index} - {n_left_siblings}) * {_DIGEST_HEX_LENGTH} + 1, {n_left_siblings} * {_DIGEST_HEX_LENGTH}) as left,
        substr(level, ({node_index} + 1) * {_DIGEST_HEX_LENGTH} + 1, ({shape.fanout - 1} - {n_left_siblings}) * {_DIGEST_HEX_LENGTH}) as right))"""
    members_expr = f"""inline(transform(payloads, (payload, slot) -> struct(
        block * {shape.block_nodes} + slot as place,
        substr(levels[0], slot * {_DIGEST_HEX_LENGTH} + 1, {_DIGEST_HEX_LENGTH}) as digest,
        payload as payload,
        {steps_expr} as steps)))"""
    nodes = roots.withColumn("place", expr("0L"))
    for blocks in reversed(tiers):
        parents = nodes.selectExpr("tree", "place as block", "proof", *inherited_cols)
        children = blocks.join(parents, ["tree", "block"]).selectExpr(
            "tree", "proof", *inherited_cols, members_expr
        )
        nodes = children.withColumn("proof", concat("steps", "proof"))
    return nodes
