"""An exact Jaccard self-join on word shingles, using PartEnum signatures to filter candidates.

1. Deduplicate the texts, compute their signatures, and count each signature's document frequency.
2. Keep only the rarest signatures of each text (prefix filtering). For most texts these are all unique, which
   rules out any match without reading the text again.
3. Group the remaining candidates into *families*, which share no signatures with each other, and partition them
   into size-bounded *blocks*: a small family stays in one block, and a large one is split over dedicated blocks.
   A *tile* is one block, or two blocks that share a signature. Each task compares the texts in a tile that share
   a signature and returns one row per linked text. Text pairs are never shuffled, and no task holds an entire
   large group.
4. Merge the per-tile results with connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    lit,
    struct,
)

from shelfledger.llm import arrays, partenum
from shelfledger.llm.arrays import Batches, RaggedArray
from shelfledger.llm.corpus import (
    ScreeningKeys,
    deduplicate_texts,
    documents,
    screen_shared_keys,
    checkpoint_to_storage,
    text_digest,
)
from shelfledger.operators.graph import connected_components
from shelfledger.operators.joins import lookup
from shelfledger.operators.unions import stacked
from shelfledger.session import release

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Target block size in shingles. Each text adds a fixed overhead, which also bounds the number of texts per block.
BLOCK_SHINGLES = 250_000
_TEXT_OVERHEAD = 250

_SIGNATURES_PER_BYTE = 0.2

# A value shared by more than 1 in N pairs of a tile is cheaper to count by matrix multiplication than pairwise.
_COMMON_ONE_IN = 128
_CELLS_AT_ONCE = 1 << 19


def jaccard_join(
    docs: DataFrame,
    *,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each (`doc_id`, `text`) row.

    Each text is split on ASCII whitespace, ASCII-lowercased, and converted to its set of distinct shingles of
    `words` words; a shorter text yields one shingle. Shingles are compared by 64-bit hash. Two rows are linked if
    their Jaccard similarity is at least `percent`, and `component_id` is the lowest id in the connected component.

    A null or blank text has no shingles and no links. Repeated rows count as duplicates of each other. A row with
    a null id is linked like any other, but is never chosen as the component id. Texts are never truncated, and
    empty input returns an empty result.

    Counting links requires every pairwise comparison within a group of near-duplicates. If `count_links` is false,
    `n_links` is omitted and comparisons within a large group are skipped once its texts are known to be connected.
    """
    texts = _compute_text_components(docs, words, percent, count_links, block_shingles)
    texts = lookup(
        texts,
        texts.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    joined = documents(docs).select("doc_id", text_digest()).join(texts, "digest")
    component_expr = "if(n_shingles = 0, doc_id, component_id) as component_id"
    return joined.selectExpr(
        "doc_id", "n_shingles", component_expr, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep exactly one full row per `jaccard_join` component: the one with the lowest id, even if it is repeated.

    Rows with null or blank text have no links and are all retained.
    """
    texts = _compute_text_components(
        docs, words, percent, False, BLOCK_SHINGLES
    ).filter("n_shingles > 0")
    # Choose the representative by id and digest only, so that full rows are shuffled just once.
    min_key = expr(
        "min_by(struct(first_id as id, digest), struct(isnull(first_id), first_id, digest)) as name"
    )
    representatives = texts.groupBy("component").agg(min_key).select("name")
    rows = docs.selectExpr(
        "cast(doc_id as bigint) as id",
        "coalesce(text, '') as text",
        "struct(*) as whole",
    )
    rows = rows.select(struct("id", text_digest()).alias("name"), "whole").join(
        representatives, "name"
    )
    deduplicated = (
        rows.groupBy("name").agg(first("whole").alias("whole")).select("whole.*")
    )
    return deduplicated.unionByName(
        docs.filter(~coalesce("text", lit("")).rlike(r"[^\x20\x09-\x0D]"))
    )


def _compute_text_components(
    docs: DataFrame, words: int, percent: int, count_links: bool, block_shingles: int
) -> DataFrame:
    """Return `digest`, `first_id`, `n_shingles`, `component` and optionally `n_links` for each distinct text."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"need at least one word and a percentage from 1 to 100, not {words} and {percent}"
        )
    text_stats, candidates = _compute_signatures(docs, words, percent)
    candidate_sets = candidates.select("text_no", "copies", "shingles", "signatures")
    members = _group_candidates(candidates, block_shingles)
    assignments = _assign_blocks(members, block_shingles)
    link_dfs = []
    if not count_links and not assignments.filter("family != -1").isEmpty():
        link_dfs.append(
            _compare(
                _build_probe_tiles(assignments).join(candidate_sets, "text_no"), percent
            )
        )
        release(assignments)
        assignments = _assign_blocks(
            _assign_cores(members, link_dfs[0], block_shingles), block_shingles
        )
    blocks = checkpoint_to_storage(
        candidate_sets.join(
            assignments.select("text_no", "family", "core", "block"), "text_no"
        )
    )
    release(members, assignments)
    postings = _cross_block_postings(blocks.filter("family != -1"))
    link_dfs.append(_compare(_build_tiles(blocks, postings), percent))
    release(blocks, postings)
    links = stacked(*link_dfs)

    texts = text_stats.join(_connected_components(links), "text_no", "left")
    if count_links:
        texts = texts.join(
            links.groupBy("text_no").agg(F.sum("links").alias("links")),
            "text_no",
            "left",
        )
        texts = texts.withColumn(
            "n_links", expr("if(n_shingles = 0, 0, copies - 1 + coalesce(links, 0))")
        )
    texts = checkpoint_to_storage(
        texts.withColumn("component", coalesce("component", "text_no"))
    )
    release(text_stats, candidates, *link_dfs)
    return texts


def _compute_signatures(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle count of every distinct text, and the shingles and signatures of the match candidates."""
    texts = deduplicate_texts(docs)
    shared_keys, sizes = screen_shared_keys(
        texts,
        partial(_generate_signatures, words=words, percent=percent),
        _SIGNATURES_PER_BYTE,
    )
    # The ids alone are usually small enough to broadcast, which keeps all other texts out of the shuffle.
    screened_ids = checkpoint_to_storage(shared_keys.select("text_no"))
    screened = (
        texts.select("text_no", "copies", "text")
        .join(screened_ids, "text_no", "left_semi")
        .join(shared_keys, "text_no")
    )
    with_signatures = screened.mapInArrow(
        partial(_select_rarest_signatures, words=words, percent=percent),
        "text_no long, copies long, n_shingles long, "
        "shingles array<long>, signatures array<long>, lowest array<long>, leader long",
    )
    candidates = checkpoint_to_storage(with_signatures.filter("size(signatures) > 0"))
    text_stats = texts.join(sizes, "text_no").selectExpr(
        "text_no", "digest", "first_id", "copies", "size as n_shingles"
    )
    text_stats = checkpoint_to_storage(text_stats)
    release(texts, shared_keys, sizes, screened_ids)
    return text_stats, candidates


def _group_candidates(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each candidate a `weight`, `leader` and `family`.

    Families are the connected components formed by linking each text to the lowest `text_no` of each of its selected
    signatures. A family that fits in one block stays together under a single leader, with `family` set to -1.
    """
    edges = candidates.selectExpr("text_no", "explode(array_distinct(lowest)) as low")
    members = candidates.join(
        _connected_components(edges), "text_no", "left"
    ).selectExpr(
        "text_no",
        "leader",
        "coalesce(component, text_no) as family",
        f"n_shingles + {_TEXT_OVERHEAD} as weight",
    )
    sizes = members.groupBy("family").agg(
        (F.sum("weight") > block_shingles).alias("large")
    )
    group_exprs = [
        "if(large, family, -1) as family",
        "if(large, leader, family) as leader",
        "-1L as core",
    ]
    return checkpoint_to_storage(
        lookup(members, sizes, "family").selectExpr("text_no", "weight", *group_exprs)
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each (`leader`, `core`) group into as many blocks as its shingles require.

    A text is replicated once for every block it shares a signature with, so small groups are packed into shared
    blocks. Groups from a large family are packed only with each other; otherwise its texts would be replicated to
    blocks across the whole corpus.
    """
    group_keys = ["family", "leader", "core"]
    sizes = members.groupBy(*group_keys).agg(F.sum("weight").alias("size"))
    is_small = f"core = -1 and 4 * size < {block_shingles:d}"
    sizes = sizes.selectExpr(
        "*", f"ceil(size / {block_shingles:d}) as parts", f"{is_small} as small"
    )
    pack_counts = sizes.groupBy("family").agg(
        expr(f"sum(if(small, size, 0)) div {block_shingles:d} + 1 as packs")
    )
    assignments = lookup(members, lookup(sizes, pack_counts, "family"), group_keys)
    assignments = assignments.withColumn("part", expr("pmod(xxhash64(text_no), parts)"))
    block_expr = "if(small, xxhash64(family, pmod(xxhash64(leader), packs)), xxhash64(leader, core, part))"
    return checkpoint_to_storage(assignments.withColumn("block", expr(block_expr)))


def _cross_block_postings(blocks: DataFrame) -> DataFrame:
    """Return the (`signature`, `core`, `block`) postings of signatures that occur in more than one block."""
    postings = checkpoint_to_storage(
        blocks.selectExpr(
            "explode(signatures) as signature", "core", "block"
        ).distinct()
    )
    shared_signatures = (
        postings.groupBy("signature").count().filter("count > 1").select("signature")
    )
    shared_postings = checkpoint_to_storage(
        lookup(postings, shared_signatures, "signature", "left_semi")
    )
    release(postings)
    return shared_postings


def _build_tiles(blocks: DataFrame, postings: DataFrame) -> DataFrame:
    """Replicate each text to every (`left`, `right`) tile where it may have a link, excluding links within a core."""
    left, right = (
        postings.selectExpr("signature", f"core as {side}_core", f"block as `{side}`")
        for side in ("left", "right")
    )
    # Pair cores before blocks, so that blocks of the same core are never paired.
    core_pairs = (
        left.drop("left").distinct().join(right.drop("right").distinct(), "signature")
    )
    core_pairs = core_pairs.filter(
        "left_core < right_core or (left_core = -1 and right_core = -1)"
    )
    pairs = core_pairs.join(left, ["signature", "left_core"]).join(
        right, ["signature", "right_core"]
    )
    pairs = pairs.filter("left_core < right_core or `left` < `right`")
    pairs = pairs.groupBy("left", "right").agg(
        collect_list("signature").alias("shared")
    )
    cross_block = pairs.withColumn("block", explode(array("left", "right"))).join(
        blocks, "block"
    )
    within_block = blocks.filter("core = -1").withColumns(
        {"left": col("block"), "right": col("block")}
    )
    return within_block.unionByName(
        cross_block.filter("arrays_overlap(signatures, shared)").drop("shared")
    )


def _build_probe_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each block of a large family with the first block of its own group and of the family's largest group.

    This connects most near-duplicates using at most two tiles per block.
    """
    large_families = assignments.filter("family != -1")
    hubs = large_families.groupBy("family").agg(
        expr("max_by(block, struct(size, -part, block)) as hub")
    )
    left_expr = (
        "explode(array(hub, if(parts > 1, xxhash64(leader, core, 0L), hub))) as `left`"
    )
    pairs = (
        lookup(large_families, hubs, "family")
        .selectExpr(left_expr, "block as `right`")
        .distinct()
    )
    return pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    ).join(large_families, "block")


def _assign_cores(
    members: DataFrame, links: DataFrame, block_shingles: int
) -> DataFrame:
    """Set `core` and `leader` to the component id for components that fill at least a quarter of a block."""
    linked = members.join(_connected_components(links), "text_no")
    large_components = (
        linked.groupBy("component")
        .agg(F.sum("weight").alias("size"))
        .filter(4 * col("size") >= block_shingles)
    )
    cores = checkpoint_to_storage(
        lookup(linked, large_components, "component", "left_semi").select(
            "text_no", "component"
        )
    )
    updated_cols = {name: coalesce("component", name) for name in ("core", "leader")}
    return (
        members.join(cores, "text_no", "left")
        .withColumns(updated_cols)
        .drop("component")
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Map each linked text to the lowest `text_no` in its connected component."""
    components = connected_components(links.select("text_no", "low"))
    return components.union(components.select("low", "low").distinct()).toDF(
        "text_no", "component"
    )


def _compare(tiles: DataFrame, percent: int) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, percent)

    tiles = tiles.select(
        "left", "right", "block", "text_no", "copies", "shingles", "signatures"
    )
    schema = "text_no long, low long, links long"
    return checkpoint_to_storage(
        tiles.groupBy("left", "right").applyInArrow(
            arrays.with_memory_release(compare), schema
        )
    )


def shingle_sets(texts: RaggedArray, words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    word_hashes = arrays.hash_words(texts, arrays.NON_SPACE_MASK)
    word_counts = word_hashes.lengths
    # Zero-pad each text so that a short one still yields a complete shingle.
    starts = word_hashes.offsets[:-1] + words * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes.values) + words * (len(word_counts) + 1), np.uint64
    )
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes.values
    rolling_hash = padded[:-words]
    for shift in range(1, words):
        rolling_hash = (
            rolling_hash * arrays.GOLDEN_RATIO_64 + padded[shift : shift - words]
        )
    shingles = arrays.gather_spans(
        arrays.mix64(rolling_hash),
        starts,
        np.maximum(word_counts - words + 1, word_counts > 0),
    )
    for i in range(len(word_counts)):
        shingles.row(i).sort()
    row_ids = shingles.owners
    is_first = arrays.run_start_mask(shingles.values, row_ids)
    return arrays.from_row_ids(
        shingles.values[is_first], row_ids[is_first], len(word_counts)
    )


def _generate_signatures(texts: RaggedArray, words: int, percent: int) -> ScreeningKeys:
    sets = shingle_sets(texts, words)
    n_texts = len(texts.lengths)
    signatures = partenum.compute_signatures(sets, percent)
    return ScreeningKeys(
        signatures.per_set(signatures.keys, n_texts),
        sets.lengths,
        partenum.spare(signatures, n_texts),
    )


def _select_rarest_signatures(
    batches: Batches, words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Select the rarest signatures of each text.

    `lowest` holds the lowest `text_no` for each selected signature, and `leader` is that of the most frequent one.
    """
    for batch in arrays.slice_batches(batches):
        sets = shingle_sets(arrays.to_ragged_bytes(batch["text"]), words)
        signatures = partenum.compute_signatures(sets, percent)
        keys, doc_freqs, min_ids = (
            arrays.to_ragged_numbers(batch[name]).values
            for name in ("keys", "holders", "lowest")
        )
        keys, first_idx = np.unique(keys.view(np.uint64), return_index=True)
        key_idx = arrays.find(keys, signatures.keys)
        doc_freqs, min_ids = (
            np.append(doc_freqs[first_idx], 1)[key_idx],
            np.append(min_ids[first_idx], 0)[key_idx],
        )
        selected = partenum.select_prefix_signatures(signatures, doc_freqs)
        prefixes, doc_freqs, min_ids = (
            signatures.per_set(values, len(batch), selected)
            for values in (signatures.keys, doc_freqs, min_ids)
        )
        frequency_order = np.lexsort(
            (min_ids.values, -doc_freqs.values, prefixes.owners)
        )
        shingles = arrays.gather_spans(
            sets.values, sets.offsets[:-1], sets.lengths * (prefixes.lengths > 0)
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("text_no", "copies")},
                "n_shingles": sets.lengths,
                "shingles": shingles.as_lists(),
                "signatures": prefixes.as_lists(),
                "lowest": min_ids.as_lists(),
                "leader": np.append(min_ids.values[frequency_order], 0)[
                    prefixes.offsets[:-1]
                ],
            }
        )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between all left and right sets. Sets must be non-empty."""
    values = np.concatenate([left.values, right.values])
    order = arrays.argsort_hashes(values)
    starts, counts = arrays.find_runs(values[order])
    set_ids = np.concatenate([left.owners, right.owners])[order]
    left_counts = np.add.reduceat(order < len(left.values), starts, dtype=np.int64)
    right_counts = counts - left_counts
    n_left = len(left.lengths)
    n_right = len(right.lengths)

    def get_postings(value_idx: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
        # The sort is stable, so the left sets containing a value come before the right ones.
        left_postings = arrays.gather_spans(
            set_ids, starts[value_idx], left_counts[value_idx]
        )
        return left_postings, arrays.gather_spans(
            set_ids, starts[value_idx] + left_counts[value_idx], right_counts[value_idx]
        )

    def to_indicator_matrix(postings: RaggedArray, n_sets: int) -> np.ndarray:
        matrix = np.zeros((len(postings.lengths), n_sets), np.float32)
        matrix[postings.owners, postings.values] = 1
        return matrix

    sizes = np.zeros((n_left, n_right), np.int64)
    pair_counts = left_counts * right_counts
    is_common = pair_counts * _COMMON_ONE_IN > sizes.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero((pair_counts > 0) & ~is_common)
    for chunk in arrays.split_by_weight(
        np.full(len(common), n_left + n_right), _CELLS_AT_ONCE
    ):
        left_postings, right_postings = get_postings(common[chunk])
        sizes += (
            to_indicator_matrix(left_postings, n_left).T
            @ to_indicator_matrix(right_postings, n_right)
        ).astype(np.int64)
    for chunk in arrays.split_by_weight(pair_counts[rare], _CELLS_AT_ONCE):
        left_postings, right_postings = get_postings(rare[chunk])
        matches = right_postings.take(left_postings.owners)
        np.add.at(
            sizes.reshape(-1),
            np.repeat(left_postings.values * n_right, matches.lengths) + matches.values,
            1,
        )
    return sizes


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked text's lowest connected `text_no` and its number of linked documents within this tile."""
    left, right, block, text_nos, copies = (
        tile[name].to_numpy()
        for name in ("left", "right", "block", "text_no", "copies")
    )
    signatures, shingles = (
        arrays.to_ragged_numbers(tile[name]) for name in ("signatures", "shingles")
    )
    left_idx = np.flatnonzero(block == left)
    right_idx = np.flatnonzero(block == right)
    is_candidate = (
        _intersection_sizes(signatures.take(left_idx), signatures.take(right_idx)) > 0
    )
    is_candidate = np.triu(is_candidate, 1) if left[0] == right[0] else is_candidate
    labels = text_nos.copy()
    link_counts = np.zeros(len(tile), np.int64)
    if is_candidate.any():
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left_idx = left_idx[row_mask]
        right_idx = right_idx[col_mask]
        sizes = shingles.lengths
        overlap = _intersection_sizes(shingles.take(left_idx), shingles.take(right_idx))
        is_linked = is_candidate[row_mask][:, col_mask] & (
            100 * overlap
            >= percent * (sizes[left_idx, None] + sizes[right_idx] - overlap)
        )
        link_counts[left_idx] += is_linked @ copies[right_idx]
        link_counts[right_idx] += copies[left_idx] @ is_linked
        for row in np.flatnonzero(is_linked.any(axis=1)):
            to_merge = np.append(
                labels[right_idx[is_linked[row]]], labels[left_idx[row]]
            )
            labels[np.isin(labels, to_merge[to_merge > to_merge.min()])] = (
                to_merge.min()
            )
    return pa.table({"text_no": text_nos, "low": labels, "links": link_counts}).filter(
        link_counts > 0
    )
