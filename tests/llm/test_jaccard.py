import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import duckdb
import numpy as np
import pytest

from shelfledger.llm import jaccard, partenum, queries
from shelfledger.llm.arrays import RaggedArray, lengths_to_offsets
from shelfledger.llm.expected import JACCARD_COMPONENTS_SQL
from shelfledger.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.support import create_df, sorted_rows, prose


def brute_force_clusters(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == labels[index] and other_id is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(
            member_ids, default=None
        ), link_counts[index]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    base_text = prose(1, 120)
    long_text = prose(2, 60_000)
    chain_words = prose(3, 400).split()
    texts = [
        *(apply_random_edits(base_text, seed % 5, seed) for seed in range(80)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 200, 10)),
        *(
            f"{prose(4, 40)} {prose(100 + extra_words, extra_words)}"
            for extra_words in range(1, 25)
        ),
        *(
            long_text,
            apply_random_edits(long_text, 900, 0),
            apply_random_edits(long_text, 3000, 1),
        ),
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "a b c d e f g",
            "A\tb\nC",
            "a b c",
            "a b",
            "É",
            "é",
            "a\u00a0b",
        ),
        *(None, None, "", " \n", " \n"),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, base_text),
        (None, "alone"),
        (rows[1][0], "another text under a used id"),
    ]


@pytest.mark.parametrize("block_shingles", [3_000, 1_000_000])
def test_components_and_links_match_brute_force(spread, corpus, block_shingles):
    result_df = jaccard_join(create_df(spread, corpus), block_shingles=block_shingles)
    assert sorted_rows(result_df.collect()) == sorted_rows(brute_force_clusters(corpus))


def test_components_match_brute_force_without_link_counts(spread, corpus):
    result_df = jaccard_join(
        create_df(spread, corpus), count_links=False, block_shingles=3_000
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        row[:3] for row in brute_force_clusters(corpus)
    )


def test_templated_texts_are_replicated_to_few_tiles(spark, monkeypatch):
    rng = random.Random(0)
    tile_row_counts = []
    original_compare = jaccard._compare
    rows = [
        (n, " ".join(prose(4 * slot + rng.randrange(4), 25) for slot in range(10)))
        for n in range(600)
    ]
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_compare(tiles_df, *args),
    )
    assert sorted_rows(jaccard_join(create_df(spark, rows)).collect()) == sorted_rows(
        brute_force_clusters(rows)
    )
    assert sum(tile_row_counts) < 4 * len(rows)


@pytest.mark.parametrize("count_links", [True, False])
def test_large_group_is_not_replicated_to_unrelated_blocks(
    spark, monkeypatch, count_links
):
    tile_rows, original_compare = [], jaccard._compare

    def compare_spy(tiles_df, percent):
        tile_rows.extend(
            tiles_df.selectExpr(
                "block", "`left` != `right` as across", "size(shingles) as size"
            ).collect()
        )
        return original_compare(tiles_df, percent)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    large_group = [
        apply_random_edits(prose(1, 120), 1 + seed % 4, seed) for seed in range(120)
    ]
    rows = list(
        enumerate(
            large_group
            + [
                prose(seed, num_words)
                for seed in range(2, 152)
                for num_words in (40, 41)
            ]
        )
    )
    result_df = jaccard_join(
        create_df(spark, rows), count_links=count_links, block_shingles=8_000
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        row[: 3 + count_links] for row in brute_force_clusters(rows)
    )
    cross_tile_blocks = {row.block for row in tile_rows if row.across}
    assert cross_tile_blocks and not cross_tile_blocks & {
        row.block for row in tile_rows if row.size < 40
    }


def test_intersection_sizes_count_frequent_and_rare_values(monkeypatch):
    monkeypatch.setattr(jaccard, "_CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    sides = [
        [np.unique(rng.zipf(1.2, rng.integers(1, 300))) for _ in range(num_sets)]
        for num_sets in (70, 90)
    ]
    sizes = jaccard._intersection_sizes(
        *(
            RaggedArray(np.concatenate(sets), lengths_to_offsets([*map(len, sets)]))
            for sets in sides
        )
    )
    assert sizes.tolist() == [
        [len(np.intersect1d(left, right)) for right in sides[1]] for left in sides[0]
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = prose(1, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (3, apply_random_edits(text, 1, 0)),
        (9, "other"),
        (4, None),
        (5, " "),
        (None, "x"),
    ]
    docs_df = create_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(rows[2:])


def test_drop_near_duplicates_shuffles_full_rows_once(spread):
    texts = [prose(seed, num_words) for seed in range(3) for num_words in (40, 41)]
    rows = [
        *zip([None, 8, 5, 5, None, None], texts),
        (8, texts[1]),
        (9, texts[1]),
        (None, texts[4]),
    ]
    deduplicated_df = drop_near_duplicates(create_df(spread, rows))
    plan_node = deduplicated_df._jdf.queryExecution().executedPlan().initialPlan()
    num_shuffles = 0
    while plan_node.children().nonEmpty():
        plan_node, num_shuffles = plan_node.children().head(), num_shuffles + (
            plan_node.nodeName() == "Exchange"
        )
    assert num_shuffles == 1
    tie_break_rows = [
        min(rows[start : start + 2], key=lambda row: sha256(row[1].encode()).digest())
        for start in (2, 4)
    ]
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows([rows[1], *tie_break_rows])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_sets_at_threshold_share_a_prefix_signature(percent):
    rng, sets = np.random.default_rng(percent), []
    for union_size in [*range(1, 140)] * 25 + [*range(140, 3000, 37)]:
        elements = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
        num_differing = union_size * (100 - percent) // 100
        num_first_only = rng.integers(num_differing + 1)
        sets += [
            elements[num_differing - num_first_only :],
            np.delete(elements, range(num_differing - num_first_only, num_differing)),
        ]
    signatures = partenum.compute_signatures(
        RaggedArray(np.concatenate(sets), lengths_to_offsets([*map(len, sets)])),
        percent,
    )
    _, key_indices, frequencies = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    # Other sets in a corpus change the signatures' frequency order, which must not affect the result.
    frequencies += rng.integers(3, size=len(frequencies))
    prefixes = signatures.per_set(
        signatures.keys,
        len(sets),
        partenum.select_prefix_signatures(signatures, frequencies[key_indices]),
    )
    assert all(
        set(prefixes.row(i)) & set(prefixes.row(i + 1)) for i in range(0, len(sets), 2)
    )


def test_shared_boilerplate_produces_no_candidates():
    rng = np.random.default_rng(0)
    footer = rng.integers(1 << 64, size=60, dtype=np.uint64)
    sets = [
        np.append(footer, rng.integers(1 << 64, size=size, dtype=np.uint64))
        for size in range(140, 640)
    ]
    signatures = partenum.compute_signatures(
        RaggedArray(np.concatenate(sets), lengths_to_offsets([*map(len, sets)])), 80
    )
    _, key_indices, frequencies = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    assert frequencies.max() > 10
    assert (
        len(partenum.select_prefix_signatures(signatures, frequencies[key_indices]))
        == 0
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_prefix_is_empty_when_only_spare_signatures_are_shared(percent):
    rng = np.random.default_rng(percent)
    sizes = [*range(400)] * 5
    sets = RaggedArray(
        rng.integers(1 << 64, size=sum(sizes), dtype=np.uint64),
        lengths_to_offsets(sizes),
    )
    signatures = partenum.compute_signatures(sets, percent)
    spare_counts = partenum.spare(signatures, len(sizes))
    frequencies = np.ones(len(signatures.keys), np.int64)
    indices_by_set = signatures.per_set(np.arange(len(frequencies)), len(sizes))
    # The worst case is one shared signature in each partition.
    repeats_partition = np.diff(signatures.partition, prepend=-1) == 0
    for set_index, indices in enumerate(map(indices_by_set.row, range(len(sizes)))):
        frequencies[
            indices[np.argsort(repeats_partition[indices], kind="stable")][
                : spare_counts[set_index]
            ]
        ] = 2
    assert len(partenum.select_prefix_signatures(signatures, frequencies)) == 0
    if percent > 30:
        assert spare_counts[399] > 0
    else:
        # At this low threshold a match can differ in every partition, so one shared signature makes a candidate.
        frequencies[indices_by_set.row(399)[0]] = 2
        assert spare_counts[399] == 0 and partenum.select_prefix_signatures(
            signatures, frequencies
        ).tolist() == [indices_by_set.row(399)[0]]


def test_query_matches_reference_sql(spark, small):
    connection = duckdb.connect()
    connection.execute(f"create view documents as from '{small}/documents.parquet'")
    expected = connection.execute(JACCARD_COMPONENTS_SQL).fetchall()
    assert sorted_rows(
        queries.jaccard_components(spark, small).collect()
    ) == sorted_rows(expected)
