import random

import numpy as np
import pytest

from shelfledger.llm import qgrams, queries
from shelfledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import create_df, sorted_rows, prose

QUESTION = "Which of the made-up rivers flows past the old mill before it reaches the northern sea"
ESSAY = prose(1, 150)
BENCHMARK_ITEMS = [
    (1, f"{QUESTION}?"),
    (1, f"{QUESTION}?"),
    (2, ESSAY),
    (3, None),
    (4, "the old mill"),
    (5, "?" * 99),
]
ROWS = [
    (10, f"🙂 Quiz: {QUESTION}? Nobody knows."),
    (11, QUESTION.upper().replace(" ", " ,\n ")),
    (
        12,
        QUESTION.replace("rivers", "river")
        .replace("old", "cold")
        .replace("northern", "southern"),
    ),
    (13, f"{prose(2, 200_000)} {ESSAY[300:520]} {prose(3, 9)}"),
    (None, QUESTION),
    (None, QUESTION),
    (20, QUESTION[:45]),
    (21, QUESTION[45:]),
    (22, " ".join(reversed(QUESTION.split()))),
    (23, None),
    (24, ""),
    (25, "?" * 200),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id long, text string")


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("seed", range(6))
def test_qgram_search_matches_brute_force_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS", 300 if seed % 2 else 1 << 20)
    rng = random.Random(seed)

    def random_letters(count):
        return "".join(rng.choices("abc", k=count))

    def apply_random_edits(passage):
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(passage))
            passage = (
                passage[:pos]
                + random_letters(rng.randrange(2))
                + passage[pos + rng.randrange(2) :]
            )
        return passage

    passages = [random_letters(rng.randint(20, 60)) for _ in range(5)]
    texts = [
        random_letters(rng.randrange(3) * 9)
        + apply_random_edits(passage)
        + random_letters(rng.randrange(3))
        for passage in passages * 10
    ]
    char_table = np.arange(128, dtype=np.uint32)
    normalized = qgrams.normalize_texts(passages, char_table)[0]
    matches = qgrams.PassageIndex(normalized, normalized.lengths // 10, 5).search(
        qgrams.normalize_texts(texts, char_table)[0]
    )
    actual = {
        (text, passage): edits
        for edits, text, passage in sorted(
            zip(matches.edits, *matches[:2]), reverse=True
        )
    }
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t, p in np.ndindex(len(texts), len(passages))
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) // 10
    }
    assert len(actual) > 10


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_finds_exact_fuzzy_and_partial_matches(spark, block_chars):
    docs = create_df(spark, ROWS).coalesce(1)
    matches = find_contamination(
        docs, benchmark(spark), MatchConfig(block_chars=block_chars)
    ).collect()
    expected = [
        (10, 1, 0),
        (11, 1, 0),
        (12, 1, 4),
        (13, 2, 0),
        (None, 1, 0),
        (None, 1, 0),
    ]
    expected += [(doc_id, 4, 0) for doc_id in (10, 11, None, None)]
    assert sorted_rows(
        (row.doc_id, row.item_id, row.edits) for row in matches
    ) == sorted_rows(expected)
    matched_spans = {
        row.doc_id: dict(ROWS)[row.doc_id][row.start : row.end]
        for row in matches
        if row.item_id != 4
    }
    assert (matched_spans[10], matched_spans[11]) == (QUESTION, dict(ROWS)[11])
    assert matched_spans[13] in ESSAY


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_finds_excerpts_at_every_offset(spark, unit):
    parts, size, separator = (
        (ESSAY, 128, "") if unit == "characters" else (ESSAY.split(), 13, " ")
    )
    excerpts = [
        separator.join(parts[offset : offset + size])
        for offset in range(len(parts) - size + 1)
    ]
    rows = [
        (offset, f"{prose(4, 20)} {excerpt} {prose(5, 20)}")
        for offset, excerpt in enumerate(excerpts)
    ]
    docs = create_df(spark, rows)
    matches = find_contamination(docs, benchmark(spark)).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (offset, 2) for offset, _ in rows
    ]
    assert all(
        excerpts[row.doc_id].strip() in rows[row.doc_id][1][row.start : row.end]
        for row in matches
    )
    assert drop_contaminated(docs, benchmark(spark)).count() == 0


def test_counts_all_passages_within_max_edit_distance(spark):
    rng, item = random.Random(0), prose(6, 26)
    words = item.split()
    passages = [item[pos : pos + 128] for pos in range(len(item) - 127)]
    passages += [" ".join(words[pos : pos + 13]) for pos in range(len(words) - 12)]
    # Generate synthetic excerpts with random edits.
    rows, expected = [], {}
    for doc_id in range(16):
        text = item[rng.randrange(30) :][: rng.randint(50, 150)]
        for _ in range(rng.randrange(16)):
            pos = rng.randrange(len(text))
            text = " ".join(
                (
                    text[:pos] + "x" * rng.randrange(2) + text[pos + rng.randrange(2) :]
                ).split()
            )
        rows.append((doc_id, text))
        passage_matches = [
            (-len(passage), edits)
            for passage in passages
            if (edits := min_edit_distance(passage, text)) <= len(passage) // 10
        ]
        if passage_matches:
            expected[doc_id] = (len(passage_matches), min(passage_matches)[1])
    matches = find_contamination(
        create_df(spark, rows).coalesce(1),
        benchmark(spark, [*BENCHMARK_ITEMS, (6, item)]),
    ).collect()
    assert {row.doc_id: (row.passages, row.edits) for row in matches} == expected
    assert 4 < len(expected) < len(rows)


def test_short_items_require_exact_whole_word_match(spark):
    items = ["What is the capital of Burundi?", "x", "b" * 31, "c" * 32]
    texts = [
        "🙂 WHAT is the capital\nof Burundi",
        "what is the capital of Burundian",
        "x",
        "",
        "ax xa",
        "a, x.",
    ]
    texts += ["b" * 31, "b" * 32, "b" * 30, "c" * 30, None]
    docs = create_df(spark, list(enumerate(texts))).coalesce(1)
    matches_df = find_contamination(docs, benchmark(spark, list(enumerate(items))))
    expected = [(0, 0, 2, 32), (2, 1, 0, 1), (5, 1, 3, 4), (6, 2, 0, 31), (9, 3, 0, 30)]
    assert sorted(row[:4] for row in matches_df.collect()) == expected


def test_drop_contaminated_keeps_only_clean_rows(spark):
    docs = create_df(spark, ROWS).selectExpr("*", "1 as _items")
    clean_df = drop_contaminated(docs, benchmark(spark), MatchConfig(block_chars=500))
    assert clean_df.dtypes == docs.dtypes
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == ROWS[6:]


def test_multi_block_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    docs = create_df(spark, ROWS)
    items = benchmark(spark)
    captured = []
    broadcast = spark.sparkContext.broadcast
    collect = type(docs).collect

    def capture(value):
        captured.append(repr(value))
        return value

    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: broadcast(capture(value))
    )
    for method_name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(docs), method_name, lambda df: capture(collect(df)))
    results = [
        job(docs, items, MatchConfig(block_chars=1))
        for job in (find_contamination, drop_contaminated)
    ]
    assert not any(QUESTION in value or ESSAY in value for value in captured)
    assert not any(
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
        for df in results
    )
    assert [df.count() for df in results] == [10, 6]


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_plan_has_no_joins_and_scans_corpus_once(spark, tmp_path, block_chars):
    create_df(spark, ROWS[:3]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for job in (find_contamination, drop_contaminated):
        result = job(docs, benchmark(spark), MatchConfig(block_chars=block_chars))
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert (
            "Cartesian" not in plan
            and "Join" not in plan
            and plan.count("FileScan parquet") == 1
        )


def test_sharded_search_matches_single_index(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    items = [(item_id, prose(100 + item_id, 20)) for item_id in range(30)]
    rows = [
        (
            n,
            f"{prose(n, 30)} {items[n][1] if n < 30 else ''} {items[0][1] * (n % 9 == 0)}",
        )
        for n in range(60)
    ]
    docs = create_df(session, [*rows, (None, None), (61, "")]).selectExpr(
        "*", "map(1, text) as item_id"
    )
    items, sharded_config = benchmark(session, items), MatchConfig(
        block_chars=500, shard_bytes=8000
    )
    expected = sorted_rows(find_contamination(docs, items).collect())
    assert (
        sorted_rows(find_contamination(docs, items, sharded_config).collect())
        == expected
        and len(expected) == 36
    )
    clean_ids = [
        row.doc_id for row in drop_contaminated(docs, items, sharded_config).collect()
    ]
    assert sorted(clean_ids, key=str) == sorted(
        {*range(60), None, 61} - {row[0] for row in expected}, key=str
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_df(spark, []), benchmark(spark), MatchConfig(block_chars=1)
        ).collect()
        == []
    )
    assert find_contamination(create_df(spark, []), benchmark(spark)).collect() == []
    assert (
        find_contamination(create_df(spark, ROWS), benchmark(spark, [])).collect() == []
    )
    assert drop_contaminated(
        create_df(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS[3::2])
    ).count() == len(ROWS)


def test_rejects_config_that_could_miss_matches():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchConfig(edit_percent=20)


def test_benchmark_leaks_query_finds_documents_containing_items(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    docs = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    items = queries.table(spark, data_dir, "benchmark").collect()
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    assert {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, data_dir).collect()
    } == expected
