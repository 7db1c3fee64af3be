import random
import re
from collections import Counter
from itertools import permutations, product

import duckdb
import pytest

from shelfledger.llm import filter_audit, queries
from shelfledger.llm.expected import FILTER_INTERACTIONS_SQL
from tests.llm.support import create_df, sorted_rows, prose
from tests.support import assert_same_table

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def reference_failures(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search("[#$%&*|]", text),
        doc_id is not None and min(duplicate_ids) < doc_id,
    )
    return {filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed}


def reference_audit(rows, labels):
    """Compute the expected audit by brute force, applying the filters in every order."""
    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[col_idx] == 1} - {None}
        for col_idx in (1, 2)
    )
    report = []
    for partition in {lang or "" for _, _, lang in rows}:
        docs = [
            (doc_id, reference_failures(doc_id, text, rows))
            for doc_id, text, lang in rows
            if (lang or "") == partition
        ]
        steps, shapley_totals = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                num_failing = sum(filter_id in doc[1] for doc in docs)
                num_exclusive = sum(doc[1] == {filter_id} for doc in docs)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        filter_id,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        num_failing - len(removed_ids),
                        num_exclusive,
                        *removed_per_label,
                    )
                )
                shapley_totals[filter_id] += len(removed_ids)
        report += [
            (partition, *counts, shapley_totals[filter_id], filter_id)
            for filter_id, *counts in steps
        ]
    return report


def test_audit_counts_match_brute_force_reference(spread):
    rng = random.Random(0)
    texts = [None, "", " \n", prose(99, 30_000)]
    for seed, (is_short, is_repetitive, is_uppercase, has_symbol) in enumerate(
        product([False, True], repeat=4)
    ):
        words = prose(seed, 60 if is_short else 210).split()
        text = (
            " ".join(words[:10] * (len(words) // 10) if is_repetitive else words)
            + " |" * has_symbol
        )
        texts.append(text.upper() if is_uppercase else text)
    rows = [
        (n - 40, text, rng.choice(["en", "de", "", None]))
        for n, text in enumerate(texts * 4)
    ]
    rows += [
        rows[5],
        rows[25],
        (None, texts[4], "en"),
        (None, texts[4], "en"),
        (500, prose(98, 200), "one"),
    ]
    labels = [
        (rng.choice(rows)[0], rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for _ in range(90)
    ]
    audit_df = filter_audit.audit_filters(
        create_df(spread, rows, DOCS), create_df(spread, [*labels, (999, 1, 1)], LABELS)
    )
    assert sorted_rows(audit_df.collect()) == sorted_rows(reference_audit(rows, labels))
    assert not any(
        operator in audit_df._jdf.queryExecution().toString()
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_filter_threshold_boundaries(spark):
    words = [f"w{n}" for n in range(200)]
    cases = {
        "\x0b".join(words): "",
        "\u00a0".join(words): "A",
        " ".join(words[:199]): "A",
        " ".join(words[:100] * 2): "",
        " ".join(words[:100] * 2 + ["w0"]): "B",
        " ".join(words[:100] * 2 + ["W0"]): "",
        "XYZ" + "🙂" * 97: "A",
        "XYZ" + "🙂" * 96: "AC",
        "É" * 10: "A",
        **{f"a{symbol}": "AD" for symbol in "#$%&*|"},
    }
    rows = [(n, text, "en") for n, text in enumerate(cases)]
    actual = sorted(
        filter_audit.flag_filter_failures(create_df(spark, rows, DOCS)).collect()
    )
    assert [
        "".join(filter_id for filter_id in "ABCDE" if row[filter_id]) for row in actual
    ] == list(cases.values())


def test_supports_custom_filters_and_labels(spark):
    rows = [("p", True, True, True), ("p", True, None, None), ("p", False, False, True)]
    failures_df = create_df(
        spark, rows, "part string, short boolean, spam boolean, rare boolean"
    )
    audit_df = filter_audit.audit_filter_orders(
        failures_df, ["short", "spam"], ["rare"], joiner=">"
    )
    assert sorted(
        audit_df.select(
            "filter_order", "step", "kept", "removed", "rare_lost", "shapley"
        ).collect()
    ) == [
        ("short>spam", 1, 1, 2, 1, 3),
        ("short>spam", 2, 1, 0, 0, 1),
        ("spam>short", 1, 2, 1, 1, 1),
        ("spam>short", 2, 1, 1, 0, 3),
    ]
    with pytest.raises(ValueError, match="1 to 7 filters"):
        filter_audit.audit_filter_orders(failures_df, ["short"] * 8)


def test_cheapest_order_accounts_for_filter_overlap(spark):
    # In "en", y alone removes more rows than z, but x already removes all of them.
    flags = (
        [("en", True, True, False)] * 5
        + [("en", True, False, False)]
        + [("en", False, False, True)] * 3
    )
    flags += [("en", False, False, False), (None, None, None, None)]
    audit_df = filter_audit.audit_filter_orders(
        create_df(spark, flags, "part string, x boolean, y boolean, z boolean"), "xyz"
    )
    cheapest_df = filter_audit.find_cheapest_orders(audit_df, {"x": 1, "y": 1, "z": 1})
    assert sorted_rows(cheapest_df.collect()) == [
        ("en", "xzy", 10 + 4 + 1, 10 + 5 + 4),
        (None, "xyz", 3, 3),
    ]
    assert filter_audit.find_cheapest_orders(
        audit_df.filter("part = 'en'"), {"x": 2.5}
    ).collect() == [("en", "yzx", 5, 25)]
    assert filter_audit.find_cheapest_orders(audit_df.limit(0), {}).collect() == []


def test_handles_empty_inputs(spark):
    empty_labels_df = create_df(spark, [], LABELS)
    assert (
        filter_audit.audit_filters(
            create_df(spark, [], DOCS), empty_labels_df
        ).collect()
        == []
    )
    assert (
        filter_audit.audit_filters(
            create_df(spark, [(1, "a", "en")], DOCS), empty_labels_df
        ).count()
        == 600
    )


def test_filter_interactions_query_matches_reference_sql(spark, small):
    connection = duckdb.connect()
    for table_name in ("documents", "labels"):
        connection.read_parquet(f"{small}/{table_name}.parquet").create_view(table_name)
    expected = connection.sql(FILTER_INTERACTIONS_SQL).to_arrow_table()
    assert_same_table(queries.filter_interactions(spark, small).toArrow(), expected)
