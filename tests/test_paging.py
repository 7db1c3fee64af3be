"""Tests for document pagination and reassembly."""

import hashlib
import json
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfledger.jobs import pages
from shelfledger.operators import paging
from shelfledger.session import apply_default_settings
from tests.support import crash_at_publishing, frame, line, read_output, rows


def build_expected_pages(key, texts, page_bytes):
    offsets = accumulate((len(text.encode()) + 1 for text in texts), initial=0)
    page_groups = groupby(zip(offsets, texts), lambda pair: pair[0] // page_bytes)
    bodies = [
        "".join(f"{text}\n" for _, text in lines) for _, lines in page_groups
    ] or [""]
    return [
        (key, n, len(bodies), body.count("\n"), len(body.encode()), body)
        for n, body in enumerate(bodies, 1)
    ]


@pytest.mark.parametrize("task_lines", [0, 20, 1000])
def test_pagination_is_independent_of_partitioning(spread, task_lines):
    rng = Random(0)
    texts = {
        key: ["é" * rng.choice([0, 1, 12, 24, 200]) for _ in range(key)]
        for key in (0, 1, 2, 19, 21, 400)
    }
    lines = [
        (key, -position, text)
        for key in texts
        for position, text in enumerate(texts[key][::-1])
    ]
    children_df = frame(
        spread,
        [*lines, (7, 0, "orphan"), (None, 0, "lost")],
        "key int, place int, text string",
    )
    parents_df = frame(spread, list(zip(texts)), "key int")
    pages_df = paging.paginate(
        parents_df, children_df, "key", col("text"), "place", 50, task_lines
    )
    assert rows(pages_df) == [
        page for key in texts for page in build_expected_pages(key, texts[key], 50)
    ]
    assert [row[-1] for row in rows(paging.explode_page_lines(pages_df, "key"))] == sum(
        texts.values(), []
    )


def test_skewed_document_is_paginated_across_tasks_and_reassembles(spark):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = session.range(0, 600_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000 + 1) as key"
    )
    parents_df = session.range(5001).toDF("key")
    pages_df = paging.paginate(
        parents_df, lines_df, "key", col("id").cast("string"), "id", 4096
    )
    hot_key_pages = rows(
        pages_df.withColumn("task", spark_partition_id()).filter("key = 0"),
        "page_no",
        "task",
        "body",
    )
    assert "".join(body for _, _, body in hot_key_pages) == "".join(
        f"{n}\n" for n in range(0, 600_000, 3)
    )
    assert (
        len({task for _, task, _ in hot_key_pages}) > 8
        and max(len(body) for _, _, body in hot_key_pages) < 4096 + 7
    )


def test_detects_each_type_of_incomplete_document(spark):
    keys = ["whole", "lost", "gone", "twice", "cut", "short"]
    headers_df = frame(
        spark,
        [(key, 2, 2) for key in keys],
        "key string, page_count long, line_count long",
    )
    page_rows = [
        (key, n, 2, 2, "a\n") for key in ("whole", "twice", "stray") for n in (1, 2)
    ]
    page_rows += [(key, 1, 2, 2, "a\n") for key in ("lost", "twice", "cut", "short")]
    page_rows += [("cut", 2, 2, 3, "a\n"), ("short", 2, 2, 0, "")]
    pages_df = frame(
        spark,
        page_rows,
        "key string, page_no long, page_count long, body_bytes long, body string",
    )
    assert dict(
        rows(paging.find_incomplete_documents(headers_df, pages_df, "key"))
    ) == {
        **{"lost": "missing_page", "gone": "missing_page", "twice": "extra_page"},
        **{"cut": "damaged_page", "short": "wrong_line_count", "stray": "no_header"},
    }


def test_reassemble_rejects_invalid_documents_and_deduplicates_pages(spread):
    keys = ["whole", "resent", "swapped", "altered", "lost"]
    schema = "key string, page_no long, page_count long"
    schema += ", line_count int, body_bytes long, body string"
    sent = {key: build_expected_pages(key, "abcd", 4) for key in keys} | {
        "blank": build_expected_pages("blank", [], 4)
    }
    parents_df = frame(spread, list(zip(sent)), "key string")
    children_df = frame(spread, list(zip(keys * 4)), "key string")
    headers_df = paging.with_page_counts(
        parents_df, children_df, frame(spread, sum(sent.values(), []), schema), "key"
    )
    first_hash, second_hash = (
        int(hashlib.sha256(page).hexdigest()[:15], 16)
        for page in (b"1:a\nb\n", b"2:c\nd\n")
    )
    assert rows(headers_df.filter("key = 'whole'"), "checksum") == [
        (first_hash ^ second_hash,)
    ]

    # Synthetic corruption. The swapped and altered pages keep their original counts and sizes.
    bodies = {
        "swapped": ["c\nd\n", "a\nb\n"],
        "altered": ["a\nb\n", "c\nD\n"],
        "lost": ["a\nb\n"],
        None: ["a\nb\n"],
    }
    corrupted = {
        key: [(key, n, 2, 2, 4, body) for n, body in enumerate(bodies[key], 1)]
        for key in bodies
    }
    received = sum((sent | corrupted).values(), sent["resent"])
    lines_df, rejected_df = paging.reassemble(
        headers_df.union(headers_df), frame(spread, received[::-1], schema), "key"
    )
    assert rows(lines_df) == [
        (key, n, text)
        for key in ("resent", "whole")
        for n, text in enumerate("abcd", 1)
    ]
    reasons = {
        "swapped": "wrong_checksum",
        "altered": "wrong_checksum",
        "lost": "missing_page",
        None: "no_header",
    }
    assert dict(rows(rejected_df)) == reasons and rejected_df.count() == len(reasons)


def test_large_document_is_reassembled_across_tasks(spread):
    lines_df = spread.range(30_000).selectExpr("id", "0L as key")
    parents_df = spread.range(1).toDF("key")
    pages_df = paging.paginate(
        parents_df, lines_df, "key", col("id").cast("string"), "id", 256
    )
    reassembled_df, _ = paging.reassemble(
        paging.with_page_counts(parents_df, lines_df, pages_df, "key"), pages_df, "key"
    )
    in_order_count = expr("count_if(text = string(line_no - 1)) as lines")
    lines_per_task = [
        count
        for count, in rows(
            reassembled_df.groupBy(spark_partition_id()).agg(in_order_count), "lines"
        )
    ]
    assert sum(lines_per_task) == 30_000 and max(lines_per_task) < 15_000


def test_invoice_lines_round_trip_through_export_and_import(spark, tables, tmp_path):
    min_decimal = Decimal("-999999999999.999999")
    lines = [
        line("long", 0.5, min_decimal, None, 'té "x"\n', idx=2),
        line("long", None, 0),
        line("nobody's", 1, 1),
    ]
    data = tables(
        invoices=[{"doc_name": "long"}, {"doc_name": "empty"}], invoice_lines=lines
    )
    pages.export_invoice_pages(spark, data, tmp_path, page_bytes=30)
    with crash_at_publishing("import_invoice_pages"):
        pages.import_invoice_pages(spark, tmp_path, tmp_path)
    assert rows(pages.import_invoice_pages(spark, tmp_path, tmp_path)) == [
        ("long", 1, 2, 1, "tea", None, 0, 15),
        ("long", 2, 1, 2, 'té "x"\n', 0.5, min_decimal, None),
    ]
    assert (
        read_output(
            spark, tmp_path / "import_invoice_pages/quarantine", "doc_name", "reason"
        )
        == []
    )
    pages.export_invoice_pages(spark, tables(), tmp_path / "nothing")
    assert rows(pages.import_invoice_pages(spark, tmp_path / "nothing")) == []


def test_invoices_are_exported_with_their_page_counts(spark, tables, tmp_path):
    data = tables(
        invoices=[{"doc_name": "long"}, {"doc_name": "empty", "docstatus": 2}],
        invoice_lines=[
            line("long", 0.5, 100, None, 'té "x"', idx=2),
            line("long", 2, 0),
            line("nobody's", 1, 1),
        ],
    )
    first_page = (
        '{"line_id":2,"idx":1,"item_code":"tea","qty":2,"rate":0,"retail_rate":15}\n'
    )
    second_page = '{"line_id":1,"idx":2,"item_code":"té \\"x\\"","qty":0.5,"rate":100,"retail_rate":null}\n'
    with crash_at_publishing("export_invoice_pages"):
        pages.export_invoice_pages(spark, data, tmp_path, page_bytes=30)
    assert rows(pages.export_invoice_pages(spark, data, tmp_path, page_bytes=30)) == [
        ("empty", 1, 1, 0, 0, ""),
        ("long", 1, 2, 1, len(first_page), first_page),
        ("long", 2, 2, 1, len(second_page) + 1, second_page),
    ]
    output_dir = tmp_path / "export_invoice_pages"
    assert read_output(
        spark, output_dir / "headers", "doc_name", "page_count", "line_count"
    ) == [("empty", 1, 0), ("long", 2, 2)]
    assert read_output(spark, output_dir / "quarantine", "line_id", "reason") == [
        (3, "no_header")
    ]


def test_incomplete_pages_are_never_published(spark, small, tmp_path, monkeypatch):
    original_paginate = paging.paginate
    monkeypatch.setattr(
        paging,
        "paginate",
        lambda *args: original_paginate(*args).filter("page_no != 2"),
    )
    with pytest.raises(ValueError, match="missing_page"):
        pages.export_invoice_pages(spark, small, tmp_path, page_bytes=100)
    assert not (tmp_path / "export_invoice_pages").exists()
