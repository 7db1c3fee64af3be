"""Invoice document assembly, reconciliation and reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.clock import local_date, seconds_between
from shelfledger.functions.columns import first_matching_label
from shelfledger.functions.numbers import total
from shelfledger.operators.joins import listed
from shelfledger.operators.nesting import nest_children
from shelfledger.operators.sequencing import batch_number, with_row_number, preceding
from shelfledger.schemas import MONEY_TOTAL, SUBMITTED
from shelfledger.session import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error under 1%; small counts are nearly exact.
SKETCH_BITS = 14


def filter_submitted(documents: DataFrame) -> DataFrame:
    return documents.filter(f"docstatus = {SUBMITTED}")


def filter_submitted_sales(invoices: DataFrame) -> DataFrame:
    return filter_submitted(invoices).filter("is_return = 0")


def with_header_columns(
    lines: DataFrame, invoices: DataFrame, *columns: str
) -> DataFrame:
    """Inner join lines to the given invoices, adding the specified header columns."""
    return lines.join(invoices.selectExpr("doc_name as parent", *columns), "parent")


def nest_invoice_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every invoice with its lines nested as an ordered array."""
    headers = invoices.select("doc_name", "customer_name", "creation", "is_return")
    line_struct = "struct(line_id, idx, item_code, qty, rate, retail_rate)"
    children = lines.withColumnRenamed("parent", "doc_name")
    return nest_children(
        headers, children, "doc_name", "doc_lines", line_struct, ["idx", "line_id"]
    )


def document_summaries(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every invoice with its line count, distinct item count and total line amount."""
    line_totals = lines.groupBy("parent").agg(
        expr("count(*) as line_count"),
        expr("count(distinct item_code) as item_count"),
        expr("sum(amount) as line_total"),
    )
    return invoices.join(line_totals, expr("doc_name = parent"), "left").selectExpr(
        "doc_name",
        "customer_name",
        "grand_total",
        "coalesce(line_count, 0) as line_count",
        "coalesce(item_count, 0) as item_count",
        f"cast(coalesce(line_total, 0) as {MONEY_TOTAL}) as line_total",
    )


def assign_commit_batches(invoices: DataFrame, batch_size: int) -> DataFrame:
    """Group submitted sales invoices into consecutive batches ordered by name."""
    numbered_invoices = with_row_number(
        filter_submitted_sales(invoices).select("doc_name"), "doc_name"
    )
    return numbered_invoices.groupBy(
        batch_number("position", batch_size).alias("batch_no")
    ).agg(
        expr("min(doc_name) as first_name"),
        expr("max(doc_name) as last_name"),
        expr("int(count(*)) as documents"),
        expr("max(position) + 1 as next_skip"),
    )


def find_total_mismatches(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Find headers without lines, lines without a header, and header totals that differ from their line totals."""
    line_totals = lines.groupBy(expr("parent as doc_name")).agg(
        expr("count(*) as line_count"),
        total("amount", MONEY_TOTAL).alias("lines_gross"),
        total("net_amount", MONEY_TOTAL).alias("lines_net"),
    )
    headers = invoices.selectExpr(
        "doc_name", "grand_total", "net_total", "true as has_header"
    )
    mismatch_checks = {
        "no_header": "has_header is null",
        "no_lines": "line_count is null",
        "totals_differ": "not (grand_total <=> lines_gross and net_total <=> lines_net)",
    }
    return (
        headers.join(line_totals, "doc_name", "full")
        .withColumn("problem", first_matching_label(mismatch_checks))
        .filter("problem is not null")
        .selectExpr(
            "doc_name",
            "problem",
            "coalesce(line_count, 0) as line_count",
            "grand_total",
            "coalesce(lines_gross, 0) as lines_gross",
            "net_total",
            "coalesce(lines_net, 0) as lines_net",
        )
    )


def _content_fingerprint(seed: int) -> Column:
    """Sum the 64-bit hashes of a document's lines into an order-independent fingerprint that counts duplicates."""
    fields = ["item_code", "qty", "rate"]
    # xxhash64 skips nulls, so hash a null indicator for each field as well.
    line_hash = xxhash64(lit(seed), *fields, *map(isnull, fields))
    return F.sum(line_hash.cast("decimal(28)")).alias(f"content_{seed}")


def find_duplicate_postings(
    invoices: DataFrame, lines: DataFrame, within_seconds: int
) -> DataFrame:
    """Find documents created within `within_seconds` of the previous one with the same customer, type and lines.

    Lines are compared by a 128-bit additive fingerprint, which avoids collecting each document's lines.
    """
    fingerprints = lines.groupBy(expr("parent as doc_name")).agg(
        _content_fingerprint(1), _content_fingerprint(2)
    )
    duplicate_key = ["customer_name", "is_return", "content_1", "content_2"]
    order_by = ["creation", "doc_name"]
    documents = (
        filter_submitted(invoices)
        .filter("customer_name is not null")
        .join(fingerprints, "doc_name")
    )
    documents = materialize(documents.select(*duplicate_key, *order_by, "grand_total"))
    candidates = listed(
        documents,
        documents.groupBy(*duplicate_key).count().filter("count > 1"),
        duplicate_key,
    )
    return (
        preceding(
            candidates, duplicate_key, order_by, previous=(F.max, struct(*order_by))
        )
        .withColumn("gap_seconds", seconds_between("previous.creation", "creation"))
        .filter(col("gap_seconds") <= within_seconds)
        .selectExpr(
            "doc_name",
            "previous.doc_name as repeats",
            "customer_name",
            "gap_seconds",
            "grand_total",
        )
    )


def build_customer_statements(invoices: DataFrame) -> DataFrame:
    """Number each customer's submitted documents chronologically and add a running balance."""
    entries = (
        filter_submitted(invoices)
        .filter("customer_name is not null")
        .selectExpr(
            "doc_name",
            "customer_name",
            "creation",
            "coalesce(grand_total, 0) as amount",
        )
    )
    running_aggs = {"entries_before": (F.sum, "1"), "balance_before": (F.sum, "amount")}
    return preceding(
        entries, "customer_name", ["creation", "doc_name"], **running_aggs
    ).selectExpr(
        "doc_name",
        "customer_name",
        "coalesce(entries_before, 0) + 1 as entry_no",
        "creation",
        "amount",
        f"cast(coalesce(balance_before, 0) + amount as {MONEY_TOTAL}) as balance",
    )


def sales_lines_with_date(
    invoices: DataFrame, lines: DataFrame, zone: str
) -> DataFrame:
    """Return submitted sales invoice lines with a non-null item code, adding the local date as `day`."""
    headers = filter_submitted_sales(invoices).withColumn(
        "day", local_date("creation", zone)
    )
    return with_header_columns(lines.filter("item_code is not null"), headers, "day")


def price_periods(sales: DataFrame) -> DataFrame:
    """Group each item's consecutive billing days into periods with the same most frequent rate.

    The window functions run on one row per item and day, so partition size is bounded regardless of sales volume.
    """
    rate_counts = (
        sales.filter("rate is not null").groupBy("item_code", "day", "rate").count()
    )
    daily_rates = rate_counts.groupBy("item_code", "day").agg(
        expr("min_by(rate, struct(-count, rate)) as rate")
    )
    item_window = Window.partitionBy("item_code").orderBy("day")
    return (
        daily_rates.withColumn("rate_before", lag("rate").over(item_window))
        .withColumn(
            "stretch", count_if(expr("not rate <=> rate_before")).over(item_window)
        )
        .groupBy("item_code", "stretch")
        .agg(
            expr("min(day) as first_day"),
            expr("max(day) as last_day"),
            expr("min(rate) as rate"),
            expr("count(*) as billing_days"),
            expr("min_by(rate_before, day) as previous_rate"),
        )
        .drop("stretch")
    )


def item_cardinality_stats(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each item's exact line count and approximate distinct invoice and customer counts."""

    def estimate_distinct_count(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))

    sales = with_header_columns(
        lines.filter("item_code is not null"),
        filter_submitted_sales(invoices),
        "customer_name",
    )
    return sales.groupBy("item_code").agg(
        expr("count(*) as line_count"),
        estimate_distinct_count("parent").alias("approx_invoices"),
        estimate_distinct_count("customer_name").alias("approx_customers"),
    )


def frequent_items(lines: DataFrame, min_support: float) -> DataFrame:
    """Return items that account for at least the fraction `min_support` of all lines with an item code.

    The counts are exact. Partial counts per item are small enough to shuffle, and unlike per-task sketches
    they do not have to be merged on a single node.
    """
    item_lines = lines.filter("item_code is not null")
    counts = item_lines.groupBy("item_code").agg(expr("count(*) as approx_lines"))
    with_total = counts.withColumn(
        "total_lines", item_lines.selectExpr("count(*)").scalar()
    )
    return with_total.filter(
        col("approx_lines")
        >= col("total_lines") * lit(min_support).cast("decimal(10,9)")
    )
