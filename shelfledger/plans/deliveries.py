"""Reprice unreconciled delivery notes and compare delivery notes with invoices and item requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfledger.functions.clock import in_window, local_date, local_to_utc, week_start
from shelfledger.functions.columns import first_matching_label
from shelfledger.functions.numbers import round_document_total, total
from shelfledger.functions.text import build_json_body, to_plain_number_struct
from shelfledger.operators.changes import update_from
from shelfledger.operators.nesting import collect_ordered_list, nest_children
from shelfledger.operators.rejects import Split
from shelfledger.operators.sequencing import with_row_number
from shelfledger.operators.unions import stacked
from shelfledger.plans.invoices import (
    filter_submitted,
    filter_submitted_sales,
    with_header_columns,
)
from shelfledger.plans.prices import (
    IS_PRICE_MISMATCH,
    UNPRICED_CHECKS,
    with_list_prices,
)
from shelfledger.plans.tax import retail_net_total
from shelfledger.schemas import (
    DOCUMENT_TOTAL,
    DRAFT,
    MONEY,
    MONEY_TOTAL,
    QTY_TOTAL,
    SUBMITTED,
)

# Status tracker flag value for an unreconciled note.
OPEN_FLAG = 0

LINE_FIELDS = [
    "item_code",
    "qty",
    "container",
    "item_request",
    "rate",
    "retail_rate",
    "gst_percentage",
]

# Skip the `no_rate` check because repricing overwrites the existing rate.
_REPRICING_FAULTS = {
    reason: condition
    for reason, condition in UNPRICED_CHECKS.items()
    if reason != "no_rate"
}


def is_due_for_repricing(window: Sequence[str], cutoff: str, zone: str) -> Column:
    """Return a predicate for notes created in the window and before the cutoff that have an open tracker row."""
    before_cutoff = col("creation") < local_to_utc(cutoff, zone)
    return (
        in_window("creation", window, zone)
        & before_cutoff
        & array_contains("recon_completed", OPEN_FLAG)
    )


def priced_note_lines(notes: DataFrame, price_list: DataFrame) -> DataFrame:
    """Explode note lines and add their list prices, setting `fault` on lines that cannot be repriced."""
    exploded = notes.selectExpr(
        "doc_name", "customer_name", "posexplode(note_lines) as (place, line)"
    )
    lines = exploded.selectExpr(
        "doc_name", "customer_name", "place + 1 as line_no", "line.*"
    )
    return with_list_prices(lines, price_list).withColumns(
        {
            "price_changed": expr(IS_PRICE_MISMATCH),
            "fault": first_matching_label(_REPRICING_FAULTS),
        }
    )


def split_repriceable_notes(priced_lines: DataFrame) -> Split:
    """Split into the lines of fully repriceable notes and one rejected row per note with an invalid line."""
    invalid_lines_by_note = priced_lines.filter("fault is not null").groupBy(
        "doc_name", "customer_name"
    )
    rejected = invalid_lines_by_note.agg(
        expr("min(line_no) as line_no"), expr("min_by(fault, line_no) as reason")
    )
    return Split(priced_lines.join(rejected, "doc_name", "left_anti"), rejected)


def rebuild_note_lines(priced_lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Apply current prices and tax rates to lines, preserving item, quantity, container and request."""
    with_tax = priced_lines.drop("gst_percentage").join(
        item_master.select("item_code", "gst_percentage"), "item_code", "left"
    )
    repriced = with_tax.withColumns(
        {"rate": col("list_rate"), "retail_rate": col("list_retail_rate")}
    )
    return repriced.select("doc_name", "line_no", *LINE_FIELDS, "price_changed")


def apply_repricing(
    notes: DataFrame, is_due: Column, rejected: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return all notes, marking due, non-rejected ones as submitted and updating their lines and totals."""
    repriced_keys = (
        notes.filter(is_due).select("doc_name").join(rejected, "doc_name", "left_anti")
    )
    totals = lines.groupBy("doc_name").agg(
        round_document_total("qty * rate").alias("grand_total"),
        when(
            expr("every(coalesce(gst_percentage, -100) != -100)"), retail_net_total()
        ).alias("retail_net_total"),
        total("qty * retail_rate", MONEY).alias("retail_grand_total"),
    )
    nested = nest_children(
        repriced_keys, lines, "doc_name", "note_lines", struct(*LINE_FIELDS), "line_no"
    )
    updates = nested.join(totals, "doc_name", "left").selectExpr(
        "doc_name",
        "note_lines",
        f"{SUBMITTED} as docstatus",
        *[
            f"cast(if(size(note_lines) = 0, 0, {name}) as {MONEY}) as {name}"
            for name in totals.columns[1:]
        ],
    )
    return update_from(notes, updates, "doc_name", "repriced", where=is_due).drop(
        "repriced"
    )


def repricing_requests(repriced_notes: DataFrame, lines: DataFrame) -> DataFrame:
    """Build three requests per note, newest note first: reopen, save the rebuilt lines and totals, and submit."""
    notes = with_row_number(
        repriced_notes.select("doc_name", "customer_name", "creation"),
        [desc("creation"), "doc_name"],
    )
    line_aggregates = lines.groupBy("doc_name").agg(
        collect_ordered_list(struct(*LINE_FIELDS), "line_no").alias("items"),
        round_document_total("qty * rate").alias("grand_total"),
        total("qty * retail_rate", MONEY_TOTAL).alias("retail_grand_total"),
    )
    items = transform(
        coalesce("items", array()),
        lambda line: to_plain_number_struct(
            **{name: line[name] for name in LINE_FIELDS}
        ),
    )
    totals = {
        name: zeroifnull(name).cast("variant")
        for name in ("grand_total", "retail_grand_total")
    }
    bodies = {
        "reopen": build_json_body(docstatus=lit(DRAFT)),
        "save": build_json_body(customer=col("customer_name"), items=items, **totals),
        "submit": build_json_body(docstatus=lit(SUBMITTED)),
    }
    steps = [
        struct(lit(name).alias("operation"), body.alias("body"))
        for name, body in bodies.items()
    ]
    requests = notes.join(line_aggregates, "doc_name", "left").select(
        "doc_name", "position", posexplode(array(*steps))
    )
    return requests.selectExpr(
        "doc_name", "pos + 1 as step", "position + 1 as note_no", "col.*"
    )


def fix_coverage(
    notes: DataFrame, invoices: DataFrame, price_list: DataFrame, cutoff: str, zone: str
) -> DataFrame:
    """Count each note's mispriced lines, unpriced lines and invoices, and label which price fixes cover it."""
    line_counts = priced_note_lines(notes, price_list).groupBy("doc_name")
    line_counts = line_counts.agg(
        expr("count_if(fault is null and price_changed) as wrong_lines"),
        expr("count(fault) as unpriced_lines"),
    )
    sales = invoices.filter("is_return = 0").selectExpr("delivery_challan as doc_name")
    invoice_counts = sales.groupBy("doc_name").agg(expr("count(*) as invoice_count"))
    count_columns = ["wrong_lines", "unpriced_lines", "invoice_count"]
    with_counts = (
        notes.join(line_counts, "doc_name", "left")
        .join(invoice_counts, "doc_name", "left")
        .fillna(0, count_columns)
    )

    is_open = (col("creation") < local_to_utc(cutoff, zone)) & array_contains(
        "recon_completed", OPEN_FLAG
    )
    is_repriceable = is_open & (col("unpriced_lines") == 0)
    is_invoiced = col("invoice_count") > 0
    coverage_rules = {
        "both": is_repriceable & is_invoiced,
        "repricing": is_repriceable,
        "invoice_correction": is_invoiced,
        "none": "true",
    }
    return with_counts.select(
        "doc_name",
        "customer_name",
        "creation",
        *count_columns,
        first_matching_label(coverage_rules).alias("covered_by"),
    )


def price_changes(priced_lines: DataFrame) -> DataFrame:
    return priced_lines.filter("price_changed").selectExpr(
        "doc_name",
        "line_no",
        "item_code",
        "qty",
        "rate as old_rate",
        "list_rate as new_rate",
        "retail_rate as old_retail_rate",
        "list_retail_rate as new_retail_rate",
    )


def repricing_effects(repriced_notes: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Return each note's number of changed lines and the decrease in its total."""
    new_totals = priced_lines.groupBy("doc_name").agg(
        expr("count(*) as line_count"),
        expr("count_if(price_changed) as changed_lines"),
        round_document_total("qty * list_rate").alias("total_after"),
    )
    return repriced_notes.join(new_totals, "doc_name", "left").selectExpr(
        "doc_name",
        "customer_name",
        "coalesce(line_count, 0) as line_count",
        "coalesce(changed_lines, 0) as changed_lines",
        "grand_total as total_before",
        f"cast(coalesce(total_after, 0) as {DOCUMENT_TOTAL}) as total_after",
        f"cast(grand_total - coalesce(total_after, 0) as {MONEY_TOTAL}) as delta",
    )


def repricing_totals(effects: DataFrame) -> DataFrame:
    """Aggregate run totals. Notes with no stored total contribute to `total_after` but not `total_before` or `delta`."""
    sums = [
        total(name, MONEY_TOTAL).alias(name)
        for name in ("total_before", "total_after", "delta")
    ]
    return effects.agg(
        expr("count(*) as notes"),
        expr("count_if(delta is null) as notes_without_total"),
        *sums,
    )


def rank_flagged_notes(notes: DataFrame, flag: int) -> DataFrame:
    """Return notes that have a tracker row with the given flag, ranked newest first."""
    flagged = notes.filter(array_contains("recon_completed", flag)).selectExpr(
        "doc_name",
        "customer_name",
        "creation",
        "grand_total",
        f"size(filter(recon_completed, flag -> flag = {flag:d})) as open_flags",
    )
    return with_row_number(flagged, [desc("creation"), "doc_name"]).selectExpr(
        "position + 1 as row_no", *flagged.columns
    )


def billing_differences(
    notes: DataFrame, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return items on submitted notes whose billed quantity differs from the delivered quantity."""
    notes = filter_submitted(notes)
    delivered = notes.selectExpr(
        "doc_name", "inline(arrays_zip(note_lines.item_code, note_lines.qty))"
    )
    sales = filter_submitted_sales(invoices).filter("delivery_challan is not null")
    billed = with_header_columns(lines, sales, "delivery_challan").select(
        "delivery_challan", "item_code", "qty"
    )
    # Union and aggregate instead of a full outer join; this also matches null item codes.
    quantities = (
        stacked(
            delivered.toDF("doc_name", "item_code", "delivered"),
            billed.toDF("doc_name", "item_code", "billed"),
        )
        .groupBy("doc_name", "item_code")
        .agg(
            total("delivered", QTY_TOTAL).alias("delivered_qty"),
            total("billed", QTY_TOTAL).alias("billed_qty"),
        )
        .filter("delivered_qty != billed_qty")
    )
    return quantities.join(notes, "doc_name").selectExpr(
        "doc_name",
        "item_code",
        "customer_name",
        "delivered_qty",
        "billed_qty",
        f"cast(billed_qty - delivered_qty as {QTY_TOTAL}) as difference",
    )


def fill_rates(requests: DataFrame, notes: DataFrame, zone: str) -> DataFrame:
    """Compute the fill rate per store and local week, capping each delivered quantity at the requested quantity."""
    delivered = (
        filter_submitted(notes)
        .selectExpr(
            "inline(arrays_zip(note_lines.item_request, note_lines.qty)) as (doc_name, qty)"
        )
        .filter("qty > 0")
        .groupBy("doc_name")
        .agg(expr("sum(qty) as delivered"))
    )
    return (
        requests.filter("qty > 0 and picking_status is distinct from 'Cancelled'")
        .join(delivered, "doc_name", "left")
        .groupBy(
            "destination", week_start(local_date("creation", zone)).alias("week_start")
        )
        .agg(
            expr("count(*) as requests"),
            expr("count_if(delivered >= qty) as filled_requests"),
            expr("count_if(delivered is null) as unfilled_requests"),
            total("qty", QTY_TOTAL).alias("requested_qty"),
            total("least(qty, coalesce(delivered, 0))", QTY_TOTAL).alias("filled_qty"),
        )
        .withColumn("fill_rate", expr("double(filled_qty) / double(requested_qty)"))
    )
