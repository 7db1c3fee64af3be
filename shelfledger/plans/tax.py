"""Calculations for sales tax (GST), included in prices, and tax collected at source (TCS), charged in addition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_format, expr, isnull, lit, when

from shelfledger.functions.clock import local_date
from shelfledger.functions.columns import first_matching_label, deterministic_id
from shelfledger.functions.numbers import net_of_tax, number, total
from shelfledger.functions.text import build_json_body
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.joins import lookup
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import with_group_row_number
from shelfledger.plans.invoices import filter_submitted, with_header_columns
from shelfledger.plans.prices import with_item_prices
from shelfledger.schemas import MONEY, MONEY_TOTAL, QTY, SUBMITTED

RETAIL_TOTAL_COLUMNS = [
    "retail_net_total",
    "retail_total_taxes_and_charges",
    "retail_grand_total",
    "retail_discount_amount",
]

_HAS_AMOUNTS = "amount is not null and net_amount is not null"
_IS_INVALID_LINE = """qty is null or retail_rate is null or amount is null or net_amount is null
                    or gst_percentage is null or gst_percentage = -100"""


def retail_net_total() -> Column:
    """Sum the lines' retail value net of tax. Summing as decimal makes the result independent of row order."""
    return F.sum(
        net_of_tax("qty * retail_rate", "gst_percentage").cast("decimal(38,12)")
    ).cast("double")


def _update_where_ok(df: DataFrame, updates: dict[str, Column]) -> dict[str, Column]:
    """Build expressions that update rows whose `status` is 'ok'. Other rows keep their value (null for new columns)."""
    existing = {name: col(name) if name in df.columns else None for name in updates}
    return {
        name: when(expr("status = 'ok'"), value).otherwise(existing[name])
        for name, value in updates.items()
    }


def compute_retail_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all invoices, adding a `status` and four retail totals to submitted sales.

    A plain sum would silently skip lines with null values. Instead, such a line fails its whole invoice,
    which gets a `reason` and no totals.
    """
    line_totals = lines.groupBy(expr("parent as doc_name")).agg(
        expr(f"bool_or({_IS_INVALID_LINE}) as has_unusable_line"),
        retail_net_total().alias("net"),
        total("amount - net_amount", MONEY_TOTAL).alias("tax"),
        total("qty * retail_rate", MONEY_TOTAL).alias("gross"),
    )
    is_sale = expr(f"docstatus = {SUBMITTED} and is_return = 0")
    reason = first_matching_label(
        {"no_net_total": "net_total is null", "unusable_line": "has_unusable_line"}
    )
    status = when(isnull(reason), "ok").otherwise("failed")
    total_exprs = [
        "coalesce(net, 0)",
        "coalesce(tax, 0)",
        "coalesce(gross, 0)",
        "net_total - coalesce(net, 0)",
    ]
    return (
        invoices.join(line_totals, "doc_name", "left")
        .withColumns({"status": when(is_sale, status), "reason": when(is_sale, reason)})
        .withColumns(
            _update_where_ok(
                invoices, dict(zip(RETAIL_TOTAL_COLUMNS, map(expr, total_exprs)))
            )
        )
        .drop(*line_totals.columns[1:])
    )


def compute_retail_line_values(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all lines, adding net-of-tax values where `compute_retail_totals` marked the header 'ok'."""
    updates = {
        "retail_net_rate": net_of_tax("retail_rate", "gst_percentage"),
        "retail_net_amount": net_of_tax("qty * retail_rate", "gst_percentage"),
        "gst_amount": expr("amount - net_amount"),
    }
    with_status = lines.join(
        headers.selectExpr("doc_name as parent", "status"), "parent", "left"
    )
    return (
        with_status.select(*lines.columns, "status")
        .withColumns(_update_where_ok(lines, updates))
        .drop("status")
    )


def find_tax_rate_mismatches(
    invoices: DataFrame, lines: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Aggregate submitted lines whose tax rate differs from the item master, per item and rate, with the tax due."""
    billed = (
        with_header_columns(lines.filter(_HAS_AMOUNTS), filter_submitted(invoices))
        .groupBy("item_code", expr("gst_percentage as billed_percentage"))
        .agg(
            expr("count(*) as line_count"),
            total("amount", MONEY_TOTAL).alias("gross_value"),
            total("amount - net_amount", MONEY_TOTAL).alias("tax_billed"),
        )
    )
    rates = item_master.filter("gst_percentage is not null").selectExpr(
        "item_code", "gst_percentage as item_percentage"
    )
    mismatches = billed.join(rates, "item_code").filter(
        "not billed_percentage <=> item_percentage"
    )
    return mismatches.withColumn(
        "tax_due", col("gross_value") - net_of_tax("gross_value", "item_percentage")
    )


def tax_amounts(records: DataFrame) -> Split:
    """Parse the TCS amounts to refund, rejecting records without a customer or a numeric amount.

    `occurrence` numbers repeats of the same customer and amount within a file.
    """
    amount = number("tcs", MONEY)
    valid, rejected = split_rejects(
        records, {"no_customer": "customer is null", "bad_amount": isnull(amount)}
    )
    amounts = valid.select(
        "seq", "file_path", expr("customer as customer_name"), amount.alias("amount")
    )
    return Split(
        with_group_row_number(
            amounts, ["file_path", "customer_name", "amount"], "seq", "occurrence"
        ),
        rejected,
    )


def build_tax_reversals(
    amounts: DataFrame,
    customers: DataFrame,
    price_list: DataFrame,
    placeholder: str,
    year: str,
) -> DataFrame:
    """Build one credit note per amount. A note requires a line, so each has a one-unit return of a placeholder item."""
    abbreviations = keep_last(
        customers.selectExpr("name as customer_name", "abbreviation", "seq"),
        "customer_name",
    )
    priced = with_item_prices(amounts, price_list, placeholder)
    key_columns = [
        col(name).cast("string")
        for name in ("file_path", "customer_name", "amount", "occurrence")
    ]
    credit_notes = lookup(
        priced, abbreviations.drop("seq"), "customer_name"
    ).withColumns(
        {
            "document_id": deterministic_id("tax reversal", lit(year), *key_columns),
            "print_note_reference": concat(
                lit(f"TCS reversal {year} "), "abbreviation"
            ),
            "grand_total_new": expr(f"cast(-list_rate - amount as {MONEY_TOTAL})"),
        }
    )
    return credit_notes.selectExpr(
        "seq",
        "customer_name",
        "print_note_reference",
        "-amount as tcs",
        "-list_rate as grand_total",
        "grand_total_new",
        "bigint(bround(grand_total_new)) as rounded_grand_total",
        f"cast(-list_retail_rate - amount as {MONEY_TOTAL}) as retail_grand_total",
        "document_id",
        f"""array(struct(item_code, cast(-1 as {QTY}) as qty, list_rate as rate, list_retail_rate as retail_rate))
            as items""",
    )


def tax_reversal_requests(credit_notes: DataFrame, warehouse: str) -> DataFrame:
    """Build a create-draft request and a submit request for each credit note.

    The ERP prices drafts itself, so tax and totals can only be set on submission.
    """
    draft = build_json_body(
        customer=col("customer_name"),
        is_return=lit(1),
        print_note_reference=col("print_note_reference"),
        source_warehouse=lit(warehouse),
        do_not_submit=lit(True),
        items=expr(
            "transform(items, line -> struct(line.item_code, int(line.qty) as qty))"
        ),
    )
    total_columns = (
        "tcs",
        "grand_total_new",
        "rounded_grand_total",
        "retail_grand_total",
    )
    # Cast to variant so that decimals are serialized without trailing zeros.
    submission = build_json_body(
        **{name: col(name).cast("variant") for name in total_columns}
    )
    return credit_notes.withColumns(
        {"draft": draft, "submission": submission}
    ).selectExpr(
        "seq",
        """stack(2, 1, document_id, 'create_draft', draft, 2, document_id, 'submit', submission)
           as (step, note_id, operation, body)""",
    )


def aggregate_tax_by_period(
    invoices: DataFrame, lines: DataFrame, timezone: str
) -> DataFrame:
    """Aggregate taxable value and tax by local month, warehouse and rate, with subtotals at each level."""
    dimensions = ["tax_month", "source_warehouse", "gst_percentage"]
    month = date_format(local_date("creation", timezone), "yyyy-MM")
    headers = filter_submitted(invoices).withColumn("tax_month", month)
    # Pre-aggregate at the finest grain so that the rollup does not replicate every line once per level.
    pre_aggregated = (
        with_header_columns(lines.filter(_HAS_AMOUNTS), headers, *dimensions[:2])
        .groupBy(*dimensions)
        .agg(
            expr("count(*) as lines"),
            expr("sum(net_amount) as net"),
            expr("sum(amount) as gross"),
        )
    )
    rolled_up = pre_aggregated.rollup(*dimensions).agg(
        expr(
            "decode(grouping_id(), 0, 'rate', 1, 'warehouse', 3, 'month', 'all') as summary_level"
        ),
        expr("sum(lines) as line_count"),
        total("net", MONEY_TOTAL).alias("net_value"),
        total("gross - net", MONEY_TOTAL).alias("tax_value"),
    )
    return rolled_up.select(
        "summary_level", *dimensions, "line_count", "net_value", "tax_value"
    )
