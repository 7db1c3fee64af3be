"""Correct documents that were billed at incorrect prices.

Issued documents are immutable. Mispriced lines are reversed at the billed prices and rebilled at the list
prices, which requires one new credit note (CN) and one new sales invoice (SI) regardless of the original's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, format_string, lit, regexp_extract

from shelfledger.functions.clock import in_window
from shelfledger.functions.columns import first_matching_label, deterministic_id
from shelfledger.functions.numbers import round_document_total, total
from shelfledger.operators.graph import find_chain_roots
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.rejects import Split
from shelfledger.operators.unions import stacked
from shelfledger.plans.invoices import filter_submitted
from shelfledger.plans.prices import WRONG_PRICE, build_priced_lines, with_audit_finding
from shelfledger.schemas import DOCUMENT_TOTAL, MONEY_TOTAL

# Format and parsing regex for the note that records a correction document's type and original document.
NOTE_FORMAT = "Wrong Price Adjust %s of [%s]"
NOTE_PATTERN = r"(?s)^Wrong Price Adjust (CN|SI) of \[(.+)\]\z"

EXCESS_BILLED = f"cast(-(cn_total + si_total) as {DOCUMENT_TOTAL}) as excess_billed"


def invoice_candidates(
    invoices: DataFrame, delivery_notes: DataFrame, window: Sequence[str], timezone: str
) -> DataFrame:
    """Return sales invoices priced within the window, either via a delivery note or as a direct store delivery."""
    created_in_window = in_window("creation", window, timezone)
    deliveries = delivery_notes.filter(created_in_window).selectExpr(
        "doc_name as delivery_challan", "true as delivered"
    )
    is_direct_delivery = expr("coalesce(dsd_reference, '') != ''") & created_in_window
    return (
        invoices.filter("is_return = 0")
        .withColumn("via_dsd", is_direct_delivery)
        .filter("via_dsd or delivery_challan is not null")
        .join(deliveries, "delivery_challan", "left")
        .selectExpr(
            *invoices.columns, "delivered is not null as via_delivery", "via_dsd"
        )
        .filter("via_delivery or via_dsd")
    )


def credit_note_candidates(
    invoices: DataFrame, window: Sequence[str], timezone: str
) -> DataFrame:
    return invoices.filter("is_return = 1").filter(
        in_window("creation", window, timezone)
    )


def findings(
    candidates: DataFrame, lines: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Return the lines of candidate documents that are mispriced or cannot be validated."""
    return with_audit_finding(build_priced_lines(candidates, lines, price_list)).filter(
        "finding is not null"
    )


def split_correctable_lines(audit_findings: DataFrame) -> Split:
    """Split findings into mispriced lines and lines rejected because of missing data."""
    is_mispriced = expr(f"finding = '{WRONG_PRICE}'")
    return Split(
        audit_findings.filter(is_mispriced),
        audit_findings.filter(~is_mispriced).withColumnRenamed("finding", "reason"),
    )


def correction_lines(mispriced_lines: DataFrame) -> DataFrame:
    """Generate a reversal and a rebill for each mispriced line."""
    legs_expr = """stack(2,
        'reversal', if(is_return = 0, 'CN', 'SI'), -qty, rate, retail_rate,
        'rebill', if(is_return = 0, 'SI', 'CN'), qty, list_rate, list_retail_rate
    ) as (leg, doc_type, qty, rate, retail_rate)"""
    return mispriced_lines.selectExpr(
        "line_id", "idx", "parent as original", "customer_name", "item_code", legs_expr
    ).select(
        "line_id",
        "leg",
        "original",
        "customer_name",
        "doc_type",
        format_string(NOTE_FORMAT, "doc_type", "original").alias(
            "print_note_reference"
        ),
        "item_code",
        "qty",
        "rate",
        "retail_rate",
        "idx",
    )


def correction_totals(mispriced_lines: DataFrame) -> DataFrame:
    """Compute the credit note total, sales invoice total and overbilled amount for each original document."""
    totals = mispriced_lines.groupBy(
        expr("parent as doc_name"), "customer_name", "is_return"
    ).agg(
        expr("count(*) as wrong_lines"),
        round_document_total("qty * if(is_return = 0, -rate, list_rate)").alias(
            "cn_total"
        ),
        round_document_total("qty * if(is_return = 0, list_rate, -rate)").alias(
            "si_total"
        ),
    )
    return totals.selectExpr("*", EXCESS_BILLED)


def correction_documents(totals: DataFrame, warehouse: str) -> DataFrame:
    """Build correction document headers. Ids are deterministic so that a receiver can reject duplicate posts."""
    unpivot_expr = "stack(2, 'CN', 1, cn_total, 'SI', 0, si_total) as (doc_type, is_return, grand_total)"
    return totals.selectExpr(
        "doc_name as original", "customer_name", unpivot_expr
    ).select(
        deterministic_id("correction", "doc_type", "original").alias("document_id"),
        "*",
        format_string(NOTE_FORMAT, "doc_type", "original").alias(
            "print_note_reference"
        ),
        lit(warehouse).alias("source_warehouse"),
    )


def correction_requests(lines: DataFrame, warehouse: str) -> DataFrame:
    """Build one nested posting request per correction document, preserving the original line order."""
    items = collect_ordered_list(
        "struct(item_code, qty, rate, retail_rate)", ["idx", "line_id"]
    )
    documents = lines.groupBy(
        "original", "doc_type", "customer_name", "print_note_reference"
    )
    return documents.agg(items.alias("items")).select(
        deterministic_id("correction", "doc_type", "original").alias("document_id"),
        "original",
        expr("customer_name as customer"),
        expr("int(doc_type = 'CN') as is_return"),
        "print_note_reference",
        lit(warehouse).alias("source_warehouse"),
        "items",
    )


def summarize_correction_run(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate a correction run's totals. Without `group_cols`, return one row (all zeros for empty input)."""
    summary = totals.groupBy(*group_cols).agg(
        expr("count(wrong_lines) as wrong_documents"),
        total("wrong_lines", "bigint").alias("wrong_lines"),
        round_document_total("cn_total").alias("cn_total"),
        round_document_total("si_total").alias("si_total"),
    )
    return summary.selectExpr("*", EXCESS_BILLED)


def totals_by_audit(totals: DataFrame) -> DataFrame:
    """Return run totals for the invoice and credit note audits, with a row for each even if it has no findings."""
    placeholder_rows = totals.sparkSession.range(2).selectExpr("int(id) as is_return")
    audit_type = expr("if(is_return = 0, 'invoices', 'credit_notes')")
    return summarize_correction_run(
        stacked(totals, placeholder_rows).withColumn("audit", audit_type), "audit"
    )


def _parse_adjustments(invoices: DataFrame) -> DataFrame:
    doc_type, original = (
        regexp_extract("print_note_reference", NOTE_PATTERN, group) for group in (1, 2)
    )
    return invoices.withColumns({"doc_type": doc_type, "original": original}).filter(
        "original != ''"
    )


def exclude_adjustments(invoices: DataFrame) -> DataFrame:
    """Filter out price adjustments, keeping only invoices and credit notes for actual goods movements."""
    return invoices.filter(
        coalesce(regexp_extract("print_note_reference", NOTE_PATTERN, 2), lit("")) == ""
    )


def find_unpaired_adjustments(invoices: DataFrame) -> DataFrame:
    """Find original documents whose submitted adjustments are not exactly one credit note and one invoice."""
    adjustments_by_original = _parse_adjustments(filter_submitted(invoices)).groupBy(
        "original"
    )
    adjustment_counts = adjustments_by_original.agg(
        expr("count_if(doc_type = 'CN') as credit_notes"),
        expr("count_if(doc_type = 'SI') as sales_invoices"),
        total("grand_total", MONEY_TOTAL).alias("net_billed"),
    )
    checks = {
        "half_posted": "credit_notes != sales_invoices",
        "repeated": "credit_notes > 1",
    }
    return adjustment_counts.withColumn("problem", first_matching_label(checks)).filter(
        "problem is not null"
    )


def find_adjustment_roots(invoices: DataFrame) -> DataFrame:
    """Resolve each adjustment to its root document, following any intermediate adjustments."""
    edges = _parse_adjustments(invoices).selectExpr(
        "doc_name as node", "original as parent"
    )
    existing_documents = invoices.selectExpr("doc_name as root", "true as found")
    return (
        find_chain_roots(edges)
        .join(existing_documents, "root", "left")
        .selectExpr(
            "node as doc_name",
            "parent as corrects",
            "root as root_name",
            "depth",
            "found is not null as root_found",
        )
    )
