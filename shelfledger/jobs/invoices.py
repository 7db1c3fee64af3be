"""Jobs for invoice tax calculation, reconciliation and reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfledger import defaults
from shelfledger.operators.rejects import Split
from shelfledger.plans import corrections, invoices, returns, tax
from shelfledger.sources.inputs import DataLocation, InputReader, Records
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    exclude_posted_rows,
)


def _load_headers_and_lines(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    inputs = InputReader(spark, data)
    return inputs.table("invoices"), inputs.table("invoice_lines")


def recompute_retail_totals(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Recompute the net-of-tax line values and four retail totals of all submitted sales invoices.

    Publishes full `headers` and `lines` snapshots with the recomputed values alongside the stored ones. An
    invoice missing any required numeric value gets no recomputed values and is listed in `failed`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "recompute_retail_totals", inputs=inputs)
    if not run.published:
        lines = inputs.table("invoice_lines")
        headers = run.save(
            "headers", tax.compute_retail_totals(inputs.table("invoices"), lines)
        )
        failed = headers.filter("status = 'failed'").select("doc_name", "reason")
        run.publish(lines=tax.compute_retail_line_values(headers, lines), failed=failed)
    return (
        run.read("headers")
        .filter("status is not null")
        .select("doc_name", "status", *tax.RETAIL_TOTAL_COLUMNS)
    )


def _build_tax_notes(
    inputs: InputReader, amounts: Records | None, placeholder: str, year: str
) -> Split:
    valid_amounts, rejected = tax.tax_amounts(inputs.records("tax_amounts", amounts))
    notes = tax.build_tax_reversals(
        valid_amounts,
        inputs.records("customers"),
        inputs.table("price_list"),
        placeholder,
        year,
    )
    return Split(notes, rejected)


def tax_reversal_credit_notes(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    amounts: Records | None = None,
    placeholder: str = "TAX-ADJ",
    year: str = "FY24",
    posted: Sequence[str] = (),
) -> DataFrame:
    """Issue one credit note per input amount to refund tax collected at source.

    `amounts` is a path or a list of (customer, amount). Publishes `credit_notes` with their placeholder
    lines, and invalid records in `quarantine`. Skips notes already present in the `credit_notes` tables listed
    in `posted`. A note is identified by its year, file, customer, amount and occurrence number among identical
    records in that file. Appending to files or adding new ones is therefore safe, but files must not be renamed.
    """
    inputs = InputReader(spark, data)
    settings = {
        "inputs": inputs,
        "amounts": amounts,
        "placeholder": placeholder,
        "year": year,
        "posted": posted,
    }
    run = Run(spark, out, "tax_reversal_credit_notes", **settings)
    if not run.published:
        notes, rejected = _build_tax_notes(inputs, amounts, placeholder, year)
        run.publish(
            credit_notes=exclude_posted_rows(notes, posted, "document_id"),
            quarantine=rejected,
        )
    return run.read("credit_notes").drop("document_id", "items")


def tax_reversal_requests(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    amounts: Records | None = None,
    warehouse: str = defaults.HUB_WAREHOUSE,
    placeholder: str = "TAX-ADJ",
    year: str = "FY24",
    posted: Sequence[str] = (),
) -> DataFrame:
    """Build the two requests that post each tax reversal: create a draft credit note, then set totals and submit.

    Uses the same notes as `tax_reversal_credit_notes`. Publishes the `requests` table, a JSON Lines copy in
    `outbox` with each note's steps adjacent and in order, and invalid records in `quarantine`. No requests are sent.
    Skips notes already present in the `requests` tables listed in `posted`.
    """
    inputs = InputReader(spark, data)
    settings = {
        "amounts": amounts,
        "warehouse": warehouse,
        "placeholder": placeholder,
        "year": year,
        "posted": posted,
    }
    run = Run(spark, out, "tax_reversal_requests", inputs=inputs, **settings)
    if not run.published:
        notes, rejected = _build_tax_notes(inputs, amounts, placeholder, year)
        requests = exclude_posted_rows(
            tax.tax_reversal_requests(notes, warehouse), posted, "note_id"
        )
        sorted_requests = (
            run.save("requests", requests)
            .repartition("note_id")
            .sortWithinPartitions("seq", "step")
        )
        run.publish(
            outbox=JsonLinesOutput(sorted_requests, verbatim="body"),
            quarantine=rejected,
        )
    return run.read("requests")


def match_returns_to_sales(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Match each returned line to the store's last purchase of the item to find excess or unmatched credits."""
    headers, lines = _load_headers_and_lines(spark, data)
    return returns.matched_returns(corrections.exclude_adjustments(headers), lines)


def tax_summary(
    spark: SparkSession, data: DataLocation, *, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate taxable value and sales tax by month, warehouse and tax rate, with subtotals."""
    return tax.aggregate_tax_by_period(*_load_headers_and_lines(spark, data), zone)


def tax_rate_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find items whose billed tax rate differs from the item master, with the tax billed and the tax due."""
    return tax.find_tax_rate_mismatches(
        *map(
            InputReader(spark, data).table, ("invoices", "invoice_lines", "item_master")
        )
    )


def invoice_documents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each invoice as one nested document with its lines in order."""
    return invoices.nest_invoice_lines(*_load_headers_and_lines(spark, data))


def invoice_commit_batches(
    spark: SparkSession, data: DataLocation, *, batch_size: int = 100
) -> DataFrame:
    """Batch submitted sales invoices by name so that a bulk update can commit and resume per batch."""
    return invoices.assign_commit_batches(
        InputReader(spark, data).table("invoices"), batch_size
    )


def invoice_total_reconciliation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find invoices whose totals do not match their lines, headers without lines, and lines without a header."""
    return invoices.find_total_mismatches(*_load_headers_and_lines(spark, data))


def double_posted_invoices(
    spark: SparkSession, data: DataLocation, *, within_seconds: int = 3600
) -> DataFrame:
    """Find duplicate documents posted within `within_seconds` of each other, typically by a rerun or retry."""
    return invoices.find_duplicate_postings(
        *_load_headers_and_lines(spark, data), within_seconds
    )


def customer_statement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each store's invoices and credit notes in order, with a running balance."""
    return invoices.build_customer_statements(
        InputReader(spark, data).table("invoices")
    )


def billed_price_periods(
    spark: SparkSession, data: DataLocation, *, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Return each item's billed price history as periods, showing when an incorrect price started and ended."""
    return invoices.price_periods(
        invoices.sales_lines_with_date(*_load_headers_and_lines(spark, data), zone)
    )


def approx_item_reach(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate distinct store and invoice counts per item to assess the impact of an incorrect price."""
    return invoices.item_cardinality_stats(*_load_headers_and_lines(spark, data))


def approx_frequent_items(
    spark: SparkSession, data: DataLocation, *, share: float = 0.002
) -> DataFrame:
    """Find the most frequently billed items to prioritize price checks."""
    return invoices.frequent_items(
        InputReader(spark, data).table("invoice_lines"), share
    )
