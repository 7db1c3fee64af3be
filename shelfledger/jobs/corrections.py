"""Jobs that audit billed prices against the price lists and correct mispriced lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfledger import defaults
from shelfledger.operators.unions import stacked
from shelfledger.plans import correction_logs, corrections, prices
from shelfledger.session import materialize
from shelfledger.sources.inputs import DataLocation, InputReader
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    exclude_posted_rows,
)

_AUDIT_COLUMNS = ["doc_name", "customer_name", "is_return"]


def _get_invoice_candidates(
    inputs: InputReader, window: Sequence[str], zone: str
) -> DataFrame:
    return corrections.invoice_candidates(
        inputs.table("invoices"), inputs.table("delivery_notes"), window, zone
    )


def _get_credit_note_candidates(
    inputs: InputReader, window: Sequence[str], zone: str
) -> DataFrame:
    return corrections.credit_note_candidates(inputs.table("invoices"), window, zone)


def _audit_prices(inputs: InputReader, candidates: DataFrame) -> DataFrame:
    # Few invoices fall in the window. Materializing gives Spark their actual size, so it can broadcast them
    # instead of shuffling the invoice lines.
    candidates = materialize(candidates.select(_AUDIT_COLUMNS))
    return corrections.findings(
        candidates, inputs.table("invoice_lines"), inputs.table("price_list")
    )


def find_mispriced_lines(
    inputs: InputReader, window: Sequence[str], zone: str
) -> DataFrame:
    """Return the correctable mispriced lines of invoices and credit notes in the audit window."""
    candidates = stacked(
        *[
            get_candidates(inputs, window, zone).select(_AUDIT_COLUMNS)
            for get_candidates in (_get_invoice_candidates, _get_credit_note_candidates)
        ]
    )
    return corrections.split_correctable_lines(
        _audit_prices(inputs, candidates)
    ).accepted


def _publish_corrections(
    run: Run, inputs: InputReader, candidates: DataFrame, warehouse: str
) -> None:
    mispriced, rejected = corrections.split_correctable_lines(
        run.save("findings", _audit_prices(inputs, candidates))
    )
    totals = corrections.correction_totals(mispriced)
    run.publish(
        corrections=totals.drop("is_return"),
        documents=corrections.correction_documents(totals, warehouse),
        document_lines=corrections.correction_lines(mispriced),
        quarantine=rejected,
        report=corrections.summarize_correction_run(totals),
    )


def correct_invoice_prices(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
    warehouse: str = defaults.HUB_WAREHOUSE,
    posted: Sequence[str] = (),
) -> DataFrame:
    """Credit mispriced invoice lines in the audit window at billed prices and rebill them at list prices.

    Returns one row per mispriced invoice. Publishes these rows as `corrections`, the credit note and new invoice
    for each in `documents` and `document_lines`, lines missing a quantity or price in `quarantine`, and the run
    totals in `report`. Skips invoices already present in the `corrections` tables listed in `posted`.
    """
    inputs = InputReader(spark, data)
    settings = {
        "inputs": inputs,
        "window": window,
        "zone": zone,
        "warehouse": warehouse,
        "posted": posted,
    }
    run = Run(spark, out, "correct_invoice_prices", **settings)
    if not run.published:
        _publish_corrections(
            run,
            inputs,
            exclude_posted_rows(
                _get_invoice_candidates(inputs, window, zone), posted, "doc_name"
            ),
            warehouse,
        )
    return run.read("corrections")


def correct_credit_note_prices(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
    warehouse: str = defaults.HUB_WAREHOUSE,
    posted: Sequence[str] = (),
) -> DataFrame:
    """Credit mispriced credit note lines in the audit window at list prices and charge back the original credit.

    See `correct_invoice_prices` for the return value, the outputs and `posted`.
    """
    inputs = InputReader(spark, data)
    settings = {
        "inputs": inputs,
        "window": window,
        "zone": zone,
        "warehouse": warehouse,
        "posted": posted,
    }
    run = Run(spark, out, "correct_credit_note_prices", **settings)
    if not run.published:
        _publish_corrections(
            run,
            inputs,
            exclude_posted_rows(
                _get_credit_note_candidates(inputs, window, zone), posted, "doc_name"
            ),
            warehouse,
        )
    return run.read("corrections")


def audit_candidates(
    spark: SparkSession,
    data: DataLocation,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Return the invoices in scope for a price audit of the window, with flags showing why each qualifies."""
    candidates = _get_invoice_candidates(InputReader(spark, data), window, zone)
    return candidates.select(
        "doc_name", "customer_name", "creation", "via_delivery", "via_dsd"
    )


def mispriced_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return invoice and credit note lines, from any date, that differ from the customer's current list prices."""
    tables = map(
        InputReader(spark, data).table, ("invoices", "invoice_lines", "price_list")
    )
    return prices.filter_mispriced_lines(prices.build_priced_lines(*tables))


def top_overbilled_items(
    spark: SparkSession, data: DataLocation, *, top: int = 5
) -> DataFrame:
    """Return the most overbilled items per store, relative to current purchase prices."""
    return prices.rank_overbilled_items(
        *map(
            InputReader(spark, data).table, ("invoices", "invoice_lines", "price_list")
        ),
        top,
    )


def price_list_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find missing and implausible list prices. Run this before corrections, which rebill at list prices."""
    inputs = InputReader(spark, data)
    return prices.validate_price_list(
        inputs.table("price_list"), inputs.table("item_master")
    )


def correction_document_lines(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
    warehouse: str = defaults.HUB_WAREHOUSE,
) -> DataFrame:
    """Build the lines of all correction documents for invoices and credit notes in the audit window.

    Publishes `lines`, and one nested JSON posting request per document in `requests`.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "correction_document_lines",
        inputs=inputs,
        window=window,
        zone=zone,
        warehouse=warehouse,
    )
    if not run.published:
        lines = run.save(
            "lines",
            corrections.correction_lines(find_mispriced_lines(inputs, window, zone)),
        )
        run.publish(
            requests=JsonLinesOutput(corrections.correction_requests(lines, warehouse))
        )
    return run.read("lines").drop("idx")


def correction_summary(
    spark: SparkSession,
    data: DataLocation,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Return invoice and credit note correction totals for the window. A negative excess is an additional charge."""
    mispriced = find_mispriced_lines(InputReader(spark, data), window, zone)
    return corrections.totals_by_audit(corrections.correction_totals(mispriced))


def correction_chain_roots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Trace each price adjustment through its chain of earlier adjustments to the original document."""
    return corrections.find_adjustment_roots(InputReader(spark, data).table("invoices"))


def unpaired_price_adjustments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find documents whose earlier price correction was partially posted or posted more than once."""
    return corrections.find_unpaired_adjustments(
        InputReader(spark, data).table("invoices")
    )


def correction_log_report(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Parse correction run logs into one row per processed document and publish the rows as `entries`."""
    inputs = InputReader(spark, data)
    run = Run(spark, out, "correction_log_report", inputs=inputs)
    if not run.published:
        run.publish(
            entries=correction_logs.parse_log_entries(inputs.lines("run_log")).drop(
                "planned"
            )
        )
    return run.read("entries")


def correction_log_totals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute exact totals per run from its log entries, including runs that stopped before writing a footer."""
    return corrections.summarize_correction_run(
        correction_logs.parse_log_entries(InputReader(spark, data).lines("run_log")),
        "file_path",
    )


def correction_log_restart_points(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each logged run's restart point, any partially posted correction, and whether its footer reconciles."""
    return correction_logs.find_restart_points(
        InputReader(spark, data).lines("run_log")
    )
