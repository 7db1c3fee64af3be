"""Jobs that reprice delivery notes and report on deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfledger import defaults
from shelfledger.plans import deliveries
from shelfledger.session import materialize
from shelfledger.sources.inputs import DataLocation, InputReader
from shelfledger.sources.outputs import OutputPath, Run, outbox

# Spreadsheet row limit, minus one row for the header.
MAX_EXPORT_ROWS = 1_048_575

NOTES_IN_WINDOW_SQL = """
    select doc_name from identifier(:table)
    where creation >= convert_timezone(:zone, 'UTC', to_timestamp_ntz(:start))
      and creation < convert_timezone(:zone, 'UTC', to_timestamp_ntz(:end))"""


def reprice_delivery_notes(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    cutoff: str = defaults.REPRICING_CUTOFF,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Rebuild all lines of unreconciled delivery notes in the window using current prices and tax rates.

    Publishes the rebuilt `lines` and the updated `delivery_notes` snapshot. If any line is missing a
    quantity or price, its note is left unchanged and listed in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "reprice_delivery_notes",
        inputs=inputs,
        window=window,
        cutoff=cutoff,
        zone=zone,
    )
    if not run.published:
        notes = inputs.table("delivery_notes")
        needs_repricing = deliveries.is_due_for_repricing(window, cutoff, zone)
        priced_lines = run.save(
            "priced",
            deliveries.priced_note_lines(
                notes.filter(needs_repricing), inputs.table("price_list")
            ),
        )
        priced_lines, rejected = deliveries.split_repriceable_notes(priced_lines)
        lines = run.save(
            "lines",
            deliveries.rebuild_note_lines(priced_lines, inputs.table("item_master")),
        )
        run.publish(
            delivery_notes=deliveries.apply_repricing(
                notes, needs_repricing, rejected, lines
            ),
            quarantine=rejected,
        )
    return run.read("lines")


def delivery_repricing_requests(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    cutoff: str = defaults.REPRICING_CUTOFF,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Build the three requests that post each repriced note: reopen, save lines and totals, and resubmit.

    Publishes the `requests` table and a JSON Lines copy in `outbox`, where each note's requests are adjacent. Notes
    that cannot be fully repriced are not reopened and are listed in `quarantine`. No requests are sent.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "delivery_repricing_requests",
        inputs=inputs,
        window=window,
        cutoff=cutoff,
        zone=zone,
    )
    if not run.published:
        candidate_notes = inputs.table("delivery_notes").filter(
            deliveries.is_due_for_repricing(window, cutoff, zone)
        )
        priced_lines = run.save(
            "priced",
            deliveries.priced_note_lines(candidate_notes, inputs.table("price_list")),
        )
        priced_lines, rejected = deliveries.split_repriceable_notes(priced_lines)
        lines = deliveries.rebuild_note_lines(priced_lines, inputs.table("item_master"))
        requests = deliveries.repricing_requests(
            candidate_notes.join(rejected, "doc_name", "left_anti"), lines
        )
        run.publish(
            outbox=outbox(run.save("requests", requests), ["note_no"], "step"),
            quarantine=rejected,
        )
    return run.read("requests")


def price_fix_worklist(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    selection: str = NOTES_IN_WINDOW_SQL,
    parameters: Mapping[str, object] | Sequence[str] = (),
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    cutoff: str = defaults.REPRICING_CUTOFF,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Classify the selected delivery notes as covered by repricing, invoice correction, both or neither.

    `selection` is a SQL query over the input tables that returns `doc_name`; duplicates are allowed. It may use the
    named parameters `table`, `start`, `end` and `zone`, plus any in `parameters` (a mapping or NAME=VALUE strings).
    Publishes `worklist`, mispriced notes covered by neither fix in `uncovered`, and notes covered by both in
    `covered_twice`.
    """
    inputs = InputReader(spark, data)
    user_params = (
        parameters
        if isinstance(parameters, Mapping)
        else dict(param.split("=", 1) for param in parameters)
    )
    query_params = {
        "table": "delivery_notes",
        "start": window[0],
        "end": window[1],
        "zone": zone,
        **user_params,
    }
    settings = {
        "inputs": inputs,
        "selection": selection,
        "parameters": query_params,
        "cutoff": cutoff,
        "zone": zone,
    }
    run = Run(spark, out, "price_fix_worklist", **settings)
    if not run.published:
        # Materializing gives Spark the selection's actual size, so it can broadcast it instead of shuffling the notes.
        selected_keys = materialize(
            inputs.query(selection, query_params).select("doc_name").distinct()
        )
        notes = materialize(
            inputs.table("delivery_notes").join(selected_keys, "doc_name", "left_semi")
        )
        coverage = deliveries.fix_coverage(
            notes, inputs.table("invoices"), inputs.table("price_list"), cutoff, zone
        )
        worklist = run.save("worklist", coverage)
        run.publish(
            uncovered=worklist.filter("covered_by = 'none' and wrong_lines > 0"),
            covered_twice=worklist.filter("covered_by = 'both'"),
        )
    return run.read("worklist")


def repricing_report(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    cutoff: str = defaults.REPRICING_CUTOFF,
    zone: str = defaults.LOCAL_TIMEZONE,
) -> DataFrame:
    """Report the number of price changes and the change in total for each note that repricing would rebuild.

    Publishes these rows as `notes`, the old and new prices in `changed_lines`, and the run totals in `report`.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark,
        out,
        "repricing_report",
        inputs=inputs,
        window=window,
        cutoff=cutoff,
        zone=zone,
    )
    if not run.published:
        candidate_notes = inputs.table("delivery_notes").filter(
            deliveries.is_due_for_repricing(window, cutoff, zone)
        )
        priced_lines = run.save(
            "priced",
            deliveries.priced_note_lines(candidate_notes, inputs.table("price_list")),
        )
        priced_lines, rejected = deliveries.split_repriceable_notes(priced_lines)
        repriceable_notes = candidate_notes.join(rejected, "doc_name", "left_anti")
        effects = run.save(
            "notes", deliveries.repricing_effects(repriceable_notes, priced_lines)
        )
        run.publish(
            changed_lines=deliveries.price_changes(priced_lines),
            report=deliveries.repricing_totals(effects),
        )
    return run.read("notes")


def newest_open_deliveries(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    flag: int = deliveries.OPEN_FLAG,
    limit: int = MAX_EXPORT_ROWS,
) -> DataFrame:
    """Return the most recent unreconciled delivery notes, up to the export row limit.

    Publishes `notes`, and a `report` of how many were included and how many exceeded the limit.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark, out, "newest_open_deliveries", inputs=inputs, flag=flag, limit=limit
    )
    if not run.published:
        notes = deliveries.rank_flagged_notes(inputs.table("delivery_notes"), flag)
        within_limit = f"row_no <= {limit:d}"
        report = notes.selectExpr(
            f"count_if({within_limit}) as listed",
            f"count_if(not {within_limit}) as cut_off",
        )
        run.publish(notes=notes.filter(within_limit), report=report)
    return run.read("notes")


def invoice_delivery_reconciliation(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Find items whose billed and delivered quantities differ, including unbilled and double-billed items."""
    tables = map(
        InputReader(spark, data).table, ("delivery_notes", "invoices", "invoice_lines")
    )
    return deliveries.billing_differences(*tables)


def request_fill_rate(
    spark: SparkSession, data: DataLocation, *, zone: str = defaults.LOCAL_TIMEZONE
) -> DataFrame:
    """Compute the fill rate (the share of requested quantity that was delivered) per store and week."""
    inputs = InputReader(spark, data)
    return deliveries.fill_rates(
        inputs.table("item_requests"), inputs.table("delivery_notes"), zone
    )
