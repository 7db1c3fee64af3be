"""Jobs that ingest and validate control files before an upload, and analyze the responses afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.rejects import Split
from shelfledger.plans import control_files, responses
from shelfledger.schemas import JSON_LINES_SCHEMAS
from shelfledger.sources import landing
from shelfledger.sources.files import deduplicate_lines, parse_json_records
from shelfledger.sources.inputs import DataLocation, InputReader, Locations
from shelfledger.sources.outputs import OutputPath, Run


def _load_deduplicated_attempts(inputs: InputReader) -> Split:
    """Parse the responses after dropping duplicate log lines. Retries are not exact duplicates, so they are kept."""
    return parse_json_records(
        deduplicate_lines(inputs.lines("responses")), JSON_LINES_SCHEMAS["responses"]
    )


def land_inbox_files(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    inbox: str | None = None,
    max_record_lines: int = 0,
) -> DataFrame:
    """Ingest an inbox of raw CSV, JSON and log files into one table of ordered records; return all records ingested so far.

    `inbox`, by default the directory of that name in `data`, has a subdirectory per kind of file. Each run publishes the
    new files as an increment of `<out>/land_files`: all their `records`, the valid ones as `input_files` for downstream
    jobs, the malformed ones in `quarantine`, and per-file counts of read, landed and quarantined records in `files`.

    A CSV record can span any number of lines. If valid records never exceed `max_record_lines`, set it so that two
    unmatched quotes further apart than that invalidate one line instead of merging everything between them into one record.
    """
    inbox = inbox or f"{Locations.of(data).root}/inbox"
    records = landing.ingest_new_files(spark, inbox, out, max_record_lines).read(
        landing.RECORDS_TABLE
    )
    return records.selectExpr(
        "file_path", "record_no", "record_text", "reason is not null as broken"
    )


def validate_control_files(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Count the lines of each CSV control file that are empty, are duplicates, or have too few or too many cells.

    Publishes the counts as `files`, and the lines with the wrong cell count as `misshapen_lines`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "validate_control_files", inputs=inputs)
    if not run.published:
        lines_with_counts = control_files.with_cell_counts(inputs.table("input_files"))
        run.publish(
            files=control_files.profile_files(lines_with_counts),
            misshapen_lines=control_files.misshapen_lines(lines_with_counts),
        )
    return run.read("files")


def request_outcome_report(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Report the successes, failures, insufficient-stock rejections and mean request latency of each upload job.

    Publishes these `outcomes`, the `status_counts`, the `failed_keys`, and malformed lines in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "request_outcome_report", inputs=inputs)
    if not run.published:
        attempts, malformed_lines = _load_deduplicated_attempts(inputs)
        attempts = run.save("attempts", attempts.drop("line_text", "body"))
        run.publish(
            outcomes=responses.outcomes(attempts),
            status_counts=responses.status_counts(attempts),
            failed_keys=responses.failed_keys(attempts),
            quarantine=malformed_lines,
        )
    return run.read("outcomes")


def request_retry_worklist(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the requests that never succeeded, with their latest outcome, so that only those are retried."""
    return responses.find_failed_requests(
        _load_deduplicated_attempts(InputReader(spark, data)).accepted
    )


def parse_posting_replies(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract the new document's name and total from each pipe-delimited response to an invoice posting."""
    parsed_responses = parse_json_records(
        InputReader(spark, data).lines("responses"), JSON_LINES_SCHEMAS["responses"]
    )
    return responses.parse_posting_receipts(parsed_responses.accepted)


def approx_request_latency(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the approximate median and tail request latency of each upload job."""
    return responses.compute_latency_quantiles(
        _load_deduplicated_attempts(InputReader(spark, data)).accepted
    )
