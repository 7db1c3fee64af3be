"""Streaming jobs over order files and upload responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfledger.functions.clock import from_epoch_millis
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.plans import orders, responses
from shelfledger.schemas import POSITIONAL_CSV_COLUMNS, JSON_LINES_SCHEMAS, QTY
from shelfledger.sources.files import (
    UNREADABLE_CHECK,
    csv_by_position,
    parse_json_lines,
)
from shelfledger.sources.increments import IncrementalTable
from shelfledger.sources.inputs import DataLocation
from shelfledger.sources.outputs import OutputPath
from shelfledger.streaming.runner import StreamJob, deduplicate_line_stream

ORDER_ITEMS_TABLE = IncrementalTable(
    "order_items",
    f"order_id string, product_id string, store string, requested_quantity {QTY}, last_seq bigint, versions bigint",
    key=("order_id", "product_id"),
)
FAILURE_WINDOWS_TABLE = IncrementalTable(
    "windows",
    "job string, window_start timestamp_ntz, requests bigint, failures bigint, alert boolean",
    key=("job", "window_start"),
)


def stream_order_item_upserts(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest line per order and product into `order_items`, regardless of arrival order.

    Rejected records are appended to `quarantine`.
    """
    job = StreamJob(spark, data, out, "stream_order_item_upserts", every)
    records = csv_by_position(
        job.source("input_files", "order_items"), POSITIONAL_CSV_COLUMNS["order_items"]
    )
    lines, rejected = orders.parse_replenishment_lines(records)
    latest_lines = keep_last(
        lines, ORDER_ITEMS_TABLE.key, versions=count("*")
    ).withColumnRenamed("seq", "last_seq")
    return job.keep_current(ORDER_ITEMS_TABLE, latest_lines, quarantine=rejected)


def _parse_attempts(lines: DataFrame) -> Split:
    parsed = parse_json_lines(lines, JSON_LINES_SCHEMAS["responses"]).withColumn(
        "started", from_epoch_millis("started_ms")
    )
    return split_rejects(
        parsed,
        UNREADABLE_CHECK
        | {"impossible_time": "started is null and started_ms is not null"},
    )


def stream_request_failure_alerts(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    window: str = "5 minutes",
    min_requests: int = 10,
    failure_share: float = 0.25,
    every: str | None = None,
) -> DataFrame:
    """Count requests and failures per upload job and time window in `windows`, flagging high failure rates.

    Malformed lines and lines with an out-of-range start timestamp are appended to `quarantine`.
    """
    settings = {
        "window": window,
        "min_requests": min_requests,
        "failure_share": failure_share,
    }
    job = StreamJob(
        spark, data, out, "stream_request_failure_alerts", every, **settings
    )
    lines = job.source("input_files", "responses")
    requests = col("requests")
    failures = col("failures")
    windowed_counts = (
        _parse_attempts(deduplicate_line_stream(lines))
        .accepted.groupBy(
            "job", F.window("started", window)["start"].alias("window_start")
        )
        .agg(
            expr("count(*) as requests"),
            expr(f"count_if({responses.IS_FAILURE}) as failures"),
        )
        .withColumn(
            "alert", (requests >= min_requests) & (failures >= requests * failure_share)
        )
    )
    rejected = _parse_attempts(lines).rejected.select("seq", "line_text", "reason")
    return job.keep_current(FAILURE_WINDOWS_TABLE, windowed_counts, quarantine=rejected)
