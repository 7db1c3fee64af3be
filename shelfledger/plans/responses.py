"""Metrics and reports on upload responses. Each response row is one attempt at one request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from shelfledger.functions.numbers import number
from shelfledger.operators.dedupe import keep_last
from shelfledger.schemas import MONEY

IS_SUCCESS = "status <=> 200"
IS_FAILURE = f"not {IS_SUCCESS}"

# The job whose failed requests count as out-of-stock rejections, and the job that posts invoices.
ORDER_JOB = "order_item"
POSTING_JOB = "invoice_post"

# Null if the clock moved backwards during the request.
_ELAPSED_MS = (
    "if(finished_ms >= started_ms, try_subtract(finished_ms, started_ms), null)"
)

# The rank error of an approximate quantile is at most 1/accuracy of the row count.
_QUANTILE_ACCURACY = 10_000


def outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate successes, failures, out-of-stock rejections and mean latency per job."""
    # Round half up to hundredths of a second with integer division, so the mean is rounded exactly once.
    mean_seconds = f"(sum(cast({_ELAPSED_MS} as decimal(19)) + 5) div (count({_ELAPSED_MS}) * 10)) * 0.01"
    return responses.groupBy("job").agg(
        expr("count(*) as requests"),
        expr(f"count_if({IS_SUCCESS}) as successes"),
        expr(f"count_if({IS_FAILURE}) as failures"),
        expr(f"count_if({IS_FAILURE} and job = '{ORDER_JOB}') as no_stock"),
        expr(f"count(distinct if({IS_FAILURE}, request_key, null)) as failed_keys"),
        expr(f"cast({mean_seconds} as decimal(18,2)) as mean_seconds"),
    )


def status_counts(responses: DataFrame) -> DataFrame:
    return responses.groupBy("job", "status").agg(expr("count(*) as requests"))


def failed_keys(responses: DataFrame) -> DataFrame:
    failures = responses.filter(f"{IS_FAILURE} and request_key is not null")
    return failures.groupBy("job", "request_key").agg(expr("count(*) as failures"))


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the latest attempt for each request that never succeeded."""
    key = ["job", "request_key"]
    attempts = responses.dropna(subset=key).select(
        *key, "status", "body", "started_ms", "seq"
    )
    latest = keep_last(
        attempts,
        key,
        ["started_ms", "seq"],
        attempts=count("*"),
        open=expr(f"every({IS_FAILURE})"),
    )
    return latest.filter("open").selectExpr(
        *key,
        "attempts",
        "status as last_status",
        "body as last_body",
        "started_ms as last_started_ms",
    )


def parse_posting_receipts(responses: DataFrame) -> DataFrame:
    """Parse the document name and total from successful posting responses: 'NAME | ... | Grand Total 12.50'."""
    total_text = expr("substring_index(split_part(body, ' | ', 3), ' ', -1)")
    return responses.filter(f"job = '{POSTING_JOB}' and {IS_SUCCESS}").select(
        "seq",
        "request_key",
        expr("split_part(body, ' | ', 1) as document"),
        number(total_text, MONEY).alias("grand_total"),
    )


def compute_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per job. Each is an observed value, not an interpolation."""
    latencies = responses.selectExpr("job", f"{_ELAPSED_MS} as ms").filter(
        "ms is not null"
    )
    quantiles = latencies.groupBy("job").agg(
        expr("count(*) as requests"),
        percentile_approx("ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias("ms"),
    )
    return quantiles.selectExpr(
        "job", "requests", "ms[0] as p50_ms", "ms[1] as p95_ms", "ms[2] as p99_ms"
    )
