"""Streaming jobs for invoice price audits and daily billing totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from shelfledger import defaults
from shelfledger.functions.clock import local_date
from shelfledger.functions.numbers import total
from shelfledger.plans import prices
from shelfledger.schemas import DOCUMENT_TOTAL, MONEY, MONEY_TOTAL, QTY, SUBMITTED
from shelfledger.sources.increments import Increment, IncrementalTable
from shelfledger.sources.inputs import DataLocation
from shelfledger.sources.outputs import OutputPath
from shelfledger.streaming.runner import StreamJob

# Accumulate `excess_billed` at full precision so that it is rounded only once.
_EXACT_DECIMAL = "decimal(38,9)"

AUDIT_TOTALS_TABLE = IncrementalTable(
    "totals",
    f"customer_name string, audited_lines bigint, unpriced_lines bigint, wrong_lines bigint, excess_billed {_EXACT_DECIMAL}",
    key=("customer_name",),
)
PRICE_ALERTS_TABLE = IncrementalTable(
    "alerts",
    f"""line_id bigint, parent string, customer_name string, item_code string, qty {QTY}, rate {MONEY},
        retail_rate {MONEY}, list_rate {MONEY}, list_retail_rate {MONEY}""",
)
DAILY_TOTALS_TABLE = IncrementalTable(
    "totals",
    f"""billing_day date, source_warehouse string, sales_invoices bigint, billed {MONEY_TOTAL},
        credit_notes bigint, credited {MONEY_TOTAL}""",
    key=("billing_day", "source_warehouse"),
)


def _select_sorted_headers(invoices: DataFrame) -> DataFrame:
    return invoices.select("doc_name", "customer_name", "is_return").orderBy("doc_name")


def stream_price_audit(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Audit incoming invoice lines against list prices and return each customer's running `totals`.

    Each mispriced line is also appended to `alerts` exactly once.
    """
    job = StreamJob(spark, data, out, "stream_price_audit", every)
    is_mispriced = f"finding <=> '{prices.WRONG_PRICE}'"

    def process_batch(lines: DataFrame, increment: Increment) -> None:
        # Headers are sorted by `doc_name`, so the scan can skip data outside the batch's key range.
        in_batch_range = col("doc_name").between(
            *lines.agg(F.min("parent"), F.max("parent")).first()
        )
        billed_lines = prices.select_billed_lines(
            job.prepared("invoices", _select_sorted_headers).filter(in_batch_range),
            lines,
        )
        counts = job.prepared("price_list", prices.sheet_counts, "counts")
        sheets = job.prepared(
            "price_list", partial(prices.price_sheets, counts=counts), "sheets"
        )
        priced_lines = prices.with_sheet_prices(billed_lines, sheets, counts)
        # Keep mispriced lines individually and only count the rest, so that one scan feeds both tables.
        alert = when(
            expr(is_mispriced),
            struct(*prices.filter_mispriced_lines(priced_lines).columns),
        ).alias("line")
        findings = (
            prices.with_audit_finding(priced_lines)
            .groupBy("customer_name", "finding", alert)
            .count()
        )
        findings = increment.save("findings", findings)
        batch_metrics = findings.selectExpr(
            "customer_name",
            "count as audited_lines",
            f"if(finding is null or {is_mispriced}, 0, count) as unpriced_lines",
            f"if({is_mispriced}, count, 0) as wrong_lines",
            "line.qty * (line.rate - line.list_rate) as excess_billed",
        )
        sums = [
            total(name, dtype).alias(name) for name, dtype in batch_metrics.dtypes[1:]
        ]
        previous_totals = job.tables.read(AUDIT_TOTALS_TABLE, touching=findings)
        totals = (
            batch_metrics.unionByName(previous_totals)
            .groupBy("customer_name")
            .agg(*sums)
        )
        alerts = prices.filter_mispriced_lines(
            findings.filter(is_mispriced).select("line.*")
        )
        increment.publish(totals=increment.upsert(totals), alerts=alerts)

    job.run(job.source("invoice_lines"), process_batch, [AUDIT_TOTALS_TABLE])
    return job.tables.read(AUDIT_TOTALS_TABLE).withColumn(
        "excess_billed", col("excess_billed").cast(DOCUMENT_TOTAL)
    )


def stream_daily_billing(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    zone: str = defaults.LOCAL_TIMEZONE,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily billed and credited `totals` per warehouse. Late invoices count toward their creation date."""
    job = StreamJob(spark, data, out, "stream_daily_billing", every, zone=zone)
    totals = (
        job.source("invoices")
        .filter(f"docstatus = {SUBMITTED}")
        .groupBy(local_date("creation", zone).alias("billing_day"), "source_warehouse")
        .agg(
            expr("count_if(is_return != 1) as sales_invoices"),
            total("if(is_return != 1, grand_total, null)", MONEY_TOTAL).alias("billed"),
            expr("count_if(is_return = 1) as credit_notes"),
            total("if(is_return = 1, grand_total, null)", MONEY_TOTAL).alias(
                "credited"
            ),
        )
    )
    return job.keep_current(DAILY_TOTALS_TABLE, totals)
