"""Streaming job that posts stock vouchers to the ledger and updates bin balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfledger.functions.numbers import total
from shelfledger.operators.joins import flag_matching_keys
from shelfledger.operators.rejects import split_rejects
from shelfledger.operators.unions import stacked
from shelfledger.plans import stock
from shelfledger.schemas import STOCK_BUCKETS, QTY, QTY_TOTAL
from shelfledger.sources.increments import Increment, IncrementalTable
from shelfledger.sources.inputs import DataLocation
from shelfledger.sources.outputs import OutputPath
from shelfledger.streaming.runner import StreamJob, deduplicate_line_stream

LEDGER_TABLE = IncrementalTable(
    "ledger",
    f"""voucher_doc string, warehouse string, item_code string, bucket string, delta {QTY_TOTAL},
        posted_ms bigint, voucher_type string, correlation_id string""",
    found_by=("voucher_doc",),
)
BALANCES_TABLE = IncrementalTable(
    "balances",
    f"""warehouse string, item_code string, bucket string, opening {QTY}, vouchers bigint,
        net_delta {QTY_TOTAL}, balance {QTY_TOTAL}""",
    key=("warehouse", "item_code", "bucket"),
)


def stream_bin_balances(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain `balances` for every bin and bucket affected by vouchers. A resent voucher is posted only once.

    Posted rows are appended to `ledger`; invalid vouchers and movements with no matching bin go to `quarantine`.
    """
    job = StreamJob(spark, data, out, "stream_bin_balances", every)

    def publish_batch(lines: DataFrame, increment: Increment) -> None:
        moves, rejected = stock.voucher_moves(
            increment.save("vouchers", stock.parse_vouchers(lines))
        )
        bins = job.lookup("bins", "item_code", "warehouse", *STOCK_BUCKETS).covering(
            moves, "item_code"
        )
        movements = increment.save(
            "movements", stock.with_opening(stock.ledger(moves), bins)
        )
        entries, unmatched = split_rejects(movements, {"no_bin": "opening is null"})
        # A voucher may arrive as several distinct lines across batches, but must be counted only once per bin.
        existing_entries = job.tables.read(LEDGER_TABLE, touching=entries)
        deltas = flag_matching_keys(
            entries, existing_entries, stock.LEDGER_KEY, "seen"
        ).selectExpr(
            *BALANCES_TABLE.key,
            "opening",
            "bigint(not seen) as vouchers",
            "delta as net_delta",
        )
        balances = (
            deltas.unionByName(
                job.tables.read(BALANCES_TABLE, touching=entries).drop("balance")
            )
            .groupBy(*BALANCES_TABLE.key)
            .agg(
                expr("max(opening) as opening"),
                expr("sum(vouchers) as vouchers"),
                total("net_delta", QTY_TOTAL).alias("net_delta"),
            )
            .withColumn("balance", expr(f"cast(opening + net_delta as {QTY_TOTAL})"))
        )
        increment.publish(
            balances=increment.upsert(balances),
            ledger=entries.drop("opening"),
            quarantine=stacked(rejected, unmatched.drop("opening")),
        )

    job.run(
        deduplicate_line_stream(job.source("input_files", "movements")),
        publish_batch,
        [LEDGER_TABLE, BALANCES_TABLE],
    )
    return job.tables.read(BALANCES_TABLE)
