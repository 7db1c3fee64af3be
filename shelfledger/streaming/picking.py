"""Streaming jobs over scanner pick events. Events may be duplicated or arrive days late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, window

from shelfledger.functions.clock import seconds_between
from shelfledger.functions.numbers import total
from shelfledger.operators.unions import stacked
from shelfledger.plans import picking
from shelfledger.schemas import QTY, QTY_TOTAL
from shelfledger.sources.increments import Increment, IncrementalTable
from shelfledger.sources.inputs import DataLocation
from shelfledger.sources.outputs import OutputPath
from shelfledger.streaming.runner import StreamJob, deduplicate_stream

_VERDICT_COUNTS = {
    "accepted_picks": picking.IS_ACCEPTED,
    "wrong_destination": "verdict = 'wrong_destination'",
    "wrong_block": "verdict = 'wrong_block'",
    "other_refusals": "verdict not in ('accepted', 'wrong_destination', 'wrong_block')",
}

PICK_HISTORY_TABLE = IncrementalTable(
    "picks",
    f"""seq bigint, container string, item string, requested_product_code string, qty {QTY}, picked {QTY},
        item_request string, destination string, sk_block string""",
    found_by=("container",),
)
CONTAINER_STATES_TABLE = IncrementalTable(
    "states",
    """container string, accepted_picks bigint, wrong_destination bigint, wrong_block bigint,
       other_refusals bigint, last_seq bigint, destination string, sk_block string, checked_to bigint""",
    key=("container",),
)

# A session has one row per day it spans. A session merged into another becomes a tombstone with null values.
SESSIONS_TABLE = IncrementalTable(
    "sessions",
    f"""picker string, first_pick timestamp_ntz, last_pick timestamp_ntz, pick_count bigint, picked_qty {QTY_TOTAL},
        short_picks bigint, day date""",
    key=("picker", "day", "first_pick"),
    found_by=("picker", "day"),
)

ARRIVALS_TABLE = IncrementalTable(
    "arrivals",
    "item_request string, creation timestamp_ntz, destination string, seq bigint, picked_at timestamp_ntz, day date",
    found_by=("day",),
)
WAITS_TABLE = IncrementalTable(
    "waits",
    "seq bigint, item_request string, destination string, wait_seconds decimal(18,6)",
)


def _get_initial_states(
    picks: DataFrame, states: DataFrame, containers: DataFrame
) -> DataFrame:
    """Return the initial validation state for each container referenced by the picks.

    A container resumes from its saved state if all new picks follow those already validated. Otherwise it resets to
    its stored header and, if it has history, is flagged for `replay`, since a late pick can change later verdicts.
    """
    first_new_seqs = picks.groupBy("container").agg(expr("min(seq) as first_new"))
    headers = containers.selectExpr(
        "doc_name as container", "struct(destination, sk_block) as header"
    )
    can_resume = "first_new > checked_to"
    return (
        first_new_seqs.join(headers, "container")
        .join(states, "container", "left")
        .selectExpr(
            "container",
            *[f"if({can_resume}, {name}, 0) as {name}" for name in _VERDICT_COUNTS],
            f"if({can_resume}, last_seq, null) as last_seq",
            f"if({can_resume}, destination, header.destination) as destination",
            f"if({can_resume}, sk_block, header.sk_block) as sk_block",
            f"not {can_resume} as replay",
        )
    )


def _update_states(initial_states: DataFrame, validated_picks: DataFrame) -> DataFrame:
    updates = validated_picks.groupBy("container").agg(
        *[
            expr(f"count_if({condition}) as new_{name}")
            for name, condition in _VERDICT_COUNTS.items()
        ],
        picking.last_accepted_pick("seq", "destination", "sk_block").alias("pick"),
        expr("max(seq) as checked_to"),
    )
    return initial_states.join(updates, "container").selectExpr(
        "container",
        *[f"{name} + new_{name} as {name}" for name in _VERDICT_COUNTS],
        "coalesce(pick.seq, last_seq) as last_seq",
        "nvl2(pick, pick.destination, destination) as destination",
        "nvl2(pick, pick.sk_block, sk_block) as sk_block",
        "checked_to",
    )


def stream_pick_validation(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each container's destination, block and verdict counts in `states`, regardless of pick arrival order."""
    job = StreamJob(spark, data, out, "stream_pick_validation", every)

    def publish_batch(picks: DataFrame, increment: Increment) -> None:
        states = job.tables.read(CONTAINER_STATES_TABLE, touching=picks)
        containers = job.lookup(
            "containers", "doc_name", "destination", "sk_block"
        ).covering(picks, "container")
        initial_states = increment.save(
            "starts", _get_initial_states(picks, states, containers)
        )
        pending_picks = picks.unionByName(
            job.tables.read(
                PICK_HISTORY_TABLE, touching=initial_states.filter("replay")
            )
        )
        validated_picks = picking.check_picks(
            pending_picks,
            initial_states.withColumnRenamed("container", "doc_name"),
            job.lookup("item_requests", "doc_name", "destination").covering(
                pending_picks, "item_request"
            ),
            job.lookup(
                "item_master", "item_code", "has_variants", "variant_of"
            ).covering(pending_picks, "item"),
        )
        increment.publish(
            states=increment.upsert(_update_states(initial_states, validated_picks)),
            picks=picks,
        )

    job.run(
        job.source("picks").select(picking.CHECKED_COLUMNS),
        publish_batch,
        [CONTAINER_STATES_TABLE, PICK_HISTORY_TABLE],
    )
    return job.tables.read(CONTAINER_STATES_TABLE).drop("checked_to")


def _explode_days(start_expr: str, end_expr: str) -> Column:
    """Generate one row per `day` between two timestamp expressions, inclusive."""
    return expr(f"explode(sequence(date({start_expr}), date({end_expr}))) as day")


def _sessionize(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each picker's intervals into sessions when they overlap or are at most `gap_minutes` apart."""
    picker_window = Window.partitionBy("picker").orderBy("first_pick")
    previous_max_end = F.max("last_pick").over(
        picker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(f"first_pick > reached + interval {gap_minutes:d} minutes")
    return (
        intervals.withColumn("reached", previous_max_end)
        .withColumn("session", count_if(is_new_session).over(picker_window))
        .groupBy("picker", "session")
        .agg(
            expr("min(first_pick) as first_pick"),
            expr("max(last_pick) as last_pick"),
            expr("sum(pick_count) as pick_count"),
            total("picked_qty", QTY_TOTAL).alias("picked_qty"),
            expr("sum(short_picks) as short_picks"),
        )
        .drop("session")
    )


def _aggregate_time_slots(picks: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate picks by picker and tumbling window. Windows are as long as the gap, so none spans two sessions."""
    slots = picks.groupBy(
        "picker", window("picked_at", f"{gap_minutes:d} minutes")
    ).agg(
        expr("min(picked_at) as first_pick"),
        expr("max(picked_at) as last_pick"),
        expr("count(*) as pick_count"),
        total("picked", QTY_TOTAL).alias("picked_qty"),
        expr("count_if(picked < qty) as short_picks"),
    )
    return slots.drop("window")


def stream_picker_sessions(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    gap_minutes: int = 15,
    every: str | None = None,
) -> DataFrame:
    """Group each picker's picks into `sessions`, which end after more than `gap_minutes` of inactivity.

    Each micro-batch is merged only with the stored sessions for the same pickers and days.
    A late pick can therefore merge two existing sessions, regardless of their age.
    """
    job = StreamJob(
        spark, data, out, "stream_picker_sessions", every, gap_minutes=gap_minutes
    )
    picks = (
        job.source("picks")
        .filter("picker is not null")
        .select("seq", "picker", "picked_at", "qty", "picked")
    )
    gap_interval = f"interval {gap_minutes:d} minutes"
    session_days = _explode_days("first_pick", "last_pick")

    def publish_batch(batch_df: DataFrame, increment: Increment) -> None:
        slots = increment.save("slots", _aggregate_time_slots(batch_df, gap_minutes))
        lookup_keys = slots.select(
            "picker",
            _explode_days(
                f"first_pick - {gap_interval}", f"last_pick + {gap_interval}"
            ),
        )
        existing = (
            job.tables.read(SESSIONS_TABLE, touching=lookup_keys)
            .filter("pick_count > 0")
            .drop("day")
            .distinct()
        )
        merged = _sessionize(slots.unionByName(existing), gap_minutes)
        tombstones = existing.join(
            merged, ["picker", "first_pick"], "left_anti"
        ).select("picker", "first_pick", session_days)
        increment.publish(
            sessions=increment.upsert(
                stacked(merged.select("*", session_days), tombstones)
            )
        )

    job.run(deduplicate_stream(picks, "seq"), publish_batch, [SESSIONS_TABLE])
    return (
        job.tables.read(SESSIONS_TABLE)
        .filter("pick_count > 0 and day = date(first_pick)")
        .drop("day")
    )


def _compute_wait_times(
    picks: DataFrame, requests: DataFrame, within_hours: int
) -> DataFrame:
    picks = picks.filter("seq is not null").select("seq", "item_request", "picked_at")
    requests = requests.filter("creation is not null").select(
        "item_request", "creation", "destination"
    )
    return (
        picks.join(requests, "item_request")
        .filter(
            f"picked_at between creation and creation + interval {within_hours:d} hours"
        )
        .select(
            "seq",
            "item_request",
            "destination",
            seconds_between("creation", "picked_at").alias("wait_seconds"),
        )
    )


def _get_candidate_days(new_events: DataFrame, within_hours: int) -> DataFrame:
    """Return the days that may hold matches for the new events, looking back from picks and ahead from requests."""
    max_wait = f"interval {within_hours:d} hours"
    return new_events.select(
        _explode_days(
            f"coalesce(creation, picked_at - {max_wait})",
            f"coalesce(picked_at, creation + {max_wait})",
        )
    )


def stream_request_pick_delay(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    within_hours: int = 24,
    every: str | None = None,
) -> DataFrame:
    """Join the item request and pick streams, and append each request-to-pick delay to `waits`.

    Either side may arrive first. Past events are stored in a table because a stream-stream join could
    neither evict state without a watermark nor split a skewed request key that many picks reference.
    """
    job = StreamJob(
        spark, data, out, "stream_request_pick_delay", every, within_hours=within_hours
    )
    requests = job.source("item_requests").selectExpr(
        "doc_name as item_request", "creation", "destination"
    )
    picks = deduplicate_stream(
        job.source("picks").select("seq", "item_request", "picked_at").dropna(), "seq"
    )

    def publish_batch(batch_df: DataFrame, increment: Increment) -> None:
        new_events = increment.save(
            ARRIVALS_TABLE.name,
            batch_df.withColumn("day", expr("date(coalesce(creation, picked_at))")),
        )
        past_events = job.tables.read(
            ARRIVALS_TABLE, touching=_get_candidate_days(new_events, within_hours)
        )
        new_pick_waits = _compute_wait_times(
            new_events, new_events.unionByName(past_events), within_hours
        )
        increment.publish(
            waits=new_pick_waits.unionByName(
                _compute_wait_times(past_events, new_events, within_hours)
            )
        )

    job.run(
        requests.unionByName(picks, allowMissingColumns=True),
        publish_batch,
        [ARRIVALS_TABLE, WAITS_TABLE],
    )
    return job.tables.read(WAITS_TABLE)
