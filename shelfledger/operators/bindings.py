"""Order-dependent event validation, where each accepted event updates the state that later events are checked against.

Each key's state is an array of values, each either bound or null. An event is accepted if every bound value equals
the corresponding element of its `wants` array. The state is then replaced by its `binds` array.

Although the rule is sequential, hot keys can be processed in parallel. Their events are split into parts, and each
part is reduced to a transition table from entry state to exit state. Transition tables compose, so a parallel
prefix scan (Blelloch 1990) computes each part's entry state, after which the parts are folded independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfledger.functions.columns import differs
from shelfledger.operators import kernels
from shelfledger.operators.sequencing import split_groups
from shelfledger.session import materialize

PART_ROWS = 50_000
_CHECKPOINT_INTERVAL = 64

_PART_KEY = ["_key", "_part"]
_TRANSITION_KEY = [*_PART_KEY, "entry"]


def with_prior_bindings(
    events_df: DataFrame,
    key_col: str,
    order_col: str,
    stats_df: DataFrame | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Add a `bound` column with the key's state immediately before each event.

    `events_df` must have a non-null string `key_col`, a unique `order_col` and three string arrays: `initial`
    (the key's state before any event), `wants`, and `binds` (null if the event is rejected for another reason).
    `stats_df` is passed through to `split_groups`.
    """
    parts_df, split_df, max_parts = split_groups(
        events_df.withColumn("_key", col(key_col)),
        key_col,
        order_col,
        part_rows,
        stats_df,
    )
    if max_parts > 1:
        parts_df = parts_df.unionByName(
            _with_entry_states(split_df, order_col, levels=(max_parts - 1).bit_length())
        )
    event_struct = struct(
        order_col, *[name for name in events_df.columns if name != order_col]
    )
    grouped_df = (
        parts_df.repartition(*_PART_KEY)
        .groupBy(*_PART_KEY)
        .agg(sort_array(collect_list(event_struct)).alias("events"))
    )
    events_with_state = zip_with(
        "events",
        _scan_prior_states(col("events")),
        lambda event, state: event.withField("bound", state),
    )
    return grouped_df.select(inline(events_with_state)).select(
        *events_df.columns, "bound"
    )


def _apply_event(state: Column, event: Column) -> Column:
    """Return the state after an event. A rejected event leaves the state unchanged."""
    conflicts = zip_with(
        state,
        event["wants"],
        lambda current, expected: isnotnull(current) & differs(current, expected),
    )
    return when(
        isnull(event["binds"]) | array_contains(conflicts, True), state
    ).otherwise(event["binds"])


def _scan_prior_states(events: Column) -> Column:
    """Return the state before each event in a part's sorted event array.

    Appending to an array copies it, so the scan has two levels: the first computes the entry state of each
    small chunk of events, and the second computes the states within each chunk.
    """

    def exclusive_scan(
        items: Column,
        initial_state: Column,
        step_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def append_next_state(states: Column, item: Column) -> Column:
            return concat(states, array(step_fn(element_at(states, -1), item)))

        return aggregate(
            F.slice(items, 1, size(items) - 1), array(initial_state), append_next_state
        )

    chunk_starts = sequence(lit(1), size(events), lit(_CHECKPOINT_INTERVAL))
    chunks = transform(
        chunk_starts, lambda start: F.slice(events, start, _CHECKPOINT_INTERVAL)
    )
    entry_states = exclusive_scan(
        chunks,
        events[0]["initial"],
        lambda state, chunk: aggregate(chunk, state, _apply_event),
    )
    return flatten(
        zip_with(
            chunks,
            entry_states,
            lambda chunk, entry_state: exclusive_scan(chunk, entry_state, _apply_event),
        )
    )


def _with_entry_states(parts_df: DataFrame, order_col: str, levels: int) -> DataFrame:
    """Replace each event's `initial` column with the entry state of its part."""
    transitions_df = (
        parts_df.filter("binds is not null")
        .select(*_PART_KEY, order_col, "wants", "binds")
        .repartition(*_PART_KEY)
        .sortWithinPartitions(*_PART_KEY, desc(order_col))
        .mapInArrow(
            kernels.summarize_bindings,
            "_key string, _part bigint, entry array<string>, exit array<string>",
        )
    )
    level_dfs = [materialize(transitions_df)]
    while len(level_dfs) < levels:
        level_dfs.append(materialize(_compose_pairs(level_dfs[-1])))
    entry_states_df = (
        parts_df.filter("_part = 0")
        .selectExpr(*_PART_KEY, "initial as entry")
        .distinct()
    )
    for level_df in reversed(level_dfs):
        entry_states_df = _propagate_entry_states(entry_states_df, level_df)
    return parts_df.drop("initial").join(
        entry_states_df.withColumnRenamed("entry", "initial"), _PART_KEY
    )


def _select_pair_half(transitions_df: DataFrame, side: int) -> DataFrame:
    """Select the transitions of the left (0) or right (1) part of each pair, with `_part` set to the pair index."""
    return transitions_df.filter(f"_part & 1 = {side}").withColumn(
        "_part", shiftright("_part", 1)
    )


def _compose_pairs(transitions_df: DataFrame) -> DataFrame:
    """Compose the transitions of each pair of adjacent parts (up-sweep). A state with no row maps to itself."""
    left_df = _select_pair_half(transitions_df, 0)
    right_df = _select_pair_half(transitions_df, 1)
    right_lookup_df = right_df.selectExpr(*_PART_KEY, "entry as exit", "exit as final")
    joined_df = left_df.join(right_lookup_df, [*_PART_KEY, "exit"], "left")
    composed_df = joined_df.selectExpr(
        *_TRANSITION_KEY, "coalesce(final, exit) as exit"
    )
    return composed_df.unionByName(right_df.join(left_df, _TRANSITION_KEY, "left_anti"))


def _propagate_entry_states(
    entry_states_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Derive the entry states of both parts in each pair from the pair's entry state (down-sweep)."""
    joined_df = entry_states_df.join(
        _select_pair_half(transitions_df, 0), _TRANSITION_KEY, "left"
    )
    child_states_df = joined_df.selectExpr(
        *_PART_KEY, "posexplode(array(entry, coalesce(exit, entry))) as (side, state)"
    )
    return child_states_df.selectExpr(
        "_key", "_part * 2 + side as _part", "state as entry"
    )
