"""Measure quality filter overlap by counting what each filter would remove at every step of every filter order.

The counts depend only on the set of filters that each document fails, encoded as a bitmask. The corpus is therefore
scanned once and aggregated into one *cell* of counts per `part` and mask. Each cell is evaluated against a literal array
of all orders embedded in the query plan, and the results are summed element-wise per `part`. Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfledger.llm.corpus import checkpoint_to_storage, text_digest
from shelfledger.operators.joins import lookup
from shelfledger.session import get_shuffle_partitions

FILTERS = ("A", "B", "C", "D", "E")

# Seven filters have 5,040 permutations, the practical limit for the array literal in the query plan.
MAX_FILTERS = 7

# Maps each label column whose removals are counted to the name of its flag column.
LABEL_FLAGS = {"quality": "good", "toxic": "toxic"}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for filters A (too few words), B (too few distinct words), C (too many capitals A-Z) and D (banned symbols)."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Run `audit_filter_orders` on the five `flag_filter_failures` filters, counting removed good and toxic documents.

    `labels` has `doc_id`, `quality` and `toxic`. A document has a label if any of its rows has 1 in that column.
    """
    flag_aggs = [
        F.max(col(label) == 1).alias(flag) for label, flag in LABEL_FLAGS.items()
    ]
    labelled_failures = lookup(
        flag_filter_failures(docs, group_col, thresholds),
        labels.groupBy("doc_id").agg(*flag_aggs),
        "doc_id",
    )
    return audit_filter_orders(labelled_failures, FILTERS, list(LABEL_FLAGS.values()))


def flag_filter_failures(
    docs: DataFrame,
    group_col: str = "lang",
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Return `doc_id`, `part` (`group_col` as a string) and failure flags A to E for each (`doc_id`, `text`) row.

    Words are case-sensitive and split on ASCII whitespace. A row fails E if a smaller id in any group has the same
    text, so repeating a row does not trigger it and null ids never fail it. Null texts and groups are treated as
    empty strings. Texts are never truncated, and only their digests are shuffled.
    """
    texts = docs.select(
        "doc_id",
        _string_or_empty(group_col).alias("part"),
        _string_or_empty("text").alias("text"),
    )
    word_count = size("words").cast("long")
    capital_count = regexp_count("text", lit("[A-Z]")).cast("long")
    symbol_checks = [contains("text", lit(symbol)) for symbol in thresholds.symbols]
    failure_conditions = {
        "A": word_count < thresholds.min_words,
        "B": size(array_distinct("words")).cast("long") * 100
        < word_count * thresholds.min_distinct_percent,
        "C": capital_count * 100
        > length("text").cast("long") * thresholds.max_capital_percent,
        "D": array_contains(array(lit(False), *symbol_checks), True),
    }
    tokenized = texts.withColumn(
        "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    flagged = checkpoint_to_storage(
        tokenized.select(
            "doc_id",
            "part",
            text_digest(),
            *[cond.alias(name) for name, cond in failure_conditions.items()],
        )
    )
    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    with_first_id = lookup(flagged, id_ranges.filter("first_id < last_id"), "digest")
    return with_first_id.selectExpr(
        "doc_id", "part", *failure_conditions, "(doc_id > first_id) is true as E"
    )


def audit_filter_orders(
    failures: DataFrame,
    filters: Sequence[str],
    label_flags: Sequence[str] = (),
    joiner: str = "",
) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` and `step`, including zero counts.

    `failures` has a boolean column per filter and label flag. Within each `part`, the output counts rows `kept` after
    the step, `removed` by it, `redundant` (failing its `filter` but already removed), `unique_fails` (failing only
    that filter) and, per label flag, `<flag>_lost` at the step. `shapley` sums the filter's removals over all orders;
    divide it by the number of orders to get the filter's Shapley value. Null flags are treated as false, duplicate
    rows are all counted, and empty input gives empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    weights = struct(
        count("*").alias("rows"),
        *[count_if(flag).alias(f"{flag}_lost") for flag in label_flags],
    )
    cells = failures.groupBy("part", mask.alias("mask")).agg(weights.alias("weights"))
    # Cells are tiny but expensive to evaluate. An explicit partition count stops Spark from coalescing them into one task.
    repartitioned = cells.repartition(
        get_shuffle_partitions(failures.sparkSession), "part"
    )
    cells_by_group = repartitioned.groupBy("part").agg(
        collect_list(struct("mask", "weights.*")).alias("cells")
    )

    bits = range(len(filters))
    orders_sql = f"array({', '.join('array(%s)' % ', '.join(map(str, order)) for order in permutations(bits))})"
    totals = cells_by_group.selectExpr(
        "part", f"{_build_step_counts_sql(orders_sql, label_flags)} as totals"
    )
    removed_by_filter_sql = f"""transform(sequence(0, {bits[-1]}), bit ->
        aggregate(totals, 0L, (sum, entry) -> sum + if(entry.bit = bit, entry.removed, 0L)))"""
    entries = totals.selectExpr("*", f"{removed_by_filter_sql} as shares").selectExpr(
        "part", "shares", "posexplode(totals) as (place, entry)"
    )
    filter_names = lit(list(filters))
    order = transform(
        expr(f"{orders_sql}[int(place div {len(filters)})]"),
        lambda bit: filter_names[bit],
    )
    return entries.select(
        "part",
        array_join(order, joiner).alias("filter_order"),
        expr(f"place % {len(filters)} + 1 as step"),
        *[f"entry.{count_name}" for count_name in _build_count_exprs(label_flags)],
        expr("shares[entry.bit] as shapley"),
        filter_names[col("entry.bit")].alias("filter"),
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest `filter_order`, its `cost` and the `worst_cost` of any order for each `part` of an audit.

    All orders keep the same rows, but a filter incurs its per-row cost from `costs` only on the rows that reach it.
    The audit accounts for filter overlap, so the result is exact, unlike ranking filters by cost per removal. Ties are
    broken by order name. Filters missing from `costs` cost zero, and an empty audit gives no rows.
    """
    cost_cases = [
        when(col("filter") == name, float(cost)) for name, cost in costs.items()
    ]
    step_cost = struct(
        "step", (expr("kept + removed") * coalesce(*cost_cases, lit(0.0))).alias("cost")
    )
    # Sum in step order so that floating-point rounding cannot break ties differently between runs.
    cost = aggregate(
        sort_array(collect_list(step_cost)),
        lit(0.0),
        lambda acc, step: acc + step["cost"],
    )
    order_costs = audit.groupBy("part", "filter_order").agg(cost.alias("cost"))
    min_max_aggs = expr("min(struct(cost, filter_order)) as best"), expr(
        "max(cost) as worst_cost"
    )
    return (
        order_costs.groupBy("part")
        .agg(*min_max_aggs)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def _string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _build_count_exprs(label_flags: Sequence[str]) -> dict[str, str]:
    """Build SQL for a `cell`'s contribution to each count at filter `bit`, given the mask of filters already `applied`."""
    fails_filter = "(cell.mask & shiftleft(1, bit)) != 0"
    passed_previous = "(cell.mask & walk.applied) = 0"
    return {
        "kept": f"if({passed_previous} and not {fails_filter}, cell.rows, 0L)",
        "removed": f"if({passed_previous} and {fails_filter}, cell.rows, 0L)",
        "redundant": f"if(not {passed_previous} and {fails_filter}, cell.rows, 0L)",
        "unique_fails": "if(cell.mask = shiftleft(1, bit), cell.rows, 0L)",
        **{
            f"{flag}_lost": f"if({passed_previous} and {fails_filter}, cell.{flag}_lost, 0L)"
            for flag in label_flags
        },
    }


def _build_step_counts_sql(orders_sql: str, label_flags: Sequence[str]) -> str:
    """Build SQL that aggregates a group's `cells` into one struct of filter `bit` and counts per order and step."""
    count_exprs = _build_count_exprs(label_flags)

    def build_struct(bit: str, values: Sequence[str]) -> str:
        return f"struct({bit} as bit, {', '.join(f'{value} as {name}' for name, value in zip(count_exprs, values))})"

    zeros = ["0L"] * len(count_exprs)
    sums = [f"total.{name} + own.{name}" for name in count_exprs]
    cell_counts_sql = f"""flatten(transform({orders_sql}, ordering -> aggregate(
        ordering,
        struct(0 as applied, array_repeat({build_struct("0", zeros)}, 0) as steps),
        (walk, bit) -> struct(
            walk.applied | shiftleft(1, bit) as applied,
            concat(walk.steps, array({build_struct("bit", list(count_exprs.values()))})) as steps),
        walk -> walk.steps)))"""
    return f"""aggregate(
        cells,
        transform(flatten({orders_sql}), bit -> {build_struct("bit", zeros)}),
        (totals, cell) -> zip_with(totals, {cell_counts_sql}, (total, own) -> {build_struct("total.bit", sums)}))"""
