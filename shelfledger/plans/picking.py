"""Validate picks and apply them to containers. A container is bound to one destination and warehouse block at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_values,
    max_by,
    nvl2,
    struct,
)
from pyspark.sql.types import StringType

from shelfledger.functions.columns import optimizer_barrier, first_matching_label
from shelfledger.functions.tagged import members, get_tagged_value
from shelfledger.functions.text import parse_json_object
from shelfledger.operators.bindings import PART_ROWS, with_prior_bindings
from shelfledger.operators.changes import update_from, update_where
from shelfledger.operators.dedupe import keep_first, keep_last, deduplicate_by_id
from shelfledger.operators.joins import flag_matching_keys, lookup
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import with_group_row_number

IS_ACCEPTED = "verdict = 'accepted'"

# Pick columns required to compute the verdict.
CHECKED_COLUMNS = [
    "seq",
    "container",
    "item",
    "requested_product_code",
    "qty",
    "picked",
    "item_request",
    "destination",
    "sk_block",
]

# Maps each header field set by an accepted pick to its source column in the pick.
HEADER_FROM_PICK = {
    "availability_status": "container_status",
    "destination_type": "destination_type",
    "destination": "destination",
    "destination_name": "destination_name",
    "picker": "picker",
    "source_warehouse": "source_warehouse",
    "sk_block": "sk_block",
    "session_id": "session_id",
}

# Header values of a free (unassigned) container.
FREE_HEADER_VALUES = {
    "availability_status": "Free",
    "is_adhoc": "No",
    "container_weight": 0,
    "categories_concatenated": None,
    "picker": None,
    "destination_type": None,
    "destination": None,
    "destination_name": None,
    "source_warehouse": None,
    "session_id": None,
    "sk_block": None,
}

# The destination and block that a header or accepted pick binds a container to; an empty string means unbound.
_BINDING_EXPR = "array(nullif(destination, ''), nullif(sk_block, ''))"

# Validation checks in evaluation order. Only the binding checks depend on earlier picks.
_LOOKUP_CHECKS = {
    "unknown_container": "initial is null",
    "unknown_request": "request is null",
}
_BINDING_CHECKS = {
    "wrong_destination": "bound[0] is not null and not bound[0] <=> wants[0]",
    "wrong_block": "bound[1] is not null and not bound[1] <=> wants[1]",
}
_ITEM_CHECKS = {
    "unknown_item": "master is null",
    "template_item": "master.has_variants = 1",
    "wrong_product": "not master.variant_of <=> requested_product_code",
    "no_quantity": "qty is null or picked is null",
}


def check_picks(
    picks: DataFrame,
    containers: DataFrame,
    requests: DataFrame,
    item_master: DataFrame,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Deduplicate and validate picks, adding a `verdict`: the first failed check, or 'accepted'."""
    enriched = (
        deduplicate_by_id(picks, "seq")
        .join(
            requests.selectExpr(
                "doc_name as item_request", "struct(destination) as request"
            ),
            "item_request",
            "left",
        )
        .join(
            item_master.selectExpr(
                "item_code as item", "struct(has_variants, variant_of) as master"
            ),
            "item",
            "left",
        )
        .join(
            containers.selectExpr(
                "doc_name as container", f"{_BINDING_EXPR} as initial"
            ),
            "container",
            "left",
        )
        .withColumns(
            {
                "lookup_fault": first_matching_label(_LOOKUP_CHECKS),
                "item_fault": first_matching_label(_ITEM_CHECKS),
            }
        )
    )
    events = enriched.selectExpr(
        *picks.columns,
        "lookup_fault",
        "item_fault",
        # Picks with no matching container are independent, so give each its own partition key to avoid skew.
        "if(initial is null, concat('pick ', seq), concat('container ', container)) as lane",
        "coalesce(initial, array(null, null)) as initial",
        "array(request.destination, sk_block) as wants",
        f"if(lookup_fault is null and item_fault is null, {_BINDING_EXPR}, null) as binds",
    )
    partition_keys = picks.selectExpr("concat('container ', container) as lane")
    verdict = coalesce(
        "lookup_fault",
        first_matching_label(_BINDING_CHECKS),
        "item_fault",
        lit("accepted"),
    )
    return with_prior_bindings(events, "lane", "seq", partition_keys, part_rows).select(
        *picks.columns, verdict.alias("verdict")
    )


def refused_picks(checked_picks: DataFrame) -> DataFrame:
    return checked_picks.filter(f"not {IS_ACCEPTED}").withColumnRenamed(
        "verdict", "reason"
    )


def last_accepted_pick(*columns: str) -> Column:
    """Aggregate to a struct of the given columns from a container's latest accepted pick, or null if it has none."""
    return max_by(struct(*columns), expr(f"if({IS_ACCEPTED}, seq, null)"))


def apply_picks_to_headers(
    containers: DataFrame, checked_picks: DataFrame
) -> DataFrame:
    """Update each container header from its latest accepted pick, and add accepted and refused pick counts."""
    pick_summary = checked_picks.groupBy(expr("container as doc_name")).agg(
        last_accepted_pick(*HEADER_FROM_PICK.values()).alias("pick"),
        expr(f"count_if({IS_ACCEPTED}) as accepted_picks"),
        expr(f"count_if(not {IS_ACCEPTED}) as refused_picks"),
    )
    header_updates = {
        field: nvl2("pick", f"pick.{source}", field)
        for field, source in HEADER_FROM_PICK.items()
    }
    updated = containers.join(pick_summary, "doc_name", "left").withColumns(
        header_updates
    )
    return updated.drop("pick").fillna({"accepted_picks": 0, "refused_picks": 0})


def apply_picks_to_lines(
    lines: DataFrame, checked_picks: DataFrame, repick_uses: str = "qty"
) -> DataFrame:
    """Upsert accepted picks into the container lines.

    The first pick for a request appends a line with the picked quantity. If the request already has a line,
    only its quantity is updated: to the requested quantity, or to the picked one with `repick_uses="picked"`.
    """
    if repick_uses not in ("qty", "picked"):
        raise ValueError(f"repick_uses is 'qty' or 'picked', not {repick_uses!r}")
    line_key = ["container", "item_request_ref"]
    pick_lines = checked_picks.filter(IS_ACCEPTED).selectExpr(
        "container",
        "item_request as item_request_ref",
        "seq",
        f"{repick_uses} as repicked",
        "item",
        "item_name",
        "picked as qty",
        "qty as requested_qty",
        "requested_product_code as requested_item_code",
        "number_of_packages",
        "item_mrp as second_check_mrp",
        "if(express_checkout = '1', picked, null) as verified_qty",
    )
    upserts = keep_first(
        pick_lines, line_key, picks=count("*"), last_qty=max_by("repicked", "seq")
    )
    updated = update_from(
        lines, upserts.selectExpr(*line_key, "last_qty as qty"), line_key, "repicked"
    ).drop("repicked")

    first_picks = with_group_row_number(
        upserts.join(lines.select(line_key).distinct(), line_key, "left_anti"),
        "container",
        "seq",
    )
    max_line_numbers = lines.groupBy("container").agg(expr("max(line_no) as last_line"))
    new_lines = lookup(first_picks, max_line_numbers, "container").withColumns(
        {
            "line_no": expr("int(coalesce(last_line, 0) + position + 1)"),
            "qty": expr("if(picks > 1, last_qty, qty)"),
        }
    )
    return updated.unionByName(new_lines.select(lines.columns))


def reset_headers(containers: DataFrame, container_names: DataFrame) -> DataFrame:
    """Return all container headers, with those in `container_names` reset and flagged as `freed`."""
    return update_where(
        flag_matching_keys(containers, container_names, "doc_name", "freed"),
        "freed",
        FREE_HEADER_VALUES,
    )


def with_line_counts(containers: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy(expr("container as doc_name")).agg(
        expr("int(count(*)) as line_count")
    )
    return containers.join(counts, "doc_name", "left").fillna({"line_count": 0})


def find_misrouted_lines(
    containers: DataFrame, lines: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return container lines that will not reach the store that requested them."""
    routing_checks = {
        "unknown_request": "request is null",
        "container_is_free": f"availability_status = '{FREE_HEADER_VALUES['availability_status']}'",
        "other_destination": "not destination <=> request.destination",
    }
    headers = containers.selectExpr(
        "doc_name as container", "availability_status", "destination"
    )
    request_destinations = requests.selectExpr(
        "doc_name as item_request_ref", "struct(destination) as request"
    )
    return (
        lines.join(headers, "container")
        .join(request_destinations, "item_request_ref", "left")
        .withColumn("problem", first_matching_label(routing_checks))
        .filter("problem is not null")
        .selectExpr(
            "container",
            "line_no",
            "item",
            "qty",
            "item_request_ref",
            "problem",
            "destination as container_destination",
            "request.destination as request_destination",
        )
    )


def update_request_categories(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all requests, applying the latest product category to those where picking has not started."""
    latest = keep_last(
        updates.selectExpr("product_code", "category as tr_category", "seq"),
        "product_code",
    )
    is_pending = "picking_status = 'Picking Requested' and picklist_name is null"
    with_old_category = requests.withColumn("old_category", col("tr_category"))
    return update_from(
        with_old_category,
        latest.drop("seq"),
        "product_code",
        "recategorized",
        is_pending,
    )


def extract_ordered_requests(exports: DataFrame) -> Split:
    """Extract the `doc_name` of each item request in the exported orders, rejecting orders that cannot be parsed."""
    parsed = exports.select(
        "*", optimizer_barrier(parse_json_object("order_lines")).alias("document")
    )
    orders, rejected = split_rejects(parsed, {"unreadable": "document is null"})
    entries = orders.select(
        "seq", explode(map_values(members("document"))).alias("entry")
    )
    request_names = entries.select(
        "seq",
        get_tagged_value("entry", "$.M.itemRequest", StringType()).alias("doc_name"),
    )
    # Rebalance because exports compress into very few input splits, whose tasks would otherwise aggregate every name.
    return Split(
        request_names.hint("rebalance", "seq").drop("seq"), rejected.drop("document")
    )
