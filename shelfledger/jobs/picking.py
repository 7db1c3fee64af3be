"""Jobs for picks, containers and item requests.

Containers are written as two tables that are published together, `containers` and `container_lines`, so
that a container can have any number of lines. Pass both as inputs to resume from such a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger import defaults
from shelfledger.operators.joins import unlisted
from shelfledger.plans import picking, settlement
from shelfledger.session import run_concurrently, materialize
from shelfledger.sources.inputs import DataLocation, InputReader, Records
from shelfledger.sources.outputs import (
    JsonLinesOutput,
    OutputPath,
    Run,
    exclude_posted_rows,
)


def _validate_picks(inputs: InputReader, picks: DataFrame) -> DataFrame:
    return picking.check_picks(
        picks, *map(inputs.table, ("containers", "item_requests", "item_master"))
    )


def validate_picks(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Accept or reject each pick using ordered validation rules. An accepted pick assigns its container to a destination.

    Publishes all picks with their results in `verdicts`, and rejected picks with their reason in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "validate_picks", inputs=inputs)
    if not run.published:
        validated_picks = run.save(
            "verdicts",
            _validate_picks(
                inputs, inputs.table("picks").select(picking.CHECKED_COLUMNS)
            ),
        )
        run.publish(quarantine=picking.refused_picks(validated_picks))
    return run.read("verdicts").select("seq", "container", "item_request", "verdict")


def apply_picks(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    repick_uses: str = "qty",
    posted: Sequence[str] = (),
) -> DataFrame:
    """Apply accepted picks to their containers without updating requests or stock; return all container lines.

    Publishes the `verdicts`, the next containers snapshot, and rejected picks in `quarantine`. Picks in the
    `verdicts` tables listed in `posted` are not applied again.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark, out, "apply_picks", inputs=inputs, repick_uses=repick_uses, posted=posted
    )
    if not run.published:
        headers, lines = inputs.containers()
        validated_picks = _validate_picks(
            inputs, exclude_posted_rows(inputs.table("picks"), posted, "seq")
        )
        steps = [
            partial(run.save, "verdicts", validated_picks),
            partial(materialize, lines),
        ]
        validated_picks, lines = run_concurrently(spark, lambda step: step(), steps)
        run.publish(
            containers=picking.apply_picks_to_headers(headers, validated_picks).select(
                headers.columns
            ),
            container_lines=picking.apply_picks_to_lines(
                lines, validated_picks, repick_uses
            ),
            quarantine=picking.refused_picks(validated_picks),
        )
    return run.read("container_lines")


def settle_picked_requests(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    warehouse: str = defaults.PICK_WAREHOUSE,
    take_from: Sequence[str] = ("sk_in_shelf",),
    add_to: Sequence[str] = ("sk_picked",),
) -> DataFrame:
    """Settle each open item request with its first accepted pick; return the settled requests.

    Publishes them as `settled`, the next `item_requests` snapshot, and accepted picks that settle no request in
    `unused_picks`. `vouchers` holds JSON Lines input for `move_stock` that subtracts each picked quantity from the
    `take_from` stock buckets and adds it to the `add_to` buckets.
    """
    inputs = InputReader(spark, data)
    bucket_signs = dict.fromkeys(take_from, "-") | dict.fromkeys(add_to, "+")
    run = Run(
        spark,
        out,
        "settle_picked_requests",
        inputs=inputs,
        warehouse=warehouse,
        legs=bucket_signs,
    )
    if not run.published:
        requests = inputs.table("item_requests")
        accepted_picks = materialize(
            _validate_picks(inputs, inputs.table("picks")).filter(picking.IS_ACCEPTED)
        )
        settled_requests = run.save(
            "settled", settlement.match_picks_to_requests(requests, accepted_picks)
        )
        run.publish(
            item_requests=settlement.apply_settlements(requests, settled_requests),
            unused_picks=settlement.find_unused_picks(accepted_picks, settled_requests),
            vouchers=JsonLinesOutput(
                settlement.build_pick_vouchers(
                    settled_requests, warehouse, bucket_signs
                )
            ),
        )
    return run.read("settled")


def container_headers_after_picks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each container's status, destination, picker and block after all picks are applied."""
    inputs = InputReader(spark, data)
    columns = dict.fromkeys(
        [*picking.CHECKED_COLUMNS, *picking.HEADER_FROM_PICK.values()]
    )
    validated_picks = _validate_picks(inputs, inputs.table("picks").select(*columns))
    headers = picking.apply_picks_to_headers(
        inputs.table("containers"), validated_picks
    )
    return headers.select(
        "doc_name", *picking.HEADER_FROM_PICK, "accepted_picks", "refused_picks"
    )


def misrouted_container_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return lines whose container is free or assigned to another store. Remove these goods before freeing the container."""
    inputs = InputReader(spark, data)
    return picking.find_misrouted_lines(
        *inputs.containers(), inputs.table("item_requests")
    )


def free_containers(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    names: Records | None = None,
) -> DataFrame:
    """Empty the listed containers and reset their headers; return every container's header.

    `names` is a path or a list. Publishes the next containers snapshot, and listed names that match no
    container in `unmatched`.
    """
    inputs = InputReader(spark, data)
    headers, lines = inputs.containers()
    run = Run(spark, out, "free_containers", inputs=inputs, names=names)
    if not run.published:
        containers_to_free = inputs.records("containers_to_free", names)
        remaining_lines = unlisted(
            lines,
            containers_to_free.withColumnRenamed("doc_name", "container"),
            "container",
        )
        run.publish(
            containers=picking.with_line_counts(
                picking.reset_headers(headers, containers_to_free), remaining_lines
            ),
            container_lines=remaining_lines,
            unmatched=containers_to_free.join(headers, "doc_name", "left_anti"),
        )
    return run.read("containers").select(
        "doc_name", "freed", "line_count", *picking.FREE_HEADER_VALUES
    )


def recategorize_requests(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Apply each product's new picking category to its open item requests that are not on a picklist.

    Publishes the next `item_requests` snapshot, and the returned `changes` with the old and new category.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "recategorize_requests", inputs=inputs)
    if not run.published:
        requests = inputs.table("item_requests")
        updated_requests = picking.update_request_categories(
            requests, inputs.records("category_updates")
        )
        changes = updated_requests.filter("recategorized").select(
            "doc_name", "product_code", "old_category", "tr_category"
        )
        run.publish(
            item_requests=updated_requests.select(requests.columns), changes=changes
        )
    return run.read("changes")


def missing_item_requests(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Return the warehouse's item requests that do not appear in any exported store order.

    Publishes them as `missing`, and orders that could not be parsed in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "missing_item_requests", inputs=inputs)
    if not run.published:
        ordered_requests, malformed_orders = picking.extract_ordered_requests(
            inputs.records("order_export")
        )
        columns = [
            "doc_name",
            "creation",
            "destination",
            "product_code",
            "picking_status",
        ]
        # Force a sort-merge join: Spark estimates one name per order and would broadcast data 100 times its broadcast threshold.
        missing = unlisted(
            inputs.table("item_requests").select(columns),
            ordered_requests.hint("merge"),
            "doc_name",
        )
        run.publish(missing=missing, quarantine=malformed_orders)
    return run.read("missing")
