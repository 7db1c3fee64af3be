import pytest

from shelfledger import Locations
from shelfledger.jobs import picking
from shelfledger.plans.picking import check_picks
from shelfledger.sources.inputs import InputReader
from tests.awkward import generate_edge_case_tables
from tests.support import (
    WAREHOUSE_TABLES,
    assert_matches_sql,
    make_file_lines,
    read_output,
    pick,
    rows,
)


def test_validations_run_in_order_and_only_accepted_picks_assign_container(
    spark, tables, tmp_path
):
    cases = [
        ("unknown_container", pick(container=None, item_request="?")),
        ("unknown_request", pick(item_request="?", item="?")),
        ("unknown_item", pick(item="?", item_request="r2", destination="s2")),
        ("template_item", pick(item="001")),
        ("wrong_product", pick(requested_product_code="002", qty=None)),
        ("no_quantity", pick(picked=None)),
        ("accepted", pick()),
        ("wrong_destination", pick(item_request="r2", sk_block="B", item="?")),
        ("wrong_block", pick(sk_block=None)),
        ("accepted", pick(destination="")),
        ("accepted", pick(item_request="r2")),
    ]
    verdicts_df = picking.validate_picks(
        spark,
        tables(**WAREHOUSE_TABLES, picks=[pick_row for _, pick_row in cases]),
        tmp_path,
    )
    expected = [(seq, verdict) for seq, (verdict, _) in enumerate(cases, 1)]
    assert rows(verdicts_df, "seq", "verdict") == expected
    rejected = [row for row in expected if row[1] != "accepted"]
    assert (
        read_output(spark, tmp_path / "validate_picks/quarantine", "seq", "reason")
        == rejected
    )


def test_verdicts_are_unchanged_when_container_picks_are_chunked(spread, tables):
    data = tables(**generate_edge_case_tables(seed=2))
    input_dfs = map(
        InputReader(spread, data).table,
        ("picks", "containers", "item_requests", "item_master"),
    )
    verdicts_df = check_picks(*input_dfs, part_rows=16).select(
        "seq", "container", "item_request", "verdict"
    )
    assert_matches_sql(verdicts_df, "validate_picks", data)


@pytest.mark.parametrize(
    "calls, repick_uses, quantity", [(1, "qty", 7), (2, "qty", 10), (2, "picked", 7)]
)
def test_repick_sets_quantity_from_configured_column(
    spark, tables, calls, repick_uses, quantity
):
    data = tables(**WAREHOUSE_TABLES, picks=[pick(express_checkout="1")] * calls)
    lines_df = picking.apply_picks(spark, data, repick_uses=repick_uses)
    assert rows(lines_df, "line_no", "qty", "requested_qty", "verified_qty") == [
        (1, quantity, 10, 7)
    ]


def test_resuming_from_snapshot_skips_applied_picks(spark, tables, tmp_path):
    picks = [pick(destination="s2", picker="first"), pick(item_request="r2", picked=3)]
    picking.apply_picks(spark, tables(**WAREHOUSE_TABLES, picks=picks[:1]), tmp_path)
    output_dir = tmp_path / "apply_picks"
    assert read_output(spark, output_dir / "containers", "destination", "picker") == [
        ("s2", "first")
    ]

    updated_data = tables(**WAREHOUSE_TABLES, picks=picks)
    snapshot = Locations(
        updated_data,
        containers=output_dir / "containers",
        container_lines=output_dir / "container_lines",
    )
    resumed_df = picking.apply_picks(spark, snapshot, posted=[output_dir / "verdicts"])
    assert rows(resumed_df, "line_no", "item_request_ref", "qty") == [
        (1, "r1", 7),
        (2, "r2", 3),
    ]


def test_free_containers_empties_only_listed_containers(spark, tables, tmp_path):
    in_use_fields = {
        "availability_status": "Picking",
        "picker": "someone",
        "container_lines": [{"item": "a"}],
    }
    data = tables(
        containers=[
            {"doc_name": "t1", **in_use_fields},
            {"doc_name": "t2", **in_use_fields},
        ]
    )
    containers_df = picking.free_containers(
        spark, data, tmp_path, names=["t1", "t1", "T2"]
    )
    assert rows(
        containers_df, "doc_name", "line_count", "availability_status", "picker"
    ) == [
        ("t1", 0, "Free", None),
        ("t2", 1, "Picking", "someone"),
    ]
    output_dir = tmp_path / "free_containers"
    assert read_output(spark, output_dir / "container_lines", "container") == [("t2",)]
    assert read_output(spark, output_dir / "unmatched", "doc_name") == [("T2",)]
    snapshot = Locations(
        containers=output_dir / "containers",
        container_lines=output_dir / "container_lines",
    )
    assert rows(picking.free_containers(spark, snapshot, names=["t1"])) == rows(
        containers_df
    )


def test_only_pending_requests_are_recategorized(spark, tables, tmp_path):
    pending_fields = {
        "product_code": "001",
        "picking_status": "Picking Requested",
        "tr_category": "old",
    }
    data = tables(
        item_requests=[
            {**pending_fields, "doc_name": "r1"},
            {**pending_fields, "doc_name": "r2", "picklist_name": ""},
            {**pending_fields, "doc_name": "r3", "product_code": "1"},
        ],
        input_files=make_file_lines(
            "category_updates", "code,category", "001,first", "001,last"
        ),
    )
    assert rows(picking.recategorize_requests(spark, data, tmp_path)) == [
        ("r1", "001", "old", "last")
    ]
    updated_rows = read_output(
        spark,
        tmp_path / "recategorize_requests/item_requests",
        "doc_name",
        "tr_category",
    )
    assert updated_rows == [("r1", "last"), ("r2", "old"), ("r3", "old")]


def test_truncated_order_is_quarantined_and_matches_no_request(spark, tables, tmp_path):
    template = '"{""x"":{},""k"":{""M"":{""itemRequest"":{""S"":""%s""}}}}",PLACED'
    # The last order is deliberately truncated.
    export_lines = make_file_lines(
        "order_export",
        "items,state",
        template % "r1",
        template % "r3",
        (template % "r2").replace("}}}}", "}"),
    )
    missing_df = picking.missing_item_requests(
        spark, tables(**WAREHOUSE_TABLES, input_files=export_lines), tmp_path
    )
    assert rows(missing_df, "doc_name") == [("r2",)]
    assert read_output(
        spark, tmp_path / "missing_item_requests/quarantine", "line_no", "reason"
    ) == [(4, "unreadable")]
