"""Physical plan checks for scalability problems that results on small tables cannot reveal."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, spark_partition_id

from shelfledger.cli import discover_jobs
from shelfledger.jobs import corrections, pages
from shelfledger.operators.joins import lookup
from shelfledger.operators.matrix import matrix_cells
from shelfledger.operators.sequencing import with_group_row_number
from shelfledger.plans.picking import extract_ordered_requests
from shelfledger.session import apply_default_settings
from tests.support import assert_matches_sql, make_file_lines, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written inside the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


@pytest.fixture(scope="module")
def plan_lines(spread, tmp_path_factory):
    """Return the plan lines of every DataFrame any job writes or returns, in a session that treats no table as small."""
    data = write_tables(tmp_path_factory.mktemp("empty"), {})
    (inbox := Path(data, "inbox/issues")).mkdir(parents=True)
    (inbox / "a.csv").write_text('"two\nlines"')
    (inbox / "a.json").write_text('{"data": [1]}')
    pages.export_invoice_pages(spread, data, data)
    with written_plans() as plans, ThreadPoolExecutor(4) as pool:
        plans += list(
            pool.map(
                lambda job: get_executed_plan(job(spread, data)),
                discover_jobs().values(),
            )
        )
    assert len(plans) > 2 * len(discover_jobs())
    return {line for plan in plans for line in plan.splitlines()}


@pytest.mark.parametrize(
    "hazard",
    [
        pytest.param("CartesianProduct|NestedLoopJoin", id="a join without keys"),
        pytest.param("BroadcastExchange", id="a broadcast regardless of size"),
        pytest.param("BatchEvalPython", id="Python row by row"),
        pytest.param(
            r"windowspecdefinition\(([^,]* (ASC|DESC) NULLS|specifiedwindowframe)",
            id="a window on all rows",
        ),
    ],
)
def test_job_plans_avoid_unscalable_operators(plan_lines, hazard):
    assert [line for line in plan_lines if re.search(hazard, line)] == []


@pytest.mark.parametrize(
    ("job", "step", "most"),
    [
        ("replicate_tables", "FileScan .*attrs", 2),
        ("first_load_products", "Generate .*from_json", 1),
        ("apply_picks", "FileScan .*container_lines", 1),
    ],
)
def test_large_inputs_are_not_scanned_repeatedly(spark, small, job, step, most):
    with written_plans() as plans:
        discover_jobs()[job](spark, small)
    assert 0 < len(re.findall(step, "\n".join(plans))) <= most


def test_exported_request_names_are_not_broadcast(spark, tables):
    order = '{"k1": {"M": {"itemRequest": {"S": "r1"}}}}'.replace('"', '""')
    exports = make_file_lines("order_export", "lines,state", f'"{order}",CLOSED')
    data = tables(
        item_requests=[{"doc_name": "r1"}, {"doc_name": "r2"}], input_files=exports
    )
    with written_plans() as plans:
        assert [
            row.doc_name
            for row in discover_jobs()["missing_item_requests"](spark, data).collect()
        ] == ["r2"]
    [plan] = [plan for plan in plans if "LeftAnti" in plan]
    assert "Broadcast" not in plan


def test_audit_scan_pushes_down_time_filter_and_prunes_columns(spark, small):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(corrections.audit_candidates(session, small))
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "delivery_notes" in line
    ]
    assert (
        "GreaterThanOrEqual(creation,2023-03-19T18:30), LessThan(creation,2023-03-21T18:30)"
        in scan
    )
    assert scan.endswith("ReadSchema: struct<doc_name:string,creation:timestamp_ntz>")


@pytest.mark.parametrize(
    "job",
    ["variant_upload_waves", "customer_statement", "container_headers_after_picks"],
)
def test_order_dependent_results_are_deterministic_after_shuffle_output_loss(
    spread, small, job
):
    result_df = discover_jobs()[job](spread, small)
    result_df.collect()
    context = spread.sparkContext
    context._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        context.getConf().get("spark.executor.id")
    )
    assert_matches_sql(result_df, job, small)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, in a session with size thresholds scaled down to match."""
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session.range(0, 90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) as key"
    )


def get_largest_partition_fraction(df):
    # Hashing every column keeps the optimizer from pruning away the work under test.
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_splits_skewed_key_when_joining_aggregated_table(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_largest_partition_fraction(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert get_largest_partition_fraction(lookup(skewed, counts_df, "key")) < 1 / 10


def test_row_numbering_distributes_skewed_group_across_partitions(skewed):
    assert (
        get_largest_partition_fraction(with_group_row_number(skewed, "key", "id"))
        < 1 / 6
    )


def test_large_matrix_is_distributed_across_partitions(skewed):
    assert (
        get_largest_partition_fraction(
            matrix_cells(
                skewed.filter("key = 0 and id < 900"), "key", "id", tile_side=20
            )
        )
        < 1 / 10
    )


def test_requests_from_single_split_export_are_repartitioned(skewed):
    order_json = format_string('{"k1": {"M": {"itemRequest": {"S": "r%d"}}}}', "key")
    exports_df = (
        skewed.filter("id < 3000")
        .coalesce(1)
        .select(col("id").alias("seq"), order_json.alias("order_lines"))
    )
    assert (
        get_largest_partition_fraction(extract_ordered_requests(exports_df).accepted)
        < 1 / 10
    )
