"""Test helpers for building small input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.expected_results import expected_sql
from shelfledger.plans.prices import PURCHASE_PRICE_LIST, RETAIL_PRICE_LIST
from shelfledger.schemas import JSON_LINES_SCHEMAS, TABLE_SCHEMAS
from shelfledger.sources.filesystem import FileSystem

STORED_TABLES = [name for name in TABLE_SCHEMAS if name != "container_lines"]

# Inside the audit window and before the repricing cutoff.
IN_WINDOW_TIMESTAMP = "2023-03-20 06:00:00"

# Minimal reference data required for a pick to pass validation.
WAREHOUSE_TABLES = {
    "containers": [{"doc_name": "tote", "destination": ""}],
    "item_requests": [
        {"doc_name": "r1", "destination": "s1"},
        {"doc_name": "r2", "destination": "s2"},
    ],
    "item_master": [
        {"item_code": "001-10", "variant_of": "001"},
        {"item_code": "001", "has_variants": 1},
    ],
}

_COLUMN_DEFAULTS = {
    "invoices": {"creation": IN_WINDOW_TIMESTAMP, "docstatus": 1, "is_return": 0},
    "invoice_lines": {"idx": 1},
    "delivery_notes": {
        "creation": IN_WINDOW_TIMESTAMP,
        "docstatus": 1,
        "recon_completed": [],
        "note_lines": [],
    },
    "item_master": {"has_variants": 0},
    "item_requests": {"creation": IN_WINDOW_TIMESTAMP},
    "picks": {"picked_at": IN_WINDOW_TIMESTAMP},
    "containers": {"container_lines": []},
    "kv_export": {"env": "live", "range_key": ""},
}


@cache
def _get_arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def _coerce_value(value, dtype):
    if value is None:
        return None
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(str(value))
    if pa.types.is_list(dtype):
        return [_coerce_value(element, dtype.value_type) for element in value]
    if pa.types.is_struct(dtype):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in dtype
        }
    return value


def write_table(path, table, rows):
    """Write dict rows to Parquet, auto-incrementing omitted numeric IDs and coercing decimals and timestamps."""
    schema = _get_arrow_schema(table)
    assert all(row.keys() <= set(schema.names) for row in rows)
    records = [
        {
            "seq": n,
            "line_id": n,
            "price_id": n,
            **_COLUMN_DEFAULTS.get(table, {}),
            **row,
        }
        for n, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_coerce_value(row, pa.struct(schema)) for row in records], schema
        ),
        path,
    )


def write_tables(data_dir, rows_by_table):
    assert rows_by_table.keys() <= set(STORED_TABLES)
    for table in STORED_TABLES:
        write_table(
            Path(data_dir) / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def frame(spark, records, layout):
    schema = to_arrow_schema(StructType.fromDDL(layout))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema)
    )


def make_file_lines(kind, *lines, name="a"):
    """Build the `input_files` rows for one file. `lines` must include the header, if there is one."""
    suffix = (
        "log" if kind == "run_log" else "jsonl" if kind in JSON_LINES_SCHEMAS else "csv"
    )
    return [
        {
            "file_kind": kind,
            "file_path": f"{kind}/{name}.{suffix}",
            "line_no": n,
            "line_text": line if isinstance(line, str) else json.dumps(line),
        }
        for n, line in enumerate(lines, 1)
    ]


def tagged(value):
    if value is None:
        return {"NULL": True}
    if isinstance(value, bool):
        return {"BOOL": value}
    if isinstance(value, str):
        return {"S": value}
    if isinstance(value, list):
        return {"L": [tagged(element) for element in value]}
    if isinstance(value, dict):
        return {"M": {name: tagged(member) for name, member in value.items()}}
    return {"N": str(value)}


def item(table, hash_key, range_key="", env="live", **attributes):
    """Build a `kv_export` row."""
    attrs = json.dumps(tagged(attributes)["M"])
    return {
        "env": env,
        "table_name": table,
        "hash_key": hash_key,
        "range_key": range_key,
        "attrs": attrs,
    }


def alias(product_key, name="name", **columns):
    """Build a `catalog_sources` row for one product."""
    return {
        "source_table": "alias_info",
        "alias": product_key,
        "alias_name": name,
        **columns,
    }


def barcode(product_code, product_key, bundle_qty, *mrps):
    """Build the `catalog_sources` rows for one barcode and its variants."""
    details = {
        "source_table": "product_details",
        "product_code": product_code,
        "product_identifier": product_key,
        "spa_bundle": bundle_qty,
    }
    stock = {
        "source_table": "stock_warehouse",
        "product_code": product_code,
        "category": "any",
    }
    return [details, *({**stock, "mrp": mrp} for mrp in mrps)]


def line(parent, qty, rate, retail_rate=15, item_code="tea", **columns):
    """Build an `invoice_lines` row."""
    return {
        "parent": parent,
        "item_code": item_code,
        "qty": qty,
        "rate": rate,
        "retail_rate": retail_rate,
        **columns,
    }


def make_price_rows(item_code, purchase_rate, retail_rate, customer=None):
    """Build the `price_list` rows for one item, skipping any rate that is None."""
    return [
        {
            "item_code": item_code,
            "list_name": name,
            "customer_name": customer,
            "rate": rate,
        }
        for name, rate in (
            (PURCHASE_PRICE_LIST, purchase_rate),
            (RETAIL_PRICE_LIST, retail_rate),
        )
        if rate is not None
    ]


def make_bin_row(item_code, quantity, warehouse="PICK-A", **buckets):
    """Build a `bins` row."""
    name = f"{warehouse}/{item_code}"
    return {
        "doc_name": name,
        "warehouse": warehouse,
        "item_code": item_code,
        "sk_in_shelf": quantity,
        **buckets,
    }


def make_voucher(name, legs, items):
    """Build a stock voucher. Each leg is an operator followed by a field name, e.g. '+sk_picked'."""
    return {
        "voucher_type": "Transfer",
        "voucher_doc": name,
        "warehouse": "PICK-A",
        "legs": [{"operation": leg[0], "field": leg[1:]} for leg in legs],
        "items": [{"item_code": code, "qty": qty} for code, qty in items],
    }


def pick(**overrides):
    """Build a `picks` row whose default values are valid against `WAREHOUSE_TABLES`."""
    defaults = {
        "container": "tote",
        "item": "001-10",
        "requested_product_code": "001",
        "qty": 10,
        "picked": 7,
    }
    return {
        **defaults,
        "item_request": "r1",
        "destination": "s1",
        "sk_block": "A",
        **overrides,
    }


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(member) for member in value.values())
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return value.normalize() + 0 if isinstance(value, Decimal) else value


def _sort_key(row):
    return [
        (value is not None, value if isinstance(value, (int, Decimal)) else str(value))
        for value in row
    ]


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*[_normalize_value(column.to_pylist()) for column in table.columns]),
        key=_sort_key,
    )


def read_output(spark, path, *columns):
    """Read a published table as sorted tuples."""
    return rows(spark.read.parquet(str(path)), *columns)


def snapshot(spark, path):
    """Read a published key-value snapshot as a dict of attributes by hash key."""
    return {
        key: attrs and json.loads(attrs)
        for key, attrs in read_output(spark, path, "hash_key", "attrs")
    }


def read_json_output(path):
    """Read a JSON Lines output directory as a list of parsed records."""
    return [
        json.loads(line)
        for part in sorted(Path(path).glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in STORED_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that two tables are equal ignoring row order, with a tolerance for floating-point columns only."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def split_float_columns(table):
        records = table.to_pylist()
        float_values = [
            [record.pop(name) for name in float_columns] for record in records
        ]
        return sorted(
            zip(map(_normalize_value, records), float_values),
            key=lambda pair: _sort_key(pair[0]),
        )

    actual_rows = split_float_columns(actual)
    expected_rows = split_float_columns(expected)
    assert [exact for exact, _ in actual_rows] == [exact for exact, _ in expected_rows]
    for (row, values), (_, expected_values) in zip(actual_rows, expected_rows):
        for value, expected_value in zip(values, expected_values):
            assert (value is None) == (expected_value is None), row
            assert value is None or math.isclose(
                value, expected_value, rel_tol=1e-8, abs_tol=1e-7
            ), row


def assert_matches_sql(result, job_name, data_dir):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    assert_same_table(
        table, connect_duckdb(data_dir).sql(expected_sql(job_name)).to_arrow_table()
    )


def assert_converged_clusters(
    assignments, expected_rows, cluster_size=25, tolerance=0.01
):
    """Assert that each group has a converged, compact k-means clustering.

    Each assignment is a tuple of (group, x, y, cluster, centroid x, centroid y).
    """
    assert len(assignments) == expected_rows
    for group in {row[0] for row in assignments}:
        points, labels, centroids = (
            np.array([extract(row) for row in assignments if row[0] == group])
            for extract in (
                lambda r: complex(*r[1:3]),
                lambda r: r[3],
                lambda r: complex(*r[4:]),
            )
        )
        k = min(math.ceil(len(points) / cluster_size), len(set(points)))
        assert set(labels) == set(range(k))
        means = np.array([points[labels == label].mean() for label in range(k)])
        assert np.allclose(centroids, means[labels])
        distances = abs(points - centroids)
        assert (distances <= abs(points[:, None] - means).min(axis=1) + tolerance).all()
        assert (
            k < 4
            or (distances**2).sum() <= (abs(points - points.mean()) ** 2).sum() / 2
        )


@contextmanager
def crash_at_publishing(name, after=False):
    """Inject a failure just before a job publishes the named run or increment, or just after if `after` is set."""
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        should_fail = target.endswith(f"/{name}")
        if after or not should_fail:
            original_rename(fs, source, target)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(FileSystem, "rename", failing_rename), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
