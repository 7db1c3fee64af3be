"""Jobs that operate on entire key-value tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, to_json

from shelfledger import defaults
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.hash_tree import LEAF_ROWS
from shelfledger.operators.joins import listed
from shelfledger.operators.unions import stacked
from shelfledger.plans import invoices, keyed_tables
from shelfledger.schemas import NATURAL_KEYS
from shelfledger.session import materialize
from shelfledger.sources import bucketing
from shelfledger.sources.editions import KeyedTable
from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.inputs import DataLocation, InputReader
from shelfledger.sources.keyvalue import LIVE_ENV
from shelfledger.sources.outputs import OutputPath, Run, outbox, resolve_output_root

STAGING_ENV = "staging"

# Key columns of each bucketed table: the hash key, followed by any range keys.
INVOICE_KEYS = {"invoices": ["doc_name"], "invoice_lines": ["parent", "idx", "line_id"]}


def _load_environment(inputs: InputReader, environment: str) -> DataFrame:
    return inputs.table("kv_export").filter(col("env") == environment)


def replicate_tables(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    source: str = LIVE_ENV,
    destination: str = STAGING_ENV,
    exclude: Sequence[str] = ("store_prices",),
) -> DataFrame:
    """Upsert source items into every table that exists in the destination environment; return the destination.

    All pending tables are copied in a single join. Each is then published separately as `table-<name>`, with its
    updated `snapshot` and `counts` of rows read and written, so an interrupted run resumes with the pending tables.
    Excluded tables are left unchanged.
    """
    inputs = InputReader(spark, data)
    fs = FileSystem(spark)
    job_dir = f"{resolve_output_root(spark, out)}/replicate_tables"

    def create_table_run(table: str) -> Run:
        settings = {
            "inputs": inputs,
            "source": source,
            "destination": destination,
            "excluded": table in exclude,
        }
        return Run(spark, job_dir, f"table-{quote(table, safe='')}", **settings)

    completed_tables = [
        unquote(name.removeprefix("table-"))
        for name in fs.children(job_dir)
        if name.startswith("table-")
    ]
    runs = [create_table_run(table) for table in completed_tables]
    destination_items = _load_environment(inputs, destination).filter(
        ~col("table_name").isin(completed_tables)
    )
    source_items = listed(
        _load_environment(inputs, source).filter(~col("table_name").isin(*exclude)),
        destination_items,
        "table_name",
    )
    replicated = keyed_tables.replicate(source_items, destination_items).withColumn(
        "env", lit(destination)
    )

    # Hex-encode table names so they are always safe to use as partition directory names.
    attempt_dir = f"{job_dir}/_attempt-{uuid.uuid4().hex}"
    partition_col = concat(lit("x"), F.hex("table_name"))
    replicated.withColumn("part", partition_col).write.partitionBy("part").parquet(
        f"{attempt_dir}/snapshot"
    )
    counts = keyed_tables.copy_counts(
        spark.read.schema(replicated.schema).parquet(f"{attempt_dir}/snapshot")
    )
    counts.withColumn("part", partition_col).write.partitionBy("part").parquet(
        f"{attempt_dir}/counts"
    )
    for partition_dir in fs.children(f"{attempt_dir}/counts"):
        if partition_dir.startswith("part=x"):
            runs.append(
                run := create_table_run(
                    bytes.fromhex(partition_dir.removeprefix("part=x")).decode()
                )
            )
            for output in ("snapshot", "counts"):
                run.adopt(output, f"{attempt_dir}/{output}/{partition_dir}")
            run.publish()
    schema = "table_name string, hash_key string, range_key string, attrs string, action string"
    return spark.read.schema(schema).parquet(*[run.path("snapshot") for run in runs])


def replication_write_batches(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    source: str = LIVE_ENV,
    destination: str = STAGING_ENV,
    exclude: Sequence[str] = ("store_prices",),
    batch_size: int = defaults.WRITE_BATCH_SIZE,
    put_equal: bool = False,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Build batched put requests that give the same result as `replicate_tables`, writing only new or changed items.

    Hash trees identify the key ranges (about `leaf_rows` items each) that differ between environments, and only those
    ranges are joined. With `put_equal`, unchanged items are written too. Publishes the `items` to write, one request
    per batch as JSON Lines in `outbox`, and per-table `counts`. Nothing is sent or deleted.
    """
    inputs = InputReader(spark, data)
    settings = {
        "source": source,
        "destination": destination,
        "exclude": exclude,
        "batch_size": batch_size,
    }
    run = Run(
        spark,
        out,
        "replication_write_batches",
        inputs=inputs,
        put_equal=put_equal,
        **settings,
    )
    if not run.published:
        is_included = ~col("table_name").isin(*exclude)
        destination_items = _load_environment(inputs, destination).filter(is_included)
        tables = materialize(destination_items.select("table_name").distinct())
        source_items = (
            _load_environment(inputs, source)
            .filter(is_included)
            .join(tables, "table_name", "left_semi")
        )
        if put_equal:
            puts = compared = materialize(
                keyed_tables.compare_items(source_items, destination_items)
            )
            source_counts = compared.groupBy("table_name").agg(
                expr("count(*) as items_read")
            )
        else:
            *mismatched_ranges, source_counts = keyed_tables.find_mismatched_ranges(
                source_items, destination_items, leaf_rows
            )
            compared = materialize(keyed_tables.compare_items(*mismatched_ranges))
            puts = compared.filter("not equal")
        items = run.save("items", keyed_tables.assign_write_batches(puts, batch_size))
        run.publish(
            outbox=outbox(
                keyed_tables.build_put_requests(items),
                ["table_name", "batch_no"],
                verbatim=None,
            ),
            counts=keyed_tables.summarize_writes(
                tables, source_counts, compared, items
            ),
        )
    return run.read("items")


def sync_stored_tables(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    source: str = LIVE_ENV,
    destination: str = STAGING_ENV,
    exclude: Sequence[str] = ("store_prices",),
    delete: bool = False,
) -> DataFrame:
    """Sync the stored destination from the source, reading only buckets whose digests differ; return the changes.

    Each environment is a `KeyedTable` at `<out>/<environment>`, which other jobs may update between runs. A missing
    one is initialized from the export with the latest item per key, for the destination's tables not in `exclude`.
    Destination-only items are kept unless `delete` is set. No rows are read if the environments are already in sync.
    """
    inputs = InputReader(spark, data)
    output_root = resolve_output_root(spark, out)
    key_cols = ["hash_key", "table_name", "range_key"]

    def get_or_create_table(environment: str) -> KeyedTable:
        if (
            table := KeyedTable(spark, f"{output_root}/{quote(environment, safe='')}")
        ).exists:
            return table
        destination_items = _load_environment(inputs, destination).filter(
            ~col("table_name").isin(*exclude)
        )
        items = listed(
            _load_environment(inputs, environment), destination_items, "table_name"
        )
        return table.create(
            keep_last(items.select(*key_cols, "attrs", "seq"), key_cols).drop("seq"),
            key_cols,
        )

    changes = get_or_create_table(destination).sync_from(
        get_or_create_table(source), delete
    )
    return changes.selectExpr(
        "table_name",
        "hash_key",
        "range_key",
        "action",
        "old.attrs as old_attrs",
        "new.attrs as new_attrs",
    )


def environment_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the drift between staging and live for each key-value table."""
    inputs = InputReader(spark, data)
    return keyed_tables.summarize_drift(
        _load_environment(inputs, LIVE_ENV), _load_environment(inputs, STAGING_ENV)
    )


def unwrap_typed_attributes(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Flatten a key-value export into one row per attribute value, without requiring a schema.

    The export may be Parquet or JSON Lines. Publishes `values`, and malformed items in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "unwrap_typed_attributes", inputs=inputs)
    if not run.published:
        values, malformed = keyed_tables.flatten_attributes(inputs.table("kv_export"))
        run.publish(values=values, quarantine=malformed)
    return run.read("values")


def write_keyed_table(
    spark: SparkSession, data: DataLocation, out: OutputPath = None
) -> DataFrame:
    """Write invoice lines with hash key `parent` and range key `idx`, and read the table back.

    Publishes `table` after validating its keys, and lines dropped by key deduplication in `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "write_keyed_table", inputs=inputs)
    if not run.published:
        key_cols = ["parent", "idx"]
        table, rejected = keyed_tables.build_keyed_table(
            inputs.table("invoice_lines"), key_cols, version="line_id"
        )
        if not keyed_tables.find_key_violations(
            run.save("table", table), key_cols
        ).isEmpty():
            raise ValueError(
                f"the written table has null or repeated values of {key_cols}"
            )
        run.publish(quarantine=rejected)
    return run.read("table").select(
        "parent", "idx", "line_id", "item_code", "qty", "rate", "displaced"
    )


def store_bucketed_invoices(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    bucket_rows: int = bucketing.BUCKET_ROWS,
) -> DataFrame:
    """Write invoices and their lines co-bucketed by invoice; return per-invoice summaries computed without a shuffle.

    Publishes `invoices` and `invoice_lines` in buckets of about `bucket_rows` rows, each with an overflow table for
    skewed invoices that would fill a bucket. Use `sources.bucketing.register_bucketed_table` to register them in
    any session's catalog.
    """
    inputs = InputReader(spark, data)
    run = Run(
        spark, out, "store_bucketed_invoices", inputs=inputs, bucket_rows=bucket_rows
    )
    if not run.published:
        table_specs = {
            name: (inputs.table(name), key_cols)
            for name, key_cols in INVOICE_KEYS.items()
        }
        bucketing.write_cobucketed_tables(run, bucket_rows, **table_specs)
        run.publish()
    bucketed_tables = [
        bucketing.register_bucketed_table(spark, run.folder, name, key_cols)
        for name, key_cols in INVOICE_KEYS.items()
    ]
    return bucketing.apply_per_key(invoices.document_summaries, *bucketed_tables)


def validate_table_keys(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find null or duplicate natural keys in the input tables and return each key as JSON.

    Duplicate picks and line numbers are expected and handled. However, jobs assume one bin per warehouse
    and item, and one key-value item per key.
    """
    inputs = InputReader(spark, data)

    def find_violations(table: str, key_cols: Sequence[str]) -> DataFrame:
        key_json = to_json(struct(*key_cols), {"ignoreNullFields": "false"})
        return keyed_tables.find_key_violations(inputs.table(table), key_cols).select(
            lit(table), key_json, "rows"
        )

    return stacked(
        *[
            find_violations(*entry).toDF("table_name", "row_key", "row_count")
            for entry in NATURAL_KEYS.items()
        ]
    )
