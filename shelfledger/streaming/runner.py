"""Shared streaming infrastructure: file sources, checkpointing and exactly-once publishing of micro-batches."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfledger.operators import kernels
from shelfledger.schemas import TABLE_SCHEMAS
from shelfledger.session import apply_default_settings, materialize, release
from shelfledger.sources.files import LINE_DIGEST_EXPR
from shelfledger.sources.filesystem import (
    FileSystem,
    count_input_files,
    hash_input_files,
)
from shelfledger.sources.increments import Increment, IncrementStore, IncrementalTable
from shelfledger.sources.inputs import DataLocation, InputReader, infer_table_format
from shelfledger.sources.lookups import LookupTable
from shelfledger.sources.outputs import ChunkedOutput, OutputPath, Run

# Process a backlog in several bounded micro-batches so that an interruption does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# State grows without bound when there is no watermark, so store it in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()

Publisher = Callable[[DataFrame, Increment], None]


class StreamJob:
    """A streaming job with its inputs and incremental tables. Its `settings` cannot change across restarts."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        out: OutputPath,
        name: str,
        every: str | None,
        **settings: object,
    ):
        self.spark = spark
        self.inputs = InputReader(spark, data)
        self.tables = IncrementStore(spark, out, name)
        self._prepared: dict[tuple[str, str], tuple[int, DataFrame]] = {}
        self._lookups: dict[tuple[str, ...], tuple[int, LookupTable]] = {}
        self._trigger = (
            {"availableNow": True} if every is None else {"processingTime": every}
        )
        if (
            settings
            and not (
                settings_run := Run(spark, self.tables.folder, "settings", **settings)
            ).published
        ):
            settings_run.publish()

    def source(self, table: str, file_kind: str | None = None) -> DataFrame:
        """Read a table as a stream, optionally filtering `input_files` to one `file_kind`.

        A directory is monitored for new files. A single file cannot grow and would be read as one batch,
        so its rows are first staged, unchanged, as several files in a directory.
        """
        if f"{file_kind}_files" in self.inputs.locations.elsewhere:
            raise ValueError(
                "a stream reads files through input_files; add them to it with land_files"
            )
        path = self.inputs.locations.source(table)
        if isinstance(path, DataFrame):
            if not path.isStreaming:
                raise ValueError(f"give {table} as a path or as a streaming DataFrame")
            return _filter_by_file_kind(path, file_kind)
        static_df = self.inputs.table(table)
        file_format = infer_table_format(path)
        if FileSystem(self.spark).is_file(path):
            backlog_run = Run(self.spark, self.tables.folder, f"backlog-{table}")
            if not backlog_run.published:
                backlog_df = _filter_by_file_kind(static_df, file_kind)
                backlog_run.publish(
                    rows=ChunkedOutput(
                        backlog_df, math.ceil(backlog_df.count() / BACKLOG_BATCHES)
                    )
                )
            path = backlog_run.path("rows")
            file_format = "parquet"
            static_df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self._files_per_batch(static_df)
        )
        return _filter_by_file_kind(
            reader.load(path, file_format, TABLE_SCHEMAS[table]), file_kind
        )

    def _files_per_batch(self, backlog_df: DataFrame) -> int:
        if "processingTime" in self._trigger:
            return MAX_FILES_PER_BATCH
        return min(
            math.ceil(count_input_files(backlog_df) / BACKLOG_BATCHES) or 1,
            MAX_FILES_PER_BATCH,
        )

    def prepared(
        self, table: str, transform: Callable[[DataFrame], DataFrame], variant: str = ""
    ) -> DataFrame:
        """Transform and cache a static input for per-batch lookups, rebuilding it only when its files change.

        `variant` distinguishes multiple cached transformations of the same table.
        """
        source_df = self.inputs.table(table)
        cache_key = (table, variant)
        version = hash_input_files(source_df)
        if cache_key in self._prepared and self._prepared[cache_key][0] != version:
            release(self._prepared.pop(cache_key)[1])
        if cache_key not in self._prepared:
            self._prepared[cache_key] = version, materialize(transform(source_df))
        return self._prepared[cache_key][1]

    def lookup(self, table: str, key: str, *columns: str) -> LookupTable:
        """Return columns of a static input as a lookup table bucketed by `key`, rebuilt only when its files change."""
        source_df = self.inputs.table(table)
        cache_key = (table, key, *columns)
        version = hash_input_files(source_df)
        if cache_key in self._lookups and self._lookups[cache_key][0] != version:
            self._lookups.pop(cache_key)[1].release()
        if cache_key not in self._lookups:
            self._lookups[cache_key] = version, LookupTable(
                source_df.select(key, *columns), key
            )
        return self._lookups[cache_key][1]

    def run(
        self,
        stream: DataFrame,
        publish_batch: Publisher,
        kept: Sequence[IncrementalTable],
        mode: str = "append",
        **side_outputs: DataFrame,
    ) -> None:
        """Call `publish_batch` with each micro-batch and the increment for its batch ID.

        The tables in `kept` are compacted as they grow. Each side output runs as a separate streaming query that
        appends to the Parquet directory of the same name.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            increment = self.tables.begin(batch_id)
            if increment.published:
                # The job stopped after publishing but before checkpointing. Only operator state needs rebuilding.
                batch_df.write.format("noop").mode("append").save()
            else:
                for table in kept:
                    self.tables.compact(table)
                publish_batch(batch_df, increment)

        output_dir = self.tables.folder
        writers = {
            "increments": stream.writeStream.outputMode(mode).foreachBatch(
                process_batch
            )
        }
        for name, df in side_outputs.items():
            writers[name] = df.writeStream.format("parquet").option(
                "path", f"{output_dir}/{name}"
            )
        with ExitStack() as stack:
            queries = []
            with _override_state_settings(self.spark):
                for name, writer in writers.items():
                    query = writer.trigger(**self._trigger).start(
                        checkpointLocation=f"{output_dir}/checkpoints/{name}"
                    )
                    stack.callback(query.stop)
                    queries.append(query)
            # Poll the queries in turn so that a failure in any of them is raised while the others are still running.
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    def keep_current(
        self, table: IncrementalTable, aggregates: DataFrame, **side_outputs: DataFrame
    ) -> DataFrame:
        """Run a streaming aggregation, upsert the groups updated by each micro-batch, and return the table."""

        def publish_batch(updates: DataFrame, increment: Increment) -> None:
            increment.publish(**{table.name: increment.upsert(updates)})

        self.run(aggregates, publish_batch, [table], "update", **side_outputs)
        return self.tables.read(table)


def deduplicate_stream(stream: DataFrame, key_expr: str) -> DataFrame:
    """Deduplicate a stream on the SQL expression `key_expr`. Keys never expire.

    Streaming deduplication shuffles every duplicate to the task that holds its state, so a map-side
    pass reduces duplicates before the shuffle.
    """
    keyed_df = stream.withColumn("_identity", expr(key_expr))
    return (
        keyed_df.mapInArrow(kernels.thin_copies, keyed_df.schema)
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )


def deduplicate_line_stream(lines: DataFrame) -> DataFrame:
    """Drop resent lines from a stream. The state store holds one digest per distinct line."""
    return deduplicate_stream(lines.select("seq", "line_text"), LINE_DIGEST_EXPR)


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store settings temporarily while queries start, which is when they copy the session config."""
    with _STREAM_START_LOCK:
        original_settings = {
            name: spark.conf.get(name, None) for name in STATE_STORE_SETTINGS
        }
        apply_default_settings(spark, STATE_STORE_SETTINGS)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _filter_by_file_kind(df: DataFrame, file_kind: str | None) -> DataFrame:
    return df if file_kind is None else df.filter(col("file_kind") == file_kind)
