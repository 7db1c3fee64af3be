"""Atomic publishing of a job's outputs.

A job writes to a hidden staging directory and then renames it to `<out>/<job>`. Inputs are never modified
and nothing is overwritten, so restarts are idempotent: a job either finds its published outputs or
recomputes them from the same inputs.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, substr, to_json

from shelfledger.operators.joins import unlisted
from shelfledger.operators.unions import stacked
from shelfledger.session import run_concurrently, create_scratch_dir
from shelfledger.sources.filesystem import FileSystem

OutputPath = str | os.PathLike | None

SETTINGS_FILE = "_settings.json"

_DATAFRAME_NAMES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class JsonLinesOutput:
    """A JSON Lines output that preserves null fields.

    `verbatim` names a column of already serialized JSON, which is embedded without escaping.
    """

    rows: DataFrame
    verbatim: str | None = None

    def write(self, path: str) -> None:
        if self.verbatim is None:
            self.rows.write.json(path, ignoreNullFields=False)
            return
        other_fields = struct(
            *[name for name in self.rows.columns if name != self.verbatim]
        )
        json_suffix = substr(
            to_json(other_fields, {"ignoreNullFields": "false"}), lit(2)
        )
        self.rows.select(
            concat(lit(f'{{"{self.verbatim}":'), self.verbatim, lit(","), json_suffix)
        ).write.text(path)


@dataclass(frozen=True)
class CsvOutput:
    """A human-readable CSV output. `labels` maps the columns to write to their headers."""

    rows: DataFrame
    labels: Mapping[str, str]

    def write(self, path: str) -> None:
        renamed_df = self.rows.select(
            *[col(name).alias(label) for name, label in self.labels.items()]
        )
        renamed_df.write.options(**_CSV_WRITE_OPTIONS).csv(path)


@dataclass(frozen=True)
class ChunkedOutput:
    """A Parquet output with at most `rows_per_file` rows in each file."""

    rows: DataFrame
    rows_per_file: int

    def write(self, path: str) -> None:
        self.rows.write.option("maxRecordsPerFile", self.rows_per_file).parquet(path)


@dataclass(frozen=True)
class PartitionedOutput:
    """A Parquet output partitioned by `column`, with each file sorted by `order`."""

    rows: DataFrame
    column: str
    order: Sequence[str] = ()

    def write(self, path: str) -> None:
        rebalanced_df = self.rows.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *self.order
        )
        rebalanced_df.write.partitionBy(self.column).parquet(path)


class Writable(Protocol):
    def write(self, path: str) -> None: ...


Output = DataFrame | Writable


def outbox(
    requests: DataFrame,
    partition_by: Sequence[str],
    *sort_by: str,
    verbatim: str | None = "body",
) -> JsonLinesOutput:
    """Build an output of requests globally sorted in send order. Rows with equal `partition_by` values share a file."""
    return JsonLinesOutput(
        requests.repartitionByRange(*partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        ),
        verbatim,
    )


class Run:
    """Stages and publishes one job's outputs under `<out>/<name>`.

    Without `out`, outputs go to a scratch directory that lasts as long as the application. `settings` are
    stored with the outputs, so that a run with different settings is not mistaken for a restart. Malformed
    lines collected by the reader in the `inputs` setting are added to the `quarantine` output.
    """

    def __init__(
        self, spark: SparkSession, out: OutputPath, name: str, **settings: object
    ):
        root = resolve_output_root(spark, out)
        self.spark = spark
        self.folder = f"{root}/{name}"
        self._attempt = f"{root}/_attempt-{name}-{uuid.uuid4().hex}"
        self._files = FileSystem(spark)
        self._settings = (
            json.dumps(settings, default=setting_text, indent=2, sort_keys=True)
            if settings
            else None
        )
        self._schemas = {}
        self._broken_lines = getattr(settings.get("inputs"), "broken_lines", {})
        self.published = self._files.exists(self.folder)
        if self.published and self._settings:
            published_settings = self._files.read_text(self.path(SETTINGS_FILE))
            if published_settings != self._settings:
                raise FileExistsError(
                    f"{self.folder} was published with other settings: {published_settings}"
                )

    def path(self, output: str) -> str:
        return f"{self.folder}/{output}"

    def draft(self, output: str) -> str:
        """Return the staging path of an unpublished output."""
        return f"{self._attempt}/{output}"

    def _write(self, name: str, output: Output) -> None:
        path = self.draft(name)
        if isinstance(output, DataFrame):
            output.write.parquet(path)
            self._schemas[name] = output.schema
        else:
            output.write(path)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a table and read it back for deriving other outputs. The result is valid until `publish`."""
        self._write(name, df)
        return self.spark.read.schema(df.schema).parquet(self.draft(name))

    def adopt(self, name: str, source_dir: str) -> None:
        """Move a directory that this job has just written under the same root into staging as an output."""
        self._files.make_folder(self._attempt)
        self._files.rename(source_dir, self.draft(name))

    def write(self, **outputs: Output) -> None:
        """Write outputs to staging concurrently, without publishing them."""
        if "quarantine" in outputs:
            outputs["quarantine"] = stacked(
                outputs["quarantine"], *self._broken_lines.values()
            )
        run_concurrently(
            self.spark, lambda name: self._write(name, outputs[name]), outputs
        )

    def publish(self, **outputs: Output) -> None:
        """Write the remaining outputs and publish everything atomically."""
        self.write(**outputs)
        if self._broken_lines and "quarantine" not in self._schemas:
            self._write("quarantine", stacked(*self._broken_lines.values()))
        if self._settings:
            self._files.write_text(f"{self._attempt}/{SETTINGS_FILE}", self._settings)
        self._files.rename(self._attempt, self.folder)
        self.published = True

    def read(self, name: str) -> DataFrame:
        """Read a published Parquet table."""
        return self.spark.read.load(
            self.path(name), format="parquet", schema=self._schemas.get(name)
        )

    def read_csv(self, name: str, labels: Mapping[str, str]) -> DataFrame:
        """Read a published CSV output as string columns. Empty fields are read as null."""
        schema = ", ".join(f"{column} string" for column in labels)
        return self.spark.read.options(**_CSV_WRITE_OPTIONS).csv(
            self.path(name), schema, multiLine=True
        )


def setting_text(value: object) -> str:
    """Serialize a setting. DataFrame contents have no cheap fingerprint, so each instance gets a unique ID.

    A run therefore counts as a restart only with the same DataFrame object. To restart in a new application, pass paths.
    """
    return (
        _DATAFRAME_NAMES.setdefault(value, f"DataFrame {uuid.uuid4()}")
        if isinstance(value, DataFrame)
        else str(value)
    )


def resolve_output_root(spark: SparkSession, out: OutputPath) -> str:
    return create_scratch_dir(spark) if out is None else os.fspath(out).rstrip("/")


def exclude_posted_rows(
    df: DataFrame, posted_paths: Sequence[str], key: str
) -> DataFrame:
    """Drop rows whose key appears in any of the given outputs from earlier runs."""
    if not posted_paths:
        return df
    return unlisted(
        df, df.sparkSession.read.parquet(*map(os.fspath, posted_paths)), key
    )
