"""Input locations and readers for each kind of job input."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfledger import schemas
from shelfledger.operators.rejects import Split
from shelfledger.operators.unions import stacked
from shelfledger.session import apply_default_settings
from shelfledger.sources import files, keyvalue
from shelfledger.sources.filesystem import FileSystem
from shelfledger.sources.outputs import setting_text

Source = str | os.PathLike | DataFrame
Records = Source | Sequence

_FORMAT_BY_EXTENSION = {".json": "json", ".jsonl": "json", ".orc": "orc"}


class Locations:
    """A root directory of `<table>.parquet` tables, with optional per-input overrides.

    An input is named after a table (`invoices`), a key-value table (`products`) or a file kind
    (`staff_files`). Its value is a path or a DataFrame, such as the result of `spark.sql` or
    `spark.read.jdbc`. Key-value tables default to `kv_export` and files to `input_files`.
    """

    def __init__(self, root: str | os.PathLike | None = None, **overrides: Source):
        self.root = None if root is None else os.fspath(root).rstrip("/")
        self.elsewhere = {
            name: source if isinstance(source, DataFrame) else os.fspath(source)
            for name, source in overrides.items()
        }
        unknown_inputs = self.elsewhere.keys() - schemas.INPUT_NAMES
        if unknown_inputs:
            raise ValueError(f"unknown inputs: {', '.join(sorted(unknown_inputs))}")

    @classmethod
    def of(cls, data: DataLocation) -> Locations:
        return data if isinstance(data, cls) else cls(data)

    def replacing(self, **overrides: Source | None) -> Locations:
        """Return a copy with the given overrides applied. None values are ignored."""
        non_null_overrides = {
            name: source for name, source in overrides.items() if source is not None
        }
        return Locations(self.root, **{**self.elsewhere, **non_null_overrides})

    def source(self, name: str) -> str | DataFrame:
        if name in self.elsewhere:
            return self.elsewhere[name]
        if self.root is None:
            raise ValueError(f"no location is given for {name}")
        return f"{self.root}/{name}.parquet"

    def __repr__(self) -> str:
        override_args = "".join(
            f", {name}={setting_text(self.elsewhere[name])!r}"
            for name in sorted(self.elsewhere)
        )
        return f"Locations({self.root!r}{override_args})"


DataLocation = str | os.PathLike | Locations


def infer_table_format(path: str) -> str:
    return _FORMAT_BY_EXTENSION.get(os.path.splitext(path.rstrip("/"))[1], "parquet")


class InputReader:
    """Reads inputs from their locations, always with an explicit schema.

    Raw CSV lines with malformed quoting are collected by file kind in `broken_lines`, for the job's quarantine.
    """

    def __init__(
        self, spark: SparkSession, data: DataLocation, **overrides: Source | None
    ):
        self.spark = apply_default_settings(spark)
        self.locations = Locations.of(data).replacing(**overrides)
        self.broken_lines: dict[str, DataFrame] = {}

    def __repr__(self) -> str:
        return repr(self.locations)

    def _read(self, name: str, layout: str) -> DataFrame:
        source = self.locations.source(name)
        if isinstance(source, DataFrame):
            return source
        return self.spark.read.load(
            source,
            format=infer_table_format(source),
            schema=schemas.TABLE_SCHEMAS[layout],
        )

    def _stored_columns(self, name: str) -> list[str]:
        source = self.locations.source(name)
        return (
            source
            if isinstance(source, DataFrame)
            else self.spark.read.load(source, infer_table_format(source))
        ).columns

    def table(self, name: str) -> DataFrame:
        """Read a table as Parquet, or as ORC or JSON Lines if its file extension indicates so."""
        return self._read(name, name)

    def query(self, sql: str, parameters: Mapping[str, object]) -> DataFrame:
        """Run a SQL query over the input tables, referenced either by name or through `identifier(:name)`.

        Parameters are bound as values, which prevents SQL injection. The tables are scoped to the query, and it
        runs as a subquery, so any statement that would modify data is a syntax error.
        """
        referenced_names = {
            *re.findall(r"\w+", sql.lower()),
            *(str(value).lower() for value in parameters.values()),
        }
        tables = {
            name: self.table(name)
            for name in schemas.TABLE_SCHEMAS
            if name in referenced_names and self.has(name)
        }
        ctes = ", ".join(f"{name} as (select * from {{{name}}})" for name in tables)
        statement = f"select * from (\n{sql.rstrip().removesuffix(';')}\n)"
        if tables:
            statement = f"with {ctes} {statement.replace('{', '{{').replace('}', '}}')}"
        return self.spark.sql(statement, args=dict(parameters), **tables)

    def has(self, name: str) -> bool:
        """Return whether an input has an override or exists under the root directory."""
        if name in self.locations.elsewhere:
            return True
        return self.locations.root is not None and FileSystem(self.spark).exists(
            self.locations.source(name)
        )

    def catalog_source(self, name: str) -> DataFrame:
        """Read one of the analytical tables unioned into `catalog_sources`."""
        return self.table("catalog_sources").filter(col("source_table") == name)

    def snapshot(self, table: str) -> DataFrame:
        """Read the live items of a key-value table, leaving their attributes serialized."""
        export = self._read(
            table if table in self.locations.elsewhere else "kv_export", "kv_export"
        )
        return export.filter(f"env = '{keyvalue.LIVE_ENV}'").filter(
            col("table_name") == table
        )

    def items(self, table: str) -> DataFrame:
        """Read the live items of a key-value table, with a typed column per attribute."""
        return keyvalue.with_attributes(self.snapshot(table), table)

    def containers(self) -> tuple[DataFrame, DataFrame]:
        """Read container headers and lines, whether the lines are nested or in a separate table."""
        containers_df = self.table("containers")
        if "container_lines" in self.locations.elsewhere:
            lines = self.table("container_lines")
        elif "container_lines" not in self._stored_columns("containers"):
            raise ValueError(
                "these containers have no nested lines; give container_lines as an input too"
            )
        else:
            exploded = containers_df.selectExpr(
                "doc_name", "posexplode(container_lines) as (place, line)"
            )
            lines = exploded.selectExpr(
                "doc_name as container", "place + 1 as line_no", "line.*"
            )
        return containers_df.drop("container_lines"), lines

    def lines(self, kind: str, override: Source | None = None) -> DataFrame:
        """Read the lines of all files of a kind, from either the raw files or the `input_files` landing table."""
        source = (
            self.locations.elsewhere.get(f"{kind}_files")
            if override is None
            else override
        )
        if source is None:
            return (
                self.table("input_files")
                .filter(col("file_kind") == kind)
                .drop("file_kind")
            )
        if isinstance(source, DataFrame):
            return source
        if kind not in schemas.CSV_KINDS:
            return files.read_lines(self.spark, os.fspath(source))
        lines, malformed_lines = files.read_csv_lines(self.spark, os.fspath(source))
        if count := malformed_lines.count():
            logging.getLogger(__name__).warning(
                "%d lines of %s have broken quoting and are set aside", count, source
            )
            self.broken_lines[kind] = malformed_lines
        return lines

    def new_products(self) -> Split:
        """Return the products parsed from the JSON documents, along with the malformed documents."""
        source = self.locations.elsewhere.get("new_products_files")
        schema = schemas.JSON_LINES_SCHEMAS["new_products"]
        if isinstance(source, str):
            return files.read_array_records(self.spark, source, "data", schema)
        return files.parse_json_array_records(
            self.lines("new_products"), "data", schema
        )

    def records(self, kind: str, override: Records | None = None) -> DataFrame:
        """Parse the CSV files of a kind. `override` replaces the configured source with a path or a list of records."""
        columns = (
            schemas.HEADER_CSV_COLUMNS.get(kind) or schemas.POSITIONAL_CSV_COLUMNS[kind]
        )
        if isinstance(override, (list, tuple)):
            return files.worklist(self.spark, override, columns)
        parse = (
            files.csv_by_header
            if kind in schemas.HEADER_CSV_COLUMNS
            else files.csv_by_position
        )
        return parse(self.lines(kind, override), columns)

    def all_records(self, kind: str) -> DataFrame:
        """Like `records`, plus malformed lines (`line_text` set, fields null) for jobs that handle them directly."""
        records = self.records(kind).withColumn("line_text", lit(None).cast("string"))
        return (
            stacked(records, self.broken_lines.pop(kind).drop("reason"))
            if kind in self.broken_lines
            else records
        )
