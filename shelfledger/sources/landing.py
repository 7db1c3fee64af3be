"""Ingestion of raw files from an inbox directory into `input_files`.

Each line is one record, with two exceptions: a `.csv` record can span lines within a quoted field, and the records
of a `.json` file are the elements of its `data` array. Empty lines between records are skipped. Any file may be
compressed, with a `.gz` or `.bz2` suffix.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    split,
    try_element_at,
    when,
)

from shelfledger.functions.text import minify_json
from shelfledger.operators.joins import lookup, unlisted
from shelfledger.operators.sequencing import with_row_number
from shelfledger.operators.unions import stacked
from shelfledger.schemas import FILE_KINDS, TABLE_SCHEMAS
from shelfledger.session import run_concurrently, apply_default_settings, materialize
from shelfledger.sources.documents import extract_array_elements, scan_json_chunks
from shelfledger.sources.files import (
    BROKEN_QUOTING,
    number_lines,
    scan_lines,
    strip_carriage_return,
)
from shelfledger.sources.increments import IncrementStore, IncrementalTable
from shelfledger.sources.outputs import OutputPath
from shelfledger.sources.quoting import merge_multiline_records

_RECORD_SCHEMA = "seq bigint, file_kind string, file_path string, line_no int, record_no bigint, record_text string"

LINES_TABLE = IncrementalTable("input_files", TABLE_SCHEMAS["input_files"])
RECORDS_TABLE = IncrementalTable("records", f"{_RECORD_SCHEMA}, reason string")
FILES_TABLE = IncrementalTable(
    "files",
    "file_path string, last_seq bigint, records_read bigint, records_landed bigint, records_quarantined bigint",
)

# The JSON field that holds a document's array of records.
RECORD_ARRAY_FIELD = "data"

_CSV_FILE_PATTERN = r"\.csv(\.gz|\.bz2)?\z"
_JSON_FILE_PATTERN = r"\.json(\.gz|\.bz2)?\z"


def land_files(
    spark: SparkSession,
    inbox: str | os.PathLike,
    out: str | os.PathLike,
    max_record_lines: int = 0,
) -> str:
    """Append the records from new files in `<inbox>/<kind>` after all existing ones, and return the table's path."""
    return ingest_new_files(spark, inbox, out, max_record_lines).pattern(LINES_TABLE)


def ingest_new_files(
    spark: SparkSession,
    inbox: str | os.PathLike,
    out: OutputPath,
    max_record_lines: int = 0,
) -> IncrementStore:
    """Publish the inbox's new files as one increment of `records`, `input_files`, `quarantine` and `files`.

    Files are identified by path and ingested once, so they must be complete on arrival; zero-byte files are treated
    as not yet arrived. In `input_files`, each JSON array element is wrapped in its own single-record document.
    A CSV quote left open beyond a nonzero `max_record_lines` is treated as malformed; see `merge_multiline_records`.
    """
    store, inbox = IncrementStore(
        apply_default_settings(spark), out, "land_files"
    ), os.fspath(inbox)
    landed = store.read(FILES_TABLE)
    increment = store.begin()
    last_seq = landed.selectExpr("coalesce(max(last_seq), 0)").first()[0]
    readers = partial(_lines, max_record_lines=max_record_lines), _read_json_elements
    entries = materialize(
        stacked(
            *run_concurrently(
                spark, lambda reader: reader(spark, inbox, landed), readers
            )
        )
    )
    records = increment.save(
        RECORDS_TABLE.name, _number_records(entries.filter("is_record"), last_seq)
    )

    document = concat(lit(f'{{"{RECORD_ARRAY_FIELD}":['), "record_text", lit("]}"))
    line_text = when(col("file_path").rlike(_JSON_FILE_PATTERN), document).otherwise(
        col("record_text")
    )
    lines = records.filter("reason is null").withColumn("line_text", line_text)
    increment.publish(
        input_files=lines.select(
            "seq", "file_kind", "file_path", "line_no", "line_text"
        ),
        quarantine=records.filter("reason is not null"),
        files=_reconcile_file_counts(entries, records),
    )
    return store


def _lines(
    spark: SparkSession, inbox: str, landed: DataFrame, max_record_lines: int
) -> DataFrame:
    raw_lines = scan_lines(
        spark, inbox, ~col("_metadata.file_name").rlike(_JSON_FILE_PATTERN)
    )
    lines = number_lines(unlisted(raw_lines, landed, "file_path"))
    is_csv = col("file_path").rlike(_CSV_FILE_PATTERN)
    records = stacked(
        merge_multiline_records(lines.filter(is_csv), max_record_lines),
        lines.filter(~is_csv),
    )
    return strip_carriage_return(records).selectExpr(
        "file_path",
        "seq as place",
        "line_no",
        "line_text as record_text",
        f"if(broken, '{BROKEN_QUOTING}', null) as reason",
        "line_text != '' as is_record",
    )


def _read_json_elements(
    spark: SparkSession, inbox: str, landed: DataFrame
) -> DataFrame:
    """Return a row per array element, plus a row per document that counts as a record only if it is malformed."""
    chunks = scan_json_chunks(spark, inbox, pathGlobFilter="*.{json,json.gz,json.bz2}")
    file_statuses, elements = extract_array_elements(
        chunks, RECORD_ARRAY_FIELD, several=False, skip=landed
    )
    reason = "case when not valid then 'unreadable' when not has_array then 'no_records' end as reason"
    minified = elements.select(
        "file_path", "place", minify_json("element").alias("record_text")
    )
    return stacked(
        file_statuses.selectExpr(
            "file_path", "-1L as place", reason, "not has_array as is_record"
        ),
        minified.withColumn("is_record", lit(True)),
    )


def _number_records(records: DataFrame, last_seq: int) -> DataFrame:
    """Number records globally and per file. `file_kind` is the nearest directory named after a known kind."""
    ordered = with_row_number(records, ["file_path", "place"])
    file_offsets = ordered.groupBy("file_path").agg(F.min("position").alias("first"))
    kind_segments = F.filter(
        split("file_path", "/"), lambda segment: segment.isin(*sorted(FILE_KINDS))
    )
    kind = coalesce(
        try_element_at(kind_segments, lit(-1)), expr("split_part(file_path, '/', -2)")
    )
    return lookup(
        ordered, file_offsets.withColumn("file_kind", kind), "file_path"
    ).selectExpr(
        f"position + {last_seq + 1:d} as seq",
        "file_kind",
        "file_path",
        "coalesce(line_no, int(position - first + 1)) as line_no",
        "position - first + 1 as record_no",
        "record_text",
        "reason",
    )


def _reconcile_file_counts(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the counts of records read and written per file. Any mismatch fails the run."""
    read_counts = entries.groupBy("file_path").agg(expr("count_if(is_record) as read"))
    written_counts = records.groupBy("file_path").agg(
        expr("max(seq) as last_seq"),
        expr("count(*) as written"),
        expr("count(reason) as broken"),
    )
    mismatch_error = (
        "raise_error(concat('the records of ', file_path, ' do not add up'))"
    )
    return (
        read_counts.join(written_counts, "file_path", "left")
        .fillna(0, ["written", "broken"])
        .selectExpr(
            "file_path",
            "last_seq",
            f"if(read = written, read, {mismatch_error}) as records_read",
            "written - broken as records_landed",
            "broken as records_quarantined",
        )
    )
