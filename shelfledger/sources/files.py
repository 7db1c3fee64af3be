"""Readers for control files, exports and logs.

Every file is first read as *lines*: `seq` (input order across all files), `file_path`, `line_no` and
`line_text`. Records are parsed from those lines, so each keeps its lineage and last-write-wins ordering
does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    min_by,
    parse_json,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from shelfledger.functions.columns import optimizer_barrier, null_if_empty
from shelfledger.functions.text import (
    split_csv_line,
    parse_json_elements,
    parse_json_object,
    get_json_value,
)
from shelfledger.operators.joins import lookup
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import with_row_number, with_offsets
from shelfledger.session import materialize
from shelfledger.sources.documents import (
    DOCUMENT_KEY,
    extract_array_elements,
    scan_json_chunks,
)
from shelfledger.sources.quoting import merge_multiline_records

LINEAGE_COLUMNS = ("seq", "file_path", "line_no")
UNREADABLE_CHECK = {"unreadable": "unreadable"}
BROKEN_QUOTING = "broken_quoting"

# Content hash used to deduplicate redelivered lines.
LINE_DIGEST_EXPR = "unhex(sha2(line_text, 256))"


def scan_lines(
    spark: SparkSession, paths: str | list[str], predicate: Column | str = "true"
) -> DataFrame:
    """Read the lines of text files, with the metadata needed to order them. Large files are read in splits.

    A `predicate` on `_metadata` prunes non-matching files without opening them.
    """
    return (
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        .filter(predicate)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() as arrival",
            "value as line_text",
        )
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign `seq` and `line_no` to scanned lines, with files in name order. Only per-split line counts are sorted."""
    lines = materialize(scanned_df)
    split_key = ["file_path", "file_block_start"]
    split_sizes = lines.groupBy(*split_key).agg(
        expr("min(arrival) as first"), expr("count(*) as size")
    )
    split_offsets = with_offsets(split_sizes, split_key, "size", "before")
    offsets = split_offsets.withColumn(
        "before_file", F.min("before").over(Window.partitionBy("file_path"))
    )
    seq_expr = "before + arrival - first + 1"
    return lines.join(materialize(offsets), split_key).selectExpr(
        f"{seq_expr} as seq",
        "file_path",
        f"int({seq_expr} - before_file) as line_no",
        "line_text",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return strip_carriage_return(number_lines(scan_lines(spark, path)))


def read_csv_lines(spark: SparkSession, path: str, max_record_lines: int = 0) -> Split:
    """Like `read_lines`, but merge each multiline quoted CSV record into one row, numbered by its first line.

    A line is rejected if a quoted cell is never properly closed, or is not closed within `max_record_lines` (if set).
    Parsing resumes at the next line.
    """
    records = strip_carriage_return(
        merge_multiline_records(number_lines(scan_lines(spark, path)), max_record_lines)
    )
    return Split(
        *[
            df.drop("broken")
            for df in split_rejects(records, {BROKEN_QUOTING: "broken"})
        ]
    )


def strip_carriage_return(lines: DataFrame) -> DataFrame:
    strip_expr = "if(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("line_text", expr(strip_expr))


def _parse_csv_cells(lines: DataFrame) -> DataFrame:
    records = lines.filter("line_no != 1 and line_text != ''")
    return records.select(
        *LINEAGE_COLUMNS, optimizer_barrier(split_csv_line("line_text")).alias("cells")
    )


def csv_by_position(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV records, mapping columns by position. Empty and missing cells are null; extra cells are ignored."""
    cells = [
        null_if_empty(get("cells", i)).alias(name) for i, name in enumerate(columns)
    ]
    return _parse_csv_cells(lines).select(*LINEAGE_COLUMNS, *cells)


def csv_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV records, mapping columns by each file's header. Columns missing from the header are null."""
    header_names = split_csv_line("line_text")
    column_indexes = transform(
        lit(list(columns)),
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )
    headers = (
        lines.filter("line_no = 1")
        .groupBy("file_path")
        .agg(min_by(column_indexes, "seq").alias("places"))
    )
    cells = [
        null_if_empty(get("cells", get("places", i))).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        _parse_csv_cells(lines)
        .join(materialize(headers), "file_path", "left")
        .select(*LINEAGE_COLUMNS, *cells)
    )


def _fields(json_col: str, schema: str) -> list[Column]:
    return [
        get_json_value(json_col, f"$.{f.name}", f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line into the `schema` fields, flagging lines that are not valid JSON objects as `unreadable`."""
    parsed_df = lines.select(
        "*", optimizer_barrier(parse_json_object("line_text")).alias("record")
    )
    return parsed_df.select(
        *lines.columns, isnull("record").alias("unreadable"), *_fields("record", schema)
    )


def parse_json_array_records(
    documents: DataFrame, array_field: str, schema: str
) -> Split:
    """Explode `array_field` of each one-line document into records indexed by `place`, rejecting malformed documents.

    Each document is parsed once, regardless of size. Its records are then materialized and can be read in parallel.
    """

    # Put the raw text in the array, only for malformed documents. As a separate column it would be copied per element.
    def build_entry(record: Column, text: Column) -> Column:
        return struct(
            record.cast("variant").alias("record"),
            text.cast("string").alias("line_text"),
        )

    elements = transform(
        parse_json_elements("line_text", array_field),
        lambda element: build_entry(element, lit(None)),
    )
    entries = coalesce(elements, array(build_entry(lit(None), col("line_text"))))
    exploded_df = documents.select(
        *LINEAGE_COLUMNS, posexplode(entries).alias("place", "entry")
    )
    parsed_df = materialize(
        exploded_df.select(
            *LINEAGE_COLUMNS,
            "place",
            "entry.line_text",
            *_fields("entry.record", schema),
        )
    )
    valid_df, malformed_df = split_rejects(
        parsed_df, {"unreadable": "line_text is not null"}
    )
    return Split(
        valid_df.drop("line_text"),
        malformed_df.select(*LINEAGE_COLUMNS, "line_text", "reason"),
    )


def read_array_records(
    spark: SparkSession, path: str, array_field: str, schema: str
) -> Split:
    """Like `parse_json_array_records`, but read the documents from files, splitting each file across tasks."""
    statuses, elements = extract_array_elements(
        scan_json_chunks(spark, path), array_field, several=True
    )
    documents = with_row_number(statuses, DOCUMENT_KEY).withColumn(
        "seq", col("position") + 1
    )
    parsed_df = lookup(elements, documents, DOCUMENT_KEY).select(
        "*", optimizer_barrier(parse_json("element")).alias("record")
    )
    malformed_df = documents.filter("not valid").selectExpr(
        *LINEAGE_COLUMNS, "beginning as line_text", "'unreadable' as reason"
    )
    return Split(
        parsed_df.select(*LINEAGE_COLUMNS, "place", *_fields("record", schema)),
        malformed_df,
    )


def parse_json_records(lines: DataFrame, schema: str) -> Split:
    """Parse JSON lines and split them into valid records and malformed lines."""
    valid_df, malformed_df = split_rejects(
        parse_json_lines(lines, schema), UNREADABLE_CHECK
    )
    return Split(
        valid_df.drop("unreadable"), malformed_df.select(*lines.columns, "reason")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by text, keeping the first `seq`, so a redelivered line does not count as a new event."""
    return lines.groupBy("line_text").agg(F.min("seq").alias("seq"))


def worklist(
    spark: SparkSession, entries: Sequence, columns: Sequence[str]
) -> DataFrame:
    """Build records from manual entries, with the same columns as file records. Each entry is a value or a tuple."""
    records = [
        entry if isinstance(entry, (tuple, list)) else [entry] for entry in entries
    ]
    rows = [
        (
            seq,
            None,
            None,
            *[None if cell in (None, "") else str(cell) for cell in record],
        )
        for seq, record in enumerate(records, 1)
    ]
    columns_ddl = ", ".join(f"{name} string" for name in columns)
    df = spark.createDataFrame(
        rows, f"seq bigint, file_path string, line_no int, {columns_ddl}"
    )
    # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
    return df if rows else df.limit(0)
