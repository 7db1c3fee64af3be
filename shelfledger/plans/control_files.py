"""Validate the structure of CSV control files before a job processes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, when

from shelfledger.functions.text import count_csv_fields
from shelfledger.operators.sequencing import with_group_row_number
from shelfledger.session import materialize

_FILE_KEY = ["file_kind", "file_path"]


def with_cell_counts(files: DataFrame) -> DataFrame:
    """Return CSV lines with field counts for the file's header (`header_cells`) and for each record (`cells`)."""
    lines = files.filter("endswith(file_path, '.csv')")
    field_count = count_csv_fields("line_text")
    headers = lines.filter("line_no = 1 and line_text != ''").groupBy(*_FILE_KEY)
    headers = headers.agg(min_by(field_count, "seq").alias("header_cells"))
    records = lines.withColumn(
        "cells", when(expr("line_no != 1 and line_text != ''"), field_count)
    )
    return records.join(materialize(headers), _FILE_KEY, "left")


def profile_files(lines_with_counts: DataFrame) -> DataFrame:
    """Count the records, empty lines, and short, long and duplicate records in each file."""
    return lines_with_counts.groupBy(*_FILE_KEY, "header_cells").agg(
        expr("count(cells) as records"),
        expr("count_if(line_no != 1 and line_text = '') as empty_lines"),
        expr("count_if(cells < header_cells) as short_records"),
        expr("count_if(cells > header_cells) as long_records"),
        expr(
            "count(cells) - count(distinct nvl2(cells, line_text, null)) as repeated_records"
        ),
    )


def with_record_numbers(records: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a one-based `record_no` within each file."""
    return with_group_row_number(
        records, "file_path", order_by, "record_no"
    ).withColumn("record_no", col("record_no") + 1)


def misshapen_lines(lines_with_counts: DataFrame) -> DataFrame:
    return lines_with_counts.filter("cells != header_cells").selectExpr(
        *_FILE_KEY,
        "line_no",
        "line_text",
        "cells",
        "header_cells",
        "if(cells < header_cells, 'short', 'long') as reason",
    )
