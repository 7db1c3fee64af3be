"""Parallel reader for an array inside a JSON document of any size, whether pretty-printed or on a single line.

1. Spark's text reader splits each file into byte ranges at commas. Each task records how its range changes the
   in-string state and the bracket depth, and a running sum over a file's ranges gives the starting state of each.
2. The text is split into *parts* at the commas and brackets of the two outermost levels, so each element is one part.
   Only parts that span block boundaries need to be merged.
3. Each part is wrapped in a placeholder prefix and suffix to form a small document, which goes through the same strict
   parser as any other JSON. A document is valid if and only if all of its parts are.

No row holds more than one block or one element.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, update_wrapper
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.functions.columns import optimizer_barrier
from shelfledger.functions.text import parse_json_object
from shelfledger.operators.joins import listed, lookup, unlisted
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.sequencing import preceding
from shelfledger.session import materialize, release
from shelfledger.sources import brackets

BLOCK_BYTES = 16 << 10

DOCUMENT_KEY = ["file_path", "line_no"]

_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"

_BLOCK_SCHEMA = """file_path string, file_size bigint, split bigint, offset bigint, documents int,
    flipped boolean, depth_outside bigint, depth_inside bigint, text binary"""
_FRAGMENT_SCHEMA = """file_path string, line_no int, offset bigint, start bigint, depth bigint,
    container struct<start: bigint, opener: string>, lead string, text binary, trail string"""

# Placeholders for the JSON before and after a part, keyed by its enclosing brackets and then the adjacent delimiter.
_JSON_PREFIXES = {
    "": {"": "", "}": "{}"},
    "{": {"{": "{", ",": '{"":0,', "]": '{"":[]', "}": '{"":{}'},
    "{[": {"[": '{"":[', ",": '{"":[0,'},
    "{{": {"{": '{"":{', ",": '{"":{"":0,'},
}
_JSON_SUFFIXES = {
    "": {"": "", "{": "{}"},
    "{": {"}": "}", ",": ',"":0}', "[": "[]}", "{": "{}}"},
    "{[": {"]": "]}", ",": ",0]}"},
    "{{": {"}": "}}", ",": ',"":0}}'},
}


class ParsedDocuments(NamedTuple):
    """Parse results, keyed by `file_path` and `line_no` (the document's 1-based index within its file).

    `verdicts` has one row per document: whether it is a `valid` object, whether it `has_array`, and the `beginning` of
    its text if it is invalid. `elements` has the JSON text of each `element` of a valid document, at offset `place`.
    """

    verdicts: DataFrame
    elements: DataFrame


def scan_json_chunks(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read all files under a path as comma-delimited chunks. Large files are read in splits."""
    return spark.read.text(
        path, lineSep=",", recursiveFileLookup=True, **options
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start as split",
        "cast(value as binary) as piece",
    )


def extract_array_elements(
    chunks: DataFrame,
    array_field: str,
    several: bool,
    skip: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> ParsedDocuments:
    """Extract the elements of `array_field` from each document. `chunks` must be unshuffled `scan_json_chunks` output.

    With `several`, a file may hold multiple documents, each starting on a new line. If a field is duplicated, its last
    occurrence is used. An empty file has no documents, and files whose `file_path` is in `skip` are excluded.
    """
    blocks = _map_in_arrow(
        chunks,
        brackets.gather_blocks,
        _BLOCK_SCHEMA,
        block_bytes=block_bytes,
        several=several,
    )
    blocks = materialize(
        blocks if skip is None else unlisted(blocks, skip, "file_path")
    )
    located_blocks = _locate_blocks(blocks)
    fragments = materialize(
        _map_in_arrow(located_blocks, brackets.cut_blocks, _FRAGMENT_SCHEMA)
    )
    parts = materialize(_validate_parts(_merge_fragments(fragments), array_field))
    validity = parts.groupBy(*DOCUMENT_KEY).agg(
        F.expr("every(valid) as valid"), F.expr("max(naming).array as array")
    )
    validity = validity.withColumn("has_array", F.expr("valid and array is not null"))
    invalid_snippets = listed(
        located_blocks, validity.where("not valid"), DOCUMENT_KEY
    ).groupBy(*DOCUMENT_KEY)
    invalid_snippets = invalid_snippets.agg(
        F.expr("string(min_by(text, offset)) as beginning")
    )
    statuses = materialize(validity.join(invalid_snippets, DOCUMENT_KEY, "left"))
    release(blocks, fragments)
    elements = listed(
        parts.where("element is not null"),
        statuses.where("has_array"),
        [*DOCUMENT_KEY, "array"],
    )
    return ParsedDocuments(
        statuses.drop("array"), elements.select(*DOCUMENT_KEY, "place", "element")
    )


def _map_in_arrow(
    rows: DataFrame, func: Callable, layout: str, **settings: object
) -> DataFrame:
    schema = StructType.fromDDL(layout)
    return rows.mapInArrow(
        update_wrapper(partial(func, layout=to_arrow_schema(schema), **settings), func),
        schema,
    )


def _locate_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's document, file `offset`, bracket `depth`, and whether it starts `in_string`.

    The windows run over one row per split, so even a terabyte file puts only a few thousand rows in a partition.
    """
    file_window = Window.partitionBy("file_path").orderBy("split")
    document_window = Window.partitionBy(
        "file_path", F.expr("documents_before + documents")
    ).orderBy("split")

    def sum_preceding(expr: str, window: Window) -> Column:
        return F.sum(F.expr(expr)).over(window) - F.expr(expr)

    # The reader drops a trailing comma at end of file. Detect it from the file size, with or without a byte order mark.
    unread_bytes = col("file_size") - F.sum("offset").over(
        Window.partitionBy("file_path")
    )
    ends_in_comma = (
        isnull(lead("split").over(file_window))
        & unread_bytes.isin(1, 4)
        & ~col("file_path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    exit_state = struct(
        F.expr("began_inside != flipped as inside"),
        F.sum(F.expr("if(began_inside, depth_inside, depth_outside)"))
        .over(document_window)
        .alias("depth"),
    )
    splits = (
        blocks.where("text is null")
        .withColumns(
            {
                "documents_before": sum_preceding("documents", file_window),
                "bytes_before": sum_preceding("offset", file_window),
            }
        )
        .withColumn(
            "began_inside", sum_preceding("int(flipped)", document_window) % 2 == 1
        )
        .withColumn("exit", exit_state)
        .withColumns(
            {
                "entry": lag("exit").over(file_window),
                "rest": when(ends_in_comma, lit(b",")),
            }
        )
        .select(
            "file_path", "split", "documents_before", "bytes_before", "entry", "rest"
        )
    )
    starts_in_string = "(documents = 0 and entry.inside)"
    located_blocks = blocks.join(
        materialize(splits), ["file_path", "split"]
    ).selectExpr(
        "file_path",
        "int(documents_before + documents) as line_no",
        "bytes_before + offset as offset",
        f"{starts_in_string} != flipped as in_string",
        f"if(documents = 0, entry.depth, 0) + if({starts_in_string}, depth_inside, depth_outside) as depth",
        "coalesce(text, rest) as text",
    )
    return located_blocks.where("length(text) > 0")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into complete parts, forward-filling the open part and container from preceding blocks."""
    block_key = [*DOCUMENT_KEY, "offset"]
    end_state_exprs = (
        "max(start) as start",
        "max_by(depth, start) as depth",
        "max(container) as container",
    )
    end_states = materialize(
        fragments.groupBy(*block_key).agg(*map(F.expr, end_state_exprs))
    )
    prior_states = preceding(
        end_states,
        DOCUMENT_KEY,
        "offset",
        open_part=(F.max, "start"),
        open_container=(F.max, "container"),
    )
    # An unclosed document is always invalid, so drop its text: one missing bracket would put all the rest in one part.
    closed_flags = end_states.groupBy(*DOCUMENT_KEY).agg(
        F.expr("max_by(depth, start) = 0 as closes")
    )
    located = fragments.join(
        lookup(
            prior_states.drop("start", "depth", "container"), closed_flags, DOCUMENT_KEY
        ),
        block_key,
    )
    located = located.withColumns(
        {
            "start": F.expr("coalesce(start, open_part, -1)"),
            "container": coalesce("container", "open_container"),
        }
    ).withColumn("text", F.expr("if(closes, string(text), '')"))
    is_complete = "lead is not null and trail is not null"
    merged = (
        located.where(f"not ({is_complete})")
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(
            F.expr("coalesce(max(depth), 0) as depth"),
            F.expr("max(container) as container"),
            F.expr("coalesce(max(lead), '') as lead"),
            array_join(collect_ordered_list("text", "offset"), "").alias("text"),
            F.expr("coalesce(max(trail), '') as trail"),
        )
    )
    return located.where(is_complete).select(merged.columns).unionByName(merged)


def _validate_parts(parts: DataFrame, array_field: str) -> DataFrame:
    """Flag each part as `valid` or not, and extract its text if it is an `element` of an `array`.

    `naming` is set for parts that declare `array_field`, and holds the array's offset if the value is an array.
    """
    enclosing_brackets = F.expr(
        "case depth when 0 then '' when 1 then '{' when 2 then concat('{', container.opener) end"
    )

    def get_placeholder(
        placeholders: dict[str, dict[str, str]], delimiter_col: str
    ) -> Column:
        entries = {
            f"{outer} {delimiter}": text
            for outer, by_delimiter in placeholders.items()
            for delimiter, text in by_delimiter.items()
        }
        lookup_map = map_from_arrays(lit(list(entries)), lit(list(entries.values())))
        return try_element_at(
            lookup_map, concat(enclosing_brackets, lit(" "), delimiter_col)
        )

    wrapped_json = concat(
        get_placeholder(_JSON_PREFIXES, "lead"),
        "text",
        get_placeholder(_JSON_SUFFIXES, "trail"),
    )
    declares_field = (col("depth") == 1) & isnotnull(
        try_variant_get("parsed", f"$['{array_field}']", "variant")
    )
    field_offsets = F.expr(
        "struct(start, if(trail = '[', start + octet_length(text) + 1, null) as array)"
    )
    return parts.select(
        "*", optimizer_barrier(parse_json_object(wrapped_json)).alias("parsed")
    ).select(
        *DOCUMENT_KEY,
        F.expr("start as place"),
        F.expr("container.start as array"),
        F.expr("parsed is not null as valid"),
        when(declares_field, field_offsets).alias("naming"),
        when(
            (enclosing_brackets == "{[") & col("text").rlike(r"\S"), col("text")
        ).alias("element"),
    )
