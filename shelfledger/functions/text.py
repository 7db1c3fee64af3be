"""CSV line splitting, and JSON parsing and serialization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    contains,
    decode,
    encode,
    expr,
    from_json,
    get,
    get_json_object,
    isnull,
    left,
    length,
    like,
    lit,
    map_filter,
    map_from_arrays,
    parse_json,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfledger.functions.columns import ColumnOrName, to_column

# Match a comma and the following field: either quoted, with inner quotes doubled, or unquoted.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}"(?=,|\z)|[^,]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _extract_raw_fields(line: ColumnOrName) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(like(cell, lit('"%"')), unquoted).otherwise(cell)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields, preserving whitespace, empty fields and literal backslashes."""
    has_quotes = contains(line, lit('"'))
    return when(has_quotes, transform(_extract_raw_fields(line), _unquote)).otherwise(
        split(line, ",")
    )


def count_csv_fields(line: ColumnOrName) -> Column:
    has_quotes = contains(line, lit('"'))
    return array_size(
        when(has_quotes, _extract_raw_fields(line)).otherwise(split(line, ","))
    )


def csv_quote_state(line: Column) -> Column:
    """Return the quote state at the end of a CSV record's first line: 'closed', 'open' or 'broken'.

    'open' means the line ends inside a quoted field. 'broken' means a closing quote is followed by
    something other than a comma or the end of the line.
    """
    field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
    is_closed = ~line.contains('"') | line.rlike(rf"\A(?:{field},)*+{field}\r?\z")
    return (
        when(is_closed, "closed")
        .when(line.rlike(rf'\A(?:{field},)*+"{_QUOTED_CONTENT_PATTERN}\z'), "open")
        .otherwise("broken")
    )


def _wrap_with_sentinel(text: ColumnOrName) -> tuple[Column, Column]:
    """Wrap the text in a JSON array with a sentinel in the second element's `mark` field; return (array, sentinel).

    Spark stops parsing after the first complete value. Finding the sentinel in the expected position confirms that
    the text was a single value and was fully consumed. The sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(',{"mark":"'), sentinel, lit('"}]'))
    return when(rlike(text, lit(r"\A\s*\{")), wrapped), sentinel


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse exactly one valid JSON object into a variant. Any other text returns null, regardless of size.

    Raises an error if a valid object exceeds the variant size limit. `parse_json_elements` has no such limit.
    """
    wrapped, sentinel = _wrap_with_sentinel(text)
    validated = F.filter(
        array(try_parse_json(wrapped)),
        lambda v: try_variant_get(v, "$[1].mark", "string") == sentinel,
    )
    return coalesce(
        try_variant_get(get(validated, 0), "$[0]", "variant"), _raise_if_oversized(text)
    )


def parse_json_elements(text: ColumnOrName, field: str) -> Column:
    """Parse an array field of a JSON object into an array of variants. Returns null if the text is not a valid object."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    parsed = from_json(
        wrapped,
        f"array<struct<`{field}`: array<variant>, mark: string>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(array(parsed), lambda parts: get(parts, 1)["mark"] == sentinel)
    # The parser continues after an error inside the field, so a malformed field looks the same as a non-array one.
    elements = transform(
        validated,
        lambda parts: coalesce(
            parts[0][field], when(_is_valid_json_object(text), array())
        ),
    )
    return coalesce(get(elements, 0), _raise_if_oversized(text))


def _is_valid_json_object(text: ColumnOrName) -> Column:
    """Check that the text is one strictly valid JSON object. Values are not materialized, so no size limit applies."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    parsed = from_json(
        concat(lit('{"text":'), wrapped, lit(',"read":true}')),
        "read boolean",
        _STRICT_JSON_OPTIONS,
    )
    return parsed["read"] & (get_json_object(wrapped, "$[1].mark") == sentinel)


def _raise_if_oversized(text: ColumnOrName) -> Column:
    """Handle a parse failure: raise if the text is a valid object and therefore too large, otherwise return null."""
    message = concat(lit("valid JSON is too large to read: "), left(text, lit(80)))
    return when(_is_valid_json_object(text), raise_error(message))


def get_json_string(document: ColumnOrName, path: str) -> Column:
    """Extract the JSON string at a path in a variant, or null for other types.

    The value is read as binary because any type can be cast to string, but only strings can be cast to binary.
    """
    return try_variant_get(document, path, "binary").cast("string")


def get_json_value(document: ColumnOrName, path: str, dtype: DataType) -> Column:
    """Extract the value at a path in a variant, or null if its JSON type does not match `dtype`.

    There is no type coercion: true and "1" are not numbers, 200.9 is not an integer, and 7 is not a string.
    """
    if isinstance(dtype, StringType):
        return get_json_string(document, path)
    if isinstance(dtype, ArrayType):
        elements = try_variant_get(document, path, "array<variant>")
        return transform(
            elements, lambda element: get_json_value(element, "$", dtype.elementType)
        )
    if isinstance(dtype, StructType):
        return struct(
            *[
                get_json_value(document, f"{path}.{f.name}", f.dataType).alias(f.name)
                for f in dtype
            ]
        )
    return when(
        isnull(get_json_string(document, path)),
        try_variant_get(document, path, "string").try_cast(dtype),
    )


def minify_json(text: ColumnOrName) -> Column:
    """Remove the whitespace between the tokens of valid JSON, leaving everything else unchanged."""
    return regexp_replace(text, rf"({_JSON_STRING_PATTERN})|[ \t\r\n]++", "$1")


def parse_lossless_json(text: ColumnOrName) -> Column:
    """Like `parse_json_object`, but box numeric literals as strings to preserve their original formatting."""
    prefix_pattern = rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-])*+)'
    number_pattern = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    return parse_json_object(
        regexp_replace(
            text, prefix_pattern + number_pattern, r'$1[{"\\u0000number":"$2"}]'
        )
    )


def serialize_lossless_json(document: Column) -> Column:
    """Serialize a `parse_lossless_json` result as compact JSON, with numbers as written and keys in code point order."""
    # Variants sort keys by UTF-16 code unit. Decoding each UTF-8 byte as one character gives code point order instead.
    sorted_json = to_json(
        parse_json(decode(to_json(document).cast("binary"), "ISO-8859-1"))
    )
    return regexp_replace(
        encode(sorted_json, "ISO-8859-1").cast("string"),
        r'\[\{"\\u0000number":"([^"]*)"\}\]',
        "$1",
    )


def canonicalize_json(text: ColumnOrName) -> Column:
    """Normalize a JSON object to a canonical string for comparison, with sorted keys and no whitespace.

    Numeric literals are compared as written. Invalid input returns null.
    """
    return to_json(parse_lossless_json(text))


def build_sparse_body(fields: Iterable[str], included_fields: ColumnOrName) -> Column:
    """Build a request body from the columns in `fields` whose names appear in the `included_fields` array.

    Field order, JSON types and explicit nulls are preserved.
    """
    fields = list(fields)
    values = array(*[expr(f"cast(`{name}` as variant)") for name in fields])
    included_col = (
        col(included_fields) if isinstance(included_fields, str) else included_fields
    )
    return map_filter(
        map_from_arrays(lit(fields), values),
        lambda name, _: array_contains(included_col, name),
    )


def build_json_body(**fields: Column) -> Column:
    """Build a request body as a JSON string, preserving field order and nulls."""
    return to_json_with_nulls(
        struct(*[value.alias(name) for name, value in fields.items()])
    )


def to_plain_number_struct(*names: str, **aliased_columns: ColumnOrName) -> Column:
    """Build a struct whose numbers serialize to JSON without trailing fractional zeros: 10, 10.5."""
    values = {**{name: name for name in names}, **aliased_columns}
    return struct(
        *[
            to_column(value).cast("variant").alias(name)
            for name, value in values.items()
        ]
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def to_json_array(json_strings: Column) -> Column:
    """Combine an array of JSON strings into a single JSON array, skipping nulls."""
    return concat(lit("["), array_join(json_strings, ","), lit("]"))


def build_url_path(*segments: Column | str) -> Column:
    """Build a request path from string literals and columns."""
    return concat(*[part for segment in segments for part in (lit("/"), lit(segment))])


def request(method: Column | str, path: Column, body: Column) -> list[Column]:
    """Return the columns of an outbox row. Jobs only build requests; the caller is responsible for sending them."""
    return [lit(method).alias("method"), path.alias("path"), body.alias("body")]
