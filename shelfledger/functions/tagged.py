"""Attributes of key-value items, where every value is wrapped in a type tag: {"mrp": {"N": "10.50"}}."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    create_map,
    expr,
    flatten,
    lit,
    map_entries,
    map_zip_with,
    named_struct,
    nvl2,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from shelfledger.functions.columns import ColumnOrName
from shelfledger.functions.numbers import number, format_plain_number, parse_integer
from shelfledger.functions.text import get_json_string

_MEMBERS_SCHEMA = "map<string,variant>"
_NODES_SCHEMA = "array<struct<path:string,tag:string,value:variant>>"


def _get_boolean(document: ColumnOrName, path: str) -> Column:
    actual_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(actual_type == "BOOLEAN", try_variant_get(document, path, "boolean"))


def get_tagged_value(document: ColumnOrName, path: str, dtype: DataType) -> Column:
    """Extract the value at a path in a parsed document, or null if its type tag does not match `dtype`."""
    if isinstance(dtype, StringType):
        return get_json_string(document, f"{path}.S")
    if isinstance(dtype, BooleanType):
        return _get_boolean(document, f"{path}.BOOL")
    if isinstance(dtype, ArrayType):
        elements = try_variant_get(document, f"{path}.L", "array<variant>")
        return transform(
            elements, lambda element: get_tagged_value(element, "$", dtype.elementType)
        )
    if isinstance(dtype, StructType):
        return struct(
            *[
                get_tagged_value(document, f"{path}.M.{f.name}", f.dataType).alias(
                    f.name
                )
                for f in dtype
            ]
        )
    number_text = get_json_string(document, f"{path}.N")
    return (
        parse_integer(number_text)
        if isinstance(dtype, LongType)
        else number(number_text, dtype)
    )


def _wrap_in_object(name: str, value: Column) -> Column:
    return to_variant_object(named_struct(lit(name), value))


def tag(value: Column, dtype: DataType) -> Column:
    """Wrap a value in its type tag and return it as a variant. This is the inverse of `get_tagged_value`."""
    if isinstance(dtype, StringType):
        tagged = _wrap_in_object("S", value)
    elif isinstance(dtype, BooleanType):
        tagged = _wrap_in_object("BOOL", value)
    elif isinstance(dtype, ArrayType):
        tagged = _wrap_in_object(
            "L", transform(value, lambda element: tag(element, dtype.elementType))
        )
    elif isinstance(dtype, StructType):
        tagged = _wrap_in_object(
            "M", struct(*[tag(value[f.name], f.dataType).alias(f.name) for f in dtype])
        )
    else:
        tagged = _wrap_in_object("N", format_plain_number(value))
    return nvl2(value, tagged, _wrap_in_object("NULL", lit(True)))


def members(document: ColumnOrName, path: str = "$") -> Column:
    """Return the object at a path as a map of variants, or an empty map if there is no object."""
    return coalesce(
        try_variant_get(document, path, _MEMBERS_SCHEMA),
        expr(f"cast(map() as {_MEMBERS_SCHEMA})"),
    )


def overlay(stored: Column, patch: Column) -> Column:
    """Shallow-merge two maps, with values from `patch` taking precedence."""
    return map_zip_with(stored, patch, lambda _, old, new: coalesce(new, old))


def overlay_inside(stored: Column, patch: Column) -> Column:
    """Like `overlay`, but merge map (M) attributes one level deeper, preserving their unpatched members."""

    def merge_attribute(_: Column, old: Column, new: Column) -> Column:
        return nvl2(
            new,
            _wrap_in_object("M", overlay(members(old, "$.M"), members(new, "$.M"))),
            old,
        )

    return map_zip_with(stored, patch, merge_attribute)


def with_member(document: Column, path: Sequence[str], value: Column) -> Column:
    """Set the member at a path of plain field names to a variant, preserving the rest of the object."""
    name, *subpath = path
    new_value = (
        with_member(try_variant_get(document, f"$.{name}", "variant"), subpath, value)
        if subpath
        else value
    )
    return to_variant_object(
        overlay(members(document), create_map(lit(name), new_value))
    )


def _to_nodes(path: Column, tagged: Column) -> Column:
    return transform(
        map_entries(members(tagged)),
        lambda entry: struct(
            path.alias("path"), entry["key"].alias("tag"), entry["value"].alias("value")
        ),
    )


def _member_nodes(prefix: Column, document: ColumnOrName) -> Column:
    entries = map_entries(members(document))
    return flatten(
        transform(
            entries,
            lambda entry: _to_nodes(concat(prefix, entry["key"]), entry["value"]),
        )
    )


def _child_nodes(node: Column) -> Column:
    path = node["path"]
    type_tag = node["tag"]
    value = node["value"]
    elements = transform(
        try_variant_get(value, "$", "array<variant>"),
        lambda element, index: _to_nodes(
            concat(path, lit("["), index, lit("]")), element
        ),
    )
    return coalesce(
        when(type_tag == "M", _member_nodes(concat(path, lit(".")), value)),
        when(type_tag == "L", flatten(elements)),
        array().cast(_NODES_SCHEMA),
    )


def flatten_document(document: ColumnOrName, max_depth: Column) -> Column:
    """Flatten the tagged values of a parsed document into an array of (path, tag, value), in breadth-first order.

    `max_depth` only needs to be an upper bound: iterations past the deepest level are no-ops.
    """

    def visit_level(state: Column, _: Column) -> Column:
        level = state["level"]
        next_state = struct(
            concat(state["seen"], level).alias("seen"),
            flatten(transform(level, _child_nodes)).alias("level"),
        )
        return when(size(level) > 0, next_state).otherwise(state)

    initial_state = struct(
        array().cast(_NODES_SCHEMA).alias("seen"),
        _member_nodes(lit(""), document).cast(_NODES_SCHEMA).alias("level"),
    )
    return aggregate(
        array_repeat(lit(0), max_depth),
        initial_state,
        visit_level,
        lambda state: state["seen"],
    )
