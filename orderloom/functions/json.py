"""JSON values inside text columns, read through Spark's variant type.

``try_parse_json`` parses a document once into a variant (null when the text
is not valid JSON); paths then read values without re-parsing.  A key that is
absent gives SQL NULL, while a JSON ``null`` gives a variant null, so the two
stay distinguishable.  Key matching is case-sensitive.

A variant keeps the value of a number but not its spelling (``12.50``, ``1e2``),
so numbers are stored as strings with a mark in front.  The functions here tell
them apart from other strings and give them back as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


#: Stands before a number that is stored as a string; a character without any meaning of its own.
NUMBER_MARK = "\uE000"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"(?<![\w.+\-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?(?![\w.+\-])"


def parse(text: Column) -> Column:
    """Variant of a JSON text, or null when the text is null, empty or invalid."""
    m = NUMBER_MARK
    own = F.replace(text, F.lit(m), F.lit("\\uE000"))
    # strings are matched too, so that digits inside them stay; only numbers end up between two marks
    marked = F.replace(F.regexp_replace(own, f"({_STRING})|({_NUMBER})", f"$1{m}$2{m}"), F.lit(m + m), F.lit(""))
    return F.try_parse_json(F.regexp_replace(marked, f"{m}([^{m}]*+){m}", f'"{m}$1"'))


def to_text(value: Column) -> Column:
    """Compact JSON text of a variant, numbers as they were written."""
    return F.regexp_replace(F.to_json(value), f'"{NUMBER_MARK}([^"]*+)"', "$1")


def _is_number(string: Column) -> Column:
    return F.startswith(string, F.lit(NUMBER_MARK))


def key_path(key: str) -> str:
    """A variant path selecting the top-level ``key`` (quoted, so any spelling works)."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def get(value: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``; null for SQL NULL."""
    head = F.substring(F.schema_of_variant(value), 1, 3)
    return (F.when(value.isNull(), F.lit(None))
            .when(head == "STR", F.when(_is_number(F.try_variant_get(value, "$", "string")), "number").otherwise("string"))
            .when(head == "OBJ", "object")
            .when(head == "ARR", "array")
            .when(head == "VOI", "null")
            .when(head == "BOO", "boolean"))


def scalar_text(value: Column) -> Column:
    """Text of a JSON scalar: a string unescaped, a number or boolean as spelt in JSON.

    Null for JSON null, objects, arrays and absent values.
    """
    return text_of_kind(value, json_type(value))


def text_of_kind(value: Column, kind: Column) -> Column:
    """``scalar_text`` of a value whose ``json_type`` is known."""
    string = F.try_variant_get(value, "$", "string")
    return F.when(kind.isin("string", "boolean"), string).when(kind == "number", F.substring(string, 2, 2**31 - 1))


def object_entries(value: Column) -> Column:
    """``map<string, variant>`` of a JSON object's top-level keys; null when not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")
