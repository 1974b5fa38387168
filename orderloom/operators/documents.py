"""Rendering rows as JSON or XML documents, and reading documents back.

Small results (a pivot of a few years) are folded into one document with a
global aggregate; everything else is folded per key (one document per
invoice or order), so no document ever holds an unbounded number of rows.
Element order inside a document is fixed by sorting the collected structs on
their leading sort key, because ``collect_list`` keeps no order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.functions.xml import xml_child, xml_element

JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "true"}


def iso_timestamp(value: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with a fraction only when it is nonzero."""
    return F.replace(value.cast("string"), F.lit(" "), F.lit("T"))


def json_ready(df: DataFrame, columns=None) -> list[Column]:
    """Columns of ``df`` with timestamps rendered as ISO text for ``to_json``."""
    out = []
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            continue
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = iso_timestamp(c)
        out.append(c.alias(field.name))
    return out


def rows_to_rooted_json(df: DataFrame, order_col: str, root: str) -> DataFrame:
    """One row, ``document``: ``{"<root>": [row, ...]}`` in ascending ``order_col``.

    Null fields are left out of each object; ``document`` is null when ``df``
    has no rows.  Only for small inputs: every row lands in one document.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    folded = df.select(F.struct(F.col(f"`{order_col}`").alias("k"), F.struct(*cols).alias("row")).alias("e")) \
        .agg(F.array_sort(F.collect_list("e")).alias("rows"))
    rows = F.transform("rows", lambda e: e["row"])
    doc = F.to_json(F.struct(rows.alias(root)), JSON_OPTIONS)
    return folded.select(F.when(F.size("rows") > 0, doc).alias("document"))


def rows_to_xml_fragment(df: DataFrame, order_col: str, row_tag: str) -> DataFrame:
    """One row, ``document``: one ``<row_tag>`` element per row, no root, no white space.

    Children follow column order; a null value's element is left out.  Only
    for small inputs: every row lands in one document.
    """
    element = xml_element(row_tag, [xml_child(c) for c in df.columns])
    folded = df.select(F.struct(F.col(f"`{order_col}`").alias("k"), element.alias("x")).alias("e")) \
        .agg(F.array_sort(F.collect_list("e")).alias("rows"))
    doc = F.array_join(F.transform("rows", lambda e: e["x"]), "")
    return folded.select(F.when(F.size("rows") > 0, doc).alias("document"))


def nested_documents(parents: DataFrame, children: DataFrame, key: str, child_order: str,
                     child_key: str = "lines") -> DataFrame:
    """Per parent row: ``key`` and ``value``, a JSON object of all parent columns
    plus ``child_key``, the array of its children (without ``key``) sorted on
    ``child_order``; ``[]`` when there are none.

    Children are folded per key (a shuffle on ``key``), then joined to their
    parent on the same key.
    """
    child_cols = [c for c in children.columns if c != key]
    ordered = [child_order] + [c for c in child_cols if c != child_order]
    kid_struct = F.struct(*json_ready(children.select(*ordered)))
    folded = children.groupBy(key).agg(F.array_sort(F.collect_list(kid_struct)).alias(child_key))
    joined = parents.join(folded, key, "left")
    kids = F.coalesce(F.col(child_key), F.array())
    obj = F.struct(*json_ready(parents), kids.alias(child_key))
    return joined.select(F.col(key), F.to_json(obj, JSON_OPTIONS).alias("value"))


def decimal_text(value: Column, scale: int = 2) -> Column:
    """Exact decimal text with ``scale`` places, a leading minus, no exponent."""
    return value.cast(f"decimal(38,{scale})").cast("string")


def shred_root_array(documents: Column, schema: str) -> Column:
    """Typed rows from documents whose root is a JSON array of objects.

    Use with ``select(F.inline(...))``: one row per element, fields by name
    and type from ``schema`` (``"id bigint, date string, ..."``); a document
    that is not such an array gives no rows.
    """
    rows = F.from_json(documents, ArrayType(StructType.fromDDL(schema)))
    return F.when(documents.rlike(r"^\s*\["), rows)
