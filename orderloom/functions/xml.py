"""XML text helpers: element names and escaped character data."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


#: Characters that may start a name by the XML standard, without the colon and those beyond the basic plane.
_NAME_START = (r"A-Z_a-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F"
               r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD")
# symbols in these ranges are encoded all the same, as older parsers refuse them
_FIRST = re.compile(rf"(?=[^\W\d])[{_NAME_START}]")
_LATER = re.compile(rf"(?=[\w.\-])[{_NAME_START}\-.0-9]")


def xml_name(name: str) -> str:
    """Encode a column name as an XML element name.

    Each character not allowed in an XML name is written as ``_xHHHH_`` with
    four upper-case hex digits (eight beyond the basic plane), so
    ``Order Summary`` becomes ``Order_x0020_Summary``; hyphens and letters stay.
    """
    out = []
    for i, ch in enumerate(name):
        if (_LATER if i else _FIRST).match(ch):
            out.append(ch)
        else:
            out.append(f"_x{ord(ch):04X}_" if ord(ch) <= 0xFFFF else f"_x{ord(ch):08X}_")
    return "".join(out)


def xml_text(value: Column) -> Column:
    """Character data with ``&``, ``<`` and ``>`` escaped."""
    text = value.cast("string")
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.replace(text, F.lit("<"), F.lit("&lt;"))
    return F.replace(text, F.lit(">"), F.lit("&gt;"))


def xml_element(tag: str, children: list[Column]) -> Column:
    """``<tag>children...</tag>``; ``children`` that are null are left out."""
    name = xml_name(tag)
    return F.concat(F.lit(f"<{name}>"), F.concat_ws("", *children), F.lit(f"</{name}>"))


def xml_child(column: str) -> Column:
    """``<column>value</column>``, or null (left out) when the value is null."""
    name = xml_name(column)
    return F.when(F.col(f"`{column}`").isNotNull(),
                  F.concat(F.lit(f"<{name}>"), xml_text(F.col(f"`{column}`")), F.lit(f"</{name}>")))
