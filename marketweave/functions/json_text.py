"""Typing JSON text columns.

Spark's ``from_json`` is lenient: an object parsed under an array-of-struct
schema becomes a one-element array, and text after the first value is ignored.
These helpers add the shape check so that only real arrays (or objects) count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: White space that may stand around a JSON value.
JSON_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_value(c, schema: str) -> Column:
    """The one JSON value of a text; null if more text follows it.

    Inside brackets, text after the value breaks the whole, and a comma makes two values.
    """
    inner = F.from_json(F.concat(F.lit("[["), _col(c), F.lit("]]")), f"array<array<{schema}>>")[0]
    return F.when(F.size(inner) == 1, inner[0])


def looks_like_array(c) -> Column:
    t = F.btrim(_col(c), F.lit(JSON_SPACE))
    return t.startswith("[") & t.endswith("]")


def looks_like_object(c) -> Column:
    t = F.btrim(_col(c), F.lit(JSON_SPACE))
    return t.startswith("{") & t.endswith("}")


def parse_array(c, schema: str) -> Column:
    """The typed array, or null when the text is not a JSON array."""
    return F.when(looks_like_array(c), _only_value(c, schema))


def parse_object(c, schema: str = "map<string,string>") -> Column:
    """The parsed object, or null when the text is not a JSON object.

    With the default ``map<string,string>`` schema every field is kept as text:
    strings as their value, numbers, booleans and nested values as their JSON.
    """
    return F.when(looks_like_object(c), _only_value(c, schema))

