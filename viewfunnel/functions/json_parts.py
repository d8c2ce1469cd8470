"""SMS segment counts stored as JSON text in ``report_download_email``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading decimal number of a text value, after leading spaces, the way a
# relational database turns text into a number ("4 sms" is 4, "abc" none).
NUMERIC_PREFIX = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict_json(text: Column, kind: str) -> Column:
    """Column: ``text`` parsed as JSON of type ``kind``, NULL unless it is one
    strict JSON value with nothing behind it.

    The parser stops at the end of a value, so the text is parsed twice: as the
    only element of an array and in front of a closing marker in an object.
    Text that ends the one early with a stray bracket breaks the other.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", _STRICT_JSON)
    marked = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}')), f"struct<value:{kind},closed:int>", _STRICT_JSON)
    return F.when((F.size(element) == 1) & (marked["closed"] == 1), element[0])


def json_parts(text: Column) -> Column:
    """Column: the number under the top-level ``parts`` key, else 0.

    The text must be strict JSON: double quotes only and nothing after the
    value (see ``strict_json``); a repeated key keeps its last value.  A JSON number gives itself, a
    string its leading number, and null, booleans, arrays and objects 0, as
    do missing keys, invalid JSON, ``''`` and NULL.
    """
    raw = strict_json(text, "struct<parts:string>")["parts"]
    prefix = F.regexp_extract(raw, NUMERIC_PREFIX, 1)
    return F.coalesce(F.nullif(prefix, F.lit("")).try_cast("double"), F.lit(0.0))
