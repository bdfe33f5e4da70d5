"""Parsing of individual JSON fields of a message.

Messages are first split into their fields' raw text with ``from_json`` and a
schema of STRING fields: Spark then hands back a JSON string's unescaped
content, a number's text, and an object's or array's JSON text. The functions
here turn that text into typed values under the event contract:

* integer fields accept a JSON integer or a string of an optional sign and
  digits; ``1.0``, ``1e3``, objects and out-of-range values give NULL;
* decimal fields accept any JSON number or a string holding a decimal number;
  ``"NaN"``, ``"Infinity"`` and out-of-range values give NULL.

Where the JSON kind of a field matters (quoted or not, JSON null or absent),
:func:`json_kind` classifies a field of a parsed VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted for integer fields: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Text accepted for decimal fields: optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_from_text(text, sql_type: str = "int") -> Column:
    """An INT/BIGINT from the raw text of an integer field, NULL unless accepted."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def decimal_from_text(text) -> Column:
    """A finite DOUBLE from the raw text of a decimal field, NULL unless accepted."""
    text = _col(text)
    # An exponent too large for a double casts to an infinity: out of range.
    finite_text = text.rlike(DECIMAL_TEXT) & ~text.rlike(r"[eE]\+?[0-9]{4,}\z")
    value = F.when(finite_text, text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def variant_field(v, name: str) -> Column:
    """The top-level field ``name`` of a VARIANT object, NULL when absent."""
    return F.variant_get(_col(v), f"$.{name}", "variant")


def json_kind(field) -> Column:
    """Kind of a VARIANT field: missing, null, integer, number, string, or other."""
    field = _col(field)
    t = F.schema_of_variant(field)
    return (
        F.when(field.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t.isin(*_INTEGER_VARIANT_TYPES), F.lit("integer"))
        .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def variant_text(field) -> Column:
    """Text of a scalar VARIANT field: a string's content or a number's exact digits."""
    return F.try_variant_get(_col(field), "$", "string")
