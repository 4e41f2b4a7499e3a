"""Column expressions for reading JSON payloads.

A payload is parsed once into a VARIANT; fields are then read from the binary
variant without re-parsing.  Type checks follow JSON's own types: a JSON
integer is a number written without fraction or exponent, so ``1.0`` and
``1e3`` are not integers, and ``"12"`` is a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's white-space characters.
_JSON_WS = " \t\n\r"

# A string holding an optionally signed decimal integer, nothing else.
NUMERIC_STRING = r"^[+-]?[0-9]+\z"

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _first_char(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(_JSON_WS)), 1, 1)


def parse(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not one complete JSON value.

    ``try_parse_json`` stops after the first value, so the text is also read as
    the only element of an array and as a field that another one follows: what
    comes after a first value breaks one or the other.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    complete = element.isNotNull() & F.try_variant_get(followed, "$.end", "int").isNotNull()
    return F.when(complete, F.try_parse_json(text))


def is_object(text: Column, value: Column) -> Column:
    """True when ``value`` (parsed from ``text``) is a JSON object."""
    return value.isNotNull() & (_first_char(text) == "{")


def is_array(text: Column, value: Column) -> Column:
    """True when ``value`` (parsed from ``text``) is a JSON array."""
    return value.isNotNull() & (_first_char(text) == "[")


def field(value: Column, name: str) -> Column:
    """The raw field ``name`` of an object as a VARIANT; SQL null when absent."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def present(fv: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return fv.isNotNull() & ~F.is_variant_null(fv)


def json_type(fv: Column) -> Column:
    """Type name of a field value: BIGINT, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>, ..."""
    return F.schema_of_variant(fv)


def as_string(value: Column, name: str) -> Column:
    """Field ``name`` as text: strings as they are, other values as their JSON text."""
    return F.try_variant_get(value, f"$.{name}", "string")


def _in_range(x: Column, bounds: tuple[int, int]) -> Column:
    return x.between(F.lit(bounds[0]).cast("bigint"), F.lit(bounds[1]).cast("bigint"))


def strict_int(fv: Column, bounds: tuple[int, int] = INT64) -> Column:
    """A JSON integer field that fits ``bounds``; null for any other value."""
    n = F.when(json_type(fv) == "BIGINT", F.try_variant_get(fv, "$", "bigint"))
    return F.when(_in_range(n, bounds), n)


def lenient_int(fv: Column, bounds: tuple[int, int] = INT64) -> Column:
    """A JSON integer, or a string of digits with an optional sign, that fits ``bounds``.

    Null for anything else, including absent and JSON-null fields.
    """
    n = lenient_long(json_type(fv), F.try_variant_get(fv, "$", "string"))
    return F.when(_in_range(n, bounds), n)


def lenient_long(kind: Column, text: Column) -> Column:
    """:func:`lenient_int` over a field's precomputed type name and text, unbounded."""
    return F.when(kind == "BIGINT", text.try_cast("bigint")).when(
        (kind == "STRING") & text.rlike(NUMERIC_STRING), text.try_cast("bigint")
    )


def fits(n: Column, bounds: tuple[int, int]) -> Column:
    """``n`` where it lies within ``bounds``, else null."""
    return F.when(_in_range(n, bounds), n)


def strict_bool(fv: Column) -> Column:
    """A JSON boolean field; null for any other value."""
    return F.when(json_type(fv) == "BOOLEAN", F.try_variant_get(fv, "$", "boolean"))


def strict_string(fv: Column) -> Column:
    """A JSON string field; null for any other value."""
    return F.when(json_type(fv) == "STRING", F.try_variant_get(fv, "$", "string"))


def strict_long_array(fv: Column) -> Column:
    """A JSON array whose elements are all integers (no nulls); null otherwise."""
    kind = json_type(fv)
    arr = F.try_variant_get(fv, "$", "array<bigint>")
    ok = kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, arr)


def long_entries(fv: Column) -> Column:
    """The elements of a JSON array in their places, null where one is no integer; null for other values."""
    entries = F.try_variant_get(fv, "$", "array<variant>")
    return F.transform(entries, lambda x: F.when(F.schema_of_variant(x) == "BIGINT", F.try_variant_get(x, "$", "bigint")))
