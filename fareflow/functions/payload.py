"""Typed access to JSON search payloads held as VARIANT.

A payload is parsed once with ``try_parse_json`` (text that is not JSON becomes NULL) and
then read by path. These helpers give the JSON type of a value without serializing it,
and the typing rules for offer prices and leg durations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string price must look like this (optional sign, digits, optional fraction).
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
WIDE_DECIMAL = "decimal(38,10)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_c(text))


def get(v, path: str, type_name: str = "variant") -> Column:
    """Value at a JSON path cast to ``type_name``; NULL when absent or not castable."""
    return F.try_variant_get(_c(v), path, type_name)


def is_object(v) -> Column:
    """True for a JSON object. Casting to an empty struct reads no fields."""
    return get(v, "$", "struct<>").isNotNull()


def is_array(v) -> Column:
    """True for a JSON array, whatever its elements are."""
    return get(v, "$", "array<struct<>>").isNotNull()


def json_type(v) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL NULL when absent.

    Containers are recognised by a shallow cast, so large values are never walked; the
    scalar kind comes from the variant's own type name.
    """
    v = _c(v)
    scalar = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(is_object(v), F.lit("object"))
            .when(is_array(v), F.lit("array"))
            .when(scalar == "STRING", F.lit("string"))
            .when(scalar == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def number_or_numeric_text(v) -> Column:
    """A JSON number, or a string holding a decimal number, as decimal(38,10); else NULL."""
    v = _c(v)
    kind = json_type(v)
    text = F.trim(get(v, "$", "string"))
    return (F.when(kind == "number", get(v, "$", WIDE_DECIMAL))
            .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast(WIDE_DECIMAL)))


def numeric_from_parts(kind, as_decimal, as_text) -> Column:
    """The number rule from a value's variant type name, decimal cast and text form.

    Numbers keep their decimal value; strings count only when they hold a decimal number;
    booleans, nulls, objects and arrays give NULL.
    """
    numeric = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | kind.startswith("DECIMAL"))
    text = F.trim(as_text)
    return (F.when(numeric, as_decimal)
            .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast(WIDE_DECIMAL)))


def to_cents_decimal(raw) -> Column:
    """Round half away from zero to cents as decimal(18,2); NULL when it does not fit."""
    return F.round(raw, 2).try_cast("decimal(18,2)")


def price_usd(offer) -> Column:
    """Offer price rounded half away from zero to cents; NULL when it is not numeric."""
    raw = number_or_numeric_text(get(offer, "$.price"))
    return F.round(raw, 2).try_cast("decimal(18,2)")


def bad_price(offer) -> Column:
    """Price present and not JSON null, but neither a number nor numeric text."""
    p = get(offer, "$.price")
    return p.isNotNull() & ~F.is_variant_null(p) & number_or_numeric_text(p).isNull()


def integral_int(v) -> Column:
    """A JSON number with no fractional part as int; NULL for anything else."""
    v = _c(v)
    d = F.when(json_type(v) == "number", get(v, "$", WIDE_DECIMAL))
    return F.when(d == F.floor(d), d.try_cast("int"))


def bad_integral(v) -> Column:
    """Present and not JSON null, but not an integral number."""
    v = _c(v)
    return v.isNotNull() & ~F.is_variant_null(v) & integral_int(v).isNull()


def text(v, path: str) -> Column:
    """Text at a path as given (the JSON text for non-strings); NULL when absent or null."""
    return get(v, path, "string")
