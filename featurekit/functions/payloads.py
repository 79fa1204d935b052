"""Column expressions that check JSON payloads against a feature contract.

Payload text is parsed once into a VARIANT; every check is a built-in
expression over it, so validation stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

# Integral variant types. The variant parser gives a JSON integer that fits in
# 64 bits one of these, and a larger one DECIMAL(p,0) with p above 18; a
# literal with a fraction part (even '1.0') is a DECIMAL with p at most 18
# or a DOUBLE (exponents). Only beyond 18 digits does a fraction of zeros get
# lost, so the text of such numbers is looked at again.
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_LONG_DIGITS = 18


def item_type_of(data_type: DataType) -> str:
    """Payload item type of a Spark type: integer, number, boolean or string."""
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return "integer"
    if isinstance(data_type, (FloatType, DoubleType, DecimalType)):
        return "number"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return "string"


def _is_long(schema: Column) -> Column:
    digits = F.regexp_extract(schema, r"^DECIMAL\((\d+),0\)$", 1)
    return (digits != "") & (digits.cast("int") > _LONG_DIGITS)


def _is_integer(schema: Column) -> Column:
    return schema.isin(*_INTEGRAL) | _is_long(schema)


def _hides_fraction(payload: Column, name: str, items: Column) -> Column:
    """Whether a number of more than 18 digits was written with a fraction, which its parsed value has lost."""
    texts = F.from_json(payload, f"`{name}` array<string>")[name]
    hidden = F.zip_with(items, texts, lambda item, text: _is_long(F.schema_of_variant(item)) & ~text.rlike(r"^-?\d+$"))
    long = F.exists(items, lambda item: _is_long(F.schema_of_variant(item)))
    return F.when(long, F.exists(hidden, lambda h: h)).otherwise(F.lit(False))


def _is_number(schema: Column) -> Column:
    return schema.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | schema.startswith("DECIMAL(")


def item_ok(item: Column, item_type: str) -> Column:
    """True when a variant array item is null or of ``item_type``."""
    schema = F.schema_of_variant(item)
    if item_type == "integer":
        ok = _is_integer(schema)
    elif item_type == "number":
        ok = _is_number(schema)
    elif item_type == "boolean":
        ok = schema == "BOOLEAN"
    else:
        ok = schema == "STRING"
    return F.is_variant_null(item) | ok


def _bad_item(item_type: str):
    def check(item: Column) -> Column:
        return ~item_ok(item, item_type)

    return check


def payload_errors(payload: Column, contract: list[tuple[str, str]]) -> Column:
    """Errors of a JSON payload text against ``[(feature, item_type), ...]``.

    ``['malformed']`` when the text is not exactly one JSON object (an object
    with a repeated key is not one); otherwise, in contract order, ``missing:f``, ``not_array:f`` (null included) or
    ``bad_item:f``. Extra keys and unequal lengths pass.
    """
    v = F.try_parse_json(payload)
    # The parser stops after the first value. Text behind it breaks one of these frames.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}")))
    alone = (F.size(listed) == 1) & named.isNotNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<") & alone, F.lit(False))
    per_feature = []
    for name, item_type in contract:
        path = "$." + name
        value = F.try_variant_get(v, path, "variant")
        items = F.try_variant_get(v, path, "array<variant>")
        is_array = F.coalesce(F.schema_of_variant(value).startswith("ARRAY<"), F.lit(False))
        per_feature.append(
            F.when(value.isNull(), F.lit(f"missing:{name}"))
            .when(~is_array, F.lit(f"not_array:{name}"))
            .when(F.exists(items, _bad_item(item_type)), F.lit(f"bad_item:{name}"))
            .when(_hides_fraction(payload, name, items) if item_type == "integer" else F.lit(False), F.lit(f"bad_item:{name}"))
        )
    found = F.filter(F.array(*per_feature), lambda e: e.isNotNull())
    return F.when(is_object, found).otherwise(F.array(F.lit("malformed")))
