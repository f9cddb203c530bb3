"""Validation and flattening of provider responses, as column expressions.

A response body is parsed once into a VARIANT on the JVM side. The parsed value
keeps JSON types, so a number sent as a string, a JSON ``null`` and a missing
field can each be told apart without any Python code in the scan.

A response is valid when its HTTP status is 200 and its body is a JSON object whose
``base`` is a string, ``date`` a ``yyyy-MM-dd`` string naming a real day, and
``rates`` an object, possibly empty, whose every value is a JSON number or a string
holding a decimal number. Invalid responses carry the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons, in the order they are tested.
REASON_STATUS = "http_status"
REASON_UNPARSABLE = "unparsable"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_RATE = "bad_rate"

# Type names that schema_of_variant gives JSON numbers.
_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Found in the type of a rates object when some value is no number, which few answers have.
_NOT_A_NUMBER = r": (?!BIGINT|DOUBLE|DECIMAL)"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A complete answer with nothing unusual in it, such as escapes, signs, exponents or quoted numbers.
_NUMBER = r"(?:0|[1-9][0-9]{0,14})(?:[.][0-9]{1,15})?"
_PLAIN_ANSWER = (
    rf'^\{{(?:"amount":{_NUMBER},)?"base":"[A-Za-z]*","date":"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}",'
    rf'"rates":\{{(?:"[A-Za-z]+":{_NUMBER},)*+"[A-Za-z]+":{_NUMBER}\}}\}}\z'
)


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(type_name: Column) -> Column:
    return type_name.isin(_INTEGRAL_TYPES) | type_name.startswith("DECIMAL")


def _rate_ok(value: Column) -> Column:
    """True when a rates entry is a JSON number or a decimal number in a string."""
    kind = _type_of(value)
    text = F.try_variant_get(value, "$", "string")
    return F.coalesce(_is_number(kind) | ((kind == "STRING") & text.rlike(_DECIMAL_TEXT)), F.lit(False))


def _rate_value(value: Column) -> Column:
    """A valid rates entry as a double; strings are read as their number."""
    kind = _type_of(value)
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string").try_cast("double")).when(
        _is_number(kind), F.try_variant_get(value, "$", "double")
    )


def _plain_answer() -> Column:
    """The fields of a body that is a plain answer and names no currency twice, else NULL.

    Types need no look there, so it is read several times faster than through a VARIANT.
    """
    return F.when(F.col("body").rlike(_PLAIN_ANSWER), F.from_json("body", "base string, date string, rates map<string,double>"))


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and the parsed fields of each response.

    Added columns: ``reason``, ``body_base``, ``body_date`` and ``body_rates``, a
    ``map<string,double>`` of the quoted currencies. The parsed fields are only
    meaningful where ``reason`` is NULL. Rates are looked at one by one only where some
    are not plain numbers, which one look at the object's type tells.
    """
    v = F.col("_v")
    rates_type = _type_of(F.variant_get(v, "$.rates", "variant"))
    names = F.map_keys("_plain.rates")
    # Columns of their own, so that a row's body and the type of its rates are worked out once.
    parsed = payloads.withColumn("_plain", _plain_answer())
    parsed = parsed.withColumn("_plain", F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("_plain")))
    plain = F.col("_plain").isNotNull()
    parsed = parsed.withColumn("_v", F.when(~plain, F.try_parse_json("body"))).withColumn("_rates_type", rates_type)
    rates_kind = F.col("_rates_type")
    base_kind = _type_of(F.variant_get(v, "$.base", "variant"))
    date_kind = _type_of(F.variant_get(v, "$.date", "variant"))
    date_text = F.when(plain, F.col("_plain.date")).when(date_kind == "STRING", F.try_variant_get(v, "$.date", "string"))
    day = F.when(date_text.rlike(_DATE_TEXT), F.try_to_date(date_text, "yyyy-MM-dd"))

    staged = parsed.select(
        "*",
        F.coalesce(plain | (base_kind == "STRING"), F.lit(False)).alias("_base_ok"),
        day.alias("body_date"),
        F.coalesce(plain | rates_kind.startswith("OBJECT"), F.lit(False)).alias("_rates_given"),
        F.coalesce(plain | (rates_kind.startswith("OBJECT") & ~rates_kind.rlike(_NOT_A_NUMBER)), F.lit(False)).alias("_numbers"),
    )
    mixed = F.when(F.col("_rates_given") & ~F.col("_numbers"), F.try_variant_get(v, "$.rates", "map<string,variant>"))
    staged = staged.withColumn("_mixed", mixed)
    fields_ok = F.col("_base_ok") & F.col("body_date").isNotNull() & F.col("_rates_given")
    rates_ok = F.col("_numbers") | F.forall(F.map_values(F.col("_mixed")), _rate_ok)
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    # The type of a whole body takes long to tell, so only bodies that lack something are asked for it.
    is_object = F.coalesce(plain | _type_of(v).startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(~status_ok, F.lit(REASON_STATUS))
        .when(fields_ok & rates_ok, F.lit(None))
        .when(~is_object, F.lit(REASON_UNPARSABLE))
        .when(~fields_ok, F.lit(REASON_MISSING_FIELD))
        .when(~rates_ok, F.lit(REASON_BAD_RATE))
    )
    return staged.select(
        *payloads.columns,
        reason.alias("reason"),
        F.when(plain, F.col("_plain.base")).when(F.col("_base_ok"), F.try_variant_get(v, "$.base", "string")).alias("body_base"),
        "body_date",
        F.when(plain, F.col("_plain.rates"))
        .when(F.col("_numbers"), F.try_variant_get(v, "$.rates", "map<string,double>"))
        .otherwise(F.transform_values(F.col("_mixed"), lambda _k, x: _rate_value(x)))
        .alias("body_rates"),
    )
