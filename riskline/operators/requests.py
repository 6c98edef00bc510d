"""Scoring requests: coercing JSON bodies to typed features, and batch unnesting.

A request is a JSON object with optional keys amount, hour, day_of_week,
tx_per_user_last_1h and avg_amount_last_24h. A missing key takes its default;
a key that is present but null, non-numeric, or not finite is an error, and
so is an average of -1 (it would divide by zero). Numbers and numeric strings
pass; integer fields truncate numbers toward zero but accept only integer
text in strings. Of a repeated key the last value counts. Parsing into VARIANT tells a missing key from an explicit
null and keeps each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.config import REQUEST_DEFAULTS, REQUEST_FIELDS
from riskline.sources.messages import one_object, sole_object

DOUBLE_FIELDS = ["amount", "avg_amount_last_24h"]
INT_FIELDS = ["hour", "day_of_week", "tx_per_user_last_1h"]

# Decimal number text, optionally signed, with optional exponent and spaces.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Integer text, optionally signed, with optional surrounding spaces.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# An object without keys.
NO_KEYS = r"^\s*\{\s*\}\s*$"

NUMERIC_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

# Causes of a rejected request, in the order they are checked.
CAUSES = ["not_object", "empty", "null_value", "bad_value", "negative_one_average"]


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_requests(df: DataFrame, text: str, empty_is_error: bool = True, keep: list[str] | tuple = ()) -> DataFrame:
    """``keep`` columns, the five typed features and ``cause`` ('ok' or why rejected).

    Built as a few successive projections so that each key's value is
    extracted once per row, however often later expressions refer to it.
    """
    keep = list(keep)
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in REQUEST_FIELDS])
    parsed = df.select(*keep, one_object(F.col(text), schema).alias("_all"), F.col(text).rlike(NO_KEYS).alias("_empty"))
    first = parsed.select(*keep, "_empty", sole_object(F.col("_all")).alias("_v"))
    fields = first.select(
        *keep, F.col("_v").isNotNull().alias("_object"), "_empty", *[F.col(f"_v.{n}").alias(f"_x_{n}") for n in REQUEST_FIELDS]
    )
    typed = fields.select(
        *keep, "_object", "_empty",
        *[c for n in REQUEST_FIELDS for c in (
            F.col(f"_x_{n}").isNotNull().alias(f"_p_{n}"),
            F.coalesce(F.is_variant_null(F.col(f"_x_{n}")), F.lit(False)).alias(f"_n_{n}"),
            F.schema_of_variant(F.col(f"_x_{n}")).alias(f"_t_{n}"),
            F.try_variant_get(F.col(f"_x_{n}"), "$", "string").alias(f"_s_{n}"),
            F.try_variant_get(F.col(f"_x_{n}"), "$", "double").alias(f"_d_{n}"),
        )],
    )

    def value(n: str) -> Column:
        typ, txt, num = F.col(f"_t_{n}"), F.col(f"_s_{n}"), F.col(f"_d_{n}")
        numeric = typ.isin(*NUMERIC_TYPES) | typ.startswith("DECIMAL")
        if n in DOUBLE_FIELDS:
            v = F.when(numeric, num).when(typ == "STRING", F.when(txt.rlike(NUMBER_TEXT), F.trim(txt).try_cast("double")))
            return F.when(_finite(v), v)
        from_number = F.when(_finite(num), num.try_cast("int"))
        from_text = F.when(txt.rlike(INTEGER_TEXT), F.trim(txt).try_cast("int"))
        return F.when(numeric, from_number).when(typ == "STRING", from_text)

    values = typed.select(
        *keep, "_object", "_empty",
        *[F.col(f"_p_{n}") for n in REQUEST_FIELDS],
        *[F.col(f"_n_{n}") for n in REQUEST_FIELDS],
        *[value(n).alias(f"_val_{n}") for n in REQUEST_FIELDS],
    )
    present = {n: F.col(f"_p_{n}") for n in REQUEST_FIELDS}
    filled = {}
    for n in ["amount", "hour", "day_of_week", "tx_per_user_last_1h"]:
        default = F.lit(REQUEST_DEFAULTS[n]).cast("double" if n in DOUBLE_FIELDS else "int")
        filled[n] = F.when(present[n], F.col(f"_val_{n}")).otherwise(default).alias(n)
    any_null = F.lit(False)
    any_bad = F.lit(False)
    for n in REQUEST_FIELDS:
        any_null = any_null | F.col(f"_n_{n}")
        any_bad = any_bad | (present[n] & ~F.col(f"_n_{n}") & F.col(f"_val_{n}").isNull())
    staged = values.select(
        *keep,
        *filled.values(),
        F.when(present["avg_amount_last_24h"], F.col("_val_avg_amount_last_24h")).alias("_avg_given"),
        "_object",
        "_empty",
        any_null.alias("_any_null"),
        any_bad.alias("_any_bad"),
        present["avg_amount_last_24h"].alias("_avg_present"),
    ).withColumn("avg_amount_last_24h", F.when(F.col("_avg_present"), F.col("_avg_given")).otherwise(F.col("amount")))
    cause = F.when(~F.col("_object"), F.lit("not_object"))
    if empty_is_error:
        cause = cause.when(F.col("_empty"), F.lit("empty"))
    cause = (
        cause.when(F.col("_any_null"), F.lit("null_value"))
        .when(F.col("_any_bad"), F.lit("bad_value"))
        .when(F.col("avg_amount_last_24h") == -1, F.lit("negative_one_average"))
        .otherwise(F.lit("ok"))
    )
    with_cause = staged.select(*keep, *REQUEST_FIELDS, cause.alias("cause"))
    ok = F.col("cause") == "ok"
    return with_cause.select(*keep, *[F.when(ok, F.col(n)).alias(n) for n in REQUEST_FIELDS], "cause")


def normalize_requests(df: DataFrame, body: str = "body", empty_is_error: bool = True, keep=("call_id",)) -> DataFrame:
    """Typed request features, ``is_valid`` and ``cause`` per row; nulls when invalid."""
    parsed = parse_requests(df, body, empty_is_error, keep)
    return parsed.select(*keep, *REQUEST_FIELDS, (F.col("cause") == "ok").alias("is_valid"), "cause")


def explode_instances(calls: DataFrame, body: str = "body", keep=("call_id",)) -> DataFrame:
    """One row per element of a batch body's ``instances`` list, in list order.

    ``position`` counts from 0 and ``instance`` is the element's JSON text (an
    object keeps its key order). A body that is not JSON, lacks the list, or
    has a null or empty list gives one row with null position and instance
    and ``is_error`` true.
    """

    def instances(kind: T.DataType):
        return one_object(F.col(body), T.StructType([T.StructField("instances", T.ArrayType(kind))]))

    parsed = calls.select(
        *keep, F.col(body).alias("_body"), instances(T.StringType()).alias("_t"), instances(T.VariantType()).alias("_v")
    )
    # An object with a repeated key has no variant, and then no element of its list has.
    lists = parsed.select(
        *keep, "_body",
        sole_object(F.col("_t")).getField("instances").alias("t"),
        F.coalesce(F.get("_v", F.lit(0)).getField("instances"), F.array().cast("array<variant>")).alias("v"),
    )
    good = F.coalesce(F.size("t") > 0, F.lit(False))
    zipped = F.when(good, F.arrays_zip("t", "v"))
    rows = lists.select(*keep, "_body", good.alias("_good"), F.posexplode_outer(zipped).alias("position", "_e"))
    typ = F.schema_of_variant(F.col("_e.v"))
    quoted = F.regexp_replace(F.to_json(F.array("_e.t")), r"^\[|\]$", "")
    # Strings and nulls come back unquoted from the text array; write their JSON.
    text = (
        F.when(F.col("_e").isNull(), F.lit(None).cast("string"))
        .when(F.col("_e.t").isNull() | (typ == "VOID"), F.lit("null"))
        .when(typ == "STRING", F.to_json(F.col("_e.v")))
        # Without a type, an element is a string if the body has it in quotes.
        .when(typ.isNull() & F.contains("_body", quoted), quoted)
        .otherwise(F.col("_e.t"))
    )
    return rows.select(
        *keep,
        F.when(F.col("_good"), F.col("position")).cast("int").alias("position"),
        text.alias("instance"),
        (~F.col("_good")).alias("is_error"),
    )


def error_summary(normalized: DataFrame) -> DataFrame:
    """Requests per cause (including 'ok')."""
    return normalized.groupBy("cause").agg(F.count("*").alias("calls"))
