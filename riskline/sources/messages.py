"""Decoding and encoding of JSON topic messages.

A message value is UTF-8 bytes holding one JSON object. Decoding repairs
invalid bytes to U+FFFD, parses against a fixed schema and flattens the
fields; anything that is not an object gives all-null fields, and a field of
the wrong JSON type is null on its own. No row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.schemas import PAYMENT, TRANSACTION


def message_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


#: Key of the object put after a text to see that it ends where its object does: the end-of-text character.
END = "\x03"
#: JSON types of a VARIANT that are numbers.
NUMBERS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def one_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed for ``sole_object``, which tells whether it is one JSON object and no more.

    Spark's parser stops at the end of the first value. Here the text stands in
    a list, with a marked object after it, so anything that follows the text's
    object breaks the list or keeps the mark from being second. Of repeated
    keys the last counts.
    """
    listed = F.concat(F.lit("["), text, F.lit(',{"\\u0003":true}]'))
    marked = T.StructType([*schema.fields, T.StructField(END, T.BooleanType())])
    return F.from_json(listed, T.ArrayType(marked), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def sole_object(parsed: Column) -> Column:
    """The object of a text parsed by ``one_object``; null if it was anything else."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END], F.get(parsed, F.lit(0)))


def _by_type(field: T.StructField, value: Column, text: Column) -> Column:
    """The field of a value whose JSON type fits, else null.

    Strings also take a number's text as it was written, which only the
    message has: a parsed 7.50 is 7.5. Doubles also take the string "NaN".
    """
    kind, content = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    is_number = kind.rlike(NUMBERS)
    if isinstance(field.dataType, T.StringType):
        written = F.regexp_extract_all(text, F.lit(rf'"{field.name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
        return F.when(kind == "STRING", content).when(is_number, F.coalesce(F.try_element_at(written, F.lit(-1)), content))
    number = F.try_variant_get(value, "$", "double")
    finite = F.when(F.abs(number) != F.lit(float("inf")), number)
    return F.when(is_number, finite).when((kind == "STRING") & (content == "NaN"), F.lit(float("nan")))


def decode_messages(
    df: DataFrame,
    schema: T.StructType,
    keep: list[str] | tuple = ("msg_offset",),
    value: str = "value",
    object_flag: bool = False,
) -> DataFrame:
    """Parse ``value`` against ``schema`` and flatten, keeping the ``keep`` columns.

    With ``object_flag``, an ``_object`` column tells whether the message is
    one well-formed JSON object at all. A field of another JSON type is null,
    as is an infinite number.
    """
    loose = {f.name for f in schema.fields if isinstance(f.dataType, (T.StringType, T.DoubleType))}
    parsed_as = T.StructType([T.StructField(f.name, T.VariantType() if f.name in loose else f.dataType) for f in schema.fields])
    text = df.select(*keep, message_text(F.col(value)).alias("_text"))
    parsed = text.select(*keep, "_text", one_object(F.col("_text"), parsed_as).alias("_all"))
    # Filters on the fields can't pass the explode, so the parse isn't repeated for them.
    typed = parsed.select(*keep, "_text", sole_object(F.col("_all")).alias("_m")).select(*keep, F.explode_outer(
        F.when(F.col("_m").isNotNull(), F.array(F.struct(*[
            (_by_type(f, F.col(f"_m.{f.name}"), F.col("_text")) if f.name in loose else F.col(f"_m.{f.name}")).alias(f.name)
            for f in schema.fields
        ])))
    ).alias("_m"))
    fields = [F.col(f"_m.{f.name}") for f in schema.fields]
    return typed.select(*keep, *fields, *([F.col("_m").isNotNull().alias("_object")] if object_flag else []))


def decode_transactions(df: DataFrame, keep=("msg_offset",), object_flag: bool = False) -> DataFrame:
    """Scoring-topic messages to (keep..., transaction_id, user_id, amount, timestamp, is_fraud)."""
    return decode_messages(df, TRANSACTION, keep, object_flag=object_flag)


def decode_payments(df: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """Ingest-topic messages to (keep..., id, seq, timestamp, amount, category, user_id, currency, status)."""
    return decode_messages(df, PAYMENT, keep)


def encode_messages(df: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON object text per row with ``columns`` in order as ``value``.

    Null fields are left out (an all-null row gives ``{}``) and a NaN double is
    written as the string ``"NaN"``, which decoding reads back as NaN, so
    decoding the message returns the row's fields exactly.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value"))
