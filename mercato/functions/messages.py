"""JSON messages: encoding records for the topics and decoding them back.

A message is *good* when its value is not NULL, is valid UTF-8 and holds
exactly one complete JSON object whose ``_id`` is a JSON string.  Anything else
is *bad* and gets the first reason that applies: ``null_value``, ``not_utf8``,
``not_json`` or ``no_id``.

Decoding reads fields by name and by JSON type: a field that is missing, JSON
null, or of the wrong JSON type becomes NULL (a number never turns into text,
text never turns into a number).  The value is parsed once into a VARIANT and
every field is taken from it, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parsed as the last element of a JSON array wrapped around the message, it
# proves that the parser consumed the whole message: trailing text or a second
# object makes the wrapped array invalid or longer.
_END_MARK = "~end-of-message~"

REASONS = ("null_value", "not_utf8", "not_json", "no_id")

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    """JSON kind of a variant value as Spark names it (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def parse_message(value: Column) -> Column:
    """The message as a VARIANT object, or NULL when it is not exactly one JSON object."""
    text = value.cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    first = F.variant_get(wrapped, "$[0]", "variant")
    complete = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
        & _kind(first).startswith("OBJECT")
    )
    return F.when(F.coalesce(complete, F.lit(False)), first)


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a field name; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def classify(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``doc`` (the parsed object), ``doc_id`` and ``reason`` (NULL for good messages).

    An object may repeat a field name; the last value counts.
    """
    allow_repeated_fields(df.sparkSession)
    value = F.col(value_col)
    # Taken from the column, not from the expression again, so that each message is parsed once.
    id_var = F.variant_get(F.col("doc"), "$._id", "variant")
    id_is_text = F.coalesce(_kind(id_var) == "STRING", F.lit(False))
    out = df.withColumn("doc", parse_message(value)).withColumn(
        "doc_id", F.when(id_is_text, F.variant_get(F.col("doc"), "$._id", "string"))
    )
    reason = (
        F.when(value.isNull(), "null_value")
        .when(~F.is_valid_utf8(value.cast("string")), "not_utf8")
        .when(F.col("doc").isNull(), "not_json")
        .when(F.col("doc_id").isNull(), "no_id")
    )
    return out.withColumn("reason", reason)


def _field(v: Column, dtype: T.DataType) -> Column:
    """A variant value as ``dtype`` when its JSON kind matches, else NULL."""
    kind = _kind(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", name))
    if isinstance(dtype, T.DoubleType):
        numeric = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.StructType):
        return F.when(
            kind.startswith("OBJECT"),
            F.struct(
                *[
                    _field(F.variant_get(v, f"$.{f.name}", "variant"), f.dataType).alias(f.name)
                    for f in dtype.fields
                ]
            ),
        )
    if isinstance(dtype, T.ArrayType):
        # Arrays of scalars: keep the array when every element has the right kind.
        inner = dtype.elementType
        as_array = F.try_variant_get(v, "$", f"array<{inner.simpleString()}>")
        element_kind = "STRING" if isinstance(inner, T.StringType) else None
        if element_kind is None:
            return F.when(kind.startswith("ARRAY"), as_array)
        ok = (kind == "ARRAY<STRING>") | (kind == "ARRAY<VOID>")
        return F.when(kind.startswith("ARRAY") & ok, as_array)
    raise TypeError(f"unsupported field type {dtype}")


def decode_fields(doc: Column, schema: T.StructType) -> list[Column]:
    """One typed column per schema field, read by name from a parsed message."""
    return [_field(F.variant_get(doc, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema.fields]


def encode_value(columns: list[str]) -> Column:
    """UTF-8 JSON text of one object holding ``columns``, NULLs written as JSON null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    )
