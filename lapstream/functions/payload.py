"""JSON message payloads: parse, encode and inspect, all with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# NaN and infinities, which JSON has no numbers for, as feeds write them.
NON_NUMERIC = "NaN|-?Infinity"


def parse_payload(value: Column, schema: T.StructType) -> Column:
    """Parse a UTF-8 JSON message value into a struct of ``schema``.

    A field of the wrong type is NULL on its own and unknown fields are ignored. A value that is NULL,
    empty or anything but one JSON object gives NULL, whose fields are NULL too. A bare NaN or infinity is a
    number; a string that spells one is not.
    """
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return only_value(value.cast("string"), schema, numbers)


def only_value(text: Column, kind: T.DataType, numbers: list[str] = ()) -> Column:
    """The JSON value that is all of ``text``, read as ``kind``; NULL if it is anything else.

    The reader stops after a first value, so text behind it would go unnoticed; read as the only element of an
    array, it can't. Bare NaN and infinities need a reader that also takes strings for them. It is used only
    where the text holds such a word, after such strings in the fields ``numbers`` have become null.
    """

    def read(text: Column, non_numeric: str) -> Column:
        options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": non_numeric}
        found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), options)
        # A lambda's variable holds the parsed array, so that the text is parsed once.
        return F.transform(F.array(found), lambda a: F.when(F.size(a) == 1, a[0]))[0]

    cleaned = text
    if numbers:
        quoted = f'("(?:{"|".join(numbers)})"\\s*:\\s*)"[+-]?(?:NaN|INF|Infinity)"'
        cleaned = F.regexp_replace(text, quoted, "$1null")
    special = text.contains("NaN") | text.contains("Infinity") | text.contains("INF")
    return F.when(special, read(cleaned, "true")).otherwise(read(text, "false"))


def bare_numbers(json: Column, fields: list[str]) -> Column:
    """JSON text in which NaN and infinities of the number ``fields`` are bare, as they arrive.

    Spark writes them as strings, which a reader takes for text.
    """
    if not fields:
        return json
    return F.regexp_replace(json, f'("(?:{"|".join(fields)})":)"({NON_NUMERIC})"', "$1$2")


def encode_value(*columns: str | Column) -> Column:
    """Encode columns as a UTF-8 JSON object with NULL fields written out, as message bytes."""
    return record_json(*columns).cast("binary")


def record_json(*columns: str | Column) -> Column:
    """JSON text of a record, fields in the given order and NULLs written as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def encode_key(column: str | Column) -> Column:
    """Message key: the value as UTF-8 text; NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("string").cast("binary")


def top_level_fields(value: Column) -> Column:
    """Distinct top-level field names of a JSON object, or NULL for anything that is not one."""
    fields = only_value(value.cast("string"), T.MapType(T.StringType(), T.StringType()))
    return F.array_distinct(F.map_keys(fields))


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Rewrite every top-level array column as compact JSON text; NULL arrays stay NULL."""
    arrays = {
        f.name: F.to_json(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.ArrayType)
    }
    return df.withColumns(arrays) if arrays else df
