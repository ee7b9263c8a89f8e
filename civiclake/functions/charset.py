"""Preserve non-ASCII characters in variants regardless of the executor locale.

Spark 4.1 decodes variant strings with the JVM default charset. On Java 17 without a UTF-8 locale (e.g. in a
minimal container), ``é`` decodes to two replacement characters. Only in affected environments, JSON is escaped
to ASCII before parsing (``é`` becomes ``~u00E9``) and strings are unescaped when extracted from the variant.
Start the executors with ``-Dfile.encoding=UTF-8`` to avoid this overhead.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Matches the JSON Unicode escape of a tilde or non-ASCII character, after any escaped backslashes.
_WIDE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\u(?=007[eE]|(?!00[0-7])\p{XDigit}{4})"


@cache
def garbles_variants() -> bool:
    """Check whether executors corrupt non-ASCII variant strings. Probes one executor and caches the result."""
    round_trip = F.parse_json(F.format_string('"é%d"', "id")).cast("string")
    return (
        SparkSession.active().range(1, numPartitions=1).select(round_trip).first()[0]
        != "é0"
    )


def escape_for_variant(json_text: Column) -> Column:
    """Escape JSON to ASCII if the executors would otherwise corrupt it inside a variant."""
    if not garbles_variants():
        return json_text
    escaped = F.regexp_replace(
        F.replace(json_text, F.lit("~"), F.lit("~u007e")), _WIDE_ESCAPE, "$1~u"
    )
    ascii_json = F.to_json(
        F.array(escaped), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    return _unquote(F.regexp_replace(ascii_json, _WIDE_ESCAPE, "$1~u"))


def unescape_from_variant(value: Column, schema: str) -> Column:
    """Reverse ``escape_for_variant`` for the strings in a value extracted from a variant with the given schema."""
    if "string" not in schema or not garbles_variants():
        return value
    # Bind the value to a lambda argument so it is evaluated once, however many strings it contains.
    return F.transform(
        F.array(value), lambda x: _unescape_value(x, DataType.fromDDL(schema))
    )[0]


def _unescape_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            unescaped = _unquote(
                F.replace(F.to_json(F.array(value)), F.lit("~u"), F.lit(r"\u"))
            )
            return F.when(value.contains("~u"), unescaped).otherwise(value)
        case ArrayType():
            return F.transform(
                value, lambda item: _unescape_value(item, data_type.elementType)
            )
        case MapType():
            return F.transform_keys(
                value, lambda key, _: _unescape_value(key, data_type.keyType)
            )
        case StructType() if data_type.fields:
            fields = [
                _unescape_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(F.isnotnull(value), F.struct(*fields))
    return value


def _unquote(json_array: Column) -> Column:
    return F.from_json(json_array, "array<string>")[0]
