"""Helpers for reading JSON with inconsistently typed fields.

Unlike ``from_json``, Spark's ``variant`` type preserves the distinction between ``12``, ``12.0`` and
``"12"``. The ``as_*`` accessors use this to return null on a type mismatch, where a cast would
coerce the value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import charset
from civiclake.functions.text import quoted

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"


def parse(json_text: Column | str, schema: str = "variant") -> Column:
    """Parse JSON text into ``schema``, returning null if it is invalid or does not match the schema.

    In a struct schema, ``string`` fields are read as in ``as_text``, and ``variant`` fields are
    left for the strict accessors.
    """
    # Bind the parsed value to a lambda argument so it is evaluated once, although it is used twice.
    return F.transform(
        F.array(_parse_with_checksum(json_text)),
        lambda wrapped: _extract_verified(wrapped, json_text, schema),
    )[0]


def parse_members(json_text: Column | str, field_types: Mapping[str, str]) -> Column:
    """Return a single-row generator of a struct of the given fields; null if the input is not a JSON object.

    Each field is read as either ``string`` or ``variant``.
    """
    fields_ddl = ", ".join(
        f"{quoted(name)}: {data_type}" for name, data_type in field_types.items()
    )
    return parse_once(json_text, f"struct<{fields_ddl}>")


def extract_member_text(json_text: Column | str, field_name: str) -> Column:
    """Extract one top-level field of a JSON object with ``as_text`` semantics. Intended for the largest tables.

    Short, flat objects with simple string values can be validated and read with a regex, which is three times
    as fast as the JSON parser. All other input falls back to the parser.
    """
    value_pattern = r"[\w .-]*+"
    other_field_pattern = rf'"(?!{field_name}")\w++": ?"{value_pattern}"'
    flat_object_pattern = rf'^\{{(?:{other_field_pattern}, ?){{0,8}}+"{field_name}": ?"({value_pattern})"(?:, ?{other_field_pattern}){{0,8}}+\}}\z'
    matches = F.regexp_extract_all(json_text, F.lit(flat_object_pattern), 1)
    # Avoid the lambda in ``parse`` to preserve whole-stage code generation.
    return F.coalesce(
        F.get(matches, 0),
        _extract_verified(
            _parse_with_checksum(json_text), json_text, f"struct<{field_name}: string>"
        )[field_name],
    )


def parse_once(json_text: Column | str, schema: str = "variant") -> Column:
    """Wrap ``parse`` in a single-row generator, for results that are used in filters.

    Catalyst inlines a regular expression into every filter that references it, which would repeat the
    parsing for each one. It does not push those filters below a generator.
    """
    return F.explode(F.array(parse(json_text, schema)))


def get_path(value: Column | str, path: str, schema: str = "variant") -> Column:
    """Extract the value at a JSON path such as ``$.card.id``; null if it is missing or does not match ``schema``.

    Always extract strings from a variant through this function or ``as_json``; see ``charset`` for the reason.
    """
    return charset.unescape_from_variant(F.try_variant_get(value, path, schema), schema)


def cast_to_schema(value: Column, schema: str) -> Column:
    """Cast a variant object to a map or struct, or a variant array to an array; null on a type mismatch."""
    return get_path(value, "$", schema)


def as_json(value: Column | str) -> Column:
    """Serialize a value as compact JSON in the canonical form all accessors use: sorted keys, no trailing zeros."""
    return charset.unescape_from_variant(F.to_json(value), "string")


def from_text(text: Column | str) -> Column:
    """Convert a string column to a variant string."""
    return parse(F.to_json(F.array(text)), ARRAY)[0]


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or is a JSON null."""
    return F.isnull(value) | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    return F.isnotnull(cast_to_schema(value, "struct<>"))


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    return F.schema_of_variant(value) == "BOOLEAN"


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def is_long_integer(value: Column) -> Column:
    """Check whether the value is an integer that overflows 64 bits but fits the 38 digits of exact precision."""
    return F.schema_of_variant(value).rlike(r"^DECIMAL\(\d+,0\)") & F.isnull(
        F.try_variant_get(value, "$", "bigint")
    )


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_whole_number(value: Column) -> Column:
    """Check whether the value is an integer or a digit string, since services sometimes quote counts and IDs."""
    return is_integer(value) | (is_string(value) & as_text(value).rlike(r"^[0-9]+\z"))


def as_text(value: Column) -> Column:
    """Return strings unchanged and any other non-null value as compact JSON."""
    return cast_to_schema(value, "string")


def as_string(value: Column) -> Column:
    return F.when(is_string(value), as_text(value))


def as_boolean(value: Column) -> Column:
    return F.when(is_boolean(value), F.try_variant_get(value, "$", "boolean"))


def as_integer(value: Column) -> Column:
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def as_number(value: Column, number_type: str = "double") -> Column:
    return F.when(is_number(value), F.try_variant_get(value, "$", number_type))


def as_whole_number(value: Column) -> Column:
    return F.when(is_whole_number(value), F.try_variant_get(value, "$", "bigint"))


def with_members(value: Column, **fields: Column) -> Column:
    """Add or overwrite variant fields in an object. Non-object values are returned unchanged."""
    unchanged_fields = F.map_filter(
        cast_to_schema(value, OBJECT), lambda name, _: ~name.isin(*fields)
    )
    updated_fields = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return F.coalesce(
        F.to_variant_object(F.map_concat(unchanged_fields, updated_fields)), value
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object. Nulls are written explicitly so the receiver clears those values."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _parse_with_checksum(json_text: Column | str) -> Column:
    """Parse JSON text wrapped as ``[value, checksum]`` so that trailing content can be detected.

    Spark's parser stops after the first value and ignores the rest. Malformed input could close or extend
    any fixed wrapper, but it cannot contain its own hash.
    """
    wrapped = F.concat(
        F.lit("["),
        json_text,
        F.lit(","),
        F.xxhash64(json_text).cast("string"),
        F.lit("]"),
    )
    return F.try_parse_json(charset.escape_for_variant(wrapped))


def _extract_verified(wrapped: Column, json_text: Column | str, schema: str) -> Column:
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(json_text),
        get_path(wrapped, "$[0]", schema),
    )
