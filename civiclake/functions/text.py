"""Helpers for cleaning text and deriving safe identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

MAX_IDENTIFIER_LENGTH = 63
DIGEST_LENGTH = 8


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def match_key(text: Column | str) -> Column:
    """Normalize a name or address for matching by trimming and lowercasing it."""
    return F.lower(strip(text))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def table_slug(text: Column | str) -> Column:
    """Slugify text into a table name of lowercase Unicode letters, digits and single underscores."""
    slug = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    return F.when(slug == "", "table").otherwise(slug)


def task_slug(text: Column | str) -> Column:
    """Slugify text for schedulers that accept only ASCII letters, digits and underscores."""
    return F.regexp_replace(F.translate(F.lower(text), " ", "_"), "[^a-z0-9_]", "")


def bounded_identifier(text: Column | str) -> Column:
    """Lowercase an identifier and limit it to 63 characters. Truncated names get a hash suffix to avoid collisions."""
    name = F.lower(text)
    prefix = F.substring(name, 1, MAX_IDENTIFIER_LENGTH - DIGEST_LENGTH - 1)
    truncated = F.concat(
        prefix, F.lit("_"), F.substring(F.sha1(name), 1, DIGEST_LENGTH)
    )
    return F.when(F.length(name) > MAX_IDENTIFIER_LENGTH, truncated).otherwise(name)


def count_character(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
