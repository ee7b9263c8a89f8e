"""Campaign column mappings and type inference for report entry fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions import variants

# Fields that contain nested rows or breakdowns rather than a value of the entry itself.
STRUCTURAL_FIELDS = ("subtable", "goals")

# Maps the API's campaign dimension names to readable column names.
CAMPAIGN_COLUMNS = {
    "MarketingCampaignsReporting_CampaignName": "campaign_name",
    "MarketingCampaignsReporting_CombinedKeywordContent": "campaign_content",
    "MarketingCampaignsReporting_CampaignSource": "campaign_source",
    "MarketingCampaignsReporting_CampaignMedium": "campaign_medium",
}
# The dimension that holds "source - medium" as a single string.
SOURCE_AND_MEDIUM = "MarketingCampaignsReporting_CampaignSourceMedium"

# A column's observed value types are bit flags, so `bit_or` can aggregate them in any order.
INTEGER, FLOAT, BOOLEAN, TEXT = 1, 2, 4, 8
# Set together with INTEGER for values that exceed 64 bits.
LONG = 16
# Flag combinations that fit a narrower type than TEXT.
NARROW_TYPES = {
    INTEGER: "INTEGER",
    FLOAT: "FLOAT",
    INTEGER | FLOAT: "FLOAT",
    BOOLEAN: "BOOLEAN",
}
SPARK_TYPES = {
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "TEXT": "string",
}


def value_kind(value: Column) -> Column:
    """Return the type flags of a variant value."""
    flag_by_type = {
        "BIGINT": INTEGER,
        "DECIMAL": FLOAT,
        "DOUBLE": FLOAT,
        "BOOLEAN": BOOLEAN,
        "VOID": 0,
    }
    flag_map = F.map_from_arrays(
        F.lit(list(flag_by_type)), F.lit(list(flag_by_type.values()))
    )
    flag = F.coalesce(
        flag_map[F.substring_index(F.schema_of_variant(value), "(", 1)], F.lit(TEXT)
    )
    return flag + F.when(
        (flag == FLOAT) & variants.is_long_integer(value), INTEGER + LONG - FLOAT
    ).otherwise(0)


def stored_type(type_flags: int) -> str:
    """Return the Spark type used to store a column with the given type flags."""
    return (
        "decimal(38,0)"
        if type_flags == INTEGER | LONG
        else SPARK_TYPES[NARROW_TYPES.get(type_flags & ~LONG, "TEXT")]
    )


def column_type(type_flags: Column) -> Column:
    """Return the narrowest type compatible with all value types observed in a column."""
    type_map = F.map_from_arrays(
        F.lit(list(NARROW_TYPES)), F.lit(list(NARROW_TYPES.values()))
    )
    return F.coalesce(type_map[type_flags.bitwiseAND(~LONG)], F.lit("TEXT"))


def split_source_and_medium(source_medium: Column) -> dict[str, Column]:
    """Return the first two parts of a string like ``newsletter - email``; medium is null without a separator."""
    parts = F.split(source_medium, " - ")
    return {"campaign_source": F.get(parts, 0), "campaign_medium": F.get(parts, 1)}
