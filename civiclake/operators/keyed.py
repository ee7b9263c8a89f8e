"""Key-based deduplication, joins and upserts. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import quoted
from civiclake.operators.columns import union_all


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Using an aggregate instead of a window reduces each key to one row per task before the
    shuffle, so hot keys cost no more than any other.
    """
    latest = F.max_by(_non_key_struct(df, keys), order_by)
    return df.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def pair_latest_records(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: str = "seq",
) -> DataFrame:
    """Return one row per key, with each side's latest record in the structs ``stored`` and ``incoming``.

    The struct is null if that side lacks the key. This is equivalent to a full outer join of two
    deduplicated tables, but needs only one pre-aggregated shuffle.
    """
    sides = {"stored": stored_df, "incoming": incoming_df}
    combined_df = union_all(
        [
            df.select(*keys, _non_key_struct(df, keys).alias(side))
            for side, df in sides.items()
        ]
    )
    return combined_df.groupBy(*keys).agg(
        *[F.max_by(side, f"{side}.{order_by}").alias(side) for side in sides]
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, keeping the left side's key columns."""
    key_aliases = {key: f"other_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``."""
    return join_null_safe(left_df, right_df.select(*keys).distinct(), keys, "left_anti")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is in ``right_df``."""
    return join_null_safe(left_df, right_df.select(*keys).distinct(), keys, "left_semi")


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    incoming_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert incoming rows, replacing all stored rows with a matching key and keeping the rest.

    Columns missing from either side are filled with null. Pass ``incoming_keys`` to avoid
    recomputing ``incoming_df`` just for its keys.
    """
    return union_all(
        [
            anti_join(
                stored_df, incoming_df if incoming_keys is None else incoming_keys, keys
            ),
            incoming_df,
        ]
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[quoted(name) for name in df.columns if name not in keys])
