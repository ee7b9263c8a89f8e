"""Key uniqueness and referential integrity checks. Parquet enforces neither, so violations are found by query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.errors import DataQualityError
from civiclake.operators.keyed import join_null_safe

MAX_VIOLATION_EXAMPLES = 5


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``occurrences``."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def find_dangling_references(
    references: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``references`` whose key is not in ``targets``, with their ``occurrences``.

    Only unmatched rows are counted. Neither side is aggregated before the join, so Spark can split skewed keys.
    """
    unmatched_df = join_null_safe(references, targets.select(*keys), keys, "left_anti")
    return unmatched_df.groupBy(*references.columns).agg(
        F.expr("count(*) AS occurrences")
    )


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if there are any violations."""
    examples = violations.take(MAX_VIOLATION_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{rule}; violations include {[row.asDict() for row in examples]}"
        )
