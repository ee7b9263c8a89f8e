"""Classify raw responses and flatten them into one row per entry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import deep_json, variants
from civiclake.operators.keyed import get_latest_records
from civiclake.operators.skew import spread
from civiclake.operators.trees import flatten_forest, nesting_depth
from civiclake.sources.landing import read_source

# Reports fetched for every site and day.
REPORTS = (
    "campaign_keywords",
    "campaign_mediums",
    "campaign_names",
    "campaign_source_medium",
    "campaign_sources",
    "daily_visits",
    "device_type",
    "downloads",
    "entry_page_titles",
    "entry_pages",
    "exit_page_titles",
    "exit_pages",
    "hourly_visits",
    "page_titles",
    "pages",
    "referrers",
    "user_language",
    "users_city",
    "users_country",
    "visits",
    "visits_duration",
    "visits_number_of_page_per_visit",
    "visits_per_number_of_visits",
    "visits_per_returning_time",
)

# Each response covers one slice: one report for one site and day. A newer response replaces the whole slice.
SLICE_KEYS = ("client", "site_id", "report", "date")

FAILED_STATES = ("error", "invalid")

_PARSED_COLUMNS = ("doc", "branches", "is_object", "nesting")


def parse_response_bodies(raw_df: DataFrame) -> DataFrame:
    """Parse each body into ``doc``, splitting the subtables of deeply nested trees into ``branches``."""
    return raw_df.select("*", deep_json.parse_tree("body", "subtable"))


def classify_responses(raw_df: DataFrame) -> DataFrame:
    """Parse each body into ``doc`` and assign it a ``state``.

    The state is ``invalid`` for malformed JSON, ``error`` for an API error object (its ``message`` is kept),
    ``data`` for any other object or a non-empty array, and ``empty`` otherwise. ``nesting`` is an upper
    bound on the body's tree depth.
    """
    responses_df = spread(raw_df, "response_id").withColumnRenamed("report_day", "date")
    parsed_df = parse_response_bodies(responses_df)
    status = variants.cast_to_schema(
        F.col("doc"), "struct<result: string, message: string>"
    )
    state_sql = """
        CASE
            WHEN doc IS NULL THEN 'invalid'
            WHEN head.result = 'error' THEN 'error'
            WHEN head IS NOT NULL OR try_variant_get(doc, '$[0]') IS NOT NULL THEN 'data'
            ELSE 'empty'
        END AS state
    """
    return (
        parsed_df.withColumns(
            {
                "head": status,
                "nesting": F.when(F.isnotnull("doc"), nesting_depth("body", "[", "]")),
            }
        )
        .selectExpr(
            "*", state_sql, "if(head.result = 'error', head.message, null) AS message"
        )
        .withColumn("is_object", F.isnotnull("head"))
        .drop("head")
    )


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and classify all responses in the landing zone."""
    return classify_responses(read_source(spark, source_dir, "web_reports"))


def get_latest_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Return each slice's latest response with data, so a failed refetch never supersedes a valid response."""
    valid_df = responses_df.filter("state = 'data'").select(
        *SLICE_KEYS, "response_id", *_PARSED_COLUMNS
    )
    return get_latest_records(valid_df, SLICE_KEYS, "response_id")


def select_responses_for_load(responses_df: DataFrame) -> DataFrame:
    """Reduce classified responses to the rows and columns a load needs, so each body is parsed only once.

    Keeps every failed response with its ``body``, plus the latest ``data`` response and the latest
    ``empty`` response for each slice.
    """
    is_failed = F.col("state").isin(*FAILED_STATES)
    flagged_df = responses_df.drop("fetched_at").withColumns(
        {
            "failure": F.when(is_failed, F.col("response_id")),
            "body": F.when(is_failed, F.col("body")),
        }
    )
    return get_latest_records(
        flagged_df, [*SLICE_KEYS, "state", "failure"], "response_id"
    ).drop("failure")


def flatten_entries(
    responses_df: DataFrame, members: tuple[str, ...] | None = ()
) -> DataFrame:
    """Flatten classified responses into one row per entry, including ``subtable`` entries at any depth.

    An object response is a single entry. Adds ``path`` (positions from the root, such as ``2.1.3``),
    ``depth``, ``label``, ``sub_type`` (the parent's label), ``root_label``, ``nb_visits`` and
    ``entry``. ``entry`` includes the extra fields named in ``members`` as variants, or is a map of
    all fields if ``members`` is ``None``.
    """
    if members is None:
        entry_type = variants.OBJECT
    else:
        field_names = ("label", "nb_visits", "subtable", *members)
        entry_type = (
            "struct<" + ", ".join(f"{name}: variant" for name in field_names) + ">"
        )
    level_type = f"array<struct<path: array<int>, sub_type: string, root_label: string, entry: {entry_type}>>"

    def build_root(entry: Column, index: Column) -> Column:
        return F.struct(
            F.array(index + 1), F.lit(None), variants.as_text(entry["label"]), entry
        )

    def get_children(parent: Column) -> Column:
        def build_child(entry: Column, index: Column) -> Column:
            path = F.concat(parent["path"], F.array(index + 1))
            return F.struct(
                path,
                variants.as_text(parent["entry"]["label"]),
                parent["root_label"],
                entry,
            )

        subtable = deep_json.resolve_branch(
            parent["entry"]["subtable"], F.col("branches")
        )
        return F.transform(
            variants.cast_to_schema(subtable, f"array<{entry_type}>"), build_child
        ).cast(level_type)

    doc = F.col("doc")
    root_entries = F.when(
        F.col("is_object"), F.array(variants.cast_to_schema(doc, entry_type))
    ).otherwise(variants.cast_to_schema(doc, f"array<{entry_type}>"))
    roots = F.transform(root_entries, build_root).cast(level_type)
    nodes = flatten_forest(roots, get_children, F.expr("if(is_object, 0, nesting - 1)"))
    return (
        responses_df.select("*", F.inline(nodes))
        .drop(*_PARSED_COLUMNS)
        .withColumns(
            {
                "path": F.array_join(F.col("path").cast("array<string>"), "."),
                "depth": F.size("path"),
                "label": variants.as_text(F.col("entry.label")),
                "nb_visits": variants.as_whole_number(F.col("entry.nb_visits")),
            }
        )
    )


def current_entries(
    spark: SparkSession, source_dir: str, report: str, members: tuple[str, ...] = ()
) -> DataFrame:
    """Read one report's latest entries for all sites and days directly from the landing zone."""
    responses_df = read_responses(spark, source_dir).filter(F.col("report") == report)
    return flatten_entries(get_latest_valid_responses(responses_df), members)


def read_daily_site_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``nb_visits`` per client, site and date from the ``visits`` summary report."""
    summary_df = read_responses(spark, source_dir).filter(
        "report = 'visits' AND is_object AND state = 'data'"
    )
    visits = variants.as_whole_number(variants.get_path("doc", "$.nb_visits"))
    return get_latest_records(
        summary_df.select(*SLICE_KEYS, "response_id", visits.alias("nb_visits")),
        SLICE_KEYS,
        "response_id",
    )
