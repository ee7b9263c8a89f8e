"""Queries over raw web responses: flattening, schema evolution, coverage gaps and trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.functions.dates import explode_date_range
from civiclake.operators.trees import explode_leaves
from civiclake.plans.web import cells
from civiclake.plans.web.responses import (
    REPORTS,
    SLICE_KEYS,
    read_daily_site_visits,
    flatten_entries,
    classify_responses,
    read_responses,
    parse_response_bodies,
)
from civiclake.sources.landing import read_source


def report_tree_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten all array responses, including superseded ones, into one row per entry with its tree position."""
    entries_df = flatten_entries(
        read_responses(spark, source_dir).filter("NOT is_object")
    )
    return entries_df.select(
        "response_id", "path", "depth", "label", "sub_type", "root_label", "nb_visits"
    )


def report_object_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten object responses into one row per leaf with its lowercase dotted path and numeric or text value."""
    # Most bodies are arrays; filter them out by their first character to avoid parsing them.
    candidates_df = read_source(spark, source_dir, "web_reports").filter(
        "NOT startswith(body, '[')"
    )
    fields_df = (
        classify_responses(candidates_df)
        .filter("is_object AND state = 'data'")
        .select(
            "response_id",
            variants.cast_to_schema(F.col("doc"), variants.OBJECT).alias("members"),
        )
    )
    value = F.col("value")
    return explode_leaves(fields_df, "members").select(
        "response_id",
        F.lower(F.array_join("path", ".")).alias("column_name"),
        variants.as_number(value).alias("number_value"),
        F.when(~variants.is_number(value), variants.as_text(value)).alias("text_value"),
    )


def campaign_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return top-level campaign report entries with readable column names and separate source and medium."""
    fields_ddl = "".join(
        f"{field}: string, "
        for field in (*cells.CAMPAIGN_COLUMNS, cells.SOURCE_AND_MEDIUM)
    )
    entries = variants.cast_to_schema(
        F.col("doc"), f"array<struct<{fields_ddl}nb_visits: variant>>"
    )
    source_medium = F.col(f"entry.{cells.SOURCE_AND_MEDIUM}")
    columns: dict[str, Column] = {
        column: F.col(f"entry.{field}")
        for field, column in cells.CAMPAIGN_COLUMNS.items()
    }
    for column, part in cells.split_source_and_medium(source_medium).items():
        columns[column] = F.nvl2(source_medium, part, columns[column])
    return (
        parse_response_bodies(read_source(spark, source_dir, "web_reports"))
        .filter(F.col("report").startswith("campaign_"))
        .select("response_id", F.posexplode(entries).alias("index", "entry"))
        .select(
            "response_id",
            F.expr("index + 1 AS position"),
            *[value.alias(column) for column, value in columns.items()],
            variants.as_whole_number(F.col("entry.nb_visits")).alias("nb_visits"),
        )
    )


def report_schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first-seen date and the initial and current inferred types of each report column."""
    return (
        flatten_entries(
            read_responses(spark, source_dir).filter("NOT is_object"), members=None
        )
        .select("report", "date", F.explode("entry"))
        .filter(
            ~F.col("key").isin(*cells.STRUCTURAL_FIELDS)
            & ~variants.is_absent(F.col("value"))
        )
        .groupBy("report", F.lower("key").alias("column_name"), "date")
        .agg(
            F.bit_or(cells.value_kind(F.col("value"))).alias("kinds"),
            F.expr("count(*) AS cells"),
        )
        .groupBy("report", "column_name")
        .agg(
            F.expr("min(date) AS first_day"),
            cells.column_type(F.min_by("kinds", "date")).alias("first_type"),
            cells.column_type(F.bit_or("kinds")).alias("final_type"),
            F.expr("sum(cells) AS cells"),
        )
    )


def report_day_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = defaults.FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_COMPLETE_DAY,
) -> DataFrame:
    """Return the fetch state of every site, report and day, for planning backfills.

    Each day's latest response determines its state. Bodies outside the date range are not parsed.
    """
    raw_df = read_source(spark, source_dir, "web_reports")
    fetched_df = raw_df.select("client", "site_id", "report").distinct()
    return _compute_coverage(fetched_df, raw_df, first_day, last_day)


def report_catalogue_gaps(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = defaults.FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_COMPLETE_DAY,
) -> DataFrame:
    """Return the contiguous date ranges to refetch so that every site has all catalogued reports.

    A day needs fetching if it has no response or its latest one failed. Unlike ``report_day_coverage``,
    this also finds reports that were never fetched for a site.
    """
    raw_df = read_source(spark, source_dir, "web_reports")
    sites_df = raw_df.select("client", "site_id").distinct()
    expected_df = sites_df.withColumn("report", F.explode(F.lit(list(REPORTS))))
    gap_key_sql = "date_sub(date, row_number() OVER (PARTITION BY client, site_id, report ORDER BY date))"
    return (
        _compute_coverage(
            expected_df,
            raw_df.filter(F.col("report").isin(*REPORTS)),
            first_day,
            last_day,
        )
        .filter("state IN ('missing', 'invalid', 'error')")
        .withColumn("run", F.expr(gap_key_sql))
        .groupBy("client", "site_id", "report", "run")
        .agg(
            F.expr("min(date) AS first_day"),
            F.expr("max(date) AS last_day"),
            F.expr("count_if(state = 'missing') AS missing_days"),
            F.expr("count_if(state != 'missing') AS failed_days"),
        )
        .drop("run")
    )


def weekly_visit_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each tenant's week-over-week change in visits, the metric used by the weekly alert."""
    previous_week_window = "PARTITION BY client ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        read_daily_site_visits(spark, source_dir)
        .filter("nb_visits IS NOT NULL")
        .groupBy("client", F.expr("trunc(date, 'week') AS week_start"))
        .agg(
            F.expr("sum(nb_visits) AS visits"),
            # Count distinct days with a weekday bitmask to avoid an extra shuffle.
            F.expr("bigint(bit_count(bit_or(shiftleft(1, weekday(date))))) AS days"),
        )
        .withColumn(
            "previous_visits", F.expr(f"max(visits) OVER ({previous_week_window})")
        )
        .withColumn(
            "change", F.expr("try_divide(visits - previous_visits, previous_visits)")
        )
    )


def _compute_coverage(
    expected_df: DataFrame, raw_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the daily state of each expected site and report, unioning in a date spine for missing days."""
    date_spine_df = expected_df.withColumn(
        "date", explode_date_range(first_day, last_day)
    )
    responses_df = classify_responses(
        raw_df.filter(F.col("report_day").between(first_day, last_day))
    )
    return (
        responses_df.select(*SLICE_KEYS, "response_id", "state", "message")
        .unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy(*SLICE_KEYS)
        .agg(
            F.expr("count(response_id) AS responses"),
            F.expr("coalesce(max_by(state, response_id), 'missing') AS state"),
            F.expr("max_by(message, response_id) AS message"),
        )
    )
