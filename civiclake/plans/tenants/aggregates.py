"""Queries for the eighteen cross-tenant tables. Each is named after the table it populates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions import variants
from civiclake.functions.dates import day_of, month_start
from civiclake.operators.bounded import is_auto_broadcast
from civiclake.operators.skew import find_hot_keys, has_hot_key, salted_join
from civiclake.plans.tenants.entities import (
    read_authors,
    components,
    read_non_spam_users,
    count_monthly_signups,
    count_participations_per_user,
    read_platform_records,
)
from civiclake.plans.web.responses import current_entries
from civiclake.sources.landing import read_source

# Participation types that are written contributions, as opposed to votes, follows, etc.
AUTHORING_TYPES = ("Proposals::Proposal", "Comments::Comment")

_ACCOUNT_COLUMNS = (
    "email",
    "date_of_birth",
    "gender",
    "created_at",
    "sign_in_count",
    "current_sign_in_at",
    "confirmed",
    "managed",
    "admin",
    "deleted_at",
    "blocked",
)
_COMPONENT_KEY = ["client", "component_id"]


def aggregate_by_all_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all accounts across tenants, including their spam indicators."""
    return read_source(spark, source_dir, "platform_users").selectExpr(
        "client",
        "id AS user_id",
        *_ACCOUNT_COLUMNS,
        "spam",
        "spam_reported_at",
        "spam_probability",
    )


def aggregate_by_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-spam accounts across tenants, including deleted and blocked accounts."""
    return read_non_spam_users(spark, source_dir).select(
        "client", "user_id", *_ACCOUNT_COLUMNS
    )


def with_user_totals(signups: DataFrame) -> DataFrame:
    """Add the cumulative ``user_count`` and its twelve-row lag to monthly sign-ups."""
    window_clause = "OVER (PARTITION BY client ORDER BY month)"
    return signups.withColumn(
        "user_count", F.expr(f"sum(new_users) {window_clause}")
    ).withColumn(
        "user_count_12_months_ago", F.expr(f"lag(user_count, 12) {window_clause}")
    )


def aggregate_by_users_growth(
    spark: SparkSession, source_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each tenant's cumulative user count and its twelve-month lag, from the current month onwards.

    The lag skips months without sign-ups; ``users_growth_calendar`` fills those gaps.
    """
    return (
        with_user_totals(count_monthly_signups(spark, source_dir))
        .filter(F.col("month") >= month_start(run_date))
        .selectExpr(
            "client",
            "month::timestamp_ntz AS created_at",
            "user_count",
            "user_count_12_months_ago",
        )
    )


def aggregate_by_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return budget projects across tenants, with their space titles."""
    projects = read_platform_records(spark, source_dir, "budget_project").drop(
        "ps_title"
    )
    return projects.join(
        components(spark, source_dir, "ps_title"), _COMPONENT_KEY
    ).selectExpr(
        "client",
        "id AS budgets_project_id",
        "title",
        "project_amount",
        "is_selected",
        "budget_id",
        "budget_title",
        "categories",
        "url AS project_url",
        "ps_title",
    )


def aggregate_by_budgets_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return budgets across tenants, with their space titles."""
    budgets = read_platform_records(spark, source_dir, "budget").drop("ps_title")
    return budgets.join(
        components(spark, source_dir, "ps_title"), _COMPONENT_KEY
    ).selectExpr(
        "client", "id AS budget_id", "title", "component_id", "total_budget", "ps_title"
    )


def aggregate_by_participations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count participations and distinct participants per tenant, type, component name and space.

    Users rarely repeat a participation type within a component, so pre-aggregating by user would add a shuffle
    for no gain. Hot component keys are salted by row index instead, which also distributes duplicate rows.
    With a shuffle join, distinct users are counted locally for groups that are co-located in one partition.
    """
    participations = read_source(spark, source_dir, "participations").withColumn(
        "row", F.col("_metadata.row_index")
    )
    components_df = components(spark, source_dir, "component_name", "ps_title")
    flagged = participations.withColumn("has_id", F.isnotnull("participation_id"))
    if is_auto_broadcast(components_df):
        joined = salted_join(
            flagged, components_df, _COMPONENT_KEY, spread_by=["row"], how="inner"
        )
        user_count_expr = "count(DISTINCT user_id)"
    else:
        joined = _join_and_flag_participations(flagged, components_df)
        user_count_expr = "count(if(in_one_task AND is_first, user_id, NULL)) + count(DISTINCT if(in_one_task, NULL, user_id))"
    return joined.groupBy(
        "client", "participation_type", "component_name", "ps_title"
    ).agg(
        F.expr("count_if(has_id) AS participation_count"),
        F.expr(f"{user_count_expr} AS participating_user_count"),
    )


def aggregate_by_participation_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count participations per tenant and day."""
    return (
        read_source(spark, source_dir, "participations")
        .groupBy("client", day_of("participation_date").alias("participation_date"))
        .agg(F.expr("count(participation_id) AS participation_count"))
    )


def aggregate_by_participating_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count participations for each non-spam user who participated."""
    return _count_non_spam_participations(
        spark, source_dir, read_source(spark, source_dir, "participations")
    )


def aggregate_by_authoring_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the proposals and comments written by each non-spam author."""
    participations = read_source(spark, source_dir, "participations")
    authored = participations.filter(F.col("participation_type").isin(*AUTHORING_TYPES))
    return _count_non_spam_participations(spark, source_dir, authored)


def aggregate_by_proposal_authoring_users(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return proposal authors with their contact details, sorted by tenant and descending proposal count."""
    return _rank_authors(
        spark, source_dir, "proposal", "first_author_id", "proposals_count"
    )


def aggregate_by_comment_authoring_users(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return comment authors with their contact details, sorted by tenant and descending comment count."""
    return _rank_authors(spark, source_dir, "comment", "author_id", "comments_count")


def aggregate_by_processes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return participatory processes across tenants."""
    return read_platform_records(spark, source_dir, "process").selectExpr(
        "client", "id AS ps_id", "title", "subtitle", "published_at"
    )


def aggregate_by_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return components across tenants, with their space attributes."""
    return components(
        spark,
        source_dir,
        "manifest_name",
        "component_name",
        "published_at",
        "ps_title",
        "ps_subtitle",
        "ps_type",
    )


def aggregate_by_participatory_spaces(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return processes and assemblies, plus one placeholder row for each tenant that has initiatives."""
    spaces = read_platform_records(spark, source_dir, "process", "assembly").selectExpr(
        "client",
        "if(kind = 'process', space_type, 'assembly') AS type",
        "id",
        "title",
        "slug",
        "published_at",
    )
    placeholders = (
        read_platform_records(spark, source_dir, "initiative")
        .select("client")
        .distinct()
        .selectExpr(
            "client",
            "'initiatives' AS type",
            "0L AS id",
            "'N/A' AS title",
            "'N/A' AS slug",
        )
    )
    return spaces.unionByName(placeholders, allowMissingColumns=True)


def aggregate_by_form_answerers_status(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Count registered and anonymous respondents per questionnaire.

    A respondent is a (session, user) pair. Answers are deduplicated by respondent before the component
    join and aggregated before the form join, so popular forms do not cause join skew.
    """
    forms = read_platform_records(spark, source_dir, "form").selectExpr(
        "client", "id AS questionnaire_id", "title AS questionnaire_title"
    )
    components_df = components(
        spark,
        source_dir,
        "component_name",
        "ps_title",
        "published_at AS component_published_at",
    )
    component_cols = ("component_name", "ps_title", "component_published_at")
    answers = read_source(spark, source_dir, "form_answers")
    respondent_keys = ["questionnaire_id", "session_token", "user_id"]
    respondents = answers.select(*_COMPONENT_KEY, *respondent_keys).distinct()
    hot_keys = find_hot_keys(answers, _COMPONENT_KEY)
    return (
        salted_join(
            respondents,
            components_df,
            _COMPONENT_KEY,
            spread_by=respondent_keys,
            how="inner",
            hot_keys=hot_keys,
        )
        .groupBy(
            "client",
            "questionnaire_id",
            F.expr("user_id IS NOT NULL AS registered_answerer"),
            *component_cols,
        )
        .agg(F.expr("count(DISTINCT struct(session_token, user_id)) AS count"))
        .join(forms, ["client", "questionnaire_id"])
        .select(
            "client",
            "questionnaire_id",
            "registered_answerer",
            "count",
            "questionnaire_title",
            *component_cols,
        )
        .orderBy("client", "questionnaire_id")
    )


def aggregate_by_referrers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum visits per tenant, day and referrer type across all of the tenant's sites."""
    return (
        current_entries(spark, source_dir, "referrers")
        .groupBy("client", "date", "sub_type")
        .agg(F.expr("sum(nb_visits) AS nb_visits"))
    )


def aggregate_by_initiatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return initiatives across tenants, with their state."""
    return read_platform_records(spark, source_dir, "initiative").select(
        "client", "id", "created_at", "parsed_state"
    )


def aggregate_by_country_of_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily visits by country, with one row per entry in each site's report."""
    return current_entries(spark, source_dir, "users_country", ("code",)).select(
        "client",
        "date",
        variants.as_text(F.col("entry.code")).alias("code"),
        "nb_visits",
    )


def _join_and_flag_participations(
    acts: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Join participations to their components and add the ``is_first`` and ``in_one_task`` flags.

    A group is co-located in one partition if its component is not salted and has a unique client, name and
    space title. Only the remaining groups need another shuffle to count distinct users.
    """
    # Put the ID first so the sort resolves most comparisons on a number rather than a string.
    join_keys = ["component_id", "client"]
    hot_keys = find_hot_keys(acts, join_keys)
    joined = salted_join(
        acts,
        _flag_unique_components(components_df),
        join_keys,
        ["row"],
        "inner",
        hot_keys,
        prepare=_flag_first_participations,
    )
    return joined.withColumn(
        "in_one_task", F.col("is_alone") & ~has_hot_key(join_keys, hot_keys)
    )


def _flag_unique_components(components_df: DataFrame) -> DataFrame:
    """Flag a component as ``is_alone`` if no other row has the same client, name and space title."""
    name_keys = ["client", "component_name", "ps_title"]
    # Hot keys are already known to be non-unique, so their rows need not be shuffled to one partition.
    is_hot = has_hot_key(name_keys, find_hot_keys(components_df, name_keys))
    name_window = Window.partitionBy(*name_keys, F.when(is_hot, F.col("component_id")))
    return components_df.withColumn(
        "is_alone", ~is_hot & (F.count("*").over(name_window) == 1)
    )


def _flag_first_participations(acts: DataFrame, join_keys: list[str]) -> DataFrame:
    """Flag one participation per join key, user and type as ``is_first``, reusing the join's shuffle and sort."""
    dedup_window = Window.partitionBy(
        *join_keys, "user_id", "participation_type"
    ).orderBy("has_id")
    return acts.repartition(*join_keys).withColumn(
        "is_first", F.row_number().over(dedup_window) == 1
    )


def _count_non_spam_participations(
    spark: SparkSession, source_dir: str, participations: DataFrame
) -> DataFrame:
    users = read_non_spam_users(spark, source_dir)
    return count_participations_per_user(participations).join(
        users, ["client", "user_id"], "left_semi"
    )


def _rank_authors(
    spark: SparkSession, source_dir: str, kind: str, id_col: str, count_col: str
) -> DataFrame:
    # Many authors tie at one record; adding the ID to the sort key lets Spark range-partition them evenly.
    return (
        read_authors(spark, source_dir, kind)
        .selectExpr(
            "client",
            f"user_id AS {id_col}",
            "name",
            "email",
            "extended_data",
            f"authored AS {count_col}",
        )
        .orderBy("client", F.desc(count_col), id_col)
    )
