"""Tenant dashboard metrics and a referential integrity audit of their join keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import defaults
from civiclake.functions.dates import (
    day_of,
    explode_date_range,
    truncate_to_month,
    month_start,
    in_date_range,
)
from civiclake.operators.columns import union_all
from civiclake.plans.tenants.aggregates import with_user_totals
from civiclake.plans.tenants.entities import (
    read_authors,
    components,
    read_non_spam_users,
    count_monthly_signups,
    count_participations_per_user,
    read_platform_records,
)
from civiclake.plans.web.responses import read_daily_site_visits
from civiclake.sources.landing import read_source

# 2^14 registers give a standard error of 0.8 % in sketches of at most 16 KB.
SKETCH_PRECISION = 14


def top_authors(spark: SparkSession, source_dir: str, *, places: int = 10) -> DataFrame:
    """Return each tenant's top proposal authors and top comment authors by record count.

    Spark applies the rank limit within each task before the shuffle, so a large tenant's full set of
    authors is never shuffled to a single partition.
    """
    rank = "row_number() OVER (PARTITION BY client, kind ORDER BY authored DESC, user_id) AS rank"
    return (
        read_authors(spark, source_dir, "proposal", "comment")
        .selectExpr("client", "kind", rank, "user_id AS author_id", "name", "authored")
        .filter(F.col("rank") <= places)
    )


def users_growth_calendar(
    spark: SparkSession, source_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each tenant's user counts for every calendar month to date, with a year-over-year comparison."""
    current_month = f"date '{month_start(run_date)}'"
    next_signup_month = "lead(month) OVER (PARTITION BY client ORDER BY month)"
    # Fill gaps by exploding each month with sign-ups to cover the following months that have none.
    calendar = (
        count_monthly_signups(spark, source_dir)
        .filter(f"month <= {current_month}")
        .selectExpr(
            "*",
            f"coalesce(add_months({next_signup_month}, -1), {current_month}) AS until",
        )
        .selectExpr(
            "client",
            "new_users",
            "posexplode(sequence(month, until, interval 1 month)) AS (gap, month)",
        )
        .selectExpr("client", "month", "if(gap = 0, new_users, 0) AS new_users")
    )
    return with_user_totals(calendar)


def participation_demographics(
    spark: SparkSession, source_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Count users, participants and participations per tenant, gender and ten-year age group."""
    is_before_birthday = (
        f"month(date_of_birth) * 100 + day(date_of_birth) > {run_date:%m%d}"
    )
    age = f"{run_date.year} - year(date_of_birth) - int({is_before_birthday})"
    age_group = f"if(date_of_birth <= date '{run_date}', int(({age}) DIV 10 * 10), null) AS age_group"
    counts = count_participations_per_user(
        read_source(spark, source_dir, "participations")
    )
    return (
        read_non_spam_users(spark, source_dir)
        .join(counts, ["client", "user_id"], "left")
        .groupBy("client", "gender", F.expr(age_group))
        .agg(
            F.expr("count(*) AS users"),
            F.expr("count(participations_count) AS participants"),
            F.expr("coalesce(sum(participations_count), 0) AS participations"),
        )
    )


def participant_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly participant retention, with cohorts defined by the month of first participation.

    Participations are first deduplicated to one row per user and month to keep window partitions small.
    """
    active_months = (
        read_source(spark, source_dir, "participations")
        .filter("user_id IS NOT NULL AND participation_date IS NOT NULL")
        .select(
            "user_id", "client", truncate_to_month("participation_date").alias("month")
        )
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort", F.expr("min(month) OVER (PARTITION BY user_id, client)")
        )
        .groupBy("client", "cohort", "month")
        .agg(F.expr("count(*) AS participants"))
        .withColumn(
            "share_of_cohort",
            F.expr(
                "participants / max(participants) OVER (PARTITION BY client, cohort)"
            ),
        )
    )


def tenant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of key metrics per registered tenant, including tenants with no data.

    Each source is read once, and the partial metrics are unioned and summed to avoid joins.
    """
    users = read_non_spam_users(spark, source_dir).selectExpr(
        "client", "user_id", "1 AS users"
    )
    user_metrics = (
        union_all(
            [
                users,
                read_source(spark, source_dir, "participations").withColumn(
                    "took_part", F.lit(1)
                ),
            ]
        )
        .groupBy("client", "user_id")
        .agg(
            F.expr("max(users) AS users"),
            F.expr("max(users) * max(took_part) AS participants"),
            F.expr("count(participation_id) AS participations"),
        )
    )
    respondents = (
        read_source(spark, source_dir, "form_answers")
        .filter("session_token IS NOT NULL")
        .select("client", "questionnaire_id", "session_token")
        .distinct()
    )
    partial_metrics = [
        read_source(spark, source_dir, "tenants").selectExpr(
            "client", "true AS registered"
        ),
        user_metrics,
        read_platform_records(spark, source_dir, "proposal", "comment").selectExpr(
            "client",
            "int(kind = 'proposal') AS proposals",
            "int(kind = 'comment') AS comments",
        ),
        respondents.selectExpr("client", "1 AS respondents"),
    ]
    metric_columns = (
        "users",
        "participants",
        "participations",
        "proposals",
        "comments",
        "respondents",
    )
    totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns]
    return (
        union_all(partial_metrics)
        .groupBy("client")
        .agg(F.expr("any(registered) AS registered"), *totals)
        .filter("registered")
        .selectExpr(
            "client",
            *metric_columns,
            "try_divide(participants, users) AS participation_rate",
        )
    )


def visits_and_participation(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = defaults.FIRST_REPORT_DAY,
    last_day: date = defaults.LAST_COMPLETE_DAY,
) -> DataFrame:
    """Return web visits, sign-ups and participations for every registered tenant and day."""
    partial_metrics = [
        read_source(spark, source_dir, "tenants").select(
            "client",
            explode_date_range(first_day, last_day).alias("date"),
            F.expr("true AS registered"),
        ),
        read_daily_site_visits(spark, source_dir)
        .filter(F.col("date").between(first_day, last_day))
        .select("client", "date", "nb_visits"),
        read_non_spam_users(spark, source_dir)
        .filter(in_date_range("created_at", first_day, last_day))
        .select("client", day_of("created_at").alias("date"), "user_id"),
        read_source(spark, source_dir, "participations")
        .filter(in_date_range("participation_date", first_day, last_day))
        .select(
            "client", day_of("participation_date").alias("date"), "participation_id"
        ),
    ]
    return (
        union_all(partial_metrics)
        .groupBy("client", "date")
        .agg(
            F.expr("any(registered) AS registered"),
            F.expr("sum(nb_visits) AS visits"),
            F.expr("count(user_id) AS signups"),
            F.expr("count(participation_id) AS participations"),
        )
        .filter("registered")
        .drop("registered")
        .withColumn(
            "participations_per_visit", F.try_divide("participations", "visits")
        )
    )


def budget_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each participatory budget with the amounts requested by and granted to its projects."""
    metric_exprs = {
        "projects": "count(*)",
        "selected_projects": "count_if(is_selected)",
        "requested_amount": "sum(project_amount)",
        "selected_amount": "sum(project_amount) FILTER (WHERE is_selected)",
    }
    project_totals = (
        read_platform_records(spark, source_dir, "budget_project")
        .groupBy("client", "budget_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()])
    )
    return (
        read_platform_records(spark, source_dir, "budget")
        .selectExpr("client", "id AS budget_id", "component_id", "total_budget")
        .join(project_totals, ["client", "budget_id"], "left")
        .join(
            components(spark, source_dir, "ps_title"),
            ["client", "component_id"],
            "left",
        )
        .fillna(0, list(metric_exprs))
        .select("client", "budget_id", "ps_title", "total_budget", *metric_exprs)
        .withColumn("remaining", F.expr("total_budget - selected_amount"))
    )


def approx_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct participants per tenant.

    Only one HyperLogLog sketch per task, tenant and month is shuffled. The cumulative count comes from
    the union of the monthly sketches, so user IDs need no deduplication across months.
    """
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY client ORDER BY month)"
    )
    return (
        read_source(spark, source_dir, "participations")
        .filter("user_id IS NOT NULL AND participation_date IS NOT NULL")
        .groupBy("client", truncate_to_month("participation_date").alias("month"))
        .agg(
            F.expr("count(*) AS participation_rows"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
        .selectExpr(
            "client",
            "month",
            "participation_rows",
            "hll_sketch_estimate(sketch) AS monthly_participants",
            f"hll_sketch_estimate({cumulative_sketch}) AS participants_to_date",
        )
    )


def tenant_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows an inner join would drop due to null or dangling foreign keys, per tenant and reference.

    All seven references are unioned, pre-aggregated by target and then checked in a single join.
    """
    records = read_source(spark, source_dir, "platform_records")
    stack_aliases = "AS (reference, target_kind, target_id)"
    references = [
        read_source(spark, source_dir, "participations").selectExpr(
            "client",
            f"""stack(2, 'participation_user', 'user', user_id,
                         'participation_component', 'component', component_id) {stack_aliases}""",
        ),
        read_source(spark, source_dir, "form_answers").selectExpr(
            "client",
            f"""stack(2, 'answer_form', 'form', questionnaire_id,
                         'answer_component', 'component', component_id) {stack_aliases}""",
        ),
        records.filter("kind IN ('proposal', 'comment')").selectExpr(
            "client",
            "kind || '_author' AS reference",
            "'user' AS target_kind",
            "author_id AS target_id",
        ),
        records.filter("kind = 'budget_project'").selectExpr(
            "client",
            "'project_component' AS reference",
            "'component' AS target_kind",
            "component_id AS target_id",
        ),
    ]
    targets = (
        records.filter("kind IN ('component', 'form')")
        .select("client", "kind", "id")
        .union(
            read_source(spark, source_dir, "platform_users").selectExpr(
                "client", "'user'", "id"
            )
        )
        .selectExpr("client", "kind AS target_kind", "id AS target_id", "true AS found")
    )
    dangling_filter = "FILTER (WHERE target_id IS NOT NULL AND found IS NULL)"
    return (
        union_all(references)
        .groupBy("client", "reference", "target_kind", "target_id")
        .count()
        .join(targets, ["client", "target_kind", "target_id"], "left")
        .groupBy("client", "reference")
        .agg(
            F.expr("sum(count) AS source_rows"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE target_id IS NULL), 0) AS null_rows"
            ),
            F.expr(f"coalesce(sum(count) {dangling_filter}, 0) AS dangling_rows"),
            F.expr(f"count(*) {dangling_filter} AS dangling_ids"),
        )
    )
