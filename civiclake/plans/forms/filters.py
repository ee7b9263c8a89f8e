"""Filter tables: one row per session and one column per single-choice question.

Each questionnaire has its own schema and therefore its own table. All questionnaires are pivoted
together into one map per session, and each table is then projected from its partition of the result.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civiclake.errors import JOB_FAILURES, summarize_error
from civiclake.functions.text import quoted
from civiclake.operators.bounded import (
    collect_metadata,
    create_empty_df,
    fetch_schemas,
    create_literal_df,
)
from civiclake.operators.columns import union_all
from civiclake.plans.forms.answers import (
    HAS_PIVOT_KEYS,
    QUESTIONNAIRE_KEYS,
    SESSION_KEYS,
    concat_answers,
    get_configured_questionnaires,
    filter_single_choice_answers,
)
from civiclake.scratch import scratch_folder
from civiclake.session import run_concurrently
from civiclake.sinks.tables import Warehouse
from civiclake.sources.landing import read_source, verify_sources
from civiclake.sources.per_tenant import with_questionnaire_ids

log = logging.getLogger(__name__)

MAX_FILTER_NAME_LENGTH = 40
NO_ANSWERS_REASON = "the questionnaire has no single-choice answers"
TOO_MANY_COLUMNS_REASON = (
    "the questionnaire has more questions than a table can have columns"
)

_OUTCOME_SCHEMA = "client string, questionnaire_id bigint, reason string"
_CELL_SCHEMA = """
    client string, questionnaire_id bigint, session_token string, filter_name string, column_number int,
    answer string
"""


@dataclass(frozen=True)
class FilterTableResult:
    """Result of publishing one questionnaire's table: the written ``rows``, or the failure ``reason``."""

    client: str
    questionnaire_id: int
    rows: DataFrame | None = None
    reason: str | None = None

    def cells(self) -> DataFrame:
        """Unpivot the published table to long format, with one row per cell."""
        filter_names = self.rows.columns[1:]
        answers = F.expr(
            f"array({', '.join(map(quoted, filter_names))})::array<string>"
        )
        return self.rows.select(
            "session_token", F.posexplode(answers).alias("index", "answer")
        ).select(
            F.lit(self.client).alias("client"),
            F.expr(f"{self.questionnaire_id}L AS questionnaire_id"),
            "session_token",
            F.get(F.lit(filter_names), "index").alias("filter_name"),
            F.expr("index + 1 AS column_number"),
            "answer",
        )


def build_outcomes(spark: SparkSession, results: list[FilterTableResult]) -> DataFrame:
    """Return one row per questionnaire, with the ``reason`` if it failed."""
    return create_literal_df(
        spark,
        [(r.client, r.questionnaire_id, r.reason) for r in results],
        _OUTCOME_SCHEMA,
    )


def pivot_sessions(answers: DataFrame) -> DataFrame:
    """Pivot answers to one row per session with ``filters``, a map from column name to answer.

    Multiple answers to a question are concatenated first, since duplicate map keys would raise an error.
    """
    title_expr = f"left(position || '. ' || question_title, {MAX_FILTER_NAME_LENGTH})"
    return (
        concat_answers(answers.filter(HAS_PIVOT_KEYS))
        .withColumn("filter_name", F.translate(F.lower(F.expr(title_expr)), " '", "__"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(filter_name, answer))) AS filters"
            )
        )
    )


def publish_filter_tables(
    warehouse: Warehouse, answers: DataFrame, questionnaires: DataFrame
) -> list[FilterTableResult]:
    """Overwrite ``forms/client=<client>/questionnaire_<id>_filters`` for each questionnaire.

    A questionnaire without answers is skipped and keeps its existing table. Skipped questionnaires and
    failed writes do not block the others.
    """
    spark = warehouse.spark
    single_choice_answers = filter_single_choice_answers(answers, questionnaires)
    answer_counts = single_choice_answers.groupBy(*QUESTIONNAIRE_KEYS).count()
    pivoted = pivot_sessions(single_choice_answers).withColumn(
        "share", F.xxhash64(*QUESTIONNAIRE_KEYS)
    )
    work_units = questionnaires.join(
        answer_counts, QUESTIONNAIRE_KEYS, "left"
    ).selectExpr(
        *QUESTIONNAIRE_KEYS,
        "count IS NOT NULL AS answered",
        "xxhash64(client, questionnaire_id) AS share",
    )

    with scratch_folder(spark) as staging_dir:
        staging_table = Warehouse(spark, staging_dir).table(
            "sessions", pivoted.schema, ["share"]
        )
        _, work_units = run_concurrently(
            spark,
            [
                partial(staging_table.write, pivoted),
                partial(collect_metadata, work_units, "configured questionnaires"),
            ],
        )
        sessions = staging_table.read()
        filter_names = sessions.select(
            *QUESTIONNAIRE_KEYS, F.explode(F.map_keys("filters"))
        ).distinct()
        columns = dict(fetch_schemas(filter_names, QUESTIONNAIRE_KEYS))
        return run_concurrently(
            spark,
            [
                partial(_publish, warehouse, sessions, unit, columns.get(unit[:2], []))
                for unit in work_units
            ],
        )


def questionnaire_filters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tenant: str | None = None,
    questionnaire_ids: str | None = None,
) -> DataFrame:
    """Rebuild the filter tables for one tenant or all tenants, and return their cells in long format.

    Questionnaires without answers are reported in ``failed_questionnaires``. A table that cannot be written
    is reported there too, and fails the job after the others finish. The JSON setting
    ``questionnaire_ids``, e.g. ``{"a_client": [98, 2]}``, overrides the registry's lists.
    """
    verify_sources(spark, source_dir, "tenants", "form_answers")
    warehouse = Warehouse(spark, output_dir)
    tenants = read_source(spark, source_dir, "tenants")
    if questionnaire_ids is not None:
        tenants = with_questionnaire_ids(tenants, questionnaire_ids)
    if tenant is not None:
        tenants = tenants.filter(F.col("client") == tenant)
        if tenants.isEmpty():
            raise ValueError(f"{tenant!r} is not a registered tenant")

    answers = read_source(spark, source_dir, "form_answers")
    results = publish_filter_tables(
        warehouse, answers, get_configured_questionnaires(tenants)
    )
    failures = [result for result in results if result.rows is None]
    warehouse.report("failed_questionnaires", build_outcomes(spark, failures))
    if write_failures := [
        result for result in failures if result.reason != NO_ANSWERS_REASON
    ]:
        raise OSError(f"could not write {write_failures}")
    return union_all(
        [
            create_empty_df(spark, _CELL_SCHEMA),
            *[r.cells() for r in results if r.rows is not None],
        ]
    )


def _publish(
    warehouse: Warehouse, sessions: DataFrame, unit: Row, columns: list[Row] | None
) -> FilterTableResult:
    make_result = partial(FilterTableResult, unit.client, unit.questionnaire_id)
    if not unit.answered:
        return make_result(reason=NO_ANSWERS_REASON)
    if columns is None:
        return make_result(reason=TOO_MANY_COLUMNS_REASON)
    questionnaire_predicate = (
        f"share = {unit.share}L AND questionnaire_id = {unit.questionnaire_id}L"
    )
    filters = F.col("filters")
    wide_df = (
        sessions.filter(questionnaire_predicate)
        .filter(F.col("client") == unit.client)
        .select(
            "session_token", *[filters[name].alias(name) for (name,) in sorted(columns)]
        )
    )
    try:
        client_section = warehouse.section("forms").section(f"client={unit.client}")
        return make_result(
            rows=client_section.publish(
                f"questionnaire_{unit.questionnaire_id}_filters", wide_df
            )
        )
    except JOB_FAILURES as error:
        log.exception(
            "questionnaire %s of %s failed", unit.questionnaire_id, unit.client
        )
        return make_result(reason=summarize_error(error))
