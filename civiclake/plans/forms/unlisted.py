"""Find questionnaires that are eligible for a filter table but not configured for one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.keyed import anti_join
from civiclake.plans.forms.answers import (
    QUESTIONNAIRE_KEYS,
    get_configured_questionnaires,
)
from civiclake.sources.landing import read_source
from civiclake.sources.per_tenant import with_questionnaire_ids


def unlisted_questionnaires(
    spark: SparkSession, source_dir: str, *, questionnaire_ids: str | None = None
) -> DataFrame:
    """The questionnaires with single-choice answers that their tenant does not list, with title and size.

    The JSON setting ``questionnaire_ids``, like ``{"a_client": [98, 2]}``, takes the place of the registry's lists.
    """
    tenants = read_source(spark, source_dir, "tenants")
    if questionnaire_ids is not None:
        tenants = with_questionnaire_ids(tenants, questionnaire_ids)
    answers = read_source(spark, source_dir, "form_answers").filter(
        "question_type = 'single_option'"
    )
    tenant_answers = answers.join(tenants, "client", "left_semi")
    unlisted_answers = anti_join(
        tenant_answers, get_configured_questionnaires(tenants), QUESTIONNAIRE_KEYS
    )
    counts = unlisted_answers.groupBy(*QUESTIONNAIRE_KEYS).agg(
        F.expr("count(DISTINCT session_token) AS sessions"),
        F.expr("bigint(size(collect_set(position))) AS questions"),
    )
    forms = read_source(spark, source_dir, "platform_records").filter("kind = 'form'")
    titles = forms.groupBy("client", F.expr("id AS questionnaire_id")).agg(
        F.expr("max(title) AS title")
    )
    return counts.join(titles, QUESTIONNAIRE_KEYS, "left").select(
        *QUESTIONNAIRE_KEYS, "title", "sessions", "questions"
    )
