"""DuckDB SQL equivalents of the sync jobs."""

from civiclake.plans.duckdb_sql import (
    boolean,
    epoch_timestamp,
    integer,
    number,
    api_objects_sql,
    sheet_table_sql,
    stripped,
)
from civiclake.plans.platforms.duckdb_sql import WITH_PLATFORMS


def _upsert_sql(key: str) -> str:
    """Build SQL that upserts ``incoming`` into ``stored``. Both need ``seq``; ``stored`` also needs ``notes``."""
    return f"""
    SELECT * EXCLUDE (seq, is_incoming, notes),
           first(notes) OVER (PARTITION BY {key} ORDER BY is_incoming, seq DESC) AS notes
    FROM (SELECT *, false AS is_incoming FROM stored UNION ALL BY NAME SELECT *, true AS is_incoming FROM incoming)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY is_incoming DESC, seq DESC) = 1
    """


def _text_columns_sql(*names: str) -> str:
    return ", ".join(f"cells ->> '{name}' AS {name}" for name in names)


_NORMALISED_COLUMNS = [
    f"lower({stripped(name)})" for name in ("email", "prenom", "nom")
]
_PERSON_KEY = f"to_json([{', '.join(_NORMALISED_COLUMNS)}])::VARCHAR"
_IS_NEW = f"{_PERSON_KEY} NOT IN (SELECT {_PERSON_KEY} FROM stored)"

_WITH_PROSPECTS = f"""
WITH stored AS (
    SELECT seq, {_text_columns_sql("email", "prenom", "nom")}, {boolean("cells -> 'email_verifie'")} AS email_verifie,
           {_text_columns_sql("date_de_creation", "structure", "notes")}
    FROM {sheet_table_sql("Prospects")}
), incoming AS (
    SELECT seq, doc ->> 'email' AS email, doc ->> 'firstName' AS prenom, doc ->> 'lastName' AS nom,
           {boolean("doc -> 'emailVerified'")} AS email_verifie,
           strftime(epoch_ms(floor({number("doc -> 'createdTimestamp'")})::BIGINT), '%d-%m-%Y') AS date_de_creation,
           doc ->> '$.attributes.structure[0]' AS structure
    FROM {api_objects_sql("identity_user")} WHERE json_type(doc) = 'OBJECT'
)"""

PROSPECT_SYNC = f"{_WITH_PROSPECTS} SELECT *, {_IS_NEW} AS notified FROM ({_upsert_sql('email, prenom, nom')})"

NEW_PROSPECTS = f"""{_WITH_PROSPECTS}
SELECT seq, {_NORMALISED_COLUMNS[0]} AS email, {_NORMALISED_COLUMNS[1]} AS prenom, {_NORMALISED_COLUMNS[2]} AS nom FROM (FROM incoming WHERE {_IS_NEW})
"""

STREAM_NEW_PROSPECTS = f"SELECT DISTINCT email, prenom, nom FROM ({NEW_PROSPECTS})"

_WITH_ARTICLES = f"""
WITH stored AS (
    SELECT seq, {_text_columns_sql("article_id", "category", "updated")}, {boolean("cells -> 'published'")} AS published,
           {_text_columns_sql("url", "name", "notes")}
    FROM {sheet_table_sql("Articles")} WHERE article_id IS NOT NULL
), categories AS (
    SELECT doc ->> 'id' AS category_id, doc ->> 'name' AS category FROM {api_objects_sql("help_category")}
    WHERE parent = 'guides' QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) = 1
), incoming AS (
    SELECT seq, doc ->> 'id' AS article_id, category, doc ->> 'updatedAt' AS updated,
           coalesce((doc ->> 'status') = 'published', false) AS published, doc ->> 'publicUrl' AS url,
           doc ->> 'name' AS name
    FROM {api_objects_sql("help_article")} JOIN categories ON parent = category_id WHERE article_id IS NOT NULL
)"""

HELP_ARTICLES_SYNC = _WITH_ARTICLES + _upsert_sql("article_id")

_WITH_PROPOSALS = f"""
WITH stored AS (
    SELECT seq, {integer("cells -> 'proposal_id'")} AS proposal_id,
           {_text_columns_sql("space_slug", "title", "body", "url", "translated_state", "first_category")},
           {integer("cells -> 'comments_count'")} AS comments_count,
           {integer("cells -> 'endorsements_count'")} AS endorsements_count,
           {epoch_timestamp("cells -> 'imported_at'")} AS imported_at, {_text_columns_sql("notes")}
    FROM {sheet_table_sql("Proposals")} WHERE proposal_id IS NOT NULL
), incoming AS (
    SELECT 0 AS seq, p.id AS proposal_id, p.space_slug, p.title, p.body, p.url, p.translated_state, p.first_category,
           p.comments_count, p.endorsements_count, TIMESTAMP '2025-10-15 03:00:00.123' AS imported_at
    FROM platform_records AS p WHERE p.kind = 'proposal' AND p.client = 'brumeval'
)"""

PROPOSAL_SYNC = _WITH_PROPOSALS + _upsert_sql("proposal_id")


def _orphans_sql(table_id: str, with_clause: str, source: str, *keys: str) -> str:
    key_expr = f"to_json(struct_pack({', '.join(keys)}))::VARCHAR"
    return f"""({with_clause}
    SELECT '{table_id}' AS table_id, {key_expr} AS key, max(seq) AS seq, last(notes ORDER BY seq) AS notes
    FROM stored WHERE key NOT IN (SELECT {key_expr} FROM {source}) GROUP BY ALL)"""


SYNC_ORPHANS = " UNION ALL ".join(
    [
        _orphans_sql(
            "Prospects", _WITH_PROSPECTS, "incoming", "email", "prenom", "nom"
        ),
        _orphans_sql("Articles", _WITH_ARTICLES, "incoming", "article_id"),
        _orphans_sql("Proposals", _WITH_PROPOSALS, "incoming", "proposal_id"),
        _orphans_sql("Platforms", WITH_PLATFORMS, "last_poll", "namespace", "name"),
    ]
)
