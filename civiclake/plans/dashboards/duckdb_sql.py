"""DuckDB SQL equivalents of the dashboard queries and jobs."""

from civiclake.plans.duckdb_sql import elements, integer, api_objects_sql, stripped


def _latest_objects_sql(kind: str) -> str:
    return f"""(
        SELECT {integer("doc -> 'id'")} AS id, parent, doc FROM {api_objects_sql(kind)} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
    )"""


def _sorted_distinct_list_sql(value_expr: str, from_clause: str) -> str:
    return f"ifnull((SELECT list_sort(list_distinct(list({value_expr}))) FROM {from_clause}), [])"


_FIELD_ID = (
    f"CASE WHEN (node.value ->> '$[0]') = 'field' THEN {integer('node.value -> 1')} END"
)

_CATALOG_CTES = f"""
WITH RECURSIVE tables AS (
    SELECT id, {integer("doc -> 'db_id'")} AS db_id, doc ->> 'schema' AS schema, doc ->> 'name' AS name, doc
    FROM {_latest_objects_sql("bi_table")}
), fields AS (
    SELECT id AS table_id, {integer("field -> 'id'")} AS field_id, field ->> 'name' AS field_name
    FROM tables, unnest({elements("doc -> 'fields'")}) AS t(field)
), table_map AS (
    SELECT client, source.db_id AS old_db, source.id AS old_table_id, source.name AS table_name,
           max(target.id) AS new_table_id, count(*) AS candidates
    FROM tables AS source JOIN tables AS target USING (name, schema) JOIN tenants ON database_id = target.db_id
    WHERE schema = 'prod' GROUP BY ALL
), field_map AS (
    SELECT client, old_db, old_table_id, f.field_id AS old_field_id, f.field_name, new_table_id,
           (SELECT max(n.field_id) FROM fields AS n WHERE n.table_id = new_table_id AND n.field_name = f.field_name)
               AS new_field_id
    FROM table_map JOIN fields AS f ON f.table_id = old_table_id
), card_ids AS (
    SELECT card.id AS card_id, card.parent AS client, {_FIELD_ID} AS old_field_id,
           CASE WHEN node.key = 'source-table' THEN {integer("node.value")} END AS old_table_id
    FROM {_latest_objects_sql("bi_card")} AS card, json_tree(card.doc -> 'dataset_query') AS node
)"""

TABLE_CROSSWALK = (
    f"{_CATALOG_CTES} SELECT * EXCLUDE (old_db) FROM table_map WHERE old_db IN (1, 2)"
)

FIELD_CROSSWALK = (
    f"{_CATALOG_CTES} SELECT * EXCLUDE (old_db) FROM field_map WHERE old_db IN (1, 2)"
)

CARD_FIELD_USAGE = f"""{_CATALOG_CTES}
SELECT card_id, old_field_id AS field_id, uses, EXISTS (FROM fields AS f WHERE f.field_id = old_field_id) AS known
FROM (SELECT card_id, old_field_id, count(*) AS uses FROM card_ids WHERE old_field_id IS NOT NULL GROUP BY ALL)
"""

# The rewritten query text is excluded because its whitespace and key order are unspecified.
REPOINTED_CARD_IDS = f"""{_CATALOG_CTES}, mapped AS (
    SELECT c.card_id, c.old_table_id, t.new_table_id, c.old_field_id, f.new_field_id
    FROM card_ids AS c
    LEFT JOIN table_map AS t ON t.client = c.client AND t.old_table_id = c.old_table_id
    LEFT JOIN field_map AS f ON f.client = c.client AND f.old_field_id = c.old_field_id
)
SELECT id AS card_id, client, database_id,
       {_sorted_distinct_list_sql("coalesce(new_table_id, old_table_id)", "mapped WHERE mapped.card_id = card.id")} AS table_ids,
       {_sorted_distinct_list_sql("coalesce(new_field_id, old_field_id)", "mapped WHERE mapped.card_id = card.id")} AS field_ids,
       (SELECT count(DISTINCT old_table_id) FILTER (new_table_id IS NULL)
               + count(DISTINCT old_field_id) FILTER (new_field_id IS NULL)
        FROM mapped WHERE mapped.card_id = card.id) AS unmapped
FROM {_latest_objects_sql("bi_card")} AS card JOIN tenants ON client = parent
"""

DASHBOARD_REPOINT = f"""{_CATALOG_CTES}, dashboards AS (
    SELECT id AS dashboard_id, client, doc FROM {_latest_objects_sql("bi_dashboard")} JOIN tenants ON client = parent
), tiles AS (
    SELECT *, count(DISTINCT old_db) OVER (PARTITION BY dashboard_id) AS databases
    FROM (SELECT dashboard_id, client, tile, {integer("tile -> '$.card.id'")} AS card_id,
                 {integer("tile -> '$.card.database_id'")} AS old_db
          FROM dashboards, unnest({elements("doc -> 'dashcards'")}) AS t(tile))
    WHERE old_db IS NOT NULL
), filters AS (
    SELECT dashboard_id, coalesce(CASE WHEN databases = 1 THEN new_field_id END, old_field_id) AS field_id
    FROM (SELECT tiles.*, {_FIELD_ID} AS old_field_id FROM tiles, json_tree(tile -> 'parameter_mappings') AS node)
    LEFT JOIN field_map USING (client, old_db, old_field_id)
)
SELECT dashboard_id, client, ['empty', 'switched', 'mixed'][least(len(source_databases), 2) + 1] AS status,
       source_databases, card_ids, filter_field_ids
FROM (SELECT dashboard_id, client,
             {_sorted_distinct_list_sql("old_db", "tiles WHERE tiles.dashboard_id = d.dashboard_id")} AS source_databases,
             {_sorted_distinct_list_sql("card_id", "tiles WHERE tiles.dashboard_id = d.dashboard_id")} AS card_ids,
             {_sorted_distinct_list_sql("field_id", "filters WHERE filters.dashboard_id = d.dashboard_id")} AS filter_field_ids
      FROM dashboards AS d)
"""

BROKEN_CARDS = f"""{_CATALOG_CTES}, bases AS (
    SELECT card.id AS card_id, node.value ->> '$' AS base
    FROM {_latest_objects_sql("bi_card")} AS card, json_tree(card.doc -> 'dataset_query') AS node
    WHERE node.key = 'source-table' AND regexp_full_match(base, 'card__[0-9]+')
), reached AS (
    SELECT card_id, [card_id] AS trail FROM (
        SELECT card_id FROM bases ANTI JOIN {_latest_objects_sql("bi_card")} ON base = 'card__' || id
        UNION SELECT card_id FROM card_ids ANTI JOIN tables ON id = old_table_id WHERE old_table_id IS NOT NULL
        UNION SELECT card_id FROM card_ids ANTI JOIN fields ON field_id = old_field_id WHERE old_field_id IS NOT NULL)
    UNION
    SELECT b.card_id, list_append(trail, b.card_id) FROM reached AS r JOIN bases AS b ON base = 'card__' || r.card_id
    WHERE NOT list_contains(trail, b.card_id)
)
SELECT card_id, parent AS client, min(len(trail))::INT AS steps
FROM reached JOIN {_latest_objects_sql("bi_card")} ON id = card_id GROUP BY ALL
"""

_USER_EMAIL = stripped("doc ->> 'email'")

ALERT_RECIPIENTS = f"""
SELECT client, n::INT AS position, email, user_id, bool_or(user_id IS NOT NULL) OVER (PARTITION BY client) AS sendable
FROM (SELECT client, n, ifnull(lower({stripped("address")}), '') AS email
      FROM tenants, unnest(alert_emails) WITH ORDINALITY AS t(address, n))
LEFT JOIN (SELECT lower({_USER_EMAIL}) AS login, {integer("doc -> 'id'")} AS user_id FROM {api_objects_sql("bi_user")}
           WHERE user_id IS NOT NULL AND login != ''
           QUALIFY row_number() OVER (PARTITION BY login ORDER BY seq DESC) = 1) ON login = email
"""

DASHBOARD_NAMES = """
SELECT client, sub_collection, global_dashboard, local_dashboard, task_name,
       upper(client[:1]) || lower(client[2:]) AS display_name
FROM tenants JOIN (VALUES
    ('fr', 'Tableaux de bord génériques', 'Tableau de bord global 🌍', 'Tableau de bord local 📍',
     'copy_tableau_de_bord_global_'),
    ('nl', 'Generieke dashboards', 'Globaal dashboard 🌍', 'Lokaal dashboard 📍', 'copy_globaal_dashboard_'),
    ('en', 'Generic dashboards', 'Global dashboard 🌍', 'Local dashboard 📍', 'copy_global_dashboard_'),
    ('de', 'Generische Dashboards', 'Globales Dashboard 🌍', 'Lokales Dashboard 📍', 'copy_globales_dashboard_')
) AS names(code, sub_collection, global_dashboard, local_dashboard, task_name)
ON code = if(language IN ('nl', 'en', 'de'), language, 'fr')
"""
