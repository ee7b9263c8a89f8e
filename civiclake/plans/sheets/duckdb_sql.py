"""DuckDB SQL equivalents of the spreadsheet queries and jobs."""

from civiclake.plans.duckdb_sql import (
    boolean,
    elements,
    epoch_timestamp,
    integer,
    try_parse_json,
    number,
    api_objects_sql,
    whole_number,
)


def _slug(text: str) -> str:
    return rf"ifnull(nullif(array_to_string(regexp_extract_all(lower({text}), '[\pL\pN]+'), '_'), ''), 'table')"


def _non_empty_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN nullif(({value}) ->> '$', '') END"


_LISTED_ID = ", ".join(
    _non_empty_string(f"element -> '${path}'")
    for path in ("", ".id", ".tableId", ".name")
)

_WITH_SHEETS = f"""
WITH RECURSIVE listed AS (
    SELECT doc_id, n, table_id, doc_id || '_' || {_slug("table_id")} AS table_name
    FROM (SELECT parent AS doc_id, n, coalesce({_LISTED_ID}) AS table_id
          FROM (FROM {api_objects_sql("sheet_tables")} WHERE parent IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY parent ORDER BY seq DESC) = 1),
               unnest(coalesce({elements("doc")}, {elements("doc -> 'tables'")})) WITH ORDINALITY AS t(element, n))
    WHERE NOT starts_with(table_id, '_grist_')
), definitions AS (
    SELECT parent AS doc_id, table_id, doc FROM {api_objects_sql("sheet_columns")}
    WHERE parent IS NOT NULL AND table_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent, table_id ORDER BY seq DESC) = 1
), declared AS (
    SELECT doc_id, table_id, n::INT AS position, c ->> 'id' AS column_id, c ->> '$.fields.type' AS source_type,
           CASE WHEN source_type IN ('Text', 'Choice', 'Any') THEN 'string' WHEN source_type = 'Numeric' THEN 'double'
                WHEN source_type = 'Int' OR source_type LIKE 'Ref:%' THEN 'bigint'
                WHEN source_type = 'Bool' THEN 'boolean' WHEN source_type = 'Date' THEN 'date'
                WHEN source_type LIKE 'DateTime:%' THEN 'timestamp' WHEN source_type = 'ChoiceList' THEN 'array<string>'
                WHEN source_type LIKE 'RefList:%' THEN 'array<bigint>' END AS target_type,
           CASE WHEN source_type LIKE 'Ref:%' THEN source_type[5:]
                WHEN source_type LIKE 'RefList:%' THEN source_type[9:] END AS ref_table
    FROM definitions, unnest({elements("doc -> 'columns'")}) WITH ORDINALITY AS t(c, n)
), records AS (
    SELECT *, {try_parse_json("fields")} AS doc FROM sheet_records
), members AS (
    SELECT seq, member.key AS column_id, member.value AS cell
    FROM records, json_each(doc) AS member WHERE json_type(doc) = 'OBJECT'
), cells AS (
    SELECT * EXCLUDE (fields, doc)
    FROM records JOIN declared USING (doc_id, table_id) LEFT JOIN members USING (seq, column_id)
), items AS (
    FROM (SELECT * EXCLUDE (cell), unnest(({elements("cell")})[2:]) AS item FROM cells WHERE target_type LIKE 'array%')
    WHERE (item ->> '$') != '0'
), refs AS (
    SELECT *, NOT EXISTS (
        FROM sheet_records AS t WHERE t.doc_id = r.doc_id AND t.table_id = r.ref_table AND t.record_id = r.target_id
    ) AS dangles
    FROM (SELECT * EXCLUDE (cell), {whole_number("cell")} AS target_id FROM cells WHERE source_type LIKE 'Ref:%'
          UNION ALL
          SELECT * EXCLUDE (item), {whole_number("item")} FROM items WHERE source_type LIKE 'RefList:%') AS r
    WHERE target_id != 0
)"""

SHEET_TABLE_LIST = f"""{_WITH_SHEETS}
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY n))::INT AS position, table_id, table_name FROM listed
"""

SHEET_COLUMN_PLAN = f"""{_WITH_SHEETS}
SELECT doc_id, table_id, position, column_id, source_type, target_type,
       ifnull(target_type LIKE 'array%', false) AS explodable,
       CASE WHEN ref_table IS NOT NULL THEN {_slug("ref_table")} END AS ref_table
FROM declared
"""

SHEET_CONSTRAINT_PLAN = f"""{_WITH_SHEETS}
SELECT doc_id, table_id, phase, column_id,
       if(length(raw) <= 63, raw, raw[:54] || '_' || sha1(raw)[:8]) AS constraint_name
FROM (SELECT *, lower(['pk_', 'fk_'][phase] || doc_id || '_' || {_slug("table_id")} || '_' || column_id) AS raw
      FROM (SELECT doc_id, table_id, 1 AS phase, 'id' AS column_id FROM definitions
            UNION ALL SELECT doc_id, table_id, 2, column_id FROM declared WHERE source_type LIKE 'Ref:%'))
"""

SHEET_TYPE_MISFITS = f"""{_WITH_SHEETS}
SELECT doc_id, table_id, column_id, count(*) FILTER (absent) AS null_cells,
       count(*) FILTER (NOT absent AND fits) AS fitting_cells, count(*) FILTER (NOT absent AND NOT fits) AS misfit_cells
FROM (SELECT *, ifnull(json_type(cell), 'NULL') = 'NULL' AS absent,
             CASE WHEN target_type = 'string' THEN true
                  WHEN source_type = 'Int' THEN {integer("cell")} IS NOT NULL
                  WHEN target_type = 'bigint' THEN {whole_number("cell")} IS NOT NULL
                  WHEN target_type = 'boolean' THEN json_type(cell) = 'BOOLEAN'
                  WHEN target_type LIKE 'array%' THEN json_type(cell) = 'ARRAY'
                  ELSE {number("cell")} IS NOT NULL END AS fits
      FROM cells WHERE target_type IS NOT NULL)
GROUP BY ALL
"""

SHEET_LINK_TABLES = f"""{_WITH_SHEETS}
SELECT doc_id, table_id, column_id, record_id AS source, item ->> '$' AS target FROM items
"""

SHEET_NUMERIC_COERCION = rf"""{_WITH_SHEETS}
SELECT seq, column_id, CASE WHEN isfinite(parsed) THEN parsed END AS value
FROM (SELECT *, coalesce({number("cell")}, ({boolean("cell")})::INT,
                         CASE WHEN regexp_full_match(cell ->> '$', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                              THEN try_cast(cell ->> '$' AS DOUBLE) END) AS parsed
      FROM members)
"""

SHEET_PRIMARY_KEY_VIOLATIONS = """
SELECT doc_id, table_id, record_id, count(*) AS copies, count(DISTINCT fields) + max(fields IS NULL)::INT AS versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM sheet_records GROUP BY ALL HAVING copies > 1
"""

SHEET_FOREIGN_KEY_VIOLATIONS = f"""{_WITH_SHEETS}
SELECT doc_id, table_id, column_id, record_id, target_id, ref_table, count(*) AS occurrences
FROM refs WHERE dangles GROUP BY ALL
"""

SHEET_CASCADE_QUARANTINE = f"""{_WITH_SHEETS}, links AS (
    FROM refs WHERE source_type LIKE 'Ref:%'
    AND seq IN (SELECT max(seq) FROM sheet_records GROUP BY doc_id, table_id, record_id)
), reached AS (
    SELECT doc_id, table_id, record_id, [seq] AS trail FROM links WHERE dangles
    UNION
    SELECT l.doc_id, l.table_id, l.record_id, list_append(r.trail, l.seq)
    FROM reached AS r JOIN links AS l ON l.doc_id = r.doc_id AND l.ref_table = r.table_id AND l.target_id = r.record_id
    WHERE NOT list_contains(r.trail, l.seq)
)
SELECT doc_id, table_id, record_id, min(len(trail))::INT AS round FROM reached GROUP BY ALL
"""

SHEET_DUMP_DOCUMENT = f"""{_WITH_SHEETS}
SELECT table_name,
       list_sort(list_distinct(['id'] || ifnull((
           SELECT list(column_id) FROM declared AS d
           WHERE d.doc_id = t.doc_id AND d.table_id = t.table_id AND target_type IS NOT NULL), []))) AS column_names,
       (SELECT count(*) FROM sheet_records AS r WHERE r.doc_id = t.doc_id AND r.table_id = t.table_id) AS row_count,
       (SELECT count(*) FROM ({SHEET_PRIMARY_KEY_VIOLATIONS}) AS r
        WHERE r.doc_id = t.doc_id AND r.table_id = t.table_id) AS repeated_ids,
       (SELECT count(*) FROM refs AS r
        WHERE r.doc_id = t.doc_id AND r.table_id = t.table_id AND dangles AND source_type LIKE 'Ref:%') AS dangling_refs
FROM (SELECT DISTINCT doc_id, table_id, table_name FROM listed WHERE doc_id = 'eco') AS t
UNION ALL
SELECT 'eco_mobilite_exploded_by_Transport', ['source', 'target_Transport'],
       (SELECT count(*) FROM items WHERE (doc_id, table_id, column_id) = ('eco', 'Mobilite', 'Transport')), 0,
       (SELECT count(*) FROM refs WHERE (doc_id, table_id, column_id) = ('eco', 'Mobilite', 'Transport') AND dangles)
WHERE EXISTS (FROM listed JOIN declared USING (doc_id, table_id)
              WHERE (doc_id, table_id, column_id) = ('eco', 'Mobilite', 'Transport'))
"""

SHEET_DUMP_SELECTED = f"""{_WITH_SHEETS}
SELECT record_id AS id, doc ->> 'label' AS label, nullif({whole_number("doc -> 'customer'")}, 0) AS customer,
       {number("doc -> 'amount'")} AS amount, {integer("doc -> 'days'")} AS days,
       {boolean("doc -> 'billed'")} AS billed,
       {epoch_timestamp("doc -> 'starts_on'")}::DATE AS starts_on, {epoch_timestamp("doc -> 'signed_at'")} AS signed_at,
       doc ->> 'stage' AS stage, [(item ->> '$') FOR item IN ({elements("doc -> 'tags'")})[2:]] AS tags,
       [{whole_number("item")} FOR item IN ({elements("doc -> 'partners'")})[2:]] AS partners,
       json_normalize(doc -> 'extra')::JSON ->> '$' AS extra
FROM records WHERE doc_id = 'ca' AND table_id = 'Prestations'
"""
