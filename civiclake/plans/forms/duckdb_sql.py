"""DuckDB SQL equivalents of the questionnaire queries and jobs."""

_CONFIGURED = """(
    FROM (SELECT DISTINCT client, unnest(questionnaire_ids) AS questionnaire_id FROM tenants)
    WHERE questionnaire_id IS NOT NULL
)"""
_SINGLE_CHOICE = f"""(
    SELECT *, session_token IS NOT NULL AND position IS NOT NULL AND question_title IS NOT NULL AS usable
    FROM form_answers JOIN {_CONFIGURED} USING (client, questionnaire_id) WHERE question_type = 'single_option'
)"""


def _concat_answers_sql(relation: str) -> str:
    return f"""
    SELECT client, questionnaire_id, session_token, position,
           first(question_title ORDER BY answer_id, question_title) FILTER (question_title IS NOT NULL)
               AS question_title,
           string_agg(answer, ' ' ORDER BY answer_id, answer) AS answer, count(answer) AS answers
    FROM {relation} WHERE session_token IS NOT NULL AND position IS NOT NULL GROUP BY 1, 2, 3, 4
    """


ANSWERS_CONCAT = _concat_answers_sql("form_answers")

ANSWERS_BY_FILTER = """
WITH given AS (
    SELECT DISTINCT client, questionnaire_id, session_token, question_type, position, answer FROM form_answers
)
SELECT client, questionnaire_id, f.position AS filter_position, f.answer AS filter_answer, o.position, o.answer,
       count(DISTINCT session_token) AS sessions
FROM given AS f JOIN given AS o USING (client, questionnaire_id, session_token)
WHERE f.question_type = 'single_option' AND o.question_type IN ('single_option', 'multiple_option')
  AND f.position != o.position AND f.answer IS NOT NULL AND o.answer IS NOT NULL
GROUP BY ALL
"""

QUESTIONNAIRE_CHECKS = f"""
WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY client, questionnaire_id, usable, session_token, position) AS cell_rows,
           count(DISTINCT question_title) OVER (PARTITION BY client, questionnaire_id, usable, position) AS titles
    FROM {_SINGLE_CHOICE}
)
SELECT client, questionnaire_id,
       CASE WHEN count(usable) = 0 THEN 'empty' WHEN bool_or(usable AND cell_rows > 1) THEN 'repeats'
            ELSE 'ok' END AS status,
       count(usable) AS answer_rows, count(*) FILTER (NOT usable) AS unusable_rows,
       count(DISTINCT session_token) FILTER (usable) AS sessions,
       count(DISTINCT (session_token, position)) FILTER (usable AND cell_rows > 1) AS repeated_cells,
       count(DISTINCT position) FILTER (usable AND titles > 1) AS retitled_questions
FROM {_CONFIGURED} LEFT JOIN flagged USING (client, questionnaire_id) GROUP BY client, questionnaire_id
"""

QUESTIONNAIRE_FILTERS = f"""
WITH cells AS (
    SELECT client, questionnaire_id, session_token, answer,
           regexp_replace(lower((position || '. ' || question_title)[:40]), '[ '']', '_', 'g') AS filter_name
    FROM ({_concat_answers_sql(f"(FROM {_SINGLE_CHOICE} WHERE usable)")})
), headers AS (
    SELECT *, (row_number() OVER (PARTITION BY client, questionnaire_id ORDER BY filter_name))::INT AS column_number
    FROM (SELECT DISTINCT client, questionnaire_id, filter_name FROM cells)
)
SELECT client, questionnaire_id, session_token, filter_name, column_number, answer
FROM (SELECT DISTINCT client, questionnaire_id, session_token FROM cells)
JOIN headers USING (client, questionnaire_id)
LEFT JOIN cells USING (client, questionnaire_id, session_token, filter_name)
"""

UNLISTED_QUESTIONNAIRES = f"""
SELECT a.client, a.questionnaire_id, max(title) AS title, count(DISTINCT session_token) AS sessions,
       count(DISTINCT position) AS questions
FROM (FROM form_answers SEMI JOIN tenants USING (client) ANTI JOIN {_CONFIGURED} USING (client, questionnaire_id)) AS a
LEFT JOIN platform_records AS r ON (r.client, r.kind, r.id) = (a.client, 'form', a.questionnaire_id)
WHERE question_type = 'single_option' GROUP BY 1, 2
"""
