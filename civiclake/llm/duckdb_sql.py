"""What the queries return, stated in DuckDB's SQL wherever SQL can state it. The tests compare the two."""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )
"""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
    ),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run, lead(word, 4) OVER run
        ) AS shingle
        FROM placed
        WINDOW run AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 5, 0)
    ),
    sets AS (
        SELECT doc_id, count(DISTINCT shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    entries AS (SELECT doc_id, size, shingle FROM sets JOIN shingles USING (doc_id)),
    links AS (
        SELECT one.doc_id AS source, other.doc_id AS target
        FROM entries AS one JOIN entries AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM sets
        UNION
        SELECT doc_id, links.target FROM reached JOIN links ON links.source = reached.target
    )
    SELECT doc_id, size AS n_shingles, min(target) AS component_id
    FROM sets JOIN reached USING (doc_id)
    GROUP BY ALL
"""
