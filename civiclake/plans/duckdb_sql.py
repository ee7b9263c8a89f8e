"""Shared SQL expression builders for the DuckDB queries."""


def try_parse_json(text: str) -> str:
    """Build SQL that parses text as JSON, returning null if it is invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def stripped(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')"


def integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"


def number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


def boolean(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN ({value})::BOOLEAN END"


def whole_number(value: str) -> str:
    """Build SQL that casts a JSON integer or string of digits to BIGINT."""
    return f"""CASE WHEN regexp_full_match(({value})::VARCHAR, '-?[0-9]+|"[0-9]+"')
                    THEN try_cast(trim(({value})::VARCHAR, '"') AS BIGINT) END"""


def epoch_timestamp(value: str) -> str:
    return f"make_timestamp(round({number(value)} * 1000000)::BIGINT)"


def elements(value: str) -> str:
    """Build SQL that converts a JSON array to a list, returning null for any other value."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def sheet_table_sql(table_id: str) -> str:
    """Build a subquery selecting ``seq`` and ``cells`` from the landed records of a shared spreadsheet table."""
    return f"""(SELECT seq, {try_parse_json("fields")} AS cells FROM sheet_records
                WHERE doc_id = 'sync' AND table_id = '{table_id}')"""


def api_objects_sql(kind: str) -> str:
    """Build a subquery selecting ``seq``, ``parent``, ``table_id`` and ``doc`` for API objects of the given kind."""
    return f"(SELECT seq, parent, table_id, {try_parse_json('body')} AS doc FROM api_objects WHERE kind = '{kind}')"
