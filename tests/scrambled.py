"""Fuzz a sample dataset with values from other rows, nulls, edge-case strings, malformed JSON and hot-row skew.

All injected data is synthetic and deliberately corrupted for testing.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.sources.schemas import SCHEMAS

# Maps each source to (key columns, other non-nullable columns).
GUARANTEED_COLUMNS = {
    "tenants": (["client"], ["collection_name", "database_id", "database_name"]),
    "platform_users": (["client", "id"], []),
    "platform_records": (["client", "kind", "id"], []),
    "participations": ([], ["client"]),
    "form_answers": ([], ["client", "answer_id", "questionnaire_id"]),
    "model_calls": ([], ["call_id", "logged_at"]),
    "web_reports": (
        ["response_id"],
        ["client", "site_id", "report", "report_day", "fetched_at"],
    ),
    "sheet_records": (["seq"], ["doc_id", "table_id", "record_id"]),
    "deployments": (["seq"], ["polled_at"]),
    "invoices": (["id"], ["move_type"]),
    "invoice_lines": (["id"], []),
    "api_objects": (["seq"], ["kind", "fetched_at"]),
    "dashboard_templates": (["seq"], []),
    "template_objects": (["seq"], ["kind"]),
}
JSON_COLUMNS = {
    "model_calls": "metadata",
    "web_reports": "body",
    "sheet_records": "fields",
    "api_objects": "body",
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "0",
    "007",
    "-3",
    "É 🌍",
    "a/b:c",
    "\tpadded\xa0",
    'say "a,b"\n',
    "it's `x`.y",
    "%_\\",
    "null",
]
EDGE_CASE_VALUES = [
    None,
    True,
    False,
    0,
    7,
    -3,
    2.5,
    [],
    {},
    ["L"],
    ["L", 1, "2", None, 0],
    {"a": {"b": [1]}},
    *EDGE_CASE_TEXTS,
]


def write_fuzzed_sources(sample_dir: Path, output_dir: Path, seed: int) -> None:
    """Write a fuzzed copy of every source table in ``sample_dir`` to ``output_dir``."""
    rng = random.Random(seed)
    for source in SCHEMAS:
        table = pq.read_table(sample_dir / f"{source}.parquet")
        rows = table.to_pylist()
        # Leave spreadsheet metadata intact, or there would be no columns left to test.
        metadata_rows = [
            row for row in rows if row.get("kind") in ("sheet_tables", "sheet_columns")
        ]
        data_rows = [row for row in rows if row not in metadata_rows]
        hot_row = rng.choice(data_rows)
        fuzzed_rows = [
            _fuzz_row(rng, source, row, hot_row, data_rows) for row in data_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(metadata_rows + fuzzed_rows, table.schema),
            output_dir / f"{source}.parquet",
        )


def _fuzz_row(
    rng: random.Random, source: str, row: dict, hot_row: dict, rows: list[dict]
) -> dict:
    key_columns, non_null_columns = GUARANTEED_COLUMNS[source]
    result = dict(hot_row if rng.random() < 1 / 3 else row)
    for column, value in result.items():
        random_value = rng.random()
        if column in key_columns:
            result[column] = row[column]
        elif random_value < 0.1:
            result[column] = rng.choice(rows)[column]
        elif random_value < 0.14 and column not in non_null_columns:
            result[column] = None
        elif random_value < 0.18 and isinstance(value, str):
            result[column] = rng.choice(EDGE_CASE_TEXTS)
        elif random_value < 0.6 and column == JSON_COLUMNS.get(source):
            result[column] = _fuzz_json_text(rng, value)
    return result


def _fuzz_json_text(rng: random.Random, text: str | None) -> str | None:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return text
    fuzzed_json = json.dumps(
        _fuzz_json_value(rng, document),
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [fuzzed_json] * 12
        + [f" {fuzzed_json}\n", fuzzed_json[:-1], fuzzed_json + "}", fuzzed_json + "]"]
    )


def _fuzz_json_value(rng: random.Random, value: object) -> object:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, list):
        return [_fuzz_json_value(rng, item) for item in value]
    if isinstance(value, dict):
        return {
            key.upper() if rng.random() < 0.04 else key: _fuzz_json_value(rng, item)
            for key, item in value.items()
        }
    return value
