"""Declared schemas for the landed sources. Timestamps are timezone-naive and in UTC."""

SCHEMAS = {
    "tenants": """
        client string, database_name string, collection_name string, database_id bigint, language string,
        questionnaire_ids array<bigint>, alert_emails array<string>
    """,
    "platform_users": """
        client string, id bigint, name string, email string, date_of_birth date, gender string,
        created_at timestamp_ntz, sign_in_count int, current_sign_in_at timestamp_ntz, confirmed boolean,
        managed boolean, admin boolean, deleted_at timestamp_ntz, blocked boolean, spam boolean,
        spam_reported_at timestamp_ntz, spam_probability double, extended_data string
    """,
    "platform_records": """
        client string, kind string, id bigint, title string, subtitle string, slug string, body string,
        url string, created_at timestamp_ntz, published_at timestamp_ntz, component_id bigint,
        author_id bigint, manifest_name string, component_name string, ps_title string, ps_subtitle string,
        ps_type string, space_slug string, space_type string, translated_state string, parsed_state string,
        first_category string, comments_count int, endorsements_count int, total_budget bigint,
        budget_id bigint, budget_title string, project_amount bigint, is_selected boolean,
        categories array<string>
    """,
    "participations": """
        client string, participation_id bigint, participation_type string, participation_date timestamp_ntz,
        user_id bigint, component_id bigint
    """,
    "form_answers": """
        client string, answer_id bigint, session_token string, user_id bigint, questionnaire_id bigint,
        component_id bigint, question_type string, question_title string, answer string, position int
    """,
    "model_calls": """
        call_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, host string, content_type string,
        provider string, model string, input_tokens int, output_tokens int, cost double, latency_ms int,
        metadata string
    """,
    "web_reports": """
        response_id bigint, client string, site_id bigint, report string, report_day date,
        fetched_at timestamp_ntz, body string
    """,
    "sheet_records": "seq bigint, doc_id string, table_id string, record_id bigint, fields string",
    "deployments": """
        seq bigint, polled_at timestamp_ntz, api_version string, kind string,
        metadata struct<namespace: string, name: string>,
        spec struct<host: string, image: string>,
        status struct<
            version: string,
            conditions: array<
                struct<type: string, status: string, message: string, last_transition_time: string>
            >
        >
    """,
    "invoices": """
        id bigint, name string, move_type string, partner_id struct<id: bigint, name: string>,
        invoice_date string, invoice_date_due string, create_date string, line_ids array<bigint>,
        status_in_payment string, is_csv_generated boolean
    """,
    "invoice_lines": """
        id bigint, name string, debit double, credit double, account_id struct<id: bigint, name: string>
    """,
    "api_objects": """
        seq bigint, kind string, parent string, table_id string, fetched_at timestamp_ntz, body string
    """,
    "dashboard_templates": "seq bigint, role string, language string, object_id bigint",
    "template_objects": "seq bigint, kind string, body string",
}

# Snapshot sources have one row per id. They may be partitioned by an id range column that no job reads.
SNAPSHOTS = ("invoices", "invoice_lines")
ID_RANGE = "id_range"
