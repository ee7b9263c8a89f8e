"""Registry of queries and jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake import transfers
from civiclake.plans.dashboards import alerts, crosswalk, health, provisioning, repoint
from civiclake.plans.forms import answers, filters, unlisted
from civiclake.plans.ledger import entries, export
from civiclake.plans.moderation import overview, spam_model
from civiclake.plans.platforms import inventory, polls
from civiclake.plans.sheets import cells, dump, integrity, metadata
from civiclake.plans.sync import content, orphans, prospects
from civiclake.plans.tenants import insights, nightly, refresh
from civiclake.plans.usage import compaction, costs, daily, maintenance
from civiclake.plans.web import loads, reports
from civiclake.streaming import feeds, monitors, rollups, unpacking, versions

Job = Callable[..., DataFrame]

JOBS_BY_DOMAIN: dict[str, tuple[Job, ...]] = {
    "landing": (unpacking.unpack_responses,),
    "tenants": (
        refresh.crossclient_refresh,
        *refresh.CROSS_TENANT_TABLES,
        nightly.nightly_tenant_run,
        insights.tenant_scorecard,
        insights.top_authors,
        insights.users_growth_calendar,
        insights.participation_demographics,
        insights.participant_cohorts,
        insights.visits_and_participation,
        insights.budget_allocation,
        insights.approx_participants,
        insights.tenant_reference_audit,
        rollups.stream_participation_counts,
    ),
    "usage": (
        maintenance.usage_daily_maintenance,
        maintenance.call_partition_routing,
        maintenance.call_retention,
        daily.usage_backfill,
        costs.usage_by_namespace,
        costs.usage_lateness,
        costs.approx_latency_percentiles,
        costs.call_cost_model,
        feeds.stream_call_ingest,
        rollups.stream_daily_usage,
        monitors.stream_model_health,
    ),
    "web": (
        loads.web_report_day_load,
        loads.web_report_backfill,
        reports.report_tree_flatten,
        reports.report_object_flatten,
        reports.campaign_columns,
        reports.report_schema_evolution,
        reports.report_day_coverage,
        reports.report_catalogue_gaps,
        reports.weekly_visit_change,
        feeds.stream_report_load,
    ),
    "sheets": (
        dump.sheet_dump_document,
        dump.sheet_dump_selected,
        metadata.sheet_table_list,
        metadata.sheet_column_plan,
        metadata.sheet_constraint_plan,
        cells.sheet_type_misfits,
        cells.sheet_link_tables,
        cells.sheet_numeric_coercion,
        integrity.sheet_primary_key_violations,
        integrity.sheet_foreign_key_violations,
        integrity.sheet_cascade_quarantine,
    ),
    "sync": (
        prospects.prospect_sync,
        prospects.new_prospects,
        content.help_articles_sync,
        content.proposal_sync,
        orphans.sync_orphans,
        feeds.stream_new_prospects,
    ),
    "platforms": (
        inventory.platform_inventory_sync,
        inventory.version_changes,
        inventory.version_history,
        polls.deployment_flatten,
        polls.platform_outages,
        versions.stream_version_history,
    ),
    "ledger": (
        export.ledger_export,
        export.invoice_mark_exported,
        entries.ledger_account_totals,
        entries.invoice_balance_check,
    ),
    "forms": (
        filters.questionnaire_filters,
        answers.questionnaire_checks,
        answers.answers_concat,
        answers.answers_by_filter,
        unlisted.unlisted_questionnaires,
    ),
    "dashboards": (
        provisioning.dashboard_provisioning,
        provisioning.dashboard_names,
        repoint.dashboard_repoint,
        repoint.card_repoint,
        repoint.card_field_usage,
        health.broken_cards,
        crosswalk.table_crosswalk,
        crosswalk.field_crosswalk,
        alerts.alert_recipients,
    ),
    "moderation": (overview.moderation_overview, spam_model.spam_account_model),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs
}

# Commands that operate on already stored data, or that require a database or a message sender.
MAINTENANCE_COMMANDS: dict[str, Callable] = {
    command.__name__: command
    for command in (
        transfers.land_tenant_databases,
        transfers.drain_outbox,
        transfers.deliver_handover,
        compaction.call_log_compaction,
    )
}
