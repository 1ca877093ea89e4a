"""Every job with an exact SQL statement of its result matches that SQL run in DuckDB."""

import os

import pytest

from stepline.jobs import configs, feeds, reference_sql as sql, reports, rules, streams, targets
from tests.oracle import assert_same

CASES = [
    (feeds.table_scan, sql.TABLE_SCAN),
    (feeds.multi_source, sql.MULTI_SOURCE),
    (feeds.literal_column, sql.LITERAL_COLUMN),
    (feeds.passthrough, sql.PASSTHROUGH),
    (feeds.tagged_union, sql.TAGGED_UNION),
    (feeds.nway_tagged_union, sql.NWAY_TAGGED_UNION),
    (feeds.key_counts, sql.KEY_COUNTS),
    (feeds.composite_key_counts, sql.COMPOSITE_KEY_COUNTS),
    (feeds.global_row_count, sql.GLOBAL_ROW_COUNT),
    (feeds.custom_transform, sql.CUSTOM_TRANSFORM),
    (feeds.add_constant_function, sql.ADD_CONSTANT_FUNCTION),
    (feeds.union_drop_key_counts, sql.UNION_DROP_KEY_COUNTS),
    (feeds.duplicate_keys, sql.DUPLICATE_KEYS),
    (feeds.top_repeated_keys, sql.TOP_REPEATED_KEYS),
    (rules.expect_warn, sql.EXPECT_WARN),
    (rules.expect_drop, sql.EXPECT_DROP),
    (rules.expect_fail, sql.EXPECT_FAIL),
    (rules.expect_multi, sql.LEFT_CLEAN),
    (rules.rule_report, sql.RULE_REPORT),
    (rules.rule_flags, sql.RULE_FLAGS),
    (rules.quarantine_dropped_rows, sql.QUARANTINE_DROPPED_ROWS),
    (rules.unique_key_check, sql.UNIQUE_KEY_CHECK),
    (targets.temp_view_target, sql.TEMP_VIEW_TARGET),
    (targets.materialized_view_target, sql.MATERIALIZED_VIEW_TARGET),
    (targets.table_target, sql.TABLE_TARGET),
    (targets.declared_schema, sql.DECLARED_SCHEMA),
    (targets.declared_not_null, sql.DECLARED_NOT_NULL),
    (targets.dataset_comments, sql.DATASET_COMMENTS),
    (targets.seed_source_tables, sql.SEED_SOURCE_TABLES),
    (targets.rerun_is_idempotent, sql.LEFT_CLEAN),
    (targets.failed_step_keeps_previous, sql.FAILED_STEP_KEEPS_PREVIOUS),
    (configs.config_steps, sql.CONFIG_STEPS),
    (configs.config_sources, sql.CONFIG_SOURCES),
    (configs.config_rules, sql.CONFIG_RULES),
    (configs.config_repeated_ids, sql.CONFIG_REPEATED_IDS),
    (configs.config_unknown_functions, sql.CONFIG_UNKNOWN_FUNCTIONS),
    (configs.config_missing_sources, sql.CONFIG_MISSING_SOURCES),
    (configs.config_target_conflicts, sql.CONFIG_TARGET_CONFLICTS),
    (configs.config_dependency_edges, sql.CONFIG_DEPENDENCY_EDGES),
    (configs.config_cycles, sql.CONFIG_CYCLES),
    (configs.config_target_lineage, sql.CONFIG_TARGET_LINEAGE),
    (streams.stream_arrivals_to_table, sql.STREAM_ARRIVALS_TO_TABLE),
    (streams.stream_guarded_append, sql.STREAM_GUARDED_APPEND),
    (streams.stream_declared_schema, sql.STREAM_DECLARED_SCHEMA),
    (streams.stream_quarantine, sql.STREAM_QUARANTINE),
    (streams.stream_key_counts, sql.STREAM_KEY_COUNTS),
    (streams.stream_rule_metrics, sql.STREAM_RULE_METRICS),
    (streams.stream_hourly_totals, sql.STREAM_HOURLY_TOTALS),
    (rules.release_quarantined_rows, sql.RELEASE_QUARANTINED_ROWS),
    (targets.remove_old_versions, sql.REMOVE_OLD_VERSIONS),
    (reports.arrivals_history, sql.ARRIVALS_HISTORY),
    (reports.late_arrivals_by_hour, sql.LATE_ARRIVALS_BY_HOUR),
    (reports.daily_channel_totals, sql.DAILY_CHANNEL_TOTALS),
    (reports.failed_run_spells, sql.FAILED_RUN_SPELLS),
    (reports.pipeline_rule_trends, sql.PIPELINE_RULE_TRENDS),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, query, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same(job(spark, data_dir), data_dir, query)
