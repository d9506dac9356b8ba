"""Map each query whose result can be expressed in SQL to its reference SQL."""

from stormledger.queries import (
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    ingestion,
    ingestion_sql,
    projects,
    projects_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

REFERENCE_QUERIES = {
    ingestion.run_ingestion: ingestion_sql.DOWNLOAD_OUTCOMES,
    ingestion.ingest_one_source: ingestion_sql.LANDED_PROJECTS,
    ingestion.csv_scan: ingestion_sql.LANDED_DECLARATIONS,
    ingestion.load_raw: ingestion_sql.INFERRED_SCHEMAS,
    ingestion.run_end_to_end: ingestion_sql.FEATURES_FROM_DOWNLOADS,
    ingestion.clean_drifting_projects: ingestion_sql.TOTALS_PER_SNAPSHOT,
    ingestion.download_changes: ingestion_sql.CHANGED_RECORDS,
    ingestion.header_changes: ingestion_sql.CHANGED_COLUMNS,
    cleaning.parse_timestamps: cleaning_sql.PARSED_DATES,
    cleaning.parse_booleans: cleaning_sql.PARSED_FLAGS,
    cleaning.coerce_money: cleaning_sql.PARSED_AMOUNTS,
    cleaning.clean_declarations: cleaning_sql.DECLARED_DISASTERS,
    cleaning.clean_public_assistance: cleaning_sql.PROJECT_TOTALS,
    cleaning.clean_disaster_summaries: cleaning_sql.DEDUPLICATED_SUMMARIES,
    cleaning.merge_datasets: cleaning_sql.JOINED_FEEDS,
    cleaning.run_cleaning: cleaning_sql.MERGED,
    cleaning.stage_row_counts: cleaning_sql.ROWS_PER_STEP,
    features.extract_date_features: features_sql.DISASTER_DATE_FEATURES,
    features.encode_categoricals: features_sql.ENCODED_CATEGORIES,
    features.handle_missing: features_sql.IMPUTED_DISASTERS,
    features.drop_low_value_columns: features_sql.PRUNING_DECISIONS,
    features.run_transform: features_sql.FEATURE_TABLE,
    features.low_variance: features_sql.LOW_VARIANCE_FEATURES,
    features.transform_new_disasters: features_sql.NEW_DISASTER_FEATURES,
    features.one_hot_encode: features_sql.ONE_HOT_CATEGORIES,
    features.train_test_split: features_sql.DISASTER_SPLITS,
    features.attach_state_indicators: features_sql.DISASTERS_WITH_STATE_INDICATORS,
    exploration.table_shape: exploration_sql.TABLE_SHAPE,
    exploration.preview_rows: exploration_sql.EARLIEST_DISASTERS,
    exploration.null_counts: exploration_sql.NULL_COUNTS,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.describe_categories: exploration_sql.CATEGORY_SUMMARY,
    exploration.describe_dates: exploration_sql.DATE_SUMMARY,
    exploration.describe_all: exploration_sql.FULL_SUMMARY,
    exploration.top_values: exploration_sql.FREQUENT_VALUES,
    exploration.target_profile: exploration_sql.COST_PROFILE,
    exploration.yearly_counts: exploration_sql.YEARLY_COUNTS,
    exploration.target_histogram: exploration_sql.COST_HISTOGRAM,
    exploration.log_histograms: exploration_sql.LOG_HISTOGRAMS,
    exploration.box_stats: exploration_sql.BOX_PLOT,
    exploration.cost_outliers: exploration_sql.COST_OUTLIERS,
    exploration.high_skew: exploration_sql.SKEWED_COLUMNS,
    exploration.top_group_medians: exploration_sql.COSTLIEST_GROUPS,
    exploration.loglog_trend: exploration_sql.TREND_LINES,
    exploration.scatter_grid: exploration_sql.SCATTER_CELLS,
    exploration.yearly_cost_trend: exploration_sql.YEARLY_COSTS,
    exploration.log_corr_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.top_target_correlations: exploration_sql.COST_CORRELATIONS,
    exploration.pivot_median: exploration_sql.MITIGATION_MEDIANS,
    exploration.pair_table: exploration_sql.PAIR_VALUES,
    exploration.pair_grid: exploration_sql.PAIR_CELLS,
    exploration.kde_grid: exploration_sql.PAIR_DENSITIES,
    exploration.feature_signals: exploration_sql.FEATURE_SIGNALS,
    quality.validation_rejects: quality_sql.REJECTED_ROWS,
    quality.raw_quality_report: quality_sql.PARSE_FAILURES,
    quality.key_coverage: quality_sql.KEY_COVERAGE,
    quality.declaration_conflicts: quality_sql.CONFLICTING_ATTRIBUTES,
    quality.repeated_projects: quality_sql.DUPLICATE_PROJECT_ROWS,
    quality.reconcile_obligations: quality_sql.RECONCILED_COSTS,
    projects.project_features: projects_sql.PROJECT_FEATURES,
    projects.category_cost_trend: projects_sql.YEARLY_CATEGORY_COSTS,
    projects.obligation_pace: projects_sql.OBLIGATIONS_BY_AGE,
    projects.final_cost_estimates: projects_sql.CHAIN_LADDER_ESTIMATES,
    projects.project_cost_profile: projects_sql.PROJECT_SIZE_PROFILES,
    projects.project_cost_outliers: projects_sql.PROJECT_COST_OUTLIERS,
    projects.top_projects_per_disaster: projects_sql.LARGEST_PROJECTS,
    updates.upsert_projects: updates_sql.CURRENT_PROJECTS,
    updates.refresh_merged: updates_sql.REFRESHED_TOTALS,
    forecasting.feature_drift: forecasting_sql.STABILITY_INDEXES,
    streams.stream_ingest_records: ingestion_sql.INGESTED_RECORD_COUNTS,
    streams.stream_collapse_declarations: cleaning_sql.DECLARED_DISASTERS,
    streams.stream_cleaning: cleaning_sql.MERGED,
    streams.stream_revised_totals: streams_sql.REVISED_TOTALS,
    streams.stream_daily_updates: streams_sql.DAILY_UPDATES,
    streams.stream_yearly_obligations: streams_sql.YEARLY_OBLIGATIONS,
    steps.csv_sink: steps_sql.PROJECTS_FROM_CSV,
    steps.parquet_sink: steps_sql.PROJECTS_WITH_AMOUNTS,
    steps.drop_meta_columns: steps_sql.DECLARATIONS_WITHOUT_METADATA,
    steps.select_by_keyword: steps_sql.SUMMARY_AMOUNTS,
    steps.exclude_by_prefix: steps_sql.SUMMARIES_WITHOUT_REDUNDANT_COLUMNS,
    steps.select_by_type: steps_sql.MERGED_NUMERIC_COLUMNS,
    steps.select_present: steps_sql.PROJECT_TREND_FEATURES,
    steps.drop_date_columns: steps_sql.MERGED_WITHOUT_DATES,
    steps.drop_id_columns: steps_sql.MERGED_WITHOUT_IDENTIFIERS,
    steps.rename_columns: steps_sql.ABBREVIATED_TOTALS,
    steps.drop_null_rows: steps_sql.PROJECTS_WITH_NON_NULL_KEYS,
    steps.filter_flag_true: steps_sql.PA_DECLARED_DISASTERS,
    steps.dedup_keep_first: steps_sql.DEDUPLICATED_RAW_SUMMARIES,
    steps.calendar_parts: steps_sql.CALENDAR_PARTS,
    steps.elapsed_days: steps_sql.DAYS_TO_CLOSEOUT,
    steps.normalize_category: steps_sql.NORMALISED_CATEGORIES,
    steps.flags_to_int: steps_sql.INTEGER_FLAGS,
    steps.log1p_clipped: steps_sql.LOG_AMOUNTS,
    steps.left_join_pruned: cleaning_sql.DISASTERS_WITH_SUMMARIES,
    steps.left_join_suffixed: steps_sql.DISASTERS_WITH_PROJECTS,
    steps.fill_zero: steps_sql.ZERO_FILLED_COSTS,
    steps.fill_from_column: steps_sql.INCIDENT_PERIODS,
    steps.fill_unknown: steps_sql.DISASTERS_WITH_UNKNOWN,
    steps.post_merge_clean: cleaning_sql.FILLED_FEEDS,
    steps.validate: steps_sql.VALID_EARLIEST_DECLARATIONS,
    steps.label_encode: steps_sql.ENCODED_PROJECTS,
    steps.impute_median: steps_sql.IMPUTED_DECLARATIONS,
}
