"""Registry of the jobs that require only a SparkSession and a data directory."""

from sectorflow.plans import (
    audits,
    books,
    daily,
    dashboards,
    digest,
    folders,
    history,
    ingestion,
    learning,
    reports,
    sectors,
    stocks,
    summaries,
)
from sectorflow.streaming import folders as folder_streams
from sectorflow.streaming import jobs as streams

JOBS = (
    ingestion.read_stock_files,
    ingestion.read_index_files,
    ingestion.read_summary_files,
    ingestion.ingest_stock_quotes,
    ingestion.retention_cleanup,
    summaries.sector_summary,
    summaries.momentum_summary,
    summaries.turnover_weighted_return,
    summaries.process_latest_session,
    summaries.pending_sessions,
    summaries.backfill_summaries,
    summaries.expire_and_summarise,
    summaries.export_summary_files,
    summaries.process_landed_folders,
    history.load_sector_log,
    history.load_momentum_log,
    history.bulk_load_sector_log,
    history.bulk_load_momentum_log,
    history.bulk_load_counts,
    history.skipped_corrections,
    history.migrate_history_logs,
    history.audit_sector_log,
    history.audit_momentum_log,
    reports.sector_ranking_report,
    reports.momentum_flow_report,
    reports.refresh_sector_ranking,
    reports.refresh_momentum_flow,
    reports.report_drift,
    dashboards.sector_matrices,
    dashboards.pivot_returns,
    dashboards.pivot_ratios,
    digest.digest_leaderboards,
    digest.digest_messages,
    digest.digest_replay,
    digest.sector_streaks,
    digest.top_five_runs,
    daily.daily_run,
    daily.rebuild_history,
    books.daily_book_run,
    books.catch_up_books,
    books.repair_books,
    folders.import_landed_feeds,
    folders.daily_folder_run,
    audits.missing_sessions,
    audits.feed_quality_audit,
    audits.stale_snapshots,
    audits.unmapped_sectors,
    audits.turnover_reconciliation,
    audits.index_tracking_gap,
    audits.price_change_audit,
    audits.late_file_restatement,
    sectors.market_segment_summary,
    sectors.advance_decline_line,
    sectors.period_sector_rollup,
    sectors.band_momentum,
    sectors.inflow_episodes,
    sectors.inflow_forward_returns,
    sectors.inflow_signal_scorecard,
    sectors.inflow_portfolio_backtest,
    sectors.inflow_participation,
    sectors.turnover_share_shift,
    sectors.sector_lead_lag,
    sectors.sector_rotation_scores,
    sectors.approx_return_quantiles,
    sectors.approx_active_stocks,
    stocks.stock_momentum,
    stocks.smoothed_stock_momentum,
    stocks.stock_momentum_leaders,
    stocks.return_contributors,
    stocks.capped_sector_weights,
    stocks.turnover_concentration,
    stocks.approx_heavy_turnover,
    stocks.cap_band_migration,
    stocks.stock_classification_history,
    stocks.listing_lineage,
    stocks.company_momentum,
    stocks.split_adjusted_prices,
    learning.stock_sector_beta,
    learning.forecast_sector_turnover,
    learning.inflow_persistence_model,
    learning.infer_stock_sector,
    learning.cluster_stock_profiles,
    learning.inflow_theme_discovery,
    streams.stream_sector_summary,
    streams.stream_momentum,
    streams.stream_leaderboards,
    streams.stream_turnover_surges,
    streams.stream_feed_pairing,
    streams.stream_stock_master,
    folder_streams.stream_landed_folders,
)
