"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file beside the operator modules is named for what it computes and reads
the stored tables as views named ``raw_bars``, ``symbols``, ``load_runs``,
``deliveries`` and ``feed_bars``.  The tests run the same job in Spark and
compare.  Parameters take the jobs' defaults (as_of = latest bar date).
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file stating its result.
ORACLE_FILES = {
    "staging_bars": "staging_bars.sql",
    "daily_metrics": "daily_metrics.sql",
    "bar_quality_counts": "bar_quality_counts.sql",
    "rows_per_symbol": "rows_per_symbol.sql",
    "distinct_symbols": "distinct_symbols.sql",
    "table_profile": "table_profile.sql",
    "duplicate_bars": "duplicate_bars.sql",
    "trailing_history": "trailing_history.sql",
    "history_scan": "history_scan.sql",
    "one_step_lags": "one_step_lags.sql",
    "lag_matrix": "lag_matrix.sql",
    "feature_coverage": "feature_coverage.sql",
    "holdout_with_metrics": "holdout_with_metrics.sql",
    "requested_symbols": "requested_symbols.sql",
    "skipped_symbols": "skipped_symbols.sql",
    "feed_column_map": "feed_column_map.sql",
    "load_summary": "load_summary.sql",
    "load_validation_report": "load_validation_report.sql",
    "rows_per_symbol_by_run": "rows_per_symbol_by_run.sql",
    "history_loss_on_replace": "history_loss_on_replace.sql",
    "delivery_corrections": "delivery_corrections.sql",
    "replay_runs": "replay_runs.sql",
}


def read_sql(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every file that exists."""
    out = {}
    for name, file_name in ORACLE_FILES.items():
        path = resources.files(__package__).joinpath(file_name)
        if path.is_file():
            out[name] = path.read_text()
    return out
