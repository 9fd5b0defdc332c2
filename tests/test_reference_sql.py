"""Each job with reference SQL returns the same rows as DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from barworks import jobs
from barworks.operators.reference_sql import ORACLE_FILES, read_sql
from tests.compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, base)
    want = duckdb_frame(base, read_sql(ORACLE_FILES[name]))
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


# Series values of a symbol that repeats a date depend on how ties are ordered,
# so those symbols are compared only where the answer is fixed.
SERIES_JOBS = {"daily_metrics", "prepare_features", "lag_matrix", "one_step_lags"}
ODD_JOBS = sorted(
    SERIES_JOBS
    | {
        "bar_quality_counts",
        "delivery_corrections",
        "feed_column_map",
        "feed_to_raw_schema",
        "load_summary",
        "load_validation_report",
        "requested_symbols",
        "rows_per_symbol",
        "table_profile",
        "duplicate_bars",
        "history_loss_on_replace",
        "rows_per_symbol_by_run",
        "skipped_symbols",
        "distinct_symbols",
    }
)
