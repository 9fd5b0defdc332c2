"""Runnable jobs: each reads the stored tables under ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters default
to the pipeline's settings (365-day window, seed 42, 100 trees); an omitted
``as_of`` means the latest bar date in the raw table, an omitted ``run_id``
the latest run that landed rows, and an omitted ``clock`` the latest landing
time, so a job re-run on the same tables gives the same answer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.expressions import round_half_away
from barworks.operators import (
    calendar_ops,
    cleaning,
    deliveries,
    evaluation,
    features,
    forest,
    history,
    loads,
    marts,
    peers,
    quality,
    volatility,
)
from barworks.plans import forecast, refresh
from barworks.plans.by_symbol import refresh_by_symbol
from barworks.plans.forecast import SymbolForecasts, as_model_metrics, as_predictions
from barworks.sources import feeds, vendor_files
from barworks.sources.sinks import new_version_folder, publish_view, replace_table, switch_tables, table_root, write_version
from barworks.schemas import MODEL_FEATURES, STAGING_COLUMNS
from barworks.session import cut_lineage, settings
from barworks.sources.tables import read_table, table_path
from barworks.streaming import feed_stream

LOG = logging.getLogger("barworks.jobs")
DEFAULT_DAYS = features.DEFAULT_DAYS
DEFAULT_SEED = evaluation.DEFAULT_SEED
LAYERS = refresh.LayerNames.for_target("mkt_raw.stock_data_raw")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_bars")


def _sources(spark: SparkSession, base_dir: str) -> refresh.Sources:
    return refresh.Sources(
        load_runs=read_table(spark, base_dir, "load_runs"),
        deliveries=read_table(spark, base_dir, "deliveries"),
        feed=read_table(spark, base_dir, "feed_bars"),
        symbols=read_table(spark, base_dir, "symbols"),
    )


def _content(table: DataFrame) -> tuple:
    """Row count and a sum of row hashes, by which changed content is told from the same."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def latest_bar_date(raw: DataFrame) -> dt.date | None:
    """The latest non-NULL bar date (one aggregate over the date column)."""
    return raw.agg(F.max("date")).first()[0]


def _as_of(raw: DataFrame, as_of) -> dt.date | str:
    return as_of if as_of is not None else latest_bar_date(raw)


def latest_loading_run(sources: refresh.Sources) -> int:
    """The most recent run (by start, then id) with at least one 'ok' delivery."""
    ok_runs = sources.deliveries.where(F.col("status") == "ok").select("run_id").distinct()
    row = (
        sources.load_runs.join(ok_runs, "run_id", "left_semi")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    if row is None:
        raise refresh.EmptyLoadError("no run has an 'ok' delivery")
    return row[0]


def _latest_run(sources: refresh.Sources) -> int:
    """The most recent run, whether or not it landed rows."""
    return sources.load_runs.orderBy(F.desc("started_at"), F.desc("run_id")).first()["run_id"]


def latest_landing_micros(deliveries: DataFrame) -> int:
    return deliveries.agg(F.unix_micros(F.max("delivered_at"))).first()[0]


# ---------------------------------------------------------------- layers


def staging_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging view of the raw table: the seven bar columns, unchanged."""
    columns = ", ".join(f"`{c}`" for c in STAGING_COLUMNS)
    source = f"parquet.`{table_path(base_dir, 'raw_bars')}`"
    publish_view(spark, LAYERS.staging, f"SELECT {columns} FROM {source}")
    return marts.staging_bars(_raw(spark, base_dir))


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the daily table: return, volatility, 5-row moving average, weekday, direction."""
    folder = replace_table(marts.daily_metrics(_raw(spark, base_dir)), LAYERS.daily)
    return spark.read.parquet(folder)


def weekly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the weekly table: means, range, volume, open, close and return of each week.

    Weeks start on Sunday.  The table stays as it was when the job fails.
    """
    weekly = marts.weekly_from_bars(_raw(spark, base_dir), "sunday", ordered=False)
    return marts.newest_week_first(spark.read.parquet(replace_table(weekly, LAYERS.weekly)))


def weekly_summary_monday(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly summary with Monday-starting weeks."""
    return marts.weekly_from_bars(_raw(spark, base_dir), "monday")


def top_weekly_movers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per week, the k symbols with the highest within-week return."""
    weekly = marts.weekly_from_bars(_raw(spark, base_dir), "sunday", ordered=False)
    return calendar_ops.top_weekly_movers(weekly, k)


def rolling_volatility(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Per bar, the standard deviation of the symbol's last ``n`` daily returns."""
    return marts.rolling_volatility(marts.daily_metrics(_raw(spark, base_dir)), n)


def benchmark_relative_return(
    spark: SparkSession, base_dir: str, benchmark: str | None = None
) -> DataFrame:
    """Each symbol's weekly return minus that of the benchmark (default: the marked symbol)."""
    if benchmark is None:
        marked = read_table(spark, base_dir, "symbols").where("is_benchmark")
        benchmark = marked.agg(F.min("symbol")).first()[0]
    weekly = marts.weekly_from_bars(_raw(spark, base_dir), "sunday", ordered=False)
    return marts.relative_return(weekly, benchmark)


def correlated_peers(
    spark: SparkSession, base_dir: str, as_of=None, days: int = DEFAULT_DAYS, k: int = 10, min_days: int = 60
) -> DataFrame:
    """For each symbol, the ``k`` others whose daily returns moved most like its own in the trailing window.

    Only bars without faults count.
    """
    raw = _raw(spark, base_dir)
    start = F.date_sub(features.date_lit(_as_of(raw, as_of)), days)
    daily = marts.daily_metrics(cleaning.clean_bars(cleaning.bars_with_faults(raw)))
    return peers.correlated_peers(daily.where(F.col("date") >= start), k, min_days)


def volatility_forecast(
    spark: SparkSession, base_dir: str, cutoff=None, table: str = "mkt_marts.volatility_forecast", root: str | None = None
) -> DataFrame:
    """Publish forecasts of every symbol's volatility, for the coming week and for those since ``cutoff``.

    One model learns from all symbols' weeks before ``cutoff`` (default: 364
    days before the latest week).  Only bars without faults count.
    """
    bars = cleaning.clean_bars(cleaning.bars_with_faults(_raw(spark, base_dir)))
    inputs = cut_lineage(volatility.volatility_inputs(marts.weekly_from_bars(bars, ordered=False)))
    if cutoff is None:
        latest = inputs.agg(F.max("week_starting")).first()[0]
        cutoff = latest and latest - dt.timedelta(7 + 364)  # the latest week is one to come
    forecasts = volatility.volatility_forecast(inputs, features.date_lit(cutoff) if cutoff else F.lit(None).cast("date"))
    return spark.read.schema(forecasts.schema).parquet(replace_table(forecasts, table, root))


# ---------------------------------------------------------------- quality


def bar_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bar_quality_counts(_raw(spark, base_dir))


def not_null_checks(spark: SparkSession, base_dir: str, fail_on_nulls: bool = False) -> DataFrame:
    """The six key checks on layers built from the raw table.

    The six-row report is logged first.  With ``fail_on_nulls``, as in a scheduled
    run, the job then fails with :class:`quality.KeyCheckError` when any count is
    above zero.
    """
    report = quality.not_null_checks(_raw(spark, base_dir))
    rows = report.collect()
    for r in rows:
        level = logging.WARNING if r["failures"] else logging.INFO
        LOG.log(level, "key check %s.%s failures=%d", r["model"], r["column_name"], r["failures"])
    published = spark.createDataFrame(rows, report.schema)
    return quality.enforce_key_checks(published) if fail_on_nulls else published


def clean_staging_bars(
    spark: SparkSession,
    base_dir: str,
    clean_table: str = "mkt_staging.clean_bars",
    quarantine_table: str = "mkt_staging.quarantined_bars",
    root: str | None = None,
) -> DataFrame:
    """Publish the bars without faults, and the others with their reasons as a quarantine table.

    Both tables are switched together.  Returns all distinct bars with their
    reasons, which are empty for the published ones.
    """
    checked = cleaning.bars_with_faults(_raw(spark, base_dir))
    folder = write_version(checked, f"{clean_table}_checked", root)
    checked = spark.read.schema(checked.schema).parquet(folder)
    tables = {clean_table: cleaning.clean_bars(checked), quarantine_table: checked.where("size(reasons) > 0")}
    switch_tables(spark, {name: write_version(rows, name, root) for name, rows in tables.items()})
    return checked


def rows_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rows_per_symbol(_raw(spark, base_dir))


def distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.distinct_symbols(_raw(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_profile(_raw(spark, base_dir))


def bars_preview(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return quality.bars_preview(_raw(spark, base_dir), n)


def duplicate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_bars(_raw(spark, base_dir))


# ---------------------------------------------------------------- features


def trailing_history(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    raw = _raw(spark, base_dir)
    return features.trailing_history(raw, _as_of(raw, as_of), days)


def history_scan(
    spark, base_dir, symbols: list[str] | None = None, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Bars of the listed symbols (default: every symbol in the reference table)."""
    raw = _raw(spark, base_dir)
    as_of = _as_of(raw, as_of)
    if symbols is not None:
        return features.history_scan(raw, symbols, as_of, days)
    listed = read_table(spark, base_dir, "symbols").select("symbol")
    end = features.date_lit(as_of)
    window = raw.where(F.col("date").between(F.date_sub(end, days), end))
    return window.join(listed, "symbol", "left_semi").select(
        *raw.columns
    )


def one_step_lags(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    raw = _raw(spark, base_dir)
    return features.one_step_lags(raw, _as_of(raw, as_of), days)


def lag_matrix(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    raw = _raw(spark, base_dir)
    return features.lag_matrix(raw, _as_of(raw, as_of), days)


def prepare_features(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    raw = _raw(spark, base_dir)
    return features.prepare_features(raw, _as_of(raw, as_of), days)


def feature_coverage(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    return features.feature_coverage(prepare_features(spark, base_dir, as_of, days))


def approx_feature_coverage(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    return features.approx_feature_coverage(prepare_features(spark, base_dir, as_of, days))


def latest_features(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    return features.latest_features(prepare_features(spark, base_dir, as_of, days))


def horizon_one_features(spark, base_dir, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    raw = _raw(spark, base_dir)
    return features.horizon_one_features(raw, _as_of(raw, as_of), days)


def features_csv_export(
    spark, base_dir, as_of=None, days: int = DEFAULT_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Write prepared features as CSV with a header; return the rows read back."""
    import uuid

    path = out_dir or f"{table_root(spark, 'exports.features_csv')}/{uuid.uuid4().hex}"
    return features.write_features_csv(prepare_features(spark, base_dir, as_of, days), path)


# ---------------------------------------------------------------- evaluation


def train_test_split(spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED):
    return evaluation.train_test_split(prepare_features(spark, base_dir, as_of, days), seed)


def _persistence_holdout(spark, base_dir, as_of, days, seed) -> DataFrame:
    split = evaluation.with_split(prepare_features(spark, base_dir, as_of, days), seed)
    return evaluation.persistence_holdout(split)


def persistence_error_metrics(spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED):
    """Holdout metrics of the previous-close predictor."""
    return evaluation.error_metrics(_persistence_holdout(spark, base_dir, as_of, days, seed))


def model_ranking(spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED):
    return evaluation.model_ranking(
        persistence_error_metrics(spark, base_dir, as_of, days, seed)
    )


def holdout_with_metrics(spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED):
    return evaluation.with_symbol_metrics(
        _persistence_holdout(spark, base_dir, as_of, days, seed)
    )


def forecast_deltas(spark, base_dir, as_of=None, days=DEFAULT_DAYS):
    return evaluation.forecast_deltas(latest_features(spark, base_dir, as_of, days))


# ---------------------------------------------------------------- calendar


def trading_calendar(spark, base_dir) -> DataFrame:
    return calendar_ops.trading_calendar(_raw(spark, base_dir))


def next_trading_day(spark, base_dir) -> DataFrame:
    return calendar_ops.next_trading_days(_raw(spark, base_dir))


def next_trading_day_with_extras(spark, base_dir) -> DataFrame:
    return calendar_ops.next_trading_days(_raw(spark, base_dir), extras=True)


def coverage_gaps(spark, base_dir) -> DataFrame:
    return calendar_ops.coverage_gaps(_raw(spark, base_dir), read_table(spark, base_dir, "symbols"))


def stale_symbols(spark, base_dir, as_of=None) -> DataFrame:
    raw = _raw(spark, base_dir)
    return calendar_ops.stale_symbols(
        raw, read_table(spark, base_dir, "symbols"), _as_of(raw, as_of)
    )


# ---------------------------------------------------------------- loads


def requested_symbols(spark, base_dir) -> DataFrame:
    return feeds.requested_symbols(read_table(spark, base_dir, "load_runs"))


def skipped_symbols(spark, base_dir) -> DataFrame:
    return feeds.skipped_symbols(read_table(spark, base_dir, "deliveries"))


def feed_column_map(spark, base_dir) -> DataFrame:
    return feeds.feed_column_map(read_table(spark, base_dir, "deliveries"))


def unique_column_names(spark, base_dir) -> DataFrame:
    return feeds.unique_column_names(read_table(spark, base_dir, "deliveries"))


def feed_to_raw_schema(spark, base_dir) -> DataFrame:
    return feeds.conform_feed(
        read_table(spark, base_dir, "feed_bars"), read_table(spark, base_dir, "symbols")
    )


def load_summary(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return loads.load_summary(s.load_runs, s.deliveries, s.feed)


def load_validation_report(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return loads.load_validation_report(s.deliveries, s.feed)


def rows_per_symbol_by_run(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return loads.rows_per_symbol_by_run(s.deliveries, s.feed)


def approx_symbols_per_run(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return loads.approx_symbols_per_run(s.deliveries, s.feed)


def history_loss_on_replace(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return loads.history_loss_on_replace(s.load_runs, s.deliveries, s.feed)


def ingest_load_run(
    spark, base_dir, run_id: int | None = None, clock_us: int | None = None, root: str | None = None
) -> DataFrame:
    """Load one run (default: the latest that landed rows) into its raw table."""
    s = _sources(spark, base_dir)
    run_id = run_id if run_id is not None else latest_loading_run(s)
    return refresh.ingest_load_run(s, run_id, clock_us, root=root).table


def load_vendor_files(
    spark,
    base_dir,
    folder: str,
    bars_table: str = "mkt_raw.vendor_bars",
    damaged_table: str = "mkt_raw.damaged_vendor_lines",
    root: str | None = None,
) -> DataFrame:
    """Load the vendor text files landed in ``folder``, although some may be damaged.

    Intact lines become the bars table and damaged ones, with their text, a
    quarantine table; both are switched together.  Fails without writing when no
    line is intact.  Returns one row per line.
    """
    s = _sources(spark, base_dir)
    files = vendor_files.read_vendor_files(spark, folder)
    # take() starts with a few files, where isEmpty() opens one in every task.
    if not vendor_files.vendor_lines(files).where("NOT damaged").take(1):
        raise refresh.EmptyLoadError(f"no intact line in {folder}")
    lines = vendor_files.vendor_bars(files, s.deliveries, s.symbols)
    location = new_version_folder(spark, f"{bars_table}_lines", root)
    # With a file open for each kind of line, tasks need not sort them.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
        lines.write.partitionBy("damaged").parquet(location)
    lines = spark.read.schema(lines.schema).parquet(location)
    damaged = write_version(lines.where("damaged").select("delivery_id", "symbol", "text"), damaged_table, root)
    # Nearly all lines are intact, so their files serve as the bars table, too.
    folders = {bars_table: f"{location}/damaged=false", damaged_table: damaged}
    switch_tables(spark, folders, {bars_table: lines.drop("damaged", "text").schema})
    return lines.drop("text")


def ingest_report(
    spark, base_dir, run_id: int | None = None, clock_us: int | None = None, root: str | None = None
) -> DataFrame:
    """Load one run (default: the latest) as ``ingest_load_run`` does, and return its load report.

    The report lists the requested symbols for which no delivery held a row.
    """
    s = _sources(spark, base_dir)
    if run_id is None:
        run_id = _latest_run(s)
    loaded = refresh.ingest_load_run(s, run_id, clock_us, root=root)
    requested = s.deliveries.where((F.col("run_id") == run_id) & F.col("symbol").isNotNull())
    landed = s.feed.select("delivery_id").distinct().withColumn("landed", F.lit(True))
    skipped = (
        requested.join(landed, "delivery_id", "left")
        .groupBy("symbol")
        .agg(F.max(F.coalesce("landed", F.lit(False)) & (F.col("status") == "ok")).alias("loaded"))
        .where("NOT loaded")
        .agg(F.array_sort(F.collect_list("symbol")).alias("symbols_skipped"))
    )
    symbol_count = loaded.table.agg(F.count_distinct("symbol").alias("symbol_count"))
    return loaded.report.crossJoin(symbol_count).crossJoin(skipped).select(
        "run_id",
        "load_time",
        "rows_loaded",
        "symbols_loaded",
        "symbol_count",
        round_half_away(F.try_divide("rows_loaded", "symbol_count"), 1).alias("mean_rows_per_symbol"),
        "validation.*",
        "symbols_skipped",
        "target",
    )


def full_refresh(
    spark, base_dir, run_id: int | None = None, clock_us: int | None = None, root: str | None = None
) -> DataFrame:
    """Ingest a run, publish staging/daily/weekly, run the key checks (fails on a NULL key)."""
    s = _sources(spark, base_dir)
    run_id = run_id if run_id is not None else latest_loading_run(s)
    return refresh.full_refresh(s, run_id, clock_us, root=root)


# ---------------------------------------------------------------- history


def _versions(spark, base_dir) -> DataFrame:
    s = _sources(spark, base_dir)
    return history.feed_versions(s.feed, s.deliveries, s.symbols)


def _merged(spark, base_dir, clock_us: int | None) -> DataFrame:
    s = _sources(spark, base_dir)
    clock_us = clock_us if clock_us is not None else latest_landing_micros(s.deliveries)
    versions = history.feed_versions(s.feed, s.deliveries, s.symbols)
    current = cut_lineage(history.current_feed_bars(versions))  # read several times
    raw = _raw(spark, base_dir)
    return history.upsert_raw(raw, current, F.timestamp_micros(F.lit(clock_us)))


def raw_upsert_from_deliveries(
    spark, base_dir, clock_us: int | None = None, target: str | None = None, root: str | None = None
) -> DataFrame:
    """Merge every landed delivery into the raw history and publish it atomically."""
    merged = _merged(spark, base_dir, clock_us)
    name = target or "mkt_raw.stock_data_merged"
    folder = replace_table(merged, name, root, sort_within=["symbol", "date"])
    return spark.read.parquet(folder)


def delivery_corrections(spark, base_dir) -> DataFrame:
    return history.delivery_corrections(_versions(spark, base_dir))


def merge_changes(spark, base_dir) -> DataFrame:
    """What the merge of all deliveries would insert into the raw history or change there."""
    return deliveries.merge_changes(_raw(spark, base_dir), history.current_feed_bars(_versions(spark, base_dir)))


def adjusted_daily_returns(spark, base_dir) -> DataFrame:
    """Daily returns that include dividends and splits, from the adjusted closes of all deliveries."""
    s = _sources(spark, base_dir)
    return deliveries.adjusted_daily_returns(s.feed, s.deliveries, s.symbols)


def _stored_path(spark: SparkSession, table: str, base_dir: str) -> str:
    """Where a job keeps its result for the tables under ``base_dir`` from call to call."""
    return f"{table_root(spark, table)}/{hashlib.md5(base_dir.encode()).hexdigest()[:12]}"


def refresh_after_upsert(
    spark, base_dir, clock_us: int | None = None, daily_path: str | None = None
) -> DataFrame:
    """Daily metrics after the merge, computed only for symbols whose bars changed since the last call.

    The result is kept under ``daily_path``; a later call finds new, corrected and
    removed bars by comparing each symbol's bars with those the result came from.
    """
    path = daily_path or _stored_path(spark, "mkt_marts.daily_metrics_by_symbol", base_dir)
    return refresh_by_symbol(path, _merged(spark, base_dir, clock_us), marts.daily_metrics)


def refresh_weekly_after_upsert(
    spark, base_dir, clock_us: int | None = None, weekly_path: str | None = None
) -> DataFrame:
    """Weekly summaries after the merge, computed only for symbols whose bars changed since the last call.

    Fails on a repeated week-boundary bar like ``weekly_summary``, and then leaves
    the stored weeks as they were.
    """
    path = weekly_path or _stored_path(spark, "mkt_marts.weekly_summary_by_symbol", base_dir)
    weekly = refresh_by_symbol(path, _merged(spark, base_dir, clock_us), lambda bars: marts.weekly_from_bars(bars, ordered=False))
    return marts.newest_week_first(weekly)


# ---------------------------------------------------------------- forests


def _split(spark, base_dir, as_of, days, seed) -> DataFrame:
    return evaluation.with_split(prepare_features(spark, base_dir, as_of, days), seed)


def train_symbol_forests(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES
) -> DataFrame:
    """One random forest per symbol on the training split; label close."""
    split = _split(spark, base_dir, as_of, days, seed)
    return forest.train_symbol_forests(split, "close", n_trees, seed)


def _forecasts(spark, base_dir, as_of, days, seed, n_trees) -> SymbolForecasts:
    raw = _raw(spark, base_dir)
    return SymbolForecasts.train(raw, _as_of(raw, as_of), days, seed, n_trees)


def forest_training_report(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED
) -> DataFrame:
    """Which symbols have enough rows for a forest, and how many rows each has to learn from."""
    as_of = _as_of(_raw(spark, base_dir), as_of)
    listed = trailing_history(spark, base_dir, as_of, days).where("symbol IS NOT NULL")
    rows = prepare_features(spark, base_dir, as_of, days)
    usable = rows.dropna(subset=MODEL_FEATURES)
    counts = rows.groupBy("symbol").agg(F.count("*").alias("feature_rows"))
    usable_counts = usable.groupBy("symbol").agg(F.count("*").alias("usable_rows"))
    split = evaluation.with_split(rows, seed).dropna(subset=MODEL_FEATURES).groupBy("symbol")
    split = split.agg(F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"))
    report = listed.select("symbol").distinct()
    for part in (counts, usable_counts, split):
        report = report.join(part, "symbol", "left")
    report = report.fillna(0)
    return report.withColumn("trained", F.expr("usable_rows >= 2 AND train_rows >= 1"))


def forest_holdout(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES
) -> DataFrame:
    """Each symbol's test rows scored by its forest: actual, predicted, error, features."""
    return _forecasts(spark, base_dir, as_of, days, seed, n_trees).holdout()


def forest_error_metrics(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES
) -> DataFrame:
    """Holdout metrics of the forests, lowest RMSE first."""
    holdout = forest_holdout(spark, base_dir, as_of, days, seed, n_trees)
    return evaluation.error_metrics(holdout).orderBy(
        F.col("rmse").asc_nulls_last(), F.col("symbol")
    )


def forest_forecast(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES
) -> DataFrame:
    """Each forest scores its symbol's latest complete feature row, dated the next trading day."""
    return _forecasts(spark, base_dir, as_of, days, seed, n_trees).forecast()


def price_predictions(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED,
    n_trees=forest.DEFAULT_TREES, table: str = "mkt_ml.price_predictions", root: str | None = None,
) -> DataFrame:
    """Replace the predictions table with the forest forecast under its declared names."""
    predictions = as_predictions(forest_forecast(spark, base_dir, as_of, days, seed, n_trees))
    return spark.read.parquet(replace_table(predictions, table, root))


def model_metrics(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED,
    n_trees=forest.DEFAULT_TREES, table: str = "mkt_ml.model_metrics", root: str | None = None,
) -> DataFrame:
    """Replace the model-metrics table with each forest's MSE and R squared."""
    raw = _raw(spark, base_dir)
    as_of = _as_of(raw, as_of)
    holdout = forest_holdout(spark, base_dir, as_of, days, seed, n_trees)
    return spark.read.parquet(replace_table(as_model_metrics(holdout, as_of), table, root))


def ingest_and_forecast(
    spark, base_dir, run_id: int | None = None, days=DEFAULT_DAYS, seed=DEFAULT_SEED,
    n_trees=forest.DEFAULT_TREES, root: str | None = None,
) -> DataFrame:
    """Load one run (default: the latest) and publish its bars, forecasts and model metrics together."""
    s = _sources(spark, base_dir)
    run_id = run_id if run_id is not None else _latest_run(s)
    return forecast.ingest_and_forecast(s, run_id, days, seed, n_trees, root)


def forest_backtest(spark, base_dir, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES) -> DataFrame:
    """How each symbol's forest, trained on one year, predicts the next year's closes."""
    bars = _raw(spark, base_dir).where("date IS NOT NULL")
    return forest.walk_forward_test(features.next_close_features(bars), n_trees, seed)


def forest_horizon_one(
    spark, base_dir, as_of=None, days=DEFAULT_DAYS, seed=DEFAULT_SEED, n_trees=forest.DEFAULT_TREES
) -> DataFrame:
    """Leak-free forests: learn the next bar's close, test on each symbol's latest 20%."""
    rows = forest.chronological_split(horizon_one_features(spark, base_dir, as_of, days))
    models = cut_lineage(forest.train_symbol_forests(rows, "next_close", n_trees, seed))
    scored = forest.score_with_forests(
        models, rows.where("is_test"), ["symbol", "date", "next_close"]
    )
    return scored.select(
        "symbol",
        "date",
        F.col("next_close").alias("actual"),
        "predicted",
        (F.col("predicted") - F.col("next_close")).alias("error"),
    )


# ---------------------------------------------------------------- streams


def _watched_feed(spark, base_dir, name: str, out_dir: str | None):
    """The feed files to watch, their pattern, and the folders that stream ``name`` keeps for them."""
    folder, pattern, version = feed_stream.table_files(spark, base_dir, "feed_bars")
    root = out_dir or feed_stream.default_folders(spark, name, base_dir).root
    return folder, pattern, feed_stream.StreamFolders(f"{root}/{version}".rstrip("/"))


def _streamed_bars(spark, base_dir, out_dir) -> tuple[DataFrame, feed_stream.StreamFolders]:
    folder, pattern, folders = _watched_feed(spark, base_dir, "feed_log", out_dir)
    feed_stream.run_landing_stream(spark, folder, folders, pattern)
    s = _sources(spark, base_dir)
    return feed_stream.current_bars(spark, folders, s.deliveries, s.symbols), folders


def feed_stream_upsert(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Stream landed feed rows into one current bar per symbol and trading day."""
    return _streamed_bars(spark, base_dir, out_dir)[0]


def stream_daily_metrics(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Daily metrics of the streamed bars, kept current for the symbols that change."""
    return feed_stream.current_daily(*_streamed_bars(spark, base_dir, out_dir))


def stream_weekly_summary(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Weekly summaries of the streamed bars, kept current for the symbols that change."""
    return feed_stream.current_weekly(*_streamed_bars(spark, base_dir, out_dir))


def stream_load_monitor(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Per-run row and validation counts kept current as feed rows stream in."""
    folder, pattern, folders = _watched_feed(spark, base_dir, "feed_monitor", out_dir)
    feed_stream.run_monitor_stream(spark, folder, folders, file_pattern=pattern)
    return feed_stream.current_monitor(spark, folders, read_table(spark, base_dir, "deliveries"))


def replay_runs(spark, base_dir, out_dir: str | None = None, runs_per_chunk: int = 50) -> DataFrame:
    """Replay every run in start order per target; each target's final raw table.

    Progress is kept under ``out_dir`` (default: a folder in the shared
    checkpoint area for just this content of the tables), so a stopped replay
    resumes with the next run, and one after late deliveries starts over.
    """
    from barworks.plans import replay
    from barworks.session import checkpoint_dir

    s = _sources(spark, base_dir)
    if out_dir is None:
        content = [_content(table) for table in (s.load_runs, s.deliveries, s.feed, s.symbols)]
        tag = hashlib.md5(f"{base_dir} {content}".encode()).hexdigest()[:12]
        out_dir = f"{checkpoint_dir(spark)}/replay-{tag}"
    return replay.replay_runs(s, out_dir, runs_per_chunk)
