"""Forecast queries over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import to_date
from fundflow.operators import cities, flows, forecast, outlook, phases, rates
from fundflow.sources.tables import read_ledger, read_profile, read_rates, read_yield

# The published forecast setting: train through August 2014, forecast September.
TRAIN_END, HORIZON_START, HORIZON_DAYS = "2014-08-31", "2014-09-01", 30


def _indexed(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The indexed daily series.  ``materialize`` checkpoints the daily totals
    (one row per day) first, for plans that use the series in more than one
    job, so the ledger is scanned once."""
    daily = flows.daily_totals(read_ledger(spark, data_dir))
    return flows.indexed_series(daily.checkpoint() if materialize else daily)


def flow_trend_coefficients(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                            train_start: str | None = None) -> DataFrame:
    return forecast.trend_coefficients(_indexed(spark, data_dir), train_end, train_start)


def flow_forecast(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                  horizon_start: str = HORIZON_START, days: int = HORIZON_DAYS,
                  first_index: int | None = None) -> DataFrame:
    """Straight-line forecast; the horizon numbering continues the training days."""
    return forecast.line_forecast(_indexed(spark, data_dir), train_end, horizon_start, days,
                                  first_index=first_index)


def flow_forecast_mllib(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                        horizon_start: str = HORIZON_START, days: int = HORIZON_DAYS) -> DataFrame:
    """The straight-line forecast fitted with MLlib's LinearRegression."""
    return forecast.mllib_line_forecast(_indexed(spark, data_dir), train_end, horizon_start, days)


def flow_forecast_parity(spark: SparkSession, data_dir: str, first_index: int = 367) -> DataFrame:
    """The forecast with the horizon start pinned at day index 367, as the original job numbered it."""
    return flow_forecast(spark, data_dir, first_index=first_index)


def flow_forecast_recent(spark: SparkSession, data_dir: str, train_start: str = "2014-02-01",
                         train_end: str = TRAIN_END, horizon_start: str = HORIZON_START,
                         days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast trained on a recent window only; days are still numbered from the first ledger day."""
    return forecast.line_forecast(_indexed(spark, data_dir), train_end, horizon_start, days,
                                  train_start=train_start)


def flow_forecast_by_city(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                          horizon_start: str = HORIZON_START, days: int = HORIZON_DAYS) -> DataFrame:
    by_city = cities.daily_flow_by_city(read_ledger(spark, data_dir), read_profile(spark, data_dir))
    return forecast.city_line_forecast(by_city, train_end, horizon_start, days)


def flow_forecast_weekday(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                          horizon_start: str = HORIZON_START, days: int = HORIZON_DAYS) -> DataFrame:
    return forecast.weekday_forecast(_indexed(spark, data_dir, materialize=True), train_end, horizon_start, days)


def flow_forecast_with_rates(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END,
                             horizon_start: str = HORIZON_START, days: int = HORIZON_DAYS) -> DataFrame:
    """Least squares on the day index, the fund's seven-day yield and the overnight rate."""
    return _rates_forecast(spark, data_dir, _indexed(spark, data_dir, materialize=True), train_end,
                           horizon_start, days)


def _rates_forecast(spark: SparkSession, data_dir: str, indexed: DataFrame, train_end: str,
                    horizon_start: str, days: int) -> DataFrame:
    fund_yield, bank_rates = read_yield(spark, data_dir), read_rates(spark, data_dir)
    yields = rates.bounded_broadcast(rates.daily_yield(fund_yield)).select(
        F.col("yield_date").alias("report_date"), F.col("mfd_7daily_yield").alias("seven_day_yield"))

    def features(df: DataFrame) -> DataFrame:
        return rates.with_latest_rate(df.join(yields, "report_date", "left"), bank_rates)

    training = forecast.training_days(indexed, None, train_end)
    last = training.agg(F.max("report_date").alias("last_date"), F.max("day_index").alias("last_index"))
    horizon = (forecast.horizon_dates(spark, horizon_start, days).crossJoin(F.broadcast(last))
               .select("report_date", forecast.horizon_index(horizon_start, None).alias("day_index")))
    return forecast.rates_forecast(features(indexed), features(horizon), train_end)


def forecast_variant_scores(spark: SparkSession, data_dir: str, cutoff: str = "2014-07-31", days: int = 31,
                            recent_start: str = "2014-02-01") -> DataFrame:
    """Hold out the ``days`` days after ``cutoff`` and score every forecast variant on them.

    Each variant is refitted on the days up to the cut-off: the straight
    line on all days (``line``), on days from ``recent_start`` (``recent``),
    with weekday offsets (``weekday``) and with the yield and overnight rate
    (``rates``).  Their forecasts for the held-out days are compared with the
    actual totals (:func:`forecast.score_forecasts`), which shows which
    variant to publish before the real horizon can be scored.  The daily
    series is checkpointed once, so the ledger is read a single time for all
    four fits.
    """
    daily = flows.daily_totals(read_ledger(spark, data_dir)).checkpoint()
    indexed = flows.indexed_series(daily)
    start = (to_date(cutoff) + dt.timedelta(days=1)).isoformat()
    variants = {
        "line": forecast.line_forecast(indexed, cutoff, start, days),
        "recent": forecast.line_forecast(indexed, cutoff, start, days, train_start=recent_start),
        "weekday": forecast.weekday_forecast(indexed, cutoff, start, days),
        "rates": _rates_forecast(spark, data_dir, indexed, cutoff, start, days),
    }
    return forecast.score_forecasts(variants, daily)


def forecast_backtest(spark: SparkSession, data_dir: str,
                      cutoffs: tuple[str, ...] = ("2014-04-30", "2014-05-31", "2014-06-30", "2014-07-31"),
                      days: int = HORIZON_DAYS) -> DataFrame:
    daily = flows.daily_totals(read_ledger(spark, data_dir))
    return forecast.backtest(flows.indexed_series(daily), daily, list(cutoffs), days)


def flow_anomaly_causes(spark: SparkSession, data_dir: str, lookback: int = 28, threshold: float = 3.0,
                        top: int = 5) -> DataFrame:
    """The users behind each unusual flow day."""
    ledger = read_ledger(spark, data_dir)
    return forecast.anomaly_causes(ledger, flows.daily_totals(ledger).checkpoint(), lookback, threshold, top)


# Candidates for the first training day, and the cut-offs they are tried at.
WINDOW_STARTS = tuple(f"{year}-{month:02d}-01" for year, months in ((2013, range(7, 13)), (2014, range(1, 6))) for month in months)
WINDOW_CUTOFFS = ("2014-05-31", "2014-06-30", "2014-07-31")


def training_window_search(spark: SparkSession, data_dir: str, starts: tuple[str, ...] = WINDOW_STARTS,
                           cutoffs: tuple[str, ...] = WINDOW_CUTOFFS, days: int = HORIZON_DAYS) -> DataFrame:
    """How well the recent-window forecast did for each month from which it could have been trained."""
    indexed = _indexed(spark, data_dir, materialize=True)
    return forecast.training_window_search(indexed, list(starts), list(cutoffs), days)


def flow_anomaly_days(spark: SparkSession, data_dir: str, lookback: int = 28,
                      threshold: float = 3.0) -> DataFrame:
    return forecast.anomaly_days(flows.daily_totals(read_ledger(spark, data_dir)), lookback, threshold)


def redemption_next_month(spark: SparkSession, data_dir: str, month: str = "2014-08-01") -> DataFrame:
    """Each user's chance of redeeming in ``month``, learned from the months before, and what they did."""
    return outlook.redemption_scores(read_ledger(spark, data_dir), month)


def cash_reserve_simulation(spark: SparkSession, data_dir: str, start: str = "2014-03-01", end: str = TRAIN_END,
                            days: int = HORIZON_DAYS) -> DataFrame:
    """Reserve that covers the next days' net outflow with 95 and 99 percent certainty, judging by the days since ``start``."""
    return outlook.cash_reserve(flows.daily_totals(read_ledger(spark, data_dir)), start, end, days)


def flow_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases in which daily purchases and redemptions each followed one trend."""
    return phases.flow_phases(_indexed(spark, data_dir))
