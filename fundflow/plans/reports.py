"""Batch reports: flows, cities, activity, balances, quality and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.operators import activity, approx, balances, cities, flows, holdings, quality, rates, segments
from fundflow.sources.tables import read_ledger, read_profile, read_rates, read_yield

# Default analysis windows: the last month of the ledger for flows and
# activity, the first of March for balances.
MONTH_START, MONTH_END = "2014-08-01", "2014-08-31"


def daily_fund_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total inflow and outflow per valid report day."""
    return flows.daily_totals(read_ledger(spark, data_dir))


def daily_flow_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.daily_breakdown(read_ledger(spark, data_dir))


def monthly_fund_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.monthly_totals(flows.daily_totals(read_ledger(spark, data_dir)))


def weekday_flow_profile(spark: SparkSession, data_dir: str, start: str = "2014-03-01",
                         end: str = "2014-08-31") -> DataFrame:
    return flows.weekday_profile(flows.daily_totals(read_ledger(spark, data_dir), start, end), start, end)


def daily_flow_moving_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return flows.moving_average(flows.daily_totals(read_ledger(spark, data_dir)), days)


def daily_flow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.day_over_day(flows.daily_totals(read_ledger(spark, data_dir)))


def cumulative_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.cumulative_net(flows.daily_totals(read_ledger(spark, data_dir)))


def daily_flow_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.indexed_series(flows.daily_totals(read_ledger(spark, data_dir)))


def monthly_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.monthly_channel_mix(read_ledger(spark, data_dir))


def city_avg_balance(spark: SparkSession, data_dir: str, on: str = "2014-03-01") -> DataFrame:
    return cities.city_avg_balance(read_ledger(spark, data_dir), read_profile(spark, data_dir), on)


def city_avg_balance_sql(spark: SparkSession, data_dir: str, on: str = "2014-03-01") -> DataFrame:
    return cities.city_avg_balance_sql(read_ledger(spark, data_dir), read_profile(spark, data_dir), on)


def city_balance_daily(spark: SparkSession, data_dir: str, start: str = "2014-03-01",
                       end: str = "2014-03-31") -> DataFrame:
    return cities.city_avg_balance_daily(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def city_user_flow_totals(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                          end: str = MONTH_END) -> DataFrame:
    return cities.city_user_flow_totals(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def top_users_per_city(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END,
                       n: int = 3) -> DataFrame:
    return cities.top_users_per_city(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end, n)


def city_flow_rank(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                   end: str = MONTH_END) -> DataFrame:
    return cities.city_flow_rank(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def city_flow_share(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                    end: str = MONTH_END) -> DataFrame:
    return cities.city_flow_share(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def daily_fund_flow_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.daily_flow_by_city(read_ledger(spark, data_dir), read_profile(spark, data_dir))


def city_month_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.city_month_rollup(read_ledger(spark, data_dir), read_profile(spark, data_dir))


def sex_city_flow_cube(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                       end: str = MONTH_END) -> DataFrame:
    return cities.sex_city_cube(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def consumption_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.consumption_category_mix(read_ledger(spark, data_dir), read_profile(spark, data_dir))


def city_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.city_user_counts(read_ledger(spark, data_dir), read_profile(spark, data_dir))


def constellation_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.constellation_user_counts(read_profile(spark, data_dir))


def constellation_flow_stats(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                             end: str = MONTH_END) -> DataFrame:
    return cities.constellation_flow_stats(read_ledger(spark, data_dir), read_profile(spark, data_dir),
                                           start, end)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities.profile_conflicts(read_profile(spark, data_dir))


def active_days_per_user(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                         end: str = MONTH_END) -> DataFrame:
    return activity.active_days_per_user(read_ledger(spark, data_dir), start, end)


def active_user_count(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END,
                      min_days: int = 5) -> DataFrame:
    return activity.active_user_count(read_ledger(spark, data_dir), start, end, min_days)


def city_active_user_count(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END,
                           min_days: int = 5) -> DataFrame:
    return activity.city_active_user_count(read_ledger(spark, data_dir), read_profile(spark, data_dir),
                                           start, end, min_days)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(read_ledger(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    return activity.monthly_active_users(read_ledger(spark, data_dir), min_days)


def user_activity_sessions(spark: SparkSession, data_dir: str, gap: int = 2) -> DataFrame:
    return activity.activity_sessions(read_ledger(spark, data_dir), gap)


def user_first_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_last_activity(read_ledger(spark, data_dir))


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_new_users(read_ledger(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.cohort_retention(read_ledger(spark, data_dir))


def dormant_profiles(spark: SparkSession, data_dir: str, start: str = "2014-06-01",
                     end: str = "2014-08-31") -> DataFrame:
    return activity.dormant_profiles(read_ledger(spark, data_dir), read_profile(spark, data_dir), start, end)


def orphan_ledger_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.orphan_ledger_users(read_ledger(spark, data_dir), read_profile(spark, data_dir))


def user_balance_as_of(spark: SparkSession, data_dir: str, as_of: str = "2014-06-30") -> DataFrame:
    return balances.balance_as_of(read_ledger(spark, data_dir), as_of)


def city_balance_as_of(spark: SparkSession, data_dir: str, as_of: str = "2014-03-01") -> DataFrame:
    return balances.city_balance_as_of(read_ledger(spark, data_dir), read_profile(spark, data_dir), as_of)


def daily_fund_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.daily_fund_balance(read_ledger(spark, data_dir))


def balance_concentration(spark: SparkSession, data_dir: str, top_fraction: float = 0.01) -> DataFrame:
    return balances.balance_concentration(read_ledger(spark, data_dir), top_fraction)


def balance_histogram(spark: SparkSession, data_dir: str, on: str = "2014-08-31") -> DataFrame:
    return balances.balance_histogram(read_ledger(spark, data_dir), on)


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.continuity_breaks(read_ledger(spark, data_dir))


def full_redemption_events(spark: SparkSession, data_dir: str, share: float = 0.9,
                           min_amount: int = 100000) -> DataFrame:
    return balances.full_redemption_events(read_ledger(spark, data_dir), share, min_amount)


def ledger_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validation_summary(read_ledger(spark, data_dir))


def ledger_identity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.identity_breaks(read_ledger(spark, data_dir))


def daily_flow_with_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_flow_with_yield(read_ledger(spark, data_dir), read_yield(spark, data_dir),
                                       read_rates(spark, data_dir))


def rates_calendar_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rates_calendar_filled(read_rates(spark, data_dir))


def rate_curve_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_curve_monthly(read_rates(spark, data_dir))


def yield_credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.yield_credit_check(read_ledger(spark, data_dir), read_yield(spark, data_dir))


def user_yield_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.user_yield_income(read_ledger(spark, data_dir), read_yield(spark, data_dir))


def flow_rate_correlation(spark: SparkSession, data_dir: str, start: str = "2013-09-01",
                          end: str = "2014-08-31") -> DataFrame:
    return rates.flow_rate_correlation(read_ledger(spark, data_dir), read_yield(spark, data_dir),
                                       read_rates(spark, data_dir), start, end)


def top_users_overall(spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END,
                      n: int = 100) -> DataFrame:
    return cities.top_users_overall(read_ledger(spark, data_dir), start, end, n)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(read_ledger(spark, data_dir))


def approx_city_flow_quantiles(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                               end: str = MONTH_END) -> DataFrame:
    return approx.approx_city_flow_quantiles(read_ledger(spark, data_dir), read_profile(spark, data_dir),
                                             start, end)


def frequent_users_approx(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    return approx.frequent_users(read_ledger(spark, data_dir), support)


def user_flow_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return segments.segment_users(read_ledger(spark, data_dir), k)


def money_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.money_holding_time(read_ledger(spark, data_dir))


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.average_daily_balance(read_ledger(spark, data_dir))


def balance_gap_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.balance_gap_breaks(read_ledger(spark, data_dir), read_yield(spark, data_dir))


def daily_flow_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.totals_as_known(read_ledger(spark, data_dir))


def monthly_user_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_user_movement(read_ledger(spark, data_dir))
