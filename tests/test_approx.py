"""Estimates within their stated error, repeatable samples, and the learned anomaly model."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.functions.wire import utc_day, utc_hour
from tradelake.operators import analytics
from tradelake.plans import analytics as reports
from tradelake.plans import bronze as bronze_plans
from tradelake.plans import feed
from tradelake.schema import BRONZE_SCHEMA


def test_distinct_trader_estimates(spark):
    folder = data_dir("sf0.01")
    est = reports.approx_distinct_traders(spark, folder)
    routed = bronze_plans.routed_trades(spark, folder).where(
        F.col("timestamp").isNotNull() & F.col("person_name").isNotNull())
    exact = routed.groupBy("exchange", utc_day("timestamp").alias("day")).agg(
        F.count_distinct("person_name").alias("exact"))
    rows = est.join(exact, [est.exchange.eqNullSafe(exact.exchange), est.day == exact.day]).collect()
    errors = [abs(r.traders_est - r.exact) / r.exact for r in rows]
    assert errors and max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_trade_estimates_by_hour(spark):
    folder = data_dir("sf0.01")
    est = feed.approx_distinct_trades_by_hour(spark, folder)
    d = feed.decoded_feed(spark, folder).where(~F.col("is_corrupt") & F.col("operation_id").isNotNull())
    exact = d.groupBy("exchange", utc_hour("arrived_at").alias("hour")).agg(
        F.count_distinct("operation_id").alias("exact"))
    rows = est.join(exact, [est.exchange.eqNullSafe(exact.exchange), est.hour == exact.hour]).collect()
    errors = [abs(r.trades_est - r.exact) / r.exact for r in rows]
    assert errors and max(errors) <= 0.20


def test_price_quantiles_are_within_rank_error(spark):
    folder = data_dir("sf0.01")
    est = {r.symbol: r for r in reports.approx_price_quantiles(spark, folder).collect()}
    routed = bronze_plans.routed_trades(spark, folder).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull())
    prices = {}
    for r in routed.select("symbol", "price").collect():
        prices.setdefault(r.symbol, []).append(r.price)
    for symbol, values in prices.items():
        values.sort()
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, est[symbol].p50), (0.95, est[symbol].p95)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            assert lo - tol <= q * n <= hi + 1 + tol, (symbol, q)


def test_heavy_symbols_report_exact_shares(spark):
    folder = data_dir("sf0.01")
    got = {r.symbol: r.share_est for r in feed.approx_heavy_symbols(spark, folder).collect()}
    d = feed.decoded_feed(spark, folder, ()).where(~F.col("is_corrupt") & F.col("symbol").isNotNull())
    counts = {r.symbol: r["count"] for r in d.groupBy("symbol").count().collect()}
    total = sum(counts.values())
    heavy = {s for s, c in counts.items() if c / total >= 0.01}
    assert heavy <= set(got)
    assert all(counts[s] / total >= 0.009 for s in got)


def test_stratified_sample_is_repeatable_and_sized(spark):
    folder = data_dir("sf0.1")
    bronze = bronze_plans.final_bronze(spark, folder)
    a = analytics.stratified_sample(bronze, 0.01, 7)
    b = analytics.stratified_sample(bronze.repartition(5), 0.01, 7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    sizes = {r.exchange: r["count"] for r in a.groupBy("exchange").count().collect()}
    for r in bronze.groupBy("exchange").count().collect():
        n, f = r["count"], 0.01
        assert abs(sizes.get(r.exchange, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_anomaly_model_finds_injected_outliers(spark):
    # Made-up history: two symbols with steady prices, then new trades with planted outliers.
    history = [(f"h{i}", "P", "S1" if i % 2 else "S2", None, "X", "USD",
                (100.0 if i % 2 else 20.0) + (i % 7) * 0.5, "sale") for i in range(400)]
    profile = analytics.price_profile(spark.createDataFrame(history, BRONZE_SCHEMA))
    new = [(f"n{i}", "S1", 100.0 + (i % 5), False) for i in range(40)]
    new += [("x1", "S1", 1000.0, True), ("x2", "S1", 10.0, True), ("x3", "S2", 200.0, True),
            ("x4", "S2", 2.0, True)]
    trades = spark.createDataFrame([(o, s, p) for o, s, p, _ in new],
                                   "operation_id string, symbol string, price double")
    scored = {r.operation_id: r.is_anomaly for r in
              analytics.score_price_anomalies(trades, profile).collect()}
    truth = {o: a for o, _, _, a in new}
    assert scored == truth


def test_forecast_carries_the_line_on_and_leaves_out_the_running_day(spark):
    # Made-up counts: 10, 20 .. 140 trades on 14 days, then a running day with a single trade.
    days = [(date(2025, 3, 1) + timedelta(i), 10 * (i + 1)) for i in range(14)] + [(date(2025, 3, 15), 1)]
    rows = [("X", "sale", day, n) for day, n in days]
    rows += [("Y", "sale", date(2025, 3, 14), 14), ("Z", "sale", date(2024, 1, 1), 5)]
    trend = spark.createDataFrame(rows, "exchange string, side string, day date, n_trades long")
    got = {r.exchange: r for r in analytics.volume_forecast(trend, F.lit(date(2025, 3, 15))).collect()}
    assert {r.forecast_day for r in got.values()} == {date(2025, 3, 15)}
    assert math.isclose(got["X"].forecast_count, 150) and math.isclose(got["X"].trend_slope, 10)
    assert math.isclose(got["X"].trailing_mean_count, 110)
    assert math.isclose(got["Y"].trailing_mean_count, 2) and math.isclose(got["Y"].forecast_count, 4)
    assert got["Z"].forecast_count == 0


def test_all_groups_are_forecast_for_the_same_day(spark):
    rows = reports.trade_volume_forecast(spark, data_dir("sf0.001")).collect()
    assert rows and len({r.forecast_day for r in rows}) == 1
