"""Trends, patterns and anomalies over routed trades (silver sales plus purchases).

Aggregations run with partial (map-side) aggregation, so hot groups such as the busiest
exchange or ticker are reduced before the shuffle. Prices are summed as DOUBLE, their type in
bronze, so extreme values neither fail nor vanish. Dimension and statistics tables are plain joins:
adaptive execution broadcasts them when their real size allows and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.wire import utc_day, utc_hour, utc_window_start
from tradelake.schema import BRONZE_COLUMNS, PURCHASE, SALE


def daily_trend(routed: DataFrame) -> DataFrame:
    """Per exchange, side and UTC day: count, total and mean price, and the mean daily count
    over this group's active days within the seven days ending on the day."""
    daily = (
        routed.where(F.col("timestamp").isNotNull())
        .groupBy("exchange", F.col("operation").alias("side"), utc_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("price").alias("total_price"),
             F.avg("price").alias("mean_price"))
    )
    trailing = (Window.partitionBy("exchange", "side")
                .orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.withColumn("trailing_mean_count", F.avg("n_trades").over(trailing))


def top_symbols(routed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most traded symbols per exchange, ties broken by symbol in binary order."""
    per_symbol = (
        routed.where(F.col("symbol").isNotNull())
        .groupBy("exchange", "symbol")
        .agg(F.count(F.lit(1)).alias("n_trades"),
             F.count_if(F.col("operation") == PURCHASE).alias("n_purchases"),
             F.count_if(F.col("operation") == SALE).alias("n_sales"))
    )
    w = Window.partitionBy("exchange").orderBy(F.desc("n_trades"), F.asc("symbol"))
    return (per_symbol.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("exchange", "rank", "symbol", "n_trades", "n_purchases", "n_sales"))


def exchange_share(routed: DataFrame) -> DataFrame:
    """Per exchange: sales, purchases, and their shares of all sales and purchases.

    A share is NULL when there is nothing to share. Totals are one row, summed from the counts.
    """
    counts = routed.groupBy("exchange").agg(
        F.count_if(F.col("operation") == SALE).alias("n_sales"),
        F.count_if(F.col("operation") == PURCHASE).alias("n_purchases"))
    totals = counts.agg(F.sum("n_sales").alias("sales"), F.sum("n_purchases").alias("purchases"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "exchange", "n_sales", "n_purchases",
        F.try_divide("n_sales", "sales").alias("sales_share"),
        F.try_divide("n_purchases", "purchases").alias("purchases_share"))


def symbol_price_stats(routed: DataFrame) -> DataFrame:
    """Per symbol: trade count, mean and sample standard deviation of price."""
    return (
        routed.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
             F.stddev_samp("price").alias("stddev_price"))
    )


def price_outliers(routed: DataFrame, z: float = 3.0) -> DataFrame:
    """Trades more than ``z`` sample standard deviations from their symbol's mean price."""
    stats = symbol_price_stats(routed).where(F.col("stddev_price") > 0)
    trades = routed.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    joined = trades.join(stats, "symbol")
    return joined.where(
        F.abs(F.col("price") - F.col("mean_price")) > F.lit(z) * F.col("stddev_price")
    ).select(
        "operation_id", "symbol", "price", "mean_price", "stddev_price",
        ((F.col("price") - F.col("mean_price")) / F.col("stddev_price")).alias("z_score"),
    )


def symbol_daily_ohlc(routed: DataFrame) -> DataFrame:
    """Open, high, low, close and count per symbol and UTC day.

    The first and last trade are picked with ``min_by``/``max_by`` over the order (time,
    operation_id with NULL last, price), so this is one aggregation, not a sort per group.
    """
    rows = routed.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("price").isNotNull())
    order = F.struct(F.col("timestamp"), F.col("operation_id").isNull(), F.col("operation_id"),
                     F.col("price"))
    return rows.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_trades"),
    )


def exchange_hourly_activity(routed: DataFrame) -> DataFrame:
    """Per exchange and UTC hour: trades, distinct traders and distinct symbols."""
    return (
        routed.where(F.col("timestamp").isNotNull())
        .groupBy("exchange", utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_trades"),
             F.count_distinct("person_name").alias("n_traders"),
             F.count_distinct("symbol").alias("n_symbols"))
    )


def trade_side_balance(routed: DataFrame) -> DataFrame:
    """Per symbol: purchases, sales and imbalance (purchases - sales) / (purchases + sales)."""
    agg = (routed.where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(F.count_if(F.col("operation") == PURCHASE).alias("n_purchases"),
                F.count_if(F.col("operation") == SALE).alias("n_sales")))
    return agg.withColumn(
        "imbalance",
        (F.col("n_purchases") - F.col("n_sales")) / (F.col("n_purchases") + F.col("n_sales")),
    )


def top_traders(routed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active traders. The top-k is taken per partition and merged
    (``TakeOrderedAndProject``), so no single task ever sees all traders."""
    per_trader = (
        routed.where(F.col("person_name").isNotNull())
        .groupBy("person_name")
        .agg(F.count(F.lit(1)).alias("n_trades"), F.count_distinct("symbol").alias("n_symbols"),
             F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"))
    )
    top = per_trader.orderBy(F.desc("n_trades"), F.asc("person_name")).limit(k)
    w = Window.orderBy(F.desc("n_trades"), F.asc("person_name"))
    return top.select(F.row_number().over(w).alias("rank"), "person_name", "n_trades",
                      "n_symbols", "total_price")


def ordinal_positions(rows: DataFrame, key: str, order: list[Column], chunk: Column) -> DataFrame:
    """Number each key's rows 0, 1, 2, ... in ``order`` without a window over the whole key.

    ``chunk`` must be monotone in ``order`` (for example the minute of the time ordered on).
    Rows are numbered inside each (key, chunk); each chunk's offset is the running count of the
    key's earlier chunks, taken over the small per-(key, chunk) count table. A hot key is thus
    spread over its chunks instead of landing in one task.
    """
    with_chunk = rows.withColumn("_chunk", chunk)
    counts = with_chunk.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy(key, "_chunk").orderBy(*order)
    numbered = with_chunk.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(offsets, [key, "_chunk"])
            .withColumn("_pos", F.col("_offset") + F.col("_rn"))
            .drop("_chunk", "_rn", "_offset"))


def price_moving_average(routed: DataFrame, n: int = 20) -> DataFrame:
    """Per trade: mean of the non-NULL prices of this trade and the ``n - 1`` before it in
    its symbol's order (time, operation_id NULL last, price NULL last).

    Trades are numbered per symbol (:func:`ordinal_positions`) and cut into blocks of ``n``;
    each trade is also copied into the next block, so a block holds every trade its own rows'
    windows need. The moving window then runs per (symbol, block), at most ``2n`` rows, which
    keeps a hot ticker from becoming one task while giving exactly the per-symbol result.
    """
    rows = routed.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()).select(
        "operation_id", "symbol", "timestamp", "price")
    order = [F.col("timestamp"), F.col("operation_id").asc_nulls_last(),
             F.col("price").asc_nulls_last()]
    numbered = ordinal_positions(rows, "symbol", order, utc_window_start("timestamp", 60))
    block = F.floor(F.col("_pos") / n)
    copies = numbered.select("*", F.explode(F.array(block, block + 1)).alias("_block"))
    w = Window.partitionBy("symbol", "_block").orderBy("_pos").rowsBetween(-(n - 1), 0)
    return (copies.withColumn("moving_avg", F.avg("price").over(w))
            .where(F.col("_block") == F.floor(F.col("_pos") / n))
            .select("operation_id", "symbol", "timestamp", "price", "moving_avg"))


def session_trades(routed: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Each trade's ``session`` number within its trader: a new one starts after more than ``gap_seconds`` of quiet.

    Columns: ``person_name``, ``session``, ``timestamp`` and ``symbol``. Trades without trader or time are left out.

    Trades are numbered per trader (:func:`ordinal_positions`); each trade meets its
    predecessor through an equi-join on (trader, position - 1), whose keys are unique, so a
    very active trader does not become one task. Session numbers are running counts of session
    starts, summed per (trader, minute) and then across minutes.
    """
    rows = routed.where(F.col("person_name").isNotNull() & F.col("timestamp").isNotNull()).select(
        "person_name", "timestamp", "symbol")
    chunk = utc_window_start("timestamp", 60)
    numbered = ordinal_positions(rows, "person_name", [F.col("timestamp")], chunk)
    previous = numbered.select("person_name", (F.col("_pos") + 1).alias("_pos"),
                               F.col("timestamp").alias("_prev"))
    flagged = numbered.join(previous, ["person_name", "_pos"], "left").withColumn(
        "_starts",
        F.when(F.col("_prev").isNull() | ((F.unix_micros("timestamp") - F.unix_micros("_prev"))
                                          > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0),
    ).withColumn("_chunk", chunk)
    per_chunk = flagged.groupBy("person_name", "_chunk").agg(F.sum("_starts").alias("_s"))
    earlier = Window.partitionBy("person_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.select("person_name", "_chunk",
                               F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("person_name", "_chunk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, 0)
    return flagged.join(offsets, ["person_name", "_chunk"]).select(
        "person_name", (F.col("_base") + F.sum("_starts").over(within)).alias("session"), "timestamp", "symbol")


def trader_sessions(routed: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Start, end, trades and distinct symbols of every session (:func:`session_trades`)."""
    return session_trades(routed, gap_seconds).groupBy("person_name", "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_trades"), F.count_distinct("symbol").alias("n_symbols"),
    ).drop("session")


def enrich(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Trades with region, country and time zone of their exchange; unmatched rows are kept."""
    dim = regions.select("exchange", "region", "country_code", "time_zone")
    return trades.join(dim, "exchange", "left").select(
        *BRONZE_COLUMNS, "region", "country_code", "time_zone")


def exchange_local_hours(routed: DataFrame, regions: DataFrame) -> DataFrame:
    """Trades per exchange and hour of day in the exchange's own time zone."""
    dim = regions.select("exchange", "time_zone")
    joined = routed.where(F.col("timestamp").isNotNull()).join(dim, "exchange")
    local = F.hour(F.from_utc_timestamp(F.col("timestamp"), F.col("time_zone")))
    return joined.groupBy("exchange", local.cast("int").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("n_trades"))


def gold_by_region(silver_enriched: DataFrame) -> DataFrame:
    """Silver rows per side and region, with the distinct exchanges behind each count."""
    return silver_enriched.groupBy(F.col("operation").alias("side"), "region").agg(
        F.count(F.lit(1)).alias("count_operations"),
        F.count_distinct("exchange").alias("n_exchanges"))


def approx_distinct_traders(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exchange and UTC day: exact trades and a HyperLogLog++ estimate of traders."""
    return (
        routed.where(F.col("timestamp").isNotNull() & F.col("person_name").isNotNull())
        .groupBy("exchange", utc_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_trades"),
             F.approx_count_distinct("person_name", rsd).cast("double").alias("traders_est"))
    )


def approx_price_quantiles(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: price count and approximate median and 95th percentile (actual prices)."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        routed.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
        .select("symbol", "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def heavy_symbols(decoded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols making up at least ``min_share`` of non-corrupt messages that carry a symbol.

    Counting per symbol is a partially aggregated group-by, so the shares are exact and the
    hot ticker is reduced map-side; only symbols at or above the threshold are returned.
    """
    named = decoded.where(~F.col("is_corrupt") & F.col("symbol").isNotNull())
    per_symbol = named.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / named.agg(F.count(F.lit(1))).scalar()
    return per_symbol.select("symbol", share.alias("share_est")).where(F.col("share_est") >= min_share)


def approx_distinct_trades_by_hour(decoded_with_arrival: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per decoded exchange and arrival hour: messages and estimated distinct trades."""
    return (
        decoded_with_arrival.where(~F.col("is_corrupt") & F.col("operation_id").isNotNull())
        .groupBy("exchange", utc_hour("arrived_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_messages"),
             F.approx_count_distinct("operation_id", rsd).cast("double").alias("trades_est"))
    )


def stratified_sample(bronze: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row is kept with probability ``fraction``.

    The decision hashes the seed with the row's content, so it does not depend on partitioning
    or row order, and every exchange (stratum) is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in BRONZE_COLUMNS])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return bronze.where(u < F.lit(fraction)).select(*BRONZE_COLUMNS)


def volume_forecast(trend: DataFrame, forecast_day: Column, history_days: int = 14) -> DataFrame:
    """Trades per exchange and side on ``forecast_day``, from the daily counts before it.

    A least-squares line through the last ``history_days`` days is carried on by one day; the
    forecast is never negative. Days without trades count as 0. ``forecast_day`` and anything after
    it is left out, since a day that still runs would look like a fall. The mean of the last seven
    days is reported alongside.
    """
    n = history_days
    place = F.lit(n + 1) - F.datediff("forecast_day", "day")  # 1 for the oldest day, n for the newest
    dated = trend.withColumn("forecast_day", forecast_day).withColumn("place", place)

    def total(value: Column, since: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("place").between(since, n), value)), F.lit(0)).cast("double")

    sums = dated.groupBy("exchange", "side", "forecast_day").agg(
        total(F.col("n_trades"), 1).alias("trades"),
        total(F.col("n_trades") * F.col("place"), 1).alias("placed"),
        (total(F.col("n_trades"), n - 6) / 7).alias("trailing_mean_count"),
    )
    # Days without trades add nothing to these sums, so the line needs no rows for them.
    slope = (F.col("placed") - F.col("trades") * (n + 1) / 2) / (n * (n * n - 1) / 12)
    forecast = F.col("trades") / n + slope * (n + 1) / 2
    return sums.select("exchange", "side", "forecast_day", "trailing_mean_count", slope.alias("trend_slope"),
                       F.greatest(F.lit(0.0), forecast).alias("forecast_count"))


def price_profile(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Each symbol's normal price: median and median absolute deviation of its history."""
    rows = history.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                         & (F.col("price") > 0))
    med = rows.groupBy("symbol").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        F.count(F.lit(1)).alias("n_history"))
    dev = rows.join(med, "symbol").groupBy("symbol").agg(
        F.percentile_approx(F.abs(F.col("price") - F.col("median_price")), 0.5, accuracy)
        .alias("mad"))
    return med.join(dev, "symbol")


def score_price_anomalies(trades: DataFrame, profile: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each trade's price against its symbol's profile.

    ``robust_z = 0.6745 * (price - median) / MAD``; a trade is anomalous beyond ``threshold``.
    Unlike the mean/standard-deviation rule this is not masked by the outliers themselves.
    Symbols with no history or zero deviation get no score.
    """
    scored = trades.join(profile, "symbol", "left")
    z = F.when(F.col("mad") > 0,
               F.lit(0.6745) * (F.col("price") - F.col("median_price")) / F.col("mad"))
    return scored.select(*trades.columns, "median_price", "mad", "n_history",
                         z.alias("robust_z"),
                         F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"))
