"""Reports over neighbouring trades: execution quality, reversals, and what is traded together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.schema import PURCHASE


def _slice(seconds: int) -> Column:
    """The number of the time slice, ``seconds`` long, that holds a trade."""
    return F.floor(F.unix_micros("timestamp") / (seconds * 1_000_000))


def best_execution(routed: DataFrame, max_age_seconds: int = 600) -> DataFrame:
    """Each trade against the last price of its symbol on another exchange, at most ``max_age_seconds`` earlier.

    Trades without symbol, exchange or time, or with a price of 0 or less, are left out. Exchanges that differ in
    letter case only are one. Of several rival prices at the latest time, the best for the trade's side counts. ``cost`` is positive where the
    trade did worse than that.

    This is an as-of join without a join of trades with trades. Quotes are first reduced to one row per symbol and
    instant, and a window over each slice of time and the one before it finds the last instant that another exchange took
    part in. A busy symbol is thus split into its slices, each with at most one row an instant.
    """
    trades = routed.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull() & F.col("timestamp").isNotNull()
                          & (F.col("price") > 0)).withColumn("venue", F.lower("exchange"))
    quotes = trades.groupBy("symbol", "timestamp", "venue").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    instants = quotes.groupBy("symbol", "timestamp").agg(
        F.collect_list(F.struct("venue", "low", "high")).alias("quotes"),
        F.when(F.min("venue") == F.max("venue"), F.min("venue")).alias("only"))
    current = _slice(max_age_seconds)
    spread = instants.select("*", current.alias("home"), F.explode(F.array(current, current + 1)).alias("slice"))
    in_order = Window.partitionBy("symbol", "slice").orderBy("timestamp")
    last = F.lag(F.struct("timestamp", "quotes", "only"))
    # The instant before the current run of instants that one and the same exchange has to itself.
    marked = spread.withColumns({"previous": last.over(in_order)})
    starts = F.when(~F.col("only").eqNullSafe(F.col("previous.only")) | F.col("only").isNull(),
                    F.struct(F.col("previous.timestamp").alias("timestamp"), F.col("previous.quotes").alias("quotes")))
    runs = marked.withColumn("before_run", F.last(starts, ignorenulls=True).over(in_order))
    seen = runs.withColumn("before_last_run", F.lag("before_run").over(in_order)).where("slice = home").select(
        "symbol", "timestamp", "previous", "before_last_run")
    found = trades.join(seen, ["symbol", "timestamp"])
    rival = F.when(F.col("previous.only").eqNullSafe(F.col("venue")), F.col("before_last_run")).otherwise(
        F.struct(F.col("previous.timestamp").alias("timestamp"), F.col("previous.quotes").alias("quotes")))
    others = F.filter("rival.quotes", lambda q: q["venue"] != F.col("venue"))
    is_purchase = F.col("operation") == PURCHASE
    priced = found.withColumn("rival", rival).where(
        F.unix_micros("timestamp") - F.unix_micros("rival.timestamp") <= max_age_seconds * 1_000_000).select(
        "operation_id", "symbol", "exchange", "operation", "timestamp", "price", F.col("rival.timestamp").alias("other_time"),
        F.when(is_purchase, F.array_min(F.transform(others, lambda q: q["low"])))
        .otherwise(F.array_max(F.transform(others, lambda q: q["high"]))).alias("other_price"))
    worse = (F.col("price") - F.col("other_price")) / F.col("other_price")
    return priced.withColumn("cost", F.when(is_purchase, worse).otherwise(-worse))


def quick_reversals(routed: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Trades that reverse the same trader's previous trade in the same symbol within ``max_gap_seconds``.

    Only neighbours at most that far apart matter, so a trader's history is cut into slices of time. Each
    slice also sees the one before it, and a very active trader is spread over many tasks.
    """
    trades = routed.where(F.col("person_name").isNotNull() & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    home = _slice(max_gap_seconds)
    spread = trades.select("person_name", "symbol", "operation_id", "operation", "timestamp", "price", home.alias("home"),
                           F.explode(F.array(home, home + 1)).alias("slice"))
    order = Window.partitionBy("person_name", "symbol", "slice").orderBy(
        "timestamp", *(F.asc_nulls_last(c) for c in ("operation_id", "operation", "price")))
    previous = F.lag(F.struct("operation_id", "operation", "price", "timestamp")).over(order)
    gap = F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")
    return spread.withColumn("previous", previous).where(
        (F.col("slice") == F.col("home")) & (F.col("operation") != F.col("previous.operation"))
        & (gap <= max_gap_seconds * 1_000_000)).select(
        "person_name", "symbol", "operation_id", "operation", "timestamp", "price",
        F.col("previous.operation_id").alias("previous_operation_id"), F.col("previous.price").alias("previous_price"),
        F.floor(gap / 1_000_000).cast("long").alias("gap_seconds"))


PAIRS_PER_PART = 2_000_000


def traded_together(session_trades: DataFrame, min_traders: int = 5) -> DataFrame:
    """Pairs of symbols that at least ``min_traders`` traders each hold in one session, with their lift.

    ``session_trades`` has ``person_name``, ``session`` and ``symbol``. ``lift`` compares the sessions that hold both symbols with
    what chance would give. A symbol that too few traders trade can't be part of a frequent pair and is left out before pairs
    are made. All sessions of a trader are paired in one place, so that only counts per pair are shuffled. The symbols of a
    trader with very many pairs are cut into blocks, and each two blocks are paired apart, so no trader fills a task.
    """
    held = session_trades.select("person_name", "session", "symbol").distinct()
    total = held.select("person_name", "session").distinct().agg(F.count("*").alias("all_sessions"))
    per_symbol = (held.where("symbol IS NOT NULL").groupBy("symbol", "person_name").agg(F.count("*").alias("n"))
                  .groupBy("symbol").agg(F.sum("n").alias("sessions"), F.count("*").alias("traders"))
                  .where(F.col("traders") >= min_traders).select("symbol", "sessions"))
    # One row for each symbol. Numbers keep the symbols' order and are shorter.
    numbered = per_symbol.withColumn("code", F.row_number().over(Window.orderBy("symbol")))
    frequent = held.join(numbered.select("symbol", "code"), "symbol").select("person_name", "session", "code")
    blocks = (frequent.groupBy("person_name", "session").agg(F.count("*").alias("n")).groupBy("person_name")
              .agg(F.ceil(F.sqrt(F.sum(F.col("n") * F.col("n")) / PAIRS_PER_PART)).cast("int").alias("blocks")))
    own, other = F.col("code") % F.col("blocks"), F.col("other")
    parts = (frequent.join(blocks, "person_name").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("person_name", "session", "code", "blocks", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
             .repartition("person_name", "low", "high"))
    sessions = parts.groupBy("person_name", "low", "high", "session", "blocks").agg(F.collect_list("code").alias("codes"))
    # Two symbols of one block meet only where the block is paired with itself.
    partners = F.filter("codes", lambda code: (code > F.col("a")) & (
        (F.col("low") == F.col("high")) | (code % F.col("blocks") != F.col("a") % F.col("blocks"))))
    pairs = (sessions.withColumn("a", F.explode("codes")).select("person_name", "low", "high", "a", F.explode(partners).alias("b"))
             .groupBy("person_name", "low", "high", "a", "b").agg(F.count("*").alias("n"))
             .groupBy("a", "b").agg(F.count("*").alias("n_traders"), F.sum("n").alias("n_sessions"))
             .where(F.col("n_traders") >= min_traders))
    for side in ("a", "b"):
        pairs = pairs.join(numbered.select(F.col("code").alias(side), F.col("symbol").alias(f"symbol_{side}"),
                                           F.col("sessions").alias(f"sessions_{side}")), side)
    # The total is a single row.
    return pairs.crossJoin(F.broadcast(total)).select(
        "symbol_a", "symbol_b", "n_traders", "n_sessions",
        (F.col("n_sessions") * F.col("all_sessions") / F.col("sessions_a") / F.col("sessions_b")).alias("lift"))
