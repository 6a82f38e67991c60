"""Reports over neighbouring trades and trader segments, on rows worked out by hand."""

from datetime import datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest

from tradelake.operators import analytics, segments, surveillance
from tradelake.schema import BRONZE_SCHEMA

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def _trades(spark, rows):
    """rows: (id, seconds after noon, exchange, price, operation, name, symbol), all made up for the test."""
    return spark.createDataFrame([(i, name, symbol, None if at is None else NOON + timedelta(seconds=at), exchange, "USD", float(price), side)
                                  for i, at, exchange, price, side, name, symbol in rows], BRONZE_SCHEMA)


def test_best_execution_takes_the_latest_rival_and_its_best_price(spark):
    rows = [("a", 0, "X", 10, "sale", "n", "S"), ("b", 590, "X", 11, "sale", "n", "S"), ("c", 600, "Y", 12, "purchase", "n", "S"),
            ("d", 600, "Z", 14, "purchase", "n", "S"), ("e", 601, "x", 10, "purchase", "n", "S"), ("f", 601, "X", 13, "sale", "n", "S"),
            ("f", 601, "X", 13, "sale", "n", "S"), ("g", 1201, "X", 9, "sale", "n", "S"), ("h", 1802, "Y", 9, "sale", "n", "S"),
            ("i", 602, "Y", 1, "sale", "n", "T"), ("j", None, "Y", 1, "sale", "n", "S"), ("k", 603, "Y", 0, "sale", "n", "S")]
    got = sorted((r.operation_id, int((r.other_time.replace(tzinfo=timezone.utc) - NOON).total_seconds()), r.other_price, round(r.cost, 4))
                 for r in surveillance.best_execution(_trades(spark, rows)).collect())
    # g sees X's own trades at 601 and, before them, Y and Z at 600, which are 601 seconds old: too old.
    assert got == [("c", 590, 11.0, 0.0909), ("d", 590, 11.0, 0.2727), ("e", 600, 12.0, -0.1667),
                   ("f", 600, 14.0, 0.0714), ("f", 600, 14.0, 0.0714)]


def test_reversals_need_the_immediate_predecessor(spark):
    rows = [("a", 0, "X", 1, "sale", "n", "S"), ("b", 600, "Y", 2, "purchase", "n", "S"), ("c", 601, "Y", 3, "purchase", "n", "S"),
            ("d", 602, "Y", 4, "sale", "m", "S"), ("e", 1202, "Y", 5, "sale", "n", "S"), ("f", 1203, "Y", 6, "purchase", "n", "S")]
    got = sorted(tuple(r)[2::4] + (r.previous_operation_id, r.gap_seconds) for r in surveillance.quick_reversals(_trades(spark, rows)).collect())
    assert [(r[0], *r[-2:]) for r in got] == [("b", "a", 600), ("f", "e", 1)]


def test_pairs_count_traders_and_sessions(spark):
    rows = [(f"{n}{s}{day}", day * 86_400, "X", 1, "sale", n, s) for n, s, day in product("abc", "PQ", (0, 1))]
    rows += [("z", 0, "X", 1, "sale", "a", "R"), ("z", 0, "X", 1, "sale", "a", None), ("y", 0, "X", 1, "sale", "d", "P")]
    sessions = analytics.session_trades(_trades(spark, rows))
    got = [tuple(r) for r in surveillance.traded_together(sessions, 3).collect()]
    assert got == [("P", "Q", 3, 6, pytest.approx(6 * 7 / 7 / 6))]


@pytest.mark.parametrize("per_part", [1, 40, 10_000])
def test_pairs_of_a_busy_trader_are_counted_once_and_not_shuffled(spark, monkeypatch, per_part):
    monkeypatch.setattr(surveillance, "PAIRS_PER_PART", per_part)
    held = [(name, day, f"S{n}") for name in "ab" for day in (0, 1) for n in range(12) if (n + day) % 5]
    found = surveillance.traded_together(spark.createDataFrame(held, "person_name string, session long, symbol string"), 2)
    expected = {}
    for (name, day, one), (other_name, other_day, two) in product(held, held):
        if (name, day) == (other_name, other_day) and one < two:
            expected[one, two] = expected.get((one, two), 0) + 1
    assert {(r.symbol_a, r.symbol_b): r.n_sessions for r in found.collect()} == expected
    assert {r.n_traders for r in found.collect()} == {2}
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(" in line]
    assert not any("person_name" in line and "b#" in line.split("hashpartitioning(")[1].split(")")[0] for line in shuffles)


def test_segments_are_close_to_the_best_split(spark):
    rng = np.random.default_rng(2)
    people = [(f"p{i}", int(rng.integers(1, 50)), float(rng.random()), float(rng.lognormal())) for i in range(10)]
    profiles = spark.createDataFrame(people, "person_name string, n_trades long, purchase_share double, mean_price double")
    segment = {r.person_name: r.segment for r in segments.segment_traders(profiles, 3).collect()}
    points = np.array([(np.log(n), share, np.log(price)) for _, n, share, price in people])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def spread(labels):
        return sum(((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum() for k in np.unique(labels))

    best = min(spread(np.array([0, *labels])) for labels in product(range(3), repeat=9))
    assert spread(np.array([segment[name] for name, *_ in people])) <= 1.25 * best
    alike = profiles.selectExpr("person_name", "5L AS n_trades", "0.5D AS purchase_share", "2D AS mean_price")
    assert segments.segment_traders(alike, 3).count() == 10
    assert segments.segment_traders(alike.limit(0)).count() == 0
