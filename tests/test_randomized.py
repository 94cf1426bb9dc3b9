"""Randomized comparisons with plain-Python brute force (all rows generated here)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from payscope.functions.measures import pct, rounded_ratio
from payscope.functions.order_stats import ordered_positions
from payscope.operators.features import payment_velocity


def test_velocity_matches_brute_force(spark):
    rnd = random.Random(11)
    start = dt.datetime(2025, 3, 1, 0, 0, 0)
    rows = []
    for i in range(1500):
        customer = "HOT" if rnd.random() < 0.3 else f"C{rnd.randint(0, 30)}"
        # clustered times with many exact ties and values on hour edges
        t = start + dt.timedelta(seconds=rnd.choice([0, 3599, 3600, 3601, 7200])
                                 + 60 * rnd.randint(0, 300))
        rows.append((f"P{i:05d}", customer, t))
    rows += rows[:50]  # exact repeats count once
    df = spark.createDataFrame(rows, "payment_id string, customer_id string, "
                                     "transaction_timestamp timestamp_ntz").repartition(5)
    got = {r.payment_id: r.velocity_1h for r in payment_velocity(df).collect()}
    triples = sorted(set(rows))
    hour = dt.timedelta(hours=1)
    for pid, cust, t in triples:
        want = sum(1 for p2, c2, t2 in triples
                   if c2 == cust and (t - hour <= t2 < t or (t2 == t and p2 <= pid)))
        assert got[pid] == want, pid


def test_rates_match_decimal_rounding(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**7, 10**9), rnd.randint(1, 10**9)) for _ in range(3000)]
    pairs += [(1, 8), (-1, 8), (5, 200), (-5, 200), (1, 3), (2, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", pct(F.col("n"), F.col("d")).alias("p"),
                    rounded_ratio(F.col("n"), F.col("d"), 3).alias("r")).collect()
    for row in got:
        exact = Decimal(row.n) * 100 / Decimal(row.d)
        want = float(abs(exact).quantize(Decimal("0.01"), ROUND_HALF_UP).copy_sign(exact))
        assert row.p == want, (row.n, row.d)
        exact3 = Decimal(row.n) / Decimal(row.d)
        want3 = float(abs(exact3).quantize(Decimal("0.001"), ROUND_HALF_UP).copy_sign(exact3))
        assert row.r == want3, (row.n, row.d)


def test_positions_are_gap_free_on_unbalanced_keys(spark):
    rnd = random.Random(3)
    rows = [(("big" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, i long").repartition(9)
    placed = ordered_positions(df, ["g", "i"]).select("g", "i", "_before").collect()
    order = sorted(rows)
    want = {key: pos for pos, key in enumerate(order)}
    assert len(placed) == len(rows)
    assert all(want[(r.g, r.i)] == r._before for r in placed)
