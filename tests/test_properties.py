"""Approximations within their promised bounds, the model against the rule score,
exact order statistics on a skewed input, and plan shape checks."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.functions.order_stats import exact_quantiles
from payscope.jobs import features as fjobs
from payscope.jobs.common import enriched, loaded
from payscope.operators import features as fe
from payscope.plans.model import held_out_auc, model_rows, train_and_score
from tests.helpers import assert_same_rows, find_job


def _rank_ok(values, got, target, n):
    """``got`` is one of ``values`` and some position of it lies within 0.01 n of ``target``."""
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(positions) and any(abs(p - target) <= 0.01 * n for p in positions)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    df = fjobs.approx_amount_quartiles(spark, sf001)
    amounts = {}
    for r in enriched(spark, sf001).filter("approved_flag = 1").select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(r.amount)
    for row in df.collect():
        vals = amounts[row.currency]
        n = len(vals)
        assert row.approved_rows == n
        seq = [row.q25, row.median, row.q75, row.p95, row.p99]
        assert seq == sorted(seq)
        for p, got in zip([0.25, 0.5, 0.75, 0.95, 0.99], seq):
            assert _rank_ok(vals, got, p * n, n) or n < 100


def test_approx_industry_median_within_rank_bound(spark, sf001):
    df = fjobs.approx_industry_median(spark, sf001)
    groups = {}
    for r in df.select("industry", "amount", "industry_median", "amount_outlier").collect():
        groups.setdefault(r.industry, []).append(r)
    for rows in groups.values():
        medians = {r.industry_median for r in rows}
        assert len(medians) == 1
        med = medians.pop()
        n = len(rows)
        assert _rank_ok([float(r.amount) for r in rows], med, (n + 1) / 2, n) or n < 100
        assert all(r.amount_outlier == int(float(r.amount) > 3 * med) for r in rows)


def test_exact_quantiles_on_a_dominant_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i % 5}", float(rnd.randint(0, 50))) for i in range(200)]
    rows += [(None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.n, r.q25, r.median) for r in
           exact_quantiles(df, ["g"], "v", {"q25": 0.25, "median": 0.5}).collect()}
    for key in {r[0] for r in rows}:
        vals = np.array([v for g, v in rows if g == key])
        assert got[key][0] == len(vals)
        assert got[key][1] == pytest.approx(np.quantile(vals, 0.25))
        assert got[key][2] == pytest.approx(np.quantile(vals, 0.5))


def test_fraud_model_beats_rule_score_margin(spark, sf001):
    lt = loaded(spark, sf001)
    e, feats = enriched(spark, sf001), fe.feature_table(lt)
    scored = train_and_score(e, feats)
    rows = model_rows(e, feats).filter(~F.col("is_train"))
    assert scored.count() == rows.count()
    joined = scored.join(rows.select("payment_id", "label", "rule_risk_score"), "payment_id")
    assert joined.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)) \
        .count() == 0
    auc = held_out_auc(joined)
    assert auc["model_auc"] >= auc["rule_auc"] - 0.02


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["currency_performance", "merchant_performance",
                                  "payment_velocity", "risk_scoring", "validate_payments",
                                  "quarantine_payment_lines", "amount_outliers"])
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(find_job(name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_velocity_window_is_split_by_time_bucket(spark, sf001):
    plan = _plan(fjobs.payment_velocity(spark, sf001))
    assert "_part" in plan and "Window" in plan


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_raw_checks_read_only_their_columns(spark, sf001):
    formatted = _formatted(spark, find_job("time_range_check")(spark, sf001))
    assert "ReadSchema: struct<transaction_timestamp:timestamp_ntz>" in formatted


def test_reports_over_written_star_schema_prune_and_push(spark, sf001, tmp_path):
    from payscope.operators.enrich import enriched_payments
    from payscope.plans import reports
    from payscope.sources.loader import load_star_schema
    from payscope.sources.star import read_loaded
    from payscope.sources.tables import Tables

    star = str(tmp_path / "star")
    load_star_schema(Tables(spark, sf001), star, database=None).collect()
    e = enriched_payments(read_loaded(spark, star))
    detail = reports.merchant_monthly_detail(e, merchant_id="M00000000")
    formatted = _formatted(spark, detail)
    assert "PushedFilters: [IsNotNull(merchant_id), EqualTo(merchant_id,M00000000)" in formatted
    payments_schema = [line for line in formatted.splitlines()
                       if line.startswith("ReadSchema: struct<payment_id")][0]
    assert "refund_status" not in payments_schema and "card_network" not in payments_schema
    want = find_job("merchant_monthly_detail")(spark, sf001)
    assert_same_rows(detail.collect(), want.collect())


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_salted_dimension_joins_change_nothing(spark, sf001):
    from dataclasses import replace

    from payscope.functions.skew import hot_keys
    from payscope.operators.enrich import analysis_table, enriched_payments
    from payscope.plans import reports

    lt = loaded(spark, sf001)
    salted = replace(lt, force_salting=True)
    assert "M00000000" in hot_keys(lt.key_source, "merchant_id")
    plain_e, salted_e = enriched_payments(lt), enriched_payments(salted)
    plan = salted_e._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert_same_rows(reports.merchant_performance(salted_e).collect(),
                     reports.merchant_performance(plain_e).collect())
    assert salted_e.count() == plain_e.count()
    assert_same_rows(analysis_table(salted).collect(), analysis_table(lt).collect())
    feats = fe.feature_table(salted)
    assert_same_rows(fe.risk_scoring(feats).collect(),
                     fe.risk_scoring(fe.feature_table(lt)).collect())


def test_salted_lookups_in_checks_change_nothing(spark):
    from payscope.functions.skew import salted_join
    from tests.factories import frame

    # made-up payments: one hot merchant and one unknown merchant
    p = frame(spark, "payments", [dict(payment_id=f"P{i:03d}",
                                       merchant_id="HOT" if i % 3 else f"M{i % 7}")
                                  for i in range(120)] + [dict(payment_id="X", merchant_id="NONE")])
    m = frame(spark, "merchants", [dict(merchant_id="HOT")] +
              [dict(merchant_id=f"M{i}") for i in range(7)]).select("merchant_id", "industry")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = p.join(m, "merchant_id", how)
        salted = salted_join(p, m, "merchant_id", ["HOT"], how, salts=5)
        assert_same_rows(salted.select(*plain.columns).collect(), plain.collect())


def test_large_dimensions_take_the_salted_path(spark, sf001):
    from payscope.operators.enrich import enriched_payments
    from payscope.plans import reports

    want = reports.currency_performance(enriched_payments(loaded(spark, sf001))).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lt = loaded(spark, sf001)
        e = enriched_payments(lt)
        assert "_salt" in e._jdf.queryExecution().optimizedPlan().toString()
        assert "M00000000" in lt._hot["merchant_id"]
        assert_same_rows(reports.currency_performance(e).collect(), want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
