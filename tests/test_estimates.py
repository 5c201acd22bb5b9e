"""Approximate and learned results checked against exact brute-force answers."""

import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tallyloom.plans import analytics, models
from tallyloom.plans.gold import SalesStar
from tallyloom.sources.tables import overwrite_table

from . import compare


@pytest.fixture(scope="module")
def star(spark):
    return SalesStar.from_dir(spark, compare.data_dir("odd"))


def within(estimate, exact):
    return estimate == exact if exact < 10 else abs(estimate - exact) <= 0.05 * exact


def test_approx_customers_by_state(star):
    est = {r["state"]: r["approx_customers"] for r in analytics.approx_customers_by_state_frame(star).collect()}
    facts = star.orders_fact.join(star.dim_customer.select("customer_id", "state"), "customer_id")
    exact = {r["state"]: r["n"] for r in facts.groupBy("state").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_approx_distinct_products_by_rep(star):
    est = {r["salesrep"]: r["approx_products"] for r in analytics.approx_distinct_products_by_rep_frame(star).collect()}
    facts = star.orders_fact.join(star.dim_sales_rep, "sales_rep_key")
    exact = {r["salesrep"]: r["n"] for r in facts.groupBy("salesrep").agg(F.countDistinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_deal_size_quantiles_positions(star):
    got = {r["state"]: r for r in analytics.deal_size_quantiles_frame(star).collect()}
    facts = star.orders_fact.where(F.col("order_amt").isNotNull()).join(star.dim_customer.select("customer_id", "state"), "customer_id")
    groups = {}
    for r in facts.select("state", "order_amt").collect():
        groups.setdefault(r["state"], []).append(r["order_amt"])
    assert got.keys() == groups.keys()
    for state, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[state]["orders"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "median_amount"), (0.9, "p90_amount")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == got[state][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_kmeans_result_is_a_fixed_point(star):
    rows = models.customer_segments_frame(star).collect()
    segments = {}
    for r in rows:
        segments.setdefault(r["segment"], []).append(r)
    assert sorted(segments) == [1, 2, 3, 4]
    centroids = {}
    for s, members in segments.items():
        mean_r = sum(m["log_revenue"] for m in members) / len(members)
        mean_o = sum(m["log_orders"] for m in members) / len(members)
        assert abs(members[0]["centroid_revenue"] - mean_r) < 1e-9 and abs(members[0]["centroid_orders"] - mean_o) < 1e-9
        centroids[s] = (mean_r, mean_o)
    assert [centroids[s][0] for s in sorted(centroids)] == sorted(c[0] for c in centroids.values())
    for r in rows:
        d = {s: (r["log_revenue"] - c[0]) ** 2 + (r["log_orders"] - c[1]) ** 2 for s, c in centroids.items()}
        assert d[r["segment"]] <= min(d.values()) + 1e-9
    assert len(rows) == star.orders_fact.join(star.dim_customer, "customer_id").select("customer_id").distinct().count()


def test_win_model_is_held_out_accurate_and_calibrated(star):
    pdf = models.win_probabilities_frame(star).toPandas()
    assert len(pdf) == star.opportunities_fact.count()
    assert pdf.win_probability.between(0, 1).all()
    assert (pdf.groupby("opportunity_id").win_probability.nunique() == 1).all()
    lab = pdf[pdf.label.notna()]
    ranks = lab.win_probability.rank()
    n1, n0 = (lab.label == 1).sum(), (lab.label == 0).sum()
    auc = (ranks[lab.label == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.65
    assert abs(lab.win_probability.mean() - lab.label.mean()) <= 0.05


def test_fitted_model_scores_rows_after_an_observed_write(spark, scratch):
    rows = [(Vectors.dense([x / 10]), float(x > 5)) for x in range(10)]
    data = spark.createDataFrame(rows, ["features", "label"])
    assert overwrite_table(data.select("label"), f"{scratch}/labels") == 10
    model = models._stored(LogisticRegression().fit(data), f"{scratch}/model")
    scored = model.transform(data).select("label", "prediction").collect()
    assert [r.prediction for r in scored] == [r.label for r in scored]


def test_win_model_folds_keep_an_id_together(star):
    data = models.opportunity_training_frame(star)
    assert data.groupBy("opportunity_id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
