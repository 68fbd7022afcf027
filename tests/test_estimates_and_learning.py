"""Estimates, samples and learned helpers: bounds, repeatability, held-out accuracy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from spendcat.operators.approx import approx_quantiles_by, stratified_sample, top_vendors_by_rows
from spendcat.operators.learning import amount_anomalies, category_accuracy, fit_category_models
from spendcat.plans import analytics, learning
from spendcat.plans.core import categorized_table


def test_quantiles_within_rank_bound(spark):
    values = [(f"g{i % 3}", float((i * 7919) % 1000)) for i in range(3000)] + [("g0", None)]
    df = spark.createDataFrame(values, "g string, federal_action_obligation double")
    out = {r["g"]: r for r in approx_quantiles_by(df, "g", "federal_action_obligation").collect()}
    for g, r in out.items():
        xs = sorted(v for k, v in values if k == g and v is not None)
        n = len(xs)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_sample_is_repeatable_and_near_one_percent(spark):
    df = spark.range(200_000).select(
        F.col("id").cast("string").alias("contract_transaction_unique_key"),
        (F.col("id") % 4).cast("string").alias("v2_level_2_category"),
    )
    a = stratified_sample(df, 0.01, 7, df.columns)
    b = stratified_sample(df.repartition(13), 0.01, 7, df.columns)
    assert sorted(a.collect()) == sorted(b.collect())
    for g, n in a.groupBy("v2_level_2_category").count().collect():
        assert abs(n - 500) <= 3 * math.sqrt(0.0099 * 50_000) + 1


def test_copies_are_sampled_independently(spark):
    copies = spark.range(20_000).select("id", F.lit("same").alias("v2_level_2_category"))
    kept = stratified_sample(copies, 0.01, 7, ["v2_level_2_category"], row_id=["id"]).count()
    assert abs(kept - 200) <= 3 * math.sqrt(0.0099 * 20_000) + 1


def test_review_sample_holds_categorized_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sample, rows = analytics.stratified_review_sample_job(spark, d), categorized_table(spark, d)
    assert sorted(map(str, sample.collect())) == sorted(map(str, sample.collect()))
    assert sample.exceptAll(rows.select(*sample.columns)).count() == 0
    n = rows.count()
    assert abs(sample.count() - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_top_vendors_exact_counts(spark):
    rows = [(f"v{i % 30}",) for i in range(1000)] + [(None,)] * 50 + [("v0",)] * 40
    df = spark.createDataFrame(rows, "recipient_name string")
    got = top_vendors_by_rows(df, 20).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert got[0]["recipient_name"] == "v0" and got[0]["est_rows"] == 74


def test_classifier_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from spendcat.operators.prepare import join_taxonomy, valid_transactions
    from spendcat.sources.tables import read_table

    rows = join_taxonomy(valid_transactions(read_table(spark, d, "spend_archive")), read_table(spark, d, "category_taxonomy"))
    mapped = rows.filter(F.col("psc_code").isNotNull())
    train, test = mapped.randomSplit([0.8, 0.2], seed=11)
    acc = category_accuracy(fit_category_models(train), test).first()
    assert acc["level_1_accuracy"] > 0.8


def test_learning_jobs_run(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert learning.exclusion_keyword_mining_job(spark, d).count() > 0
    scores = learning.obligation_anomaly_scores_job(spark, d)
    assert scores.filter(F.col("score") < 0).count() == 0
    sugg = learning.psc_category_suggestion_job(spark, d)
    assert sugg.filter(F.col("rank") == 1).count() == sugg.select("product_or_service_code").distinct().count()


def test_anomaly_flags_outlier(spark):
    rows = [(f"k{i}", "A", 100.0 + (i % 5)) for i in range(50)] + [("big", "A", 1e7)]
    df = spark.createDataFrame(rows, "contract_transaction_unique_key string, product_or_service_code string, federal_action_obligation double")
    flagged = [r["contract_transaction_unique_key"] for r in amount_anomalies(df).filter("is_anomaly").collect()]
    assert flagged == ["big"]


@pytest.mark.parametrize("job", [analytics.approx_distinct_vendors_by_level2_job, analytics.vendor_name_resolution_job])
def test_analytic_jobs_run(spark, data_root, job):
    assert job(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_approx_distinct_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r[0]: r[1] for r in analytics.approx_distinct_vendors_by_level2_job(spark, d).collect()}
    exact = {r[0]: r[1] for r in categorized_table(spark, d).groupBy("v2_level_2_category").agg(
        F.countDistinct("recipient_name")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 20 else 0.1 * n)
