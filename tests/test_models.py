"""Models: the review-score model beats the mean guess; segments and churn scores are well formed."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.operators import deliveries
from bazaar.plans import analyses
from bazaar.sources.feeds import read_feeds


def test_review_score_model_beats_mean_guess(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        r = analyses.review_score_model(spark, folder).first()
        assert r["rows_train"] > 0 and r["rows_test"] > 0
        assert r["mae"] < r["baseline_mae"]


def test_segments_cover_every_person_once(spark, odd_dir):
    seg = analyses.customer_segments_kmeans(spark, odd_dir)
    persons = analyses.customer_lifetime_value(spark, odd_dir).count()
    assert seg.count() == persons == seg.select("customer_unique_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_delivery_times_are_closer_than_promised_ones(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = analyses.delivery_time_model(spark, folder).collect()
        assert rows and len({r["order_id"] for r in rows}) == len(rows)
        error = {c: sum(abs(r[c] - r["actual_days"]) for r in rows) for c in ("promised_days", "predicted_days")}
        assert error["predicted_days"] < error["promised_days"]


def test_delivery_times_without_past_deliveries_are_the_promised_ones(spark, small_dir):
    f = read_feeds(spark, small_dir)
    rows = deliveries.delivery_time_model(f["order_headers"], f["customers"], f["order_items"], f["order_payments"],
                                          f["products"], f["sellers"], learn_before="1990-01-01 00:00:00").collect()
    assert rows and all(r["predicted_days"] == r["promised_days"] for r in rows)


def test_median_wait_lies_inside_its_range(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([0.25, 0.5, 0.25]),), (Vectors.dense([1.0, 0.0, 0.0]),)], ["p"])
    assert [r[0] for r in df.select(deliveries._median_wait(F.col("p"), [0.0, 1.0, 3.0, 9.0])).collect()] == [2.0, 0.5]
