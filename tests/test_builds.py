"""Whole builds: reruns add nothing; approximate counts stay within their error bounds."""

from pyspark.sql import functions as F

from reviewyard.plans import jobs
from reviewyard.plans.build import LayerPlans, Warehouse
from reviewyard.sources.landing import read_landing


def test_full_build_rerun_keeps_counts(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    wh = Warehouse(spark, scratch)
    first = {(r.layer, r.table_name): r.row_count
             for r in wh.full_build(read_landing(spark, folder), "2024-12-31").collect()}
    second = {(r.layer, r.table_name): r.row_count
              for r in wh.full_build(read_landing(spark, folder), "2024-12-31").collect()}
    assert len(first) == 10 and first == second
    assert first[("gold", "dim_date")] == 8036


def _within(pairs):
    errors = [abs(approx - exact) / exact for approx, exact in pairs if exact]
    assert errors and max(errors) <= 0.30
    assert sum(e <= 0.10 for e in errors) >= 0.9 * len(errors)


def test_distinct_reviewers_estimate(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = LayerPlans.from_folder(spark, folder).fact_review()
    exact = (fact.where(F.col("business_id").isNotNull()).groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    got = jobs.distinct_reviewers_approx(spark, folder).join(exact, "business_id")
    rows = got.collect()
    assert all(r.reviews == r.n for r in rows)
    _within([(r.approx_reviewers, r.exact) for r in rows])


def test_category_business_estimate(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    dim = LayerPlans.from_folder(spark, folder).dim_business()
    exact = (dim.where(F.col("primary_category").isNotNull()).groupBy("primary_category")
             .agg(F.count_distinct("business_id").alias("exact")))
    rows = jobs.category_performance_approx(spark, folder).join(exact, "primary_category").collect()
    _within([(r.approx_business_count, r.exact) for r in rows])
