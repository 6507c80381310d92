import datetime as dt

from pyspark.sql import functions as F
from tessera.plans import sales
from tessera.plans.gallery import restoration_cost


def test_approx_distinct_visitors_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = spark.read.parquet(f"{folder}/tickets.parquet")
    exact = {r.exhibition_title: r.n for r in t.groupBy("exhibition_title").agg(
        F.count_distinct("visitor_email").alias("n")).collect()}
    for r in sales.approx_distinct_visitors(spark, folder).collect():
        e = exact[r.exhibition_title]
        bound = 5 if e < 100 else 0.05 * e
        assert abs(r.n_visitors - e) <= bound, (r.exhibition_title, e, r.n_visitors)


def test_approx_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    costs = sorted(float(r.c) for r in spark.read.parquet(f"{folder}/restorations.parquet").select(
        restoration_cost("cost").alias("c")).collect() if r.c is not None)
    n = len(costs)
    got = sales.approx_restoration_cost_quantiles(spark, folder).first()
    for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
        value = got[name]
        lo = sum(1 for c in costs if c < value)
        hi = sum(1 for c in costs if c <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, value)


def test_hot_exhibitions_match_exact_shares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = spark.read.parquet(f"{folder}/tickets.parquet")
    total = t.count()
    exact = {r.exhibition_title: r["count"] for r in t.groupBy("exhibition_title").count().collect()}
    got = {r.exhibition_title: r.est_rows for r in sales.approx_hot_exhibitions(spark, folder, 0.05).collect()}
    for title, n in exact.items():
        if n > 0.05 * total:
            assert title in got and abs(got[title] - n) <= 0.005 * total
        if n <= 0.045 * total:
            assert title not in got
