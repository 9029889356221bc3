"""Approximate queries against exact answers and their stated error bounds."""

import os

from pyspark.sql import functions as F

from layerline.jobs import sales_queries as sq
from layerline.jobs.common import customers, silver


def test_daily_customers_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r.day: r.approx_customers for r in sq.run_approx_daily_customers(spark, data_dir).collect()}
    exact = {r.day: r.customers for r in sq.run_daily_metrics(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_spend_deciles_rank_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    values = sorted(r.monetary for r in customers(spark, data_dir).collect())
    n = len(values)
    got = {r.fraction: r.value for r in sq.run_approx_spend_quantiles(spark, data_dir).collect()}
    assert got[0.0] == values[0] and got[1.0] == values[-1]
    for f, v in got.items():
        ranks = [i for i, x in enumerate(values) if x == v]
        target = f * (n - 1)
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_top_products_by_units(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    kept = silver(spark, data_dir).where(~F.col("is_return") & F.col("stock_code").isNotNull())
    exact = {r.stock_code: r.u for r in kept.groupBy("stock_code").agg(F.sum("quantity").alias("u")).collect()}
    tenth = sorted((u or 0 for u in exact.values()), reverse=True)[9]
    got = sq.run_approx_top_products(spark, data_dir).collect()
    assert len(got) == 10
    for r in got:
        assert exact[r.stock_code] >= 0.95 * tenth
        assert abs(r.approx_units - exact[r.stock_code]) <= 0.01 * abs(exact[r.stock_code])
