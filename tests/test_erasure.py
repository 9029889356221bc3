"""Erased customers are replaced in every line without shuffling the lines."""

from layerline.plans.erasure import lookup, without_customers
from tests.test_plans import plan_text


def test_lines_are_not_shuffled_to_erase_customers(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d")], "customer_id bigint, line string")
    requested = spark.createDataFrame([(1,), (1,), (None,), (9,)], "customer_id bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the requests were estimated to be large
    try:
        out = without_customers(lines, lookup(requested, 2), 0)
        assert "SortMergeJoin" not in plan_text(out)
        assert sorted(map(tuple, out.collect()), key=str) == sorted([(0, "a"), (0, "a"), (2, "b"), (None, "c"), (3, "d")], key=str)
        many = without_customers(lines, lookup(requested, 10**9), 0)
        assert "Broadcast" not in plan_text(many) and sorted(map(str, many.collect())) == sorted(map(str, out.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
