import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from layerline.plans import sales
from layerline.schemas import INVOICE_LINES
from layerline.sources.files import read_table
from layerline.streaming.daily_store import DailyStore, apply_merge, ensure_store, read_daily_mart
from layerline.streaming.upsert import batches_of, landing_batches, upsert_daily_metrics


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_matches_daily_metrics_as_of_every_landing_date(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "invoice_lines").cache()
    expected = lambda landed: rows(sales.daily_metrics(sales.silver_sales(landed)))
    batches = landing_batches(raw)
    half = len(batches) // 2
    store = DailyStore(tempfile.mkdtemp(prefix="run-"))
    # Two landing dates one at a time, a backlog up to the middle, then a restart with the rest.
    upsert_daily_metrics(spark, raw, store, batch_ids=batches[:1])
    upsert_daily_metrics(spark, raw, store, batch_ids=batches[:2])
    upsert_daily_metrics(spark, raw, store, batch_ids=batches[:half])
    assert rows(read_daily_mart(spark, store)) == expected(batches_of(raw, batches[:half]))
    assert rows(upsert_daily_metrics(spark, raw, store)) == expected(raw)
    for at in (0, 1, 7, half - 1, half, half + 40, len(batches) - 2):
        day = dt.datetime.strptime(str(batches[at]), "%Y%m%d").date()
        landed = raw.where(F.to_date("landed_at") <= F.lit(day))
        assert rows(read_daily_mart(spark, store, as_of=day)) == expected(landed)
    # Re-running a finished batch changes nothing, whether skipped or applied again.
    assert rows(upsert_daily_metrics(spark, raw, store, batch_ids=batches[:3])) == expected(raw)
    apply_merge(spark, batches_of(raw, [batches[0]]), store, batches[0])
    assert rows(read_daily_mart(spark, store)) == expected(raw)
    raw.unpersist()


def test_a_merge_reads_its_lines_once(spark):
    landed = dt.datetime(2023, 3, 2, 8)
    raw = spark.createDataFrame(
        [(str(i % 7), f"P{i}", "CUP", i, f"3/{1 + i % 2}/2023 7:05", Decimal("1.5"), i % 3, "France", "a.csv", landed)
         for i in range(40)], INVOICE_LINES)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(country):
        seen.add(1)
        return country

    store = DailyStore(tempfile.mkdtemp(prefix="run-"))
    ensure_store(spark, store)
    apply_merge(spark, raw.withColumn("country", counted("country")), store, 1)
    assert seen.value == 40
