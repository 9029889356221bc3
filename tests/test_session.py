"""Session settings: how much of a file one task reads, and what stays on disk."""

import time

from layerline.session import configure, materialize


def test_scan_tasks_read_a_bounded_part(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for given, used in (("128m", 32 << 20), ("134217728b", 32 << 20), ("16m", 16 << 20), ("4096", 4096)):
            spark.conf.set(name, given)
            assert int(configure(spark).conf.get(name)) == used
    finally:
        spark.conf.set(name, before)


def test_no_shuffle_files_stay_behind_a_kept_table(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {b for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}
    before = shuffled()
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    kept = materialize(counts)
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert sorted(kept.collect()) == sorted(counts.collect())
