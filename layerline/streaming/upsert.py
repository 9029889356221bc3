"""Batch upsert of the daily mart: one batch per landing date, a backlog of them in one pass."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.sources.arrivals import TakenFiles
from layerline.streaming.daily_store import (
    DailyStore,
    apply_merge,
    ensure_store,
    finished_batches,
    forget_merges,
    mark_finished,
    read_daily_mart,
)

log = logging.getLogger("layerline")


def landing_batches(raw: DataFrame, landed_col: str = "landed_at") -> list[int]:
    """The batch ids (landing dates as yyyymmdd numbers) present, oldest first.

    One id per calendar date, so the list is bounded by the calendar, not the data.
    """
    ids = raw.select(F.date_format(F.col(landed_col), "yyyyMMdd").cast("bigint").alias("b")).distinct()
    return sorted(r.b for r in ids.collect() if r.b is not None)


def batches_of(raw: DataFrame, batch_ids: list[int], landed_col: str = "landed_at") -> DataFrame:
    day = F.date_format(F.col(landed_col), "yyyyMMdd").cast("bigint")
    return raw.where(day.isin([F.lit(b) for b in batch_ids]))


def upsert_daily_metrics(spark: SparkSession, raw: DataFrame, store: DailyStore,
                         batch_ids: list[int] | None = None) -> DataFrame:
    """Merge the lines of all landing dates not merged yet into the stored daily mart.

    Finished batches are skipped, so a restart continues after the last finished batch, and
    re-running a batch leaves the mart unchanged. A backlog of many dates takes one pass; the
    mart as of each of them stays readable (``read_daily_mart``). Returns the mart.

    Files that came since the last run are merged even if their landing dates were finished. If
    files merged earlier were changed or removed, the store starts over.
    """
    ensure_store(spark, store)
    taken = TakenFiles(spark, store.table("files"))
    if taken.replaced(raw):
        forget_merges(spark, store)
        taken.forget()
    wanted = batch_ids if batch_ids is not None else landing_batches(raw)
    done = finished_batches(spark, store)
    if done and batch_ids is None:
        late = taken.rows_of_new_files(raw)
        _merge(spark, late, store, sorted(done.intersection(landing_batches(late))))
    if batch_ids is None:
        taken.take(raw)  # dates still to be merged read all files, so a stop from here on loses none
    _merge(spark, raw, store, sorted(b for b in set(wanted) if b not in done))
    return read_daily_mart(spark, store)


def _merge(spark: SparkSession, raw: DataFrame, store: DailyStore, batch_ids: list[int]) -> None:
    if not batch_ids:
        return
    # An id of its own for every attempt: what a stopped attempt left behind stays invisible.
    merge_id = uuid.uuid4().int >> 66
    apply_merge(spark, batches_of(raw, batch_ids), store, merge_id)
    mark_finished(spark, store, batch_ids, merge_id)
    log.info("daily upsert: landing dates %d..%d merged", batch_ids[0], batch_ids[-1])
