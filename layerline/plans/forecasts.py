"""Forecast of daily orders from the level of recent weeks, the weekday and the season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.session import materialize


def orders_per_day(sales: DataFrame) -> DataFrame:
    """(day, orders): distinct invoices of every calendar day from the first to the last, 0 without sales."""
    sold = materialize(sales.where("NOT is_return AND invoice_ts IS NOT NULL")
                       .groupBy(F.to_date("invoice_ts").alias("day")).agg(F.count_distinct("invoice_no").alias("orders")))
    days = sold.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(sold, "day", "left").select("day", F.coalesce("orders", F.lit(0)).alias("orders"))


def forecast_orders(history: DataFrame, horizon: int = 28, recent_weeks: int = 26) -> DataFrame:
    """(day, orders) for the ``horizon`` days after the last day of ``history`` (day, orders, ``origin``).

    ``history`` may hold several histories, told apart by ``origin``, the day each ends with. A day
    gets the mean of the same weekday over the last ``recent_weeks`` weeks. A weekday not seen in
    them, in a history of less than a week, gets the mean of all their days.
    """
    recent = history.where(F.col("day") > F.date_sub("origin", 7 * recent_weeks))
    by_weekday = recent.groupBy("origin", F.weekday("day").alias("weekday")).agg(F.avg("orders").alias("usual"))
    level = recent.groupBy("origin").agg(F.avg("orders").alias("level"))
    ahead = level.select("origin", "level", F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", horizon))).alias("day"))
    return ahead.withColumn("weekday", F.weekday("day")).join(by_weekday, ["origin", "weekday"], "left").select(
        "day", F.coalesce("usual", "level").alias("orders"))


def daily_orders_forecast(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecasts for the last ``horizon`` days with sales, made from the days before, and for the days that follow.

    The first half shows how good the method is, the second is the plan. Without a day before the
    first half, that half is forecast as 0. No dated sales give no rows.
    """
    orders = materialize(orders_per_day(sales))
    last = orders.agg(F.max("day").alias("last")).where("last IS NOT NULL")
    origins = last.select(F.explode(F.array(F.date_sub("last", horizon), F.col("last"))).alias("origin"))
    history = orders.join(F.broadcast(origins), F.col("day") <= F.col("origin"))
    days = last.select(F.explode(F.sequence(F.date_sub("last", horizon - 1), F.date_add("last", horizon))).alias("day"))
    return days.join(forecast_orders(history, horizon), "day", "left").select("day", F.coalesce("orders", F.lit(0.0)).alias("orders"))
