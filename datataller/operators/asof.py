"""Joins with the latest earlier row instead of an equal one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(rows: DataFrame, events: DataFrame, by: str, time: str, event_time: str) -> DataFrame:
    """Every row with the columns of the latest event of the same ``by`` whose
    ``event_time`` is not after the row's ``time``, however old; nulls where there is none.

    ``events`` has one row for each ``by`` and ``event_time``, and no other column in common
    with ``rows``.  Rows and events meet day by day, so a place that holds a third of all rows
    is spread over its days; what holds at the start of a day comes from a table with one row
    per place and day.  Rows without ``by`` or ``time`` find nothing.
    """
    values = [name for name in events.columns if name != by]
    event = F.struct(event_time, *(name for name in values if name != event_time))
    known = events.where(F.col(by).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(event_time).alias("_time"), event.alias("_event"))
    asked = rows.select(F.col(by).alias("_by"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_time"))

    days = both.groupBy("_by", "_day").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("_by").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_by", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # At the same time the event comes first.
    inside = (Window.partitionBy("_by", "_day").orderBy("_time", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = both.withColumn("_same_day", F.last("_event", ignorenulls=True).over(inside)).where("_row is not null")
    found = met.join(before, ["_by", "_day"], "left").select("_row", F.coalesce("_same_day", "_before").alias("_found"))
    return found.select("_row.*", *(F.col("_found")[name].alias(name) for name in values))
