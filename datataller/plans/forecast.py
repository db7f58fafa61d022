"""Forecast of each town's energy consumption from its trend and its seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.text import strip_outer_space
from datataller.plans.readings import METER_SPIKES_SQL, meter_spikes, readings, readings_dedup


def consumption_forecast(df: DataFrame, months: int = 12) -> DataFrame:
    """One row per town and each of the ``months`` after the latest reading.

    A town's monthly consumption is modelled as a level for each calendar month plus
    a slope times the month number, fitted by least squares.  Taking each calendar
    month's means off both sides leaves the slope as one quotient of sums, so the
    fit is two small groupings after the readings are summed by month.

    Readings above ten times their customer's median are left out, spellings of a
    town are merged.  ``forecast_kwh`` is null for a calendar month that the town has
    no reading of, and for towns without any calendar month seen in two years.
    """
    town = F.lower(F.regexp_replace(strip_outer_space("town"), r"\s+", " ")).alias("town")
    kept = (readings_dedup(df).where("town is not null and kwh is not null")
            .join(meter_spikes(df).select("reading_id"), "reading_id", "left_anti"))
    number = (12 * F.year("month") + F.month("month")).alias("number")
    monthly = (kept.groupBy(town, F.trunc("read_at", "month").alias("month")).agg(F.sum("kwh").alias("kwh"))
               .select("town", F.month("month").alias("season"), number, F.col("kwh").cast("double").alias("kwh"), "month"))
    seasons = monthly.groupBy("town", "season").agg(
        F.avg("number").alias("number"), F.avg("kwh").alias("kwh"), F.max("month").alias("latest"),
        (F.covar_pop("number", "kwh") * F.count("*")).alias("together"), (F.var_pop("number") * F.count("*")).alias("spread"))
    towns = seasons.groupBy("town").agg(
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("number", "kwh")))).alias("levels"),  # 12 at most
        F.when(F.sum("spread") > 0, F.sum("together") / F.sum("spread")).alias("slope"), F.max("latest").alias("latest"))
    latest = towns.agg(F.max("latest").alias("last"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months)))
    coming = towns.drop("latest").crossJoin(latest).select(  # one row
        "*", ahead.alias("step")).withColumn("month", F.add_months("last", F.col("step")))
    level = F.try_element_at("levels", F.month("month"))
    return coming.select("town", "month", (level["kwh"] + F.col("slope") * (number - level["number"])).alias("forecast_kwh"))


CONSUMPTION_FORECAST_SQL = f"""
WITH o AS (SELECT lower(regexp_replace(trim(town), '\\s+', ' ', 'g')) AS town, date_trunc('month', read_at) AS month,
                  12 * year(read_at) + month(read_at) AS t, month(read_at) AS m, sum(kwh)::DOUBLE AS y
           FROM (SELECT DISTINCT * FROM meter_readings)
           WHERE town IS NOT NULL AND kwh IS NOT NULL AND reading_id NOT IN (SELECT reading_id FROM ({METER_SPIKES_SQL}))
           GROUP BY ALL),
c AS (SELECT *, avg(t) OVER w AS mean_t, avg(y) OVER w AS mean_y FROM o WINDOW w AS (PARTITION BY town, m)),
s AS (SELECT town, CASE WHEN sum((t - mean_t) ** 2) > 0
                        THEN sum((t - mean_t) * (y - mean_y)) / sum((t - mean_t) ** 2) END AS slope FROM c GROUP BY 1),
f AS (SELECT town, slope, (last + to_months(CAST(i AS INTEGER)))::DATE AS month
      FROM s, (SELECT max(month) AS last FROM o), range(1, 13) r(i))
SELECT f.town, f.month, l.mean_y + slope * (12 * year(f.month) + month(f.month) - l.mean_t) AS forecast_kwh
FROM f LEFT JOIN (SELECT DISTINCT town, m, mean_t, mean_y FROM c) l ON l.town = f.town AND l.m = month(f.month)
"""


def consumption_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return consumption_forecast(readings(spark, base_dir))
