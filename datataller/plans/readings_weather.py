"""Meter readings with the weather at their town when they were taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.text import strip_outer_space
from datataller.operators.asof import join_latest_before
from datataller.operators.ranking import latest_by_key
from datataller.plans import readings, weather
from datataller.session import fresh_path

WEATHER_COLUMNS = ["observed_at", "response_id", "temperature", "windspeed"]


def place_name(name: Column | str) -> Column:
    """A town's name without outer space, inner runs of it as one blank, in lower case."""
    return F.lower(F.regexp_replace(strip_outer_space(name), r"\s+", " "))


def readings_with_weather(df: DataFrame, replies: DataFrame, locs: DataFrame, path: str) -> DataFrame:
    """Every distinct reading with the latest observation at its town that is not after
    ``read_at``.  Locations with the same name are one place.  The table is written to
    ``path``, replacing it, and returned as read back."""
    places = locs.select("location_id", place_name("location_name").alias("place"))
    observed = weather.parse_replies(replies).where("error is null").join(places, "location_id")
    observed = latest_by_key(observed.select("place", "fetched_at", *WEATHER_COLUMNS), ["place", "observed_at"],
                             ["fetched_at", "response_id"]).select("place", *WEATHER_COLUMNS)
    rows = readings.readings_dedup(df).select("reading_id", "customer_id", "town", "read_at", "kwh",
                                              place_name("town").alias("place"))
    found = join_latest_before(rows, observed, "place", "read_at", "observed_at").drop("place")
    found.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(found.schema).parquet(path)


READINGS_WITH_WEATHER_SQL = f"""
WITH ing AS ({weather.WEATHER_INGEST_SQL}),
obs AS (SELECT lower(regexp_replace(trim(l.location_name), '\\s+', ' ', 'g')) AS place, i.*
        FROM ing i JOIN weather_locations l USING (location_id) WHERE i.error IS NULL AND i.observed_at IS NOT NULL),
kept AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY place, observed_at
                                                      ORDER BY fetched_at DESC, response_id DESC) = 1),
r AS (SELECT *, lower(regexp_replace(trim(town), '\\s+', ' ', 'g')) AS place FROM (SELECT DISTINCT * FROM meter_readings))
SELECT r.reading_id, r.customer_id, r.town, r.read_at, r.kwh, k.observed_at, k.response_id, k.temperature, k.windspeed
FROM r ASOF LEFT JOIN kept k ON r.place = k.place AND r.read_at >= k.observed_at
"""


def readings_with_weather_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """``path``: where the table goes; a new folder by default."""
    return readings_with_weather(readings.readings(spark, base_dir), weather.responses(spark, base_dir),
                                 weather.locations(spark, base_dir), path or fresh_path(spark, "readings_weather"))
