"""Current-weather API replies: flat weather rows with per-row errors,
daily and hourly series, fetch health and a merged current-weather table.

Replies are parsed with column expressions only (see
``functions.weather``), so bad replies become rows with an ``error`` and
never stop a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.charset import declared_charset, decode_bytes
from datataller.functions.weather import weather_fields
from datataller.operators.json import Field, json_fields
from datataller.operators.ranking import latest_by_key
from datataller.session import fresh_path
from datataller.sources import versions
from datataller.sources.csv import csv_scan, csv_sink
from datataller.sources.http import Transport, http_fetch, location_urls
from datataller.sources.tables import read_table

INGEST_SCHEMA = ("response_id bigint, location_id bigint, fetched_at timestamp_ntz, "
                 "temperature double, windspeed double, winddirection bigint, "
                 "observed_at timestamp_ntz, error string")
INGEST_COLUMNS = [c.split()[0] for c in INGEST_SCHEMA.split(", ")]
OBSERVATION_ORDER = ["observed_at", "fetched_at", "response_id"]


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_responses")


def locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_locations")


def parse_replies(df: DataFrame) -> DataFrame:
    """One flat row per reply: the weather values of good replies, an error
    description for the others."""
    parsed = df.select("response_id", "location_id", "fetched_at",
                       weather_fields("status", "body").alias("_w"))
    return parsed.select("response_id", "location_id", "fetched_at",
                         "_w.temperature", "_w.windspeed", "_w.winddirection",
                         "_w.observed_at", "_w.error")


def weather_ingest(df: DataFrame, path: str) -> DataFrame:
    """Parse every reply, write the rows as CSV into ``path`` (replacing it)
    and return them as read back."""
    csv_sink(parse_replies(df), path)
    return csv_scan(df.sparkSession, path, INGEST_SCHEMA, multiline=False)


_GOOD_SQL = """j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.current_weather') = 'OBJECT'
  AND json_exists(j, '$.current_weather.temperature') AND json_exists(j, '$.current_weather.windspeed')
  AND json_exists(j, '$.current_weather.winddirection') AND json_exists(j, '$.current_weather.time')"""

WEATHER_INGEST_SQL = f"""
SELECT response_id, location_id, fetched_at,
  CASE WHEN {_GOOD_SQL} THEN CAST(json_extract_string(j, '$.current_weather.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN {_GOOD_SQL} THEN CAST(json_extract_string(j, '$.current_weather.windspeed') AS DOUBLE) END AS windspeed,
  CASE WHEN {_GOOD_SQL} THEN CAST(trunc(CAST(json_extract_string(j, '$.current_weather.winddirection') AS DOUBLE)) AS BIGINT) END AS winddirection,
  CASE WHEN {_GOOD_SQL} THEN strptime(json_extract_string(j, '$.current_weather.time'), '%Y-%m-%dT%H:%M') END AS observed_at,
  CASE WHEN status IS NULL THEN 'no reply'
       WHEN status <> 200 THEN 'http status ' || CAST(status AS VARCHAR)
       WHEN body IS NULL OR trim(body) = '' THEN 'empty body'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed json'
       WHEN NOT json_exists(j, '$.current_weather') THEN 'missing key current_weather'
       WHEN json_type(j, '$.current_weather') <> 'OBJECT' THEN 'current_weather is not an object'
       WHEN NOT ({_GOOD_SQL}) THEN 'missing key ' || concat_ws(',',
            CASE WHEN NOT json_exists(j, '$.current_weather.temperature') THEN 'temperature' END,
            CASE WHEN NOT json_exists(j, '$.current_weather.windspeed') THEN 'windspeed' END,
            CASE WHEN NOT json_exists(j, '$.current_weather.winddirection') THEN 'winddirection' END,
            CASE WHEN NOT json_exists(j, '$.current_weather.time') THEN 'time' END)
  END AS error
FROM (SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
                     THEN body END AS j FROM weather_responses)
"""


def weather_ingest_job(spark: SparkSession, base_dir: str, csv_dir: str | None = None) -> DataFrame:
    """``csv_dir``: where the CSV files go; a new folder by default."""
    return weather_ingest(responses(spark, base_dir), csv_dir or fresh_path(spark, "weather_ingest"))


def kept_observations(ingested: DataFrame) -> DataFrame:
    """Good rows, one per location and observation time: the latest fetch
    (then the largest response id) wins."""
    good = ingested.where(F.col("error").isNull())
    return latest_by_key(good, ["location_id", "observed_at"], ["fetched_at", "response_id"])


def weather_daily_summary(df: DataFrame, locs: DataFrame) -> DataFrame:
    """Per location and day: observations, temperature range and mean, peak
    wind."""
    obs = kept_observations(parse_replies(df))
    daily = obs.groupBy("location_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("mean_temp"),
        F.max("windspeed").alias("max_wind"))
    return (daily.join(locs.select("location_id", "location_name"), "location_id", "left")
            .select("location_id", "location_name", "day", "observations", "min_temp",
                    "max_temp", "mean_temp", "max_wind"))


_KEPT_SQL = f"""
WITH ing AS ({WEATHER_INGEST_SQL}),
good AS (SELECT * FROM ing WHERE error IS NULL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, observed_at
                                                      ORDER BY fetched_at DESC, response_id DESC) AS rk
                        FROM good) WHERE rk = 1)"""

WEATHER_DAILY_SUMMARY_SQL = _KEPT_SQL + """
SELECT k.location_id, l.location_name, CAST(k.observed_at AS DATE) AS day, count(*) AS observations,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp,
       max(windspeed) AS max_wind
FROM kept k LEFT JOIN weather_locations l USING (location_id) GROUP BY 1, 2, 3
"""


def weather_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_daily_summary(responses(spark, base_dir), locations(spark, base_dir))


def weather_hourly_series(df: DataFrame) -> DataFrame:
    """Mean temperature per location and hour of observation."""
    obs = kept_observations(parse_replies(df)).where(F.col("temperature").isNotNull())
    return obs.groupBy("location_id", F.date_trunc("hour", "observed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("temperature").alias("mean_temp"))


WEATHER_HOURLY_SERIES_SQL = _KEPT_SQL + """
SELECT location_id, date_trunc('hour', observed_at) AS hour, count(*) AS observations, avg(temperature) AS mean_temp
FROM kept WHERE temperature IS NOT NULL GROUP BY 1, 2
"""


def weather_hourly_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_hourly_series(responses(spark, base_dir))


def weather_fetch_health(df: DataFrame, locs: DataFrame) -> DataFrame:
    """Per location and fetch day: replies, good ones and failures by kind."""
    parsed = df.select("location_id", "fetched_at", "status",
                       weather_fields("status", "body").getField("error").alias("error"))
    good = F.col("error").isNull()
    daily = parsed.groupBy("location_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(good).alias("good"),
        F.count_if(F.col("status").isNull()).alias("no_reply"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_error"),
        F.count_if((F.col("status") == 200) & ~good).alias("unreadable"))
    return (daily.join(locs.select("location_id", "location_name"), "location_id", "left")
            .select("location_id", "location_name", "day", "replies", "good", "no_reply",
                    "http_error", "unreadable"))


WEATHER_FETCH_HEALTH_SQL = f"""
WITH ing AS ({WEATHER_INGEST_SQL}), r AS (SELECT w.*, i.error FROM weather_responses w JOIN ing i USING (response_id))
SELECT r.location_id, l.location_name, CAST(r.fetched_at AS DATE) AS day, count(*) AS replies,
       count(*) FILTER (WHERE error IS NULL) AS good, count(*) FILTER (WHERE status IS NULL) AS no_reply,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_error,
       count(*) FILTER (WHERE status = 200 AND error IS NOT NULL) AS unreadable
FROM r LEFT JOIN weather_locations l USING (location_id) GROUP BY 1, 2, 3
"""


def weather_fetch_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_fetch_health(responses(spark, base_dir), locations(spark, base_dir))


# ------------------------------------------------------------ current weather

CURRENT_COLUMNS = ["location_id", "observed_at", "temperature", "windspeed", "winddirection",
                   "response_id", "fetched_at"]


def merge_current_weather(replies: DataFrame, table_log: str, delivery: str | None = None) -> None:
    """Merge arriving replies: each delivery keeps its best good observation per
    location (latest observation, then latest fetch, then largest response
    id); bad replies change nothing."""
    best = latest_by_key(parse_replies(replies).where(F.col("error").isNull()), ["location_id"], OBSERVATION_ORDER)
    versions.write_delivery(best.select(*CURRENT_COLUMNS), table_log, delivery)


def current_weather(spark: SparkSession, table_log: str, locs: DataFrame) -> DataFrame:
    """The current-weather table: the best observation per location over all
    merged deliveries, so older observations never replace newer ones."""
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("location_id", T.LongType()), T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()), T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.LongType()), T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType())])
    log = versions.read_log(spark, table_log, schema).drop(versions.BATCH_COLUMN)
    best = latest_by_key(log, ["location_id"], OBSERVATION_ORDER)
    return (best.join(locs.select("location_id", "location_name"), "location_id", "left")
            .select("location_id", "location_name", "observed_at", "temperature", "windspeed",
                    "winddirection", "response_id"))


def current_weather_table(df: DataFrame, locs: DataFrame, table_log: str) -> DataFrame:
    """Merge the replies as one delivery and return the table."""
    merge_current_weather(df, table_log)
    return current_weather(df.sparkSession, table_log, locs)


CURRENT_WEATHER_TABLE_SQL = f"""
WITH ing AS ({WEATHER_INGEST_SQL}),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id
                        ORDER BY observed_at DESC, fetched_at DESC, response_id DESC) AS rk
                        FROM ing WHERE error IS NULL) WHERE rk = 1)
SELECT b.location_id, l.location_name, b.observed_at, b.temperature, b.windspeed, b.winddirection, b.response_id
FROM best b LEFT JOIN weather_locations l USING (location_id)
"""


def current_weather_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_weather_table(responses(spark, base_dir), locations(spark, base_dir),
                                 fresh_path(spark, "current_weather"))


# ------------------------------------------------------------ reply fields

# What a reply tells beside the weather: column, path of keys and type.
REPLY_FIELDS = [("latitude", ("latitude",), "double"), ("timezone", ("timezone",), "string"),
                ("weathercode", ("current_weather", "weathercode"), "bigint"),
                ("temperature_unit", ("current_weather_units", "temperature"), "string"),
                ("failed", ("error",), "boolean"), ("reason", ("reason",), "string")]


def reply_fields(df: DataFrame, fields: list[Field] = REPLY_FIELDS) -> DataFrame:
    """``response_id``, the fields of each stored reply, whatever its status, and ``error``."""
    return json_fields(df, "body", fields, ["response_id"])


def reply_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_fields(responses(spark, base_dir))


# ------------------------------------------------------------ refresh

REFRESH_SCHEMA = ("location_id bigint, location_name string, response_id bigint, status int, temperature double, "
                  "windspeed double, winddirection bigint, observed_at timestamp_ntz, error string")
# Takes the locations to ask for and returns location_id, response_id, status and
# body (text) of each reply.
ReplySource = Callable[[DataFrame], DataFrame]


def web_replies(endpoint: str, transport: Transport | None = None, partitions: int = 8) -> ReplySource:
    """Replies of a weather API at ``endpoint``, with at most ``partitions``
    requests at a time.  They have no ``response_id``."""
    def ask(locs: DataFrame) -> DataFrame:
        fetched = http_fetch(location_urls(locs, endpoint), "url", transport, partitions)
        text, _ = decode_bytes("body", declared_charset("content_type"))
        return fetched.select("location_id", F.lit(None).cast("bigint").alias("response_id"), "status", text.alias("body"))
    return ask


def recorded_replies(df: DataFrame) -> ReplySource:
    """Replies recorded earlier: each location's latest one."""
    def ask(locs: DataFrame) -> DataFrame:
        asked = df.join(locs.select("location_id"), "location_id", "left_semi")
        return latest_by_key(asked.select("location_id", "response_id", "fetched_at", "status", "body"),
                             ["location_id"], ["fetched_at", "response_id"])
    return ask


def store_replies(locs: DataFrame, source: ReplySource, path: str) -> None:
    """Ask ``source`` once for every active location and store the raw replies in
    the new folder ``path``."""
    active = locs.where("active").dropDuplicates(["location_id"])
    source(active).select("location_id", "response_id", "status", "body").write.parquet(path)


def weather_of_stored_replies(locs: DataFrame, path: str) -> DataFrame:
    """One row per active location from the replies stored in ``path``: the weather,
    or an error where the reply is missing or unreadable.  Sends no request."""
    replies = locs.sparkSession.read.schema("location_id bigint, response_id bigint, status int, body string").parquet(path)
    active = locs.where("active").dropDuplicates(["location_id"]).select("location_id", "location_name")
    return (active.join(replies, "location_id", "left")
            .select("location_id", "location_name", "response_id", "status", weather_fields("status", "body").alias("_w"))
            .select("location_id", "location_name", "response_id", "status", "_w.*"))


def weather_refresh(locs: DataFrame, source: ReplySource, replies_path: str, csv_dir: str) -> DataFrame:
    """Current weather of every active location: fetch, store, then parse what is
    stored.  The rows are written as CSV into ``csv_dir`` (replacing it) and
    returned as read back."""
    store_replies(locs, source, replies_path)
    csv_sink(weather_of_stored_replies(locs, replies_path), csv_dir)
    return csv_scan(locs.sparkSession, csv_dir, REFRESH_SCHEMA)


WEATHER_REFRESH_SQL = f"""
WITH ing AS ({WEATHER_INGEST_SQL}),
latest AS (SELECT response_id FROM weather_responses QUALIFY row_number() OVER (
             PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1),
replies AS (SELECT i.*, w.status FROM ing i JOIN latest USING (response_id) JOIN weather_responses w USING (response_id))
SELECT l.location_id, l.location_name, r.response_id, r.status, r.temperature, r.windspeed, r.winddirection, r.observed_at,
       CASE WHEN r.response_id IS NULL THEN 'no reply' ELSE r.error END AS error
FROM weather_locations l LEFT JOIN replies r USING (location_id) WHERE l.active
"""


def weather_refresh_job(spark: SparkSession, base_dir: str, csv_dir: str | None = None, endpoint: str | None = None) -> DataFrame:
    """Asks the API at ``endpoint``; without one, the recorded replies answer.
    ``csv_dir``: where the CSV files go; a new folder by default."""
    source = web_replies(endpoint) if endpoint else recorded_replies(responses(spark, base_dir))
    return weather_refresh(locations(spark, base_dir), source, fresh_path(spark, "weather_replies"),
                           csv_dir or fresh_path(spark, "weather_refresh"))
