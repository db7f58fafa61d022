"""Parsing of current-weather API replies with per-row errors.

A reply is good when its status is 200 and its body is a JSON object whose
``current_weather`` object has the keys ``temperature``, ``windspeed``,
``winddirection`` and ``time``.  Everything is a column expression, so a
malformed reply yields an ``error`` text instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_KEYS = ("temperature", "windspeed", "winddirection", "time")
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm"
# The current_weather object is read as a map of raw JSON values, which keeps
# "key missing" apart from "key present with JSON null".
_REPLY_SCHEMA = "struct<current_weather: map<string,string>>"


def weather_fields(status: Column | str, body: Column | str) -> Column:
    """Struct ``(temperature, windspeed, winddirection, observed_at, error)``.

    The four values are NULL unless the reply is good; ``error`` is NULL
    exactly for good replies.
    """
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    cw = F.from_json(body, _REPLY_SCHEMA).getField("current_weather")
    top_keys = F.json_object_keys(body)
    # As the only element of a list, an object can have nothing after it.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    missing = [F.when(~F.map_contains_key(cw, k), F.lit(k)) for k in REQUIRED_KEYS]
    missing_list = F.concat_ws(",", *missing)
    time_value = F.to_timestamp_ntz(cw.getItem("time"), F.lit(TIME_PATTERN))
    temperature = cw.getItem("temperature").try_cast("double")
    windspeed = cw.getItem("windspeed").try_cast("double")
    direction = cw.getItem("winddirection").try_cast("double")

    def bad_number(raw: Column, parsed: Column) -> Column:
        return raw.isNotNull() & parsed.isNull()

    error = (
        F.when(status.isNull(), F.lit("no reply"))
        .when(status != 200, F.concat(F.lit("http status "), status.cast("string")))
        .when(body.isNull() | (F.trim(body) == ""), F.lit("empty body"))
        .when(top_keys.isNull() | ~F.coalesce(alone, F.lit(False)), F.lit("malformed json"))
        .when(~F.array_contains(top_keys, "current_weather"),
              F.lit("missing key current_weather"))
        .when(cw.isNull(), F.lit("current_weather is not an object"))
        .when(missing_list != "", F.concat(F.lit("missing key "), missing_list))
        .when(bad_number(cw.getItem("temperature"), temperature), F.lit("temperature is not a number"))
        .when(bad_number(cw.getItem("windspeed"), windspeed), F.lit("windspeed is not a number"))
        .when(bad_number(cw.getItem("winddirection"), direction), F.lit("winddirection is not a number"))
        .when(cw.getItem("time").isNotNull() & time_value.isNull(), F.lit("time is not yyyy-MM-ddTHH:mm"))
    )
    good = error.isNull()
    return F.struct(
        F.when(good, temperature).alias("temperature"),
        F.when(good, windspeed).alias("windspeed"),
        F.when(good, direction.cast("bigint")).alias("winddirection"),
        F.when(good, time_value).alias("observed_at"),
        error.alias("error"),
    )
