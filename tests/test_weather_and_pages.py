import os

import pandas as pd
from pyspark.sql import functions as F
from datataller.plans import weather


def test_reply_parsing_cases(spark):
    rows = [(1, 1, 200, '{"current_weather":{"temperature":21.5,"windspeed":3.2,"winddirection":90.0,"time":"2024-01-02T03:15"}}'),
            (2, 1, 200, '{}'), (3, 1, 200, '{oops'), (4, 1, 200, ''), (5, 1, None, None), (6, 1, 429, '{"error":true}'),
            (7, 1, 200, '{"current_weather":{"temperature":null,"wind_speed":3,"winddirection":90,"time":"2024-01-02T03:15"}}'),
            (8, 1, 200, '{"current_weather":{"temperature":null,"windspeed":3,"winddirection":90,"time":"2024-01-02T03:15"}}')]
    df = (spark.createDataFrame(rows, "response_id long, location_id long, status int, body string")
          .withColumn("fetched_at", F.lit("2024-01-02 04:00:00").cast("timestamp_ntz")))
    got = {r.response_id: r for r in weather.parse_replies(df).collect()}
    assert got[1].error is None and got[1].winddirection == 90 and got[1].temperature == 21.5
    assert str(got[1].observed_at) == "2024-01-02 03:15:00"
    for bad in (2, 3, 4, 5, 6, 7):
        assert got[bad].error and got[bad].temperature is None
    assert "windspeed" in got[7].error
    assert got[8].error is None and got[8].temperature is None and got[8].windspeed == 3.0
