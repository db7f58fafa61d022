"""Fetching a table of URLs over HTTP inside executor tasks.

A fetch has side effects: task retries and repeated actions send requests
again.  So responses are meant to be stored (written) once and parsed from
storage, concurrency is bounded by the number of partitions, every request
has a timeout, and a failure becomes an ``error`` value instead of failing
the task.  A ``transport`` (URL -> (status, content type, body bytes)) can
replace the network client, e.g. for a proxy or for offline runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

Transport = Callable[[str], tuple[int, str | None, bytes | None]]
FETCH_SCHEMA = "status int, content_type string, body binary, error string"
# Replies that a task holds in memory before it passes them on.
REPLIES_PER_CHUNK = 32


def urllib_transport(timeout: float = 10.0) -> Transport:
    """Plain GET with the standard library; HTTP errors keep their status
    and body."""
    def get(url: str) -> tuple[int, str | None, bytes | None]:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Content-Type") if err.headers else None, err.read()
    return get


def http_fetch(df: DataFrame, url_col: str, transport: Transport | None = None,
               partitions: int | None = None, timeout: float = 10.0) -> DataFrame:
    """Add ``status, content_type, body, error`` for the URL of each row.
    ``partitions`` bounds how many requests run at once; a non-2xx status
    is recorded with an error text."""
    ship_package(df.sparkSession)
    get = transport or urllib_transport(timeout)
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) \
        + ", " + FETCH_SCHEMA

    def reply(url: str) -> tuple[int | None, str | None, bytes | None, str | None]:
        try:
            status, content_type, body = get(url)
        except Exception as exc:
            return None, None, None, f"{type(exc).__name__}: {exc}"
        return status, content_type, body, None if 200 <= int(status) < 300 else f"http status {status}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), REPLIES_PER_CHUNK):
                out = pdf.iloc[start:start + REPLIES_PER_CHUNK].copy()
                status, content_type, body, error = zip(*map(reply, out[url_col]))
                out["status"] = pd.array(status, dtype="Int32")
                out["content_type"], out["body"], out["error"] = content_type, body, error
                yield out

    source = df.repartition(partitions) if partitions else df
    return source.mapInPandas(fetch, out_schema)


def location_urls(locations: DataFrame, endpoint: str) -> DataFrame:
    """Current-weather request URL for each location: ``endpoint`` with its
    latitude, longitude and the current-weather flag."""
    url = F.format_string(endpoint + "?latitude=%s&longitude=%s&current_weather=true",
                          F.col("latitude").cast("string"), F.col("longitude").cast("string"))
    return locations.select("location_id", url.alias("url"))
