"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast choice), UTC session time, no web UI, and
# streaming state in RocksDB (deduplication state of "count once however
# late" streams grows with the keys seen and must not live on the JVM heap).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "datataller",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, stream checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``, which must name storage every
    executor can reach.  Only when the session leaves it unset (a local run or
    a test) does this create a private folder and use it as checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(spark)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="datataller-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
        try:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        except Exception:
            pass
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back, so that what is built
    on it neither computes it again nor depends on the executors that did."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, for steps that would fill the disk if
    they kept them all to the end."""

    def __init__(self):
        self.tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`."""
        path = fresh_path(df.sparkSession, name)
        df.write.parquet(path)
        found = df.sparkSession.read.schema(df.schema).parquet(path)
        self.tables.append((found, path))
        return found

    def drop(self, *done: DataFrame) -> None:
        """Delete tables stored here that nothing will read again, and ask the
        driver's JVM to collect what still owns their shuffle files."""
        for table, path in self.tables:
            if any(table is other for other in done):
                jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
        self.tables = [entry for entry in self.tables if not any(entry[0] is other for other in done)]
        for spark in {table.sparkSession for table in done}:
            spark.sparkContext._jvm.System.gc()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per
    session): a zip of it is added with ``addPyFile``."""
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="datataller-pyfiles-")
    archive = os.path.join(target, "datataller.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
