"""Session settings and shared storage locations.

Jobs that write state (alert tables, ledger snapshots, models, reports) put it
under one shared folder.  That folder is the session setting
``spark.finsentry.workDir`` when present, otherwise ``finsentry`` inside the
session's ``spark.checkpoint.dir``, the shared folder a cluster names for
checkpoints.  Only on a single-machine (``local``) master with neither setting
is a private temporary folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.finsentry.workDir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Settings a production session should carry; build_session applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "finsentry", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with UTC time, adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private folder only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="finsentry-checkpoints-"))
    return sc.getCheckpointDir()


def short_batches(spark: SparkSession) -> None:
    """From now on, Spark hands rows to Python tasks in batches of about BATCH_BYTES, unless the session was built with a size of its own.

    Both the executor and its Python worker hold a whole batch, and the executor
    more than that while the batch grows.  Long texts fill the default of 64 MB.
    """
    if spark.sparkContext.getConf().get(BATCH_KEY) is None:
        spark.conf.set(BATCH_KEY, str(BATCH_BYTES))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the state that jobs write."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/finsentry"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_dir`` named and the same run filled."""
    fs, jpath = _hadoop_path(spark, path)
    fs.delete(jpath, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a marker or a summary) through the Hadoop file system."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
