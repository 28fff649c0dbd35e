"""Writers: CSV reports, replaced tables, and one file per row written from the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finsentry.session import _hadoop_path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header line, replacing earlier output.

    ``single_file`` gathers the rows into one part file; use it for reports
    (such as a per-type summary) whose size does not grow with the data.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace a table wholesale: a Parquet path, a catalog table (``fmt='table'``) or JDBC (``fmt='jdbc'``)."""
    writer = df.write.mode("overwrite")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "table":
        writer.saveAsTable(target)
    elif fmt == "jdbc":
        writer.format("jdbc").option("dbtable", target).save()
    else:
        writer.format(fmt).save(target)


FILE_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as pyarrow opens it, on the file system where Spark itself would write it.

    A path without a scheme lies on Spark's default file system, not on the disk of
    the machine that happens to run the task.
    """
    fs, jpath = _hadoop_path(spark, path)
    full = fs.makeQualified(jpath).toString()
    return full.removeprefix("file:").replace("///", "/", 1) if full.startswith("file:") else full


def write_files(docs: DataFrame, out_dir: str, key_col: str = "report_id") -> DataFrame:
    """Write each row's ``content`` to ``<out_dir>/<file_name>`` from the executors.

    Returns one status row per input row ('written' or 'failed' with the error);
    a failed file does not stop the others.  Works on any file system pyarrow
    can open by URI (mounted shared storage, HDFS, S3); a folder without a scheme is
    on the same file system as Spark's own writes.
    """
    target = _shared_uri(docs.sparkSession, out_dir.rstrip("/"))

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            rows = []
            for key, name, content in zip(batch[key_col], batch["file_name"], batch["content"]):
                path = f"{root}/{name}"
                try:
                    if not name or "/" in name or name in (".", ".."):
                        raise ValueError(f"unusable file name {name!r}")
                    with filesystem.open_output_stream(path) as stream:
                        stream.write(("" if content is None else content).encode("utf-8"))
                    rows.append((key, name, path, "written", None))
                except Exception as exc:
                    rows.append((key, name, path, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in FILE_STATUS_SCHEMA.fields])

    return docs.select(key_col, "file_name", "content").mapInPandas(write_partition, FILE_STATUS_SCHEMA)
