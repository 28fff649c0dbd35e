"""The live rows of a monitored ledger, kept by a stream, and their way to the archive.

Each batch adds its own rows, and rows past the retention period move to the
archive after it.  A batch's cutoff is stored before anything moves, so a replay or
a restart moves the same rows.  Rows that stay are written by day; later batches
skip the days before the last cutoff, so what has been archived is not read again.
Every folder belongs to one batch, which overwrites only its own.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry import defaults as D
from finsentry.functions.time import as_utc, utc_date
from finsentry.plans.retention import older_than
from finsentry.sources.snapshots import COMPRESSION, batch_keys, batch_path, read_batches, write_batch

_DAY = "live_day"


@dataclass(frozen=True)
class Retention:
    """How long rows stay live: ``days`` before ``as_of``, or before the time of each batch when that is None."""

    days: int = D.RETENTION_DAYS
    as_of: _dt.datetime | None = None


@dataclass(frozen=True)
class LiveLedger:
    """The rows of a ledger that a stream has received, in folders under ``root``."""

    root: str
    schema: T.StructType
    retention: Retention | None = None

    @property
    def live_dir(self) -> str:
        return f"{self.root}/live"

    @property
    def archive_dir(self) -> str:
        return f"{self.root}/archive"

    @property
    def cutoffs_dir(self) -> str:
        return f"{self.root}/cutoffs"

    def _stored_cutoff(self, spark: SparkSession, before: str | None, upto: str | None = None) -> _dt.datetime | None:
        """The cutoff of the last batch before ``before``, or at most ``upto``."""
        keys = [k for k in batch_keys(spark, self.cutoffs_dir) if (before is None or k < before) and (upto is None or k <= upto)]
        if not keys:
            return None
        micros = spark.read.parquet(batch_path(self.cutoffs_dir, keys[-1])).first()["cutoff"]
        return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)

    def _cutoff(self, spark: SparkSession, key: str) -> _dt.datetime:
        """The cutoff of the batch ``key``: the stored one, or a new one that never falls behind the last."""
        if key not in batch_keys(spark, self.cutoffs_dir):
            now = as_utc(self.retention.as_of or _dt.datetime.now(_dt.timezone.utc))
            cutoff = now - _dt.timedelta(days=self.retention.days)
            cutoff = max(cutoff, self._stored_cutoff(spark, before=key) or cutoff)
            micros = (cutoff - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
            write_batch(spark.createDataFrame([(micros,)], "cutoff long"), self.cutoffs_dir, key)
        return self._stored_cutoff(spark, before=None, upto=key)

    def _rows(self, spark: SparkSession, keys: list[str], cutoff: _dt.datetime | None) -> DataFrame:
        paths = [batch_path(self.live_dir, k) for k in keys]
        if not paths:
            return spark.createDataFrame([], self.schema)
        if self.retention is None:
            return spark.read.schema(self.schema).parquet(*paths)
        with_day = T.StructType([*self.schema.fields, T.StructField(_DAY, T.DateType())])
        rows = spark.read.option("basePath", self.live_dir).schema(with_day).parquet(*paths)
        if cutoff is not None:
            rows = rows.filter(F.col(_DAY).isNull() | (F.col(_DAY) >= F.lit(cutoff.date()))).filter(~older_than(cutoff))
        return rows.select(self.schema.names)

    def before(self, spark: SparkSession, key: str) -> DataFrame:
        """The rows that were live when the batch ``key`` arrived."""
        return self._rows(spark, [k for k in batch_keys(spark, self.live_dir) if k < key], self._stored_cutoff(spark, before=key))

    def settle(self, rows: DataFrame, key: str) -> None:
        """Take in the rows of the batch ``key`` and move what its cutoff has passed, of these and of earlier ones."""
        spark = rows.sparkSession
        if self.retention is None:
            write_batch(rows, self.live_dir, key)
            return
        cutoff = self._cutoff(spark, key)
        older: Column = older_than(cutoff)
        write_batch(self.before(spark, key).filter(older).unionByName(rows.filter(older)), self.archive_dir, key)
        staying = rows.filter(~older).withColumn(_DAY, utc_date(F.col("transaction_date"))).hint("rebalance", _DAY)
        staying.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(_DAY).parquet(batch_path(self.live_dir, key))

    def live(self, spark: SparkSession) -> DataFrame:
        """The rows that are live now."""
        return self._rows(spark, batch_keys(spark, self.live_dir), self._stored_cutoff(spark, before=None))

    def archived(self, spark: SparkSession) -> DataFrame:
        """The rows that have moved to the archive."""
        return read_batches(spark, self.archive_dir, self.schema)
