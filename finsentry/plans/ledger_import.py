"""Import a raw CSV export into the live ledger.

Rows that the ledger cannot hold are set aside with their reason; every other
transaction is added once, pending for the monitor.  Set-aside rows are written
first and the next ledger snapshot is published last, so a stopped import changes
nothing that the monitor reads, and importing a file again adds nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry import schemas
from finsentry.functions.time import parse_utc, unparsable
from finsentry.session import _hadoop_path
from finsentry.sources.snapshots import add_batch, publish_snapshot, write_batch
from finsentry.sources.tables import read_csv

_UNREADABLE = "_corrupt_record"
_DATE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_CENTS_LIMIT = 1e18  # DECIMAL(18,2) holds fewer cents than this


@dataclass(frozen=True)
class ImportOutput:
    """Where an import writes: set-aside rows, added rows (both by batch) and ledger snapshots."""

    quarantine_dir: str
    added_dir: str
    ledger_dir: str


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's rows in its column types, empty text as NULL, all other text as it stands in the file.

    A row that does not fit the columns keeps its raw text in ``_corrupt_record``.
    """
    schema = T.StructType([*schemas.COMPLIANCE_FEED.fields, T.StructField(_UNREADABLE, T.StringType())])
    raw = read_csv(spark, path, schema, multi_line=True)
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])


def _file_key(spark: SparkSession, path: str) -> str:
    """A name for the file as it is now: its location, size and time."""
    fs, jpath = _hadoop_path(spark, path)
    full = fs.makeQualified(jpath)
    text = f"{full.toString()}|{fs.getContentSummary(full).getLength()}|{fs.getFileStatus(full).getModificationTime()}"
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def _cents(amount: Column) -> Column:
    """Whole cents of a double amount, rounded half to even; NaN is NULL."""
    return F.when(~F.isnan(amount), F.rint(amount * F.lit(100.0)))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Adds ``reason``, why a row cannot enter the ledger (NULL when it can), and ``entry``, its ledger row."""
    date, cents = F.col("transaction_date"), _cents(F.col("amount"))
    bad_date = date.isNotNull() & (~date.rlike(_DATE_FORM) | unparsable(date))
    bad_amount = cents.isNotNull() & (F.abs(cents) >= _CENTS_LIMIT)
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(F.col(_UNREADABLE).isNotNull(), F.lit("unreadable"))
    )
    amount = (F.when(~bad_amount, cents).cast("long").cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)")
    entry = F.struct(
        "transaction_id",
        "account_id",
        amount.alias("amount"),
        parse_utc(F.when(~bad_date, date)).alias("transaction_date"),
        "country",
        "transaction_type",
        "payee_id",
        F.lit(False).alias("processed"),
    )
    return raw.withColumn("reason", reason).withColumn("entry", F.when(reason.isNull(), entry))


def import_ledger_file(spark: SparkSession, path: str, live: DataFrame, out: ImportOutput) -> DataFrame:
    """Add the export's new transactions to the ledger; returns the added rows.

    Reasons for setting a row aside, the first that applies: ``missing_id``,
    ``bad_date`` (no real time in the form yyyy-MM-dd HH:mm:ss), ``bad_amount``
    (infinite or too large), ``unreadable`` (does not fit the columns) and
    ``conflict`` (rows with one new id that differ in a ledger column).  Ids that the
    ledger already holds are skipped, and equal rows count once.  The order of rows
    in the file plays no part.
    """
    key = _file_key(spark, path)
    rows = typed_rows(read_export(spark, path)).cache()
    fresh = rows.filter("reason IS NULL").join(live.select("transaction_id").distinct(), "transaction_id", "left_anti")
    entries = fresh.select("entry.*").distinct()
    conflicts = entries.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("transaction_id")

    conflicting = fresh.join(conflicts, "transaction_id", "left_semi").withColumn("reason", F.lit("conflict"))
    columns = [f.name for f in schemas.COMPLIANCE_FEED.fields] + [_UNREADABLE, "reason"]
    set_aside = rows.filter("reason IS NOT NULL").select(columns).unionByName(conflicting.select(columns))
    write_batch(set_aside, out.quarantine_dir, key)

    added = spark.read.schema(schemas.LEDGER).parquet(add_batch(entries.join(conflicts, "transaction_id", "left_anti"), out.added_dir, key))
    publish_snapshot(live.select(added.columns).unionByName(added), out.ledger_dir)
    rows.unpersist()
    return added
