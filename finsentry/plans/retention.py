"""Retention: move ledger rows older than the retention period to the archive.

The cutoff is ``as_of`` minus ``days``; a row moves when its date is strictly
before it, processed or not, and a NULL date stays live, so moved and kept
rows split the old live table exactly.  The moved rows are written first and the
new live snapshot is published last.  The archive only ever grows: a run adds the
rows that no earlier batch holds, so a retry after a stop between the two writes
adds no second copy, and no run replaces what another one archived.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.joins import join_null_safe
from finsentry.functions.time import ts_literal
from finsentry.sources.snapshots import add_batch, publish_snapshot, read_batches


def older_than(cutoff: _dt.datetime) -> Column:
    """Whether a row's date lies strictly before ``cutoff``; false for a NULL date."""
    return F.coalesce(F.col("transaction_date") < ts_literal(cutoff), F.lit(False))


def retention_key(as_of: _dt.datetime, days: int) -> str:
    return f"{as_of.strftime('%Y%m%dT%H%M%S')}-{days}d"


def move_to_archive(
    live: DataFrame,
    archive_dir: str,
    live_dir: str,
    as_of: _dt.datetime = D.DEFAULT_AS_OF,
    days: int = D.RETENTION_DAYS,
    run_id: str | None = None,
) -> DataFrame:
    """Append the old rows to the archive, publish the live table without them, return the rows added to the archive.

    A row counts as archived when an earlier batch holds it with equal values in
    every column; another version of it is archived beside the first.
    """
    older = older_than(as_of - _dt.timedelta(days=days))
    archived = read_batches(live.sparkSession, archive_dir, live.schema)
    moving = join_null_safe(live.filter(older), archived, live.columns, "left_anti")
    path = add_batch(moving, archive_dir, run_id or retention_key(as_of, days))
    publish_snapshot(live.filter(~older), live_dir)
    return live.sparkSession.read.schema(live.schema).parquet(path)


# The name the monitoring loops use for this step.
archive_transactions = move_to_archive
