"""The daily compliance run: extract, transform, load, report.

Extract appends the typed export rows and the pending ledger rows; transform
drops non-positive amounts, rounds to cents and keeps amounts above the
reporting threshold; load replaces the reporting table; report writes the sum
and count of the loaded amounts per transaction type as one CSV file.  Both
writes replace earlier output, so a rerun on the same input gives the same
table and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.time import unparsable
from finsentry.operators import compliance
from finsentry.sources.sinks import replace_table, write_csv


def compliance_etl(
    feed_raw: DataFrame,
    ledger: DataFrame,
    table_path: str,
    summary_path: str,
    threshold: float = D.REPORTING_THRESHOLD,
    table_format: str = "parquet",
) -> DataFrame:
    """Run the four steps; returns the summary as written.

    A date anywhere in the export that does not parse stops the run before the
    reporting table is replaced, also on a row that would not be reported.
    """
    dates = feed_raw.select(F.col("transaction_date").cast("string").alias("date"))
    bad = dates.filter(unparsable(F.col("date"))).first()
    if bad is not None:
        raise ValueError(f"the export has a date that does not parse: {bad['date']!r}")
    feed = compliance.read_compliance_feed(feed_raw)
    combined = compliance.combine_sources(feed, ledger)
    loaded = compliance.reportable_transactions(compliance.cleanse_transactions(combined), threshold)
    replace_table(loaded, table_path, table_format)
    spark = ledger.sparkSession
    table = spark.table(table_path) if table_format == "table" else spark.read.format(table_format).load(table_path)
    summary = compliance.compliance_summary(table)
    write_csv(summary, summary_path)
    return summary
