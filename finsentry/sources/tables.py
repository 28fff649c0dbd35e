"""Read the monitoring tables with their expected column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast columns whose type differs, add absent ones as NULL.

    Columns that already have the right type are passed as they are, so filters
    on them still reach the Parquet scan.  Columns outside the schema are kept
    after the schema's columns.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    extra = [F.col(n) for n in df.columns if n not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` in the schema the jobs expect."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table at ``path``, conforming it to ``schema`` when given."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with a header line; types from ``schema``, or inferred only on request.

    With ``multi_line``, quoted values may hold line breaks, and one task reads each whole file;
    an export of many files is still read in parallel.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
    if multi_line:
        reader = reader.option("lineSep", "\n")  # else the first break inside a value may be taken for the separator
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table or ``(query) alias`` over JDBC, split on a numeric column when named."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def conform_ledger(df: DataFrame, schema: T.StructType = schemas.LEDGER) -> tuple[DataFrame, DataFrame]:
    """A ledger in its expected columns and types, and the ids that occur more than once.

    Values that do not convert become NULL (``try_cast``).  A ledger that
    lacks the ``processed`` column gets ``false`` (every row pending); a NULL
    in an existing column is kept, and is not pending.
    """
    names = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in names:
            default = F.lit(False) if field.name == "processed" else F.lit(None)
            cols.append(default.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    key = schema.fields[0].name
    conformed = df.select(*cols)
    duplicates = conformed.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return conformed, duplicates
