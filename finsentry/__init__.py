"""finsentry: anti-money-laundering and card-fraud analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end batch
jobs (``plans``), Structured Streaming jobs (``streaming``) and thin entry points
that read a folder of Parquet tables and run one job each (``jobs``).
"""

__version__ = "0.1.0"
