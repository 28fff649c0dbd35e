"""Entry points: each function takes (spark, data_dir), reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result of one job as a DataFrame."""

from importlib import resources as _resources


def expected_sql(name: str) -> str:
    """Expected result as SQL (DuckDB dialect) stating what the job ``name`` returns over the same tables.

    The statements read views named like the tables and serve as tests of the
    Spark jobs; they are not used to run anything.
    """
    return (_resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    """Names of the jobs whose expected result is given as SQL."""
    folder = _resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
