"""Spellings under which stored alerts name the same person."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(name: str) -> str:
    """The name in reading order, without case, accents and spare white space: 'Mirvën,  KALO' gives 'kalo mirven'."""
    if name.count(",") == 1:
        last, first = name.split(",")
        name = f"{first} {last}"
    folded = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", name).casefold())
    return re.sub(r"\s+", " ", "".join(c for c in folded if not unicodedata.category(c).startswith("M"))).strip()


@F.pandas_udf(T.StringType())
def _plain_names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for names in batches:
        yield names.map(plain_name)


def _close_pairs(names: DataFrame) -> DataFrame:
    """(plain, other) for all plain names at most one character apart, each with itself too.

    Two such names become equal when at most one character is left out of each, so
    names are compared only with those that share a shortened form.
    """
    n = F.length("plain")
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(F.col("plain"), F.lit(1), i - 1), F.substring(F.col("plain"), i + 1, n))),
    )
    forms = names.select("plain", F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64("plain")))).alias("form"))
    others = forms.withColumnRenamed("plain", "other")
    return forms.join(others, "form").filter(F.levenshtein("plain", "other") <= 1).select("plain", "other").distinct()


def subject_links(alerts: DataFrame) -> DataFrame:
    """Every stored subject name with its number of alerts and the other spellings that match it.

    Names match when their plain forms (see ``plain_name``) are equal or differ by one
    inserted, removed or replaced character.  Names without a letter are left out.
    Only distinct spellings are compared, however many alerts carry them.
    """
    stored = alerts.filter(F.col("subject_name").rlike(r"\p{L}")).groupBy("subject_name").agg(F.count(F.lit(1)).alias("alerts"))
    spellings = stored.withColumn("plain", _plain_names("subject_name"))
    by_name = spellings.groupBy("plain").agg(F.collect_list("subject_name").alias("spellings"))
    near = (
        _close_pairs(by_name.select("plain"))
        .join(by_name.withColumnRenamed("plain", "other"), "other")
        .groupBy("plain")
        .agg(F.array_sort(F.flatten(F.collect_list("spellings"))).alias("all"))
    )
    return spellings.join(near, "plain").select("subject_name", "alerts", F.array_remove("all", F.col("subject_name")).alias("matches"))
