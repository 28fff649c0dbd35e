"""The bank monitoring rules as Boolean columns over the live ledger.

Five rules run over every live row, processed or not:

* High-Risk Country: the country is on a list, compared exactly.
* Rapid Succession: under ``gap`` whole seconds after the account's previous
  transaction (order: date with NULL first, then id).
* Round Amount: the integer part of the amount is a multiple of 1000
  (or, with ``exact_round``, the amount itself, cents included).
* High Frequency: every row of an account's UTC day that holds more than
  ``daily_limit`` rows.
* New Payee: the (account, payee) pair occurs exactly once.

A sixth rule, Large Amount (amount above 10000), joins only when asked.

Skew.  One account may hold a large share of all rows, so no rule puts an
account into one window partition.  The gap to the account's previous row comes
from windows over short spans of time (``functions.gaps``).  Day and pair counts
are partial aggregates that rows meet in equi-joins, which adaptive execution can
broadcast or split when a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.gaps import with_previous_gap
from finsentry.functions.joins import join_null_safe
from finsentry.functions.time import epoch_seconds, utc_date

RULE_COLUMNS = {
    D.HIGH_RISK_COUNTRY: "high_risk_country",
    D.RAPID_SUCCESSION: "rapid_succession",
    D.ROUND_AMOUNT: "round_amount",
    D.HIGH_FREQUENCY: "high_frequency",
    D.NEW_PAYEE: "new_payee",
}


def pending_transactions(ledger: DataFrame) -> DataFrame:
    """Rows still waiting for the monitor: ``processed`` is false (NULL is not pending)."""
    return ledger.filter(F.col("processed") == F.lit(False))


def validate_transactions(pending: DataFrame) -> DataFrame:
    """One row per (transaction_id, issue) for pending rows with data problems; filters nothing.

    ``non_positive_amount`` when amount <= 0; ``missing_data`` when the date,
    amount or account is NULL.
    """
    issues = F.array_compact(
        F.array(
            F.when(F.col("amount") <= 0, F.lit("non_positive_amount")),
            F.when(
                F.col("transaction_date").isNull() | F.col("amount").isNull() | F.col("account_id").isNull(),
                F.lit("missing_data"),
            ),
        )
    )
    return pending.select("transaction_id", F.explode(issues).alias("issue"))


def high_risk_country_flag(countries: Sequence[str] = D.HIGH_RISK_COUNTRIES) -> Column:
    return F.coalesce(F.col("country").isin(list(countries)), F.lit(False))


def round_amount_flag(multiple: int = D.ROUND_MULTIPLE, exact: bool = False) -> Column:
    """Integer part (truncated toward zero) divisible by ``multiple``; ``exact`` tests the full amount."""
    amount = F.col("amount")
    whole = amount if exact else amount.cast("long")
    return F.coalesce(whole % F.lit(multiple) == F.lit(0), F.lit(False))


def large_amount_flag(threshold: float = D.LARGE_AMOUNT) -> Column:
    return F.coalesce(F.col("amount") > F.lit(threshold), F.lit(False))


def _with_gap(ledger: DataFrame, limit: int) -> DataFrame:
    """Adds ``gap``: whole seconds since the account's previous row, NULL when that is ``limit`` or more."""
    order = ["transaction_date", "transaction_id"]
    return with_previous_gap(ledger, ["account_id"], epoch_seconds(F.col("transaction_date")), order, limit)


def _with_counts(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``day_rows``, the rows of the account's day, and ``new_payee`` to ``rows`` of the ledger."""
    days = ledger.groupBy("account_id", utc_date(F.col("transaction_date")).alias("_day")).agg(F.count(F.lit(1)).alias("day_rows"))
    pairs_once = (
        ledger.filter(F.col("account_id").isNotNull() & F.col("payee_id").isNotNull())
        .groupBy("account_id", "payee_id")
        .agg(F.count(F.lit(1)).alias("_pair_n"))
        .filter(F.col("_pair_n") == 1)
        .select("account_id", "payee_id", F.lit(True).alias("_new_payee"))
    )
    counted = join_null_safe(rows.withColumn("_day", utc_date(F.col("transaction_date"))), days, ["account_id", "_day"], "left")
    counted = counted.join(pairs_once, ["account_id", "payee_id"], "left")
    return counted.withColumn("new_payee", F.coalesce("_new_payee", F.lit(False))).drop("_day", "_new_payee")


def rule_flags(
    ledger: DataFrame,
    *,
    countries: Sequence[str] = D.HIGH_RISK_COUNTRIES,
    round_multiple: int = D.ROUND_MULTIPLE,
    exact_round: bool = False,
    gap_seconds: int = D.RAPID_GAP_SECONDS,
    daily_limit: int = D.DAILY_LIMIT,
    large_amount: float | None = None,
) -> DataFrame:
    """One row per ledger row: transaction_id, account_id and a non-NULL Boolean per rule.

    Columns: high_risk_country, rapid_succession, round_amount, high_frequency,
    new_payee, and large_amount when ``large_amount`` is given.
    """
    # Row-local rules are evaluated at the scan, so only Booleans travel through the shuffles.
    local = [
        high_risk_country_flag(countries).alias("high_risk_country"),
        round_amount_flag(round_multiple, exact_round).alias("round_amount"),
    ]
    if large_amount is not None:
        local.append(large_amount_flag(large_amount).alias("large_amount"))
    rows = ledger.select("transaction_id", "account_id", "transaction_date", "payee_id", *local)
    flagged = _with_counts(ledger, _with_gap(rows, gap_seconds))
    cols = [
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("high_risk_country"),
        F.col("gap").isNotNull().alias("rapid_succession"),
        F.col("round_amount"),
        (F.col("day_rows") > F.lit(daily_limit)).alias("high_frequency"),
        F.col("new_payee"),
    ]
    if large_amount is not None:
        cols.append(F.col("large_amount"))
    return flagged.select(*cols)


def _labels_of(flags: DataFrame) -> Column:
    labelled = [(label, col) for label, col in RULE_COLUMNS.items()]
    if "large_amount" in flags.columns:
        labelled.append((D.LARGE_AMOUNT_LABEL, "large_amount"))
    return F.array_compact(F.array(*[F.when(F.col(c), F.lit(label)) for label, c in labelled]))


def alerts_from_flags(flags: DataFrame) -> DataFrame:
    """One row per (transaction_id, alert_type) rule hit."""
    return flags.select("transaction_id", F.explode(_labels_of(flags)).alias("alert_type"))


def generate_alerts(
    ledger: DataFrame,
    *,
    countries: Sequence[str] = D.HIGH_RISK_COUNTRIES,
    round_multiple: int = D.ROUND_MULTIPLE,
    exact_round: bool = False,
    gap_seconds: int = D.RAPID_GAP_SECONDS,
    daily_limit: int = D.DAILY_LIMIT,
    large_amount: float | None = None,
) -> DataFrame:
    """All rule hits over the live ledger: one row per transaction and rule label."""
    flags = rule_flags(
        ledger,
        countries=countries,
        round_multiple=round_multiple,
        exact_round=exact_round,
        gap_seconds=gap_seconds,
        daily_limit=daily_limit,
        large_amount=large_amount,
    )
    return alerts_from_flags(flags)


def _single_rule(ledger: DataFrame, column: Column, label: str) -> DataFrame:
    return ledger.filter(column).select("transaction_id", F.lit(label).alias("alert_type"))


def high_risk_country(ledger: DataFrame, countries: Sequence[str] = D.HIGH_RISK_COUNTRIES) -> DataFrame:
    """Rows whose country is on the list, exactly as written."""
    return _single_rule(ledger, high_risk_country_flag(countries), D.HIGH_RISK_COUNTRY)


def round_amount(ledger: DataFrame, multiple: int = D.ROUND_MULTIPLE, exact: bool = False) -> DataFrame:
    """Rows with a round amount (integer part, or the full amount when ``exact``)."""
    return _single_rule(ledger, round_amount_flag(multiple, exact), D.ROUND_AMOUNT)


def large_amount(ledger: DataFrame, threshold: float = D.LARGE_AMOUNT) -> DataFrame:
    """Rows whose amount is strictly above ``threshold``."""
    return _single_rule(ledger, large_amount_flag(threshold), D.LARGE_AMOUNT_LABEL)


def rapid_succession(ledger: DataFrame, gap_seconds: int = D.RAPID_GAP_SECONDS) -> DataFrame:
    """Rows less than ``gap_seconds`` whole seconds after the account's previous row."""
    rows = _with_gap(ledger.select("transaction_id", "account_id", "transaction_date"), gap_seconds)
    return _single_rule(rows, F.col("gap").isNotNull(), D.RAPID_SUCCESSION)


def payee_counts(ledger: DataFrame) -> DataFrame:
    """Rows per (account_id, payee_id); NULL is a group value of its own."""
    return ledger.groupBy("account_id", "payee_id").agg(F.count(F.lit(1)).alias("n"))


def new_payee(ledger: DataFrame) -> DataFrame:
    """Rows whose non-NULL (account, payee) pair occurs exactly once in the ledger."""
    once = (
        ledger.filter(F.col("account_id").isNotNull() & F.col("payee_id").isNotNull())
        .groupBy("account_id", "payee_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 1)
        .select("account_id", "payee_id")
    )
    return ledger.join(once, ["account_id", "payee_id"], "left_semi").select(
        "transaction_id", F.lit(D.NEW_PAYEE).alias("alert_type")
    )


def _day_groups(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("day", utc_date(F.col("transaction_date")))


def high_frequency_days(ledger: DataFrame, daily_limit: int = D.DAILY_LIMIT) -> DataFrame:
    """Account-days (NULL account or day is a group) holding more than ``daily_limit`` rows."""
    return (
        _day_groups(ledger)
        .groupBy("account_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
        .filter(F.col("n_transactions") > daily_limit)
    )


def high_frequency(ledger: DataFrame, daily_limit: int = D.DAILY_LIMIT) -> DataFrame:
    """Every row of an account-day that holds more than ``daily_limit`` rows."""
    days = _day_groups(ledger)
    busy = (
        days.groupBy("account_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > daily_limit)
        .select("account_id", "day")
    )
    return join_null_safe(days, busy, ["account_id", "day"], "left_semi").select(
        "transaction_id", F.lit(D.HIGH_FREQUENCY).alias("alert_type")
    )


TUNED_SETTINGS = {
    D.RAPID_SUCCESSION: (10, 30, 60, 300),
    D.ROUND_AMOUNT: (100, 500, 1000, 5000),
    D.HIGH_FREQUENCY: (5, 10, 20, 50),
    D.LARGE_AMOUNT_LABEL: (5000, 10000, 20000, 50000),
}


def rule_tuning(ledger: DataFrame, settings: dict[str, Sequence[int]] = TUNED_SETTINGS) -> DataFrame:
    """What each configurable rule flags at each setting: hits, accounts, and hits that no other rule has.

    The other rules are those of ``generate_alerts`` at their defaults.  One gap to
    the previous row serves every setting.  Hits are summed per account first, so
    that accounts are counted without a distinct count for each setting.
    """
    longest = max([D.RAPID_GAP_SECONDS, *settings[D.RAPID_SUCCESSION]])
    rows = ledger.select("transaction_id", "account_id", "transaction_date", "payee_id", "amount", high_risk_country_flag().alias("high_risk_country"))
    rows = _with_counts(ledger, _with_gap(rows, longest))
    flags = {
        D.RAPID_SUCCESSION: lambda limit: F.coalesce(F.col("gap") < limit, F.lit(False)),
        D.ROUND_AMOUNT: round_amount_flag,
        D.HIGH_FREQUENCY: lambda limit: F.col("day_rows") > limit,
        D.LARGE_AMOUNT_LABEL: large_amount_flag,
    }
    usual = {
        D.HIGH_RISK_COUNTRY: F.col("high_risk_country"),
        D.RAPID_SUCCESSION: flags[D.RAPID_SUCCESSION](D.RAPID_GAP_SECONDS),
        D.ROUND_AMOUNT: round_amount_flag(),
        D.HIGH_FREQUENCY: flags[D.HIGH_FREQUENCY](D.DAILY_LIMIT),
        D.NEW_PAYEE: F.col("new_payee"),
    }
    tried = [(label, setting, f"_{i}_{k}") for i, (label, values) in enumerate(settings.items()) for k, setting in enumerate(values)]
    sums = []
    for label, setting, name in tried:
        hit = flags[label](setting)
        others = reduce(or_, (flag for other, flag in usual.items() if other != label))
        sums += [F.count_if(hit).alias(f"hits{name}"), F.count_if(hit & ~others).alias(f"only{name}")]
    totals = rows.groupBy("account_id").agg(*sums).agg(
        *[
            column
            for _, _, name in tried
            for column in (
                F.coalesce(F.sum(f"hits{name}"), F.lit(0)).alias(f"hits{name}"),
                F.count_if((F.col(f"hits{name}") > 0) & F.col("account_id").isNotNull()).alias(f"accounts{name}"),
                F.coalesce(F.sum(f"only{name}"), F.lit(0)).alias(f"only{name}"),
            )
        ]
    )
    entries = [
        F.struct(
            F.lit(label).alias("alert_type"),
            F.lit(setting).alias("setting"),
            F.col(f"hits{name}").alias("hits"),
            F.col(f"accounts{name}").alias("accounts"),
            F.col(f"only{name}").alias("only_hits"),
        )
        for label, setting, name in tried
    ]
    return totals.select(F.inline(F.array(*entries)))
