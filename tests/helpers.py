"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finsentry import schemas


def ts(text: str | None) -> dt.datetime | None:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM:SS[.fff]' (the test session runs in UTC)."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def ledger(spark, rows):
    """Bank ledger rows given as (id, account, amount, time, country, payee[, processed[, type]])."""
    out = []
    for r in rows:
        tid, acct, amount, when, country, payee = r[:6]
        processed = r[6] if len(r) > 6 else False
        ttype = r[7] if len(r) > 7 else "wire"
        out.append(
            (tid, acct, None if amount is None else Decimal(str(amount)), ts(when), country, ttype, payee, processed)
        )
    return spark.createDataFrame(out, schemas.LEDGER)


def transfers(spark, rows):
    """Crypto transfers given as (id, from, to, value, time[, processed])."""
    out = []
    for r in rows:
        tid, src, dst, value, when = r[:5]
        processed = r[5] if len(r) > 5 else False
        out.append(
            (tid, src, dst, None if value is None else Decimal(str(value)), Decimal("0.1"), ts(when), "bitcoin", processed)
        )
    return spark.createDataFrame(out, schemas.CRYPTO_LEDGER)


def watchlist(spark, addresses):
    return spark.createDataFrame([(a, "test", None, None) for a in addresses], schemas.WATCHLIST)


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
