"""The ledger import, the monitoring loop over several batches, and the tracing of funds.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from finsentry.operators.tracing import watched_funds_trace
from tests.helpers import ledger, transfers, watchlist

HEADER = "transaction_id,account_id,amount,transaction_date,transaction_type,country,payee_id,channel,memo\n"
EXPORT = HEADER + """1,7,10.005,2024-01-01 10:00:00,wire,"FR",3,web,known already
2,7,0.125,2024-01-01 10:00:00,wire," North ""K""
orea ",3,web,"two
lines"
2,7,0.125,2024-01-01 10:00:00,wire," North ""K""
orea ",3,app,same but for the memo
3,7,NaN,,"",FR,,web,
,7,1.0,2024-01-01 10:00:00,wire,FR,3,web,no id
4,7,1.0,2024-02-30 10:00:00,wire,FR,3,web,no such day
5,7,Infinity,2024-01-01 10:00:00,wire,FR,3,web,too much
6,7,1e17,2024-01-01 10:00:00,wire,FR,3,web,too much
7,7,1.0,2024-01-01 10:00:00,wire,FR,3,web,one
7,7,2.0,2024-01-01 10:00:00,wire,FR,3,web,other
8,x,1.0,2024-01-01 10:00:00,wire,FR,3,web,no account number
"""


def test_funds_are_followed_forward_in_time_only(spark):
    chain = [(f"c{k}", f"N{k}", f"N{k + 1}", 1, f"2024-01-02 10:00:{k:02d}") for k in range(7)]
    rows = [
        ("a", "W", "A", 5, "2024-01-01 10:00:00"),
        ("b", "A", "B", 3, "2024-01-01 10:00:00"),  # at the same moment: not yet tainted
        ("c", "A", "C", 3, "2024-01-01 10:00:00.000001"),
        ("d", "C", "A", 2, "2024-01-01 11:00:00"),  # a loop
        ("e", "C", "W", 2, "2024-01-01 11:00:00"),  # back to the listed address
        ("f", "B", "D", 1, "2024-01-01 12:00:00"),
        ("g", "W", "E", 1, "2024-01-03 10:00:00"),
        ("h", "C", "E", 1, "2024-01-01 12:00:00"),  # earlier, over more hops
        ("i", "E", "F", 1, "2024-01-02 12:00:00"),
        ("j", "W", "N0", 1, "2024-01-01 00:00:00"),
        *chain,
    ]
    found = watched_funds_trace(transfers(spark, rows), watchlist(spark, ["W", "W", "w", None]))
    got = {r["address"]: (r["hops"], r["transfers"], float(r["value_usd"])) for r in found.collect()}
    expected = {"A": (1, 2, 7.0), "C": (2, 1, 3.0), "E": (1, 2, 2.0), "F": (4, 1, 1.0)} | {f"N{k}": (k + 1, 1, 1.0) for k in range(8)}
    assert got == expected
    assert watched_funds_trace(transfers(spark, rows), watchlist(spark, [])).count() == 0
