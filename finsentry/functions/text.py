"""Text expressions: HTML escaping, stable alert ids, list formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities for the five characters that must not appear raw in a page, in the order they are replaced
# (the ampersand first, so that the entities themselves are not escaped again).
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;"))


def html_escape(col: Column) -> Column:
    """Escape &, <, >, double and single quotes; NULL becomes the empty text."""
    out = F.coalesce(col.cast("string"), F.lit(""))
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def alert_id(ledger_name: str, transaction_id: Column, alert_type: Column) -> Column:
    """Lower-case hex SHA-256 of '<ledger>:<transaction_id>:<alert_type>', stable under retries."""
    text = F.concat(F.lit(f"{ledger_name}:"), transaction_id.cast("string"), F.lit(":"), alert_type)
    return F.sha2(text, 256)


def names_of_nulls(columns: Sequence[str]) -> Column:
    """The names of the NULL columns among ``columns``, joined by ', ' (empty when none)."""
    return F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
