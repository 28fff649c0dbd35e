"""Secret scanning with a trigram inverted index.

Every rule is a regular expression.  The literal parts that a match must contain
give a Boolean query over trigrams: any of several alternatives, all trigrams of
one.  The index lists, per trigram that some rule needs, the documents that have
it; intersecting these lists leaves few candidates per rule, and only those are
matched against the expression.  A rule without a mandatory trigram is matched
against every text.

All of it is DataFrame expressions: no user function runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from re import _constants as ops
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret.  ``value`` is the group that must have ``least`` characters, 0 for the whole match."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    base: bool = False


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
)
MORE_RULES = (
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES


def _literals(tree: Iterable, limit: int = 64) -> list[list[str]]:
    """Alternatives of a parsed expression, each as the literal strings that it contains in order."""
    found = [[""]]
    for op, value in tree:
        if op is ops.LITERAL:
            options = [[chr(value)]]
        elif op is ops.SUBPATTERN:
            options = _literals(value[3])
        elif op is ops.BRANCH:
            options = [option for branch in value[1] for option in _literals(branch)]
        elif op is ops.MAX_REPEAT and value[0] == 1 == value[1]:
            options = _literals(value[2])
        elif op is ops.MAX_REPEAT and value[1] == 1:
            options = [[""], *_literals(value[2])]
        elif op is ops.MAX_REPEAT and value[0] >= 1:
            options = [[*option, ""] for option in _literals(value[2])]
        else:
            options = [["", ""]]  # anything may stand here
        if len(found) * len(options) > limit:
            options = [["", ""]]
        # The last string of what came before goes on with the first of what follows.
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in full; empty if there is none to go by."""
    alternatives = set()
    for strings in _literals(regex_parser.parse(pattern)):
        alternatives.add(frozenset(s[k : k + 3].lower() for s in strings for k in range(len(s) - 2)))
    return [] if frozenset() in alternatives else sorted(alternatives, key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of the given trigrams that a document's text has."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per document, the kinds of rules whose trigram query its posting lists satisfy: doc_id, kinds."""
    queries = [
        (rule.kind, number, len(trigrams), trigram)
        for rule in rules
        for number, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(trigrams)
    ]
    schema = "kind string, alternative int, needed int, trigram string"
    # One row per trigram of a rule, so the rules alone bound its size.
    terms = F.broadcast(index.sparkSession.createDataFrame(queries, schema))
    met = index.distinct().join(terms, "trigram").groupBy("doc_id", "kind", "alternative", "needed").agg(F.count(F.lit(1)).alias("n"))
    return met.filter("n = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, rank: int) -> Column:
    """Matches of a rule in column ``text`` that are long enough, as structs of start, rank and kind:start:end."""
    # From the end of the last match: what is skipped, then the match.  \G keeps a search from starting anywhere else.
    step = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    text = F.col("text")
    sizes = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, step, F.lit(1)), F.length).alias("skipped"),
        F.transform(F.regexp_extract_all(text, step, F.lit(2)), F.length).alias("matched"),
        F.transform(F.regexp_extract_all(text, step, F.lit(2 + rule.value)), F.length).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,label:string>>")

    def add(seen: Column, size: Column) -> Column:
        start = seen["at"] + size["skipped"]
        end = start + size["matched"]
        label = F.concat(F.lit(rule.kind + ":"), start.cast("string"), F.lit(":"), end.cast("string"))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), label.alias("label"))
        found = F.when(size["value"] >= rule.least, F.array_append(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, add, lambda seen: seen["spans"])).otherwise(empty)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's secrets.

    Returns doc_id, the number of spans of each base rule (n_assign, n_access,
    n_hex), base_sha256 (of the base spans written as kind:start:end, by start
    and then rule, joined by commas) and spans (those of all rules, written
    likewise).  Positions count code points.  A null or empty text has no span.
    Each input row gives one row; columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    found = candidates(trigram_index(docs, trigrams), [r for r in rules if queries[r.kind]])
    texts = docs.join(found, "doc_id", "left")

    spans = []
    for rank, rule in enumerate(rules):
        matched = _spans(rule, rank)
        if queries[rule.kind]:
            matched = F.when(F.array_contains("kinds", rule.kind), matched)
        spans.append(matched.alias(f"_{rule.kind}"))
    base = [rule.kind for rule in rules if rule.base]

    def listed(kinds: Iterable[str]) -> Column:
        none = F.array().cast("array<struct<start:int,rank:int,label:string>>")
        merged = F.concat(*(F.coalesce(f"_{kind}", none) for kind in kinds))
        return F.array_join(F.transform(F.sort_array(merged), lambda s: s["label"]), ",")

    return texts.select("doc_id", *spans).select(
        "doc_id",
        *(F.coalesce(F.size(f"_{kind}"), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed([rule.kind for rule in rules]).alias("spans"),
    )
