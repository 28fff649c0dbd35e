"""Quality rules: a table of thresholds over text ratios, compiled into one projection.

Each row of the table names a measure and the range in which a text passes it.
The measures (words, mean word length, symbols, stop words, repeated lines and
repeated passages) and the rules are Spark expressions over the text column, so
a scan with this filter needs no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

# Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with on by are this be or from at a an not "
    "le la les de des du et un une en que qui dans est pour par au aux ce il sur avec "
    "der die das und ein eine zu den dem von mit ist sich auf nicht als im auch es "
    "el los las una y del al por con se lo para su como más o no"
).split()

# (measure, least, most); None leaves a side open.
DEFAULT_RULES = (
    ("n_words", 10, None),
    ("mean_word_chars", 2, 20),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("repeated_line_share", None, 0.5),
    ("repeated_word_share", None, 0.2),
)

_WINDOW = 5
_ENOUGH_FOR_STOP_WORDS = 25  # a shorter text may well have none, so its share is null


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure_texts(docs: DataFrame, text_col: str = "text", stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with a struct column ``measures`` of the counts and ratios that the rules use.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.  A null text has no word.  ``n_repeat_words``
    counts the words inside five-word windows that occur twice or more in the
    text; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    # Each step is a column of its own: a lambda that reads it then looks it up and does not work it out again.
    kept = [F.col(f"`{c}`") for c in docs.columns]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    steps = docs.select(
        F.struct(*kept).alias("_row"),
        text.alias("_text"),
        F.filter(F.split(text, SPACES + "+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("_lines"),
    )
    n = F.size("_words")
    window = F.transform(
        F.sequence(F.lit(1), n - (_WINDOW - 1)),
        lambda i: F.xxhash64(*(F.element_at("_words", i + k) for k in range(_WINDOW))),
    )
    steps = steps.withColumn("_windows", F.when(n >= _WINDOW, window))
    # Texts with a repeated window get theirs sorted by hash, so that equal ones are neighbours.
    places = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = steps.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), places)
    )

    def repeated(entry: Column, k: Column) -> Column:
        before = F.get("_sorted", k - 1)["h"]
        after = F.get("_sorted", k + 1)["h"]
        return F.when(before.eqNullSafe(entry["h"]) | after.eqNullSafe(entry["h"]), entry["i"])

    steps = steps.withColumn("_starts", F.sort_array(F.array_compact(F.transform("_sorted", repeated))))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW).alias("last")),
        lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(_WINDOW), at - seen["last"])).alias("words"), at.alias("last")
        ),
        lambda seen: seen["words"],
    )
    stops = list(stop_words)
    counts = steps.select(
        "_row",
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACES + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(stops))).cast("long").alias("n_stop_words"),
    )
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
        _share(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
        _share(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        F.when(F.col("n_words") >= _ENOUGH_FOR_STOP_WORDS, F.col("n_stop_words") / F.col("n_words")).alias("stop_word_share"),
        _share(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_share"),
        _share(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_word_share"),
    )
    return counts.select("_row.*", measures.alias("measures"))


def passes(rules: Iterable[tuple[str, float | None, float | None]], measures: str = "measures") -> Column:
    """The rule table as one Boolean expression over a struct of measures; a null measure passes."""
    verdict = F.lit(True)
    for name, least, most in rules:
        value = F.col(f"{measures}.{name}")
        if least is not None:
            verdict = verdict & F.coalesce(value >= least, F.lit(True))
        if most is not None:
            verdict = verdict & F.coalesce(value <= most, F.lit(True))
    return verdict


def base_failed(measures: str = "measures") -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated passages; in whole numbers."""
    words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (words < 10) | (100 * repeated > 20 * words)


def judge_documents(docs: DataFrame, rules: Iterable[tuple] = DEFAULT_RULES) -> DataFrame:
    """Per document, in any order: doc_id, its counts, ``base_failed`` and ``kept``.

    Every input row gives one row, repeated ones too.  A null, empty or blank
    text has no word and is not kept.  Columns of ``docs`` other than doc_id and
    text are ignored, whatever their names.
    """
    judged = measure_texts(docs.select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(f"measures.{c}").alias(c) for c in counts),
        base_failed().alias("base_failed"),
        (~base_failed() & passes(rules)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, rules: Iterable[tuple] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    judged = measure_texts(docs.select(row.alias("row"), F.col("text"))).select("row", (~base_failed() & passes(rules)).alias("kept"))
    # A row that fails explodes to nothing.  The optimizer would move a plain filter below the steps that
    # work out the measures, and repeat them in it for every rule.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
