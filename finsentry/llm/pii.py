"""Personal data in texts: pattern matches, and a semi-Markov CRF for what patterns miss.

Four kinds are found: e-mail addresses, IPv4 addresses, card numbers and phone
numbers.  Each has a pattern with a check (a Luhn digit sum, octets up to 255, a
number of digits).  Patterns are greedy, so two numbers side by side can run
together, whatever stands between them, and fail the check.  There a semi-Markov conditional random field takes
over: whole-span features score every candidate segment of a bounded number of
tokens, and dynamic programming picks boundaries and kinds together.  Pattern
matches always stay; the model adds spans beside them.

The model is trained on labelled lines that this module writes itself, so it is
the same whatever corpus it is applied to.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A found span, in characters; ``end`` is exclusive."""

    start: int
    rank: int  # place of the kind in KINDS
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def _luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    doubled = (2 * d - 9 * (d > 4) for d in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _phone_digits(text: str) -> bool:
    return 9 <= len(_DIGIT.findall(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns that pass their checks, by start and kind."""
    spans = []
    if "@" in text:
        last = 0
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                last = match.end()
                spans.append(Span(start, 0, last))
    if _DIGIT.search(text):
        for rank, pattern, valid in ((1, _IP, _octets), (2, _CARD, _luhn), (3, _PHONE, _phone_digits)):
            spans += [Span(m.start(), rank, m.end()) for m in pattern.finditer(text) if valid(m.group())]
    return sorted(spans)


# ---- The model ---------------------------------------------------------------

MAX_TOKENS = 24  # tokens in one entity at most
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
# Numbers with anything between them that a pattern can run across.  Every failed match lies inside one such
# region.  E-mail addresses have no check to fail: each "@" that could give one is matched already.
_REGION = re.compile(r"[+(]?[0-9]+(?:[ ().+-]+[0-9]+)*")
_SHAPES = (
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    re.compile(r"[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){2,3}(?:[ -][0-9]{1,4})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"),
    re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,5}){1,4}"),
)
_CHECKS = (lambda _: True, _octets, _luhn, _phone_digits)
_FEATURES = 6


class _Segment(NamedTuple):
    first: int  # token index
    last: int  # exclusive
    rank: int
    features: np.ndarray


def _segments(text: str, start: int = 0, stop: int | None = None) -> tuple[list[int], list[_Segment]]:
    """Token boundaries of the region from ``start`` to ``stop`` and its candidate segments, each with features
    of the whole span and of the characters beside it."""
    stop = len(text) if stop is None else stop
    bounds = [m.start() for m in _TOKEN.finditer(text, start, stop)] + [stop]
    found = []
    for i in range(len(bounds) - 1):
        if text[bounds[i]] in " .-()":
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(bounds) - 1) + 1):
            span = text[bounds[i] : bounds[j]]
            for rank, shape in enumerate(_SHAPES):
                if not shape.fullmatch(span):
                    continue
                before, after = text[max(0, bounds[i] - 1) : bounds[i]], text[bounds[j] : bounds[j] + 1]
                values = np.zeros((len(KINDS), _FEATURES))
                values[rank] = (
                    1.0,
                    _CHECKS[rank](span),
                    before not in _LOCAL,
                    after not in _LOCAL,
                    len(span) / 20,
                    len(_DIGIT.findall(span)) in (10, 11, 12, 16),
                )
                found.append(_Segment(i, j, rank, values.ravel()))
    return bounds, found


def _best_path(n: int, segments: list[_Segment], weights: np.ndarray) -> list[_Segment]:
    """The segmentation with the highest score; tokens outside a segment score nothing."""
    by_end: dict[int, list[_Segment]] = {}
    for s in segments:
        by_end.setdefault(s.last, []).append(s)
    score, chosen = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        score[j] = score[j - 1]
        for s in by_end.get(j, ()):
            if (value := score[s.first] + float(weights @ s.features)) > score[j]:
                score[j], chosen[j] = value, s
    path, j = [], n
    while j:
        if chosen[j]:
            path.append(chosen[j])
            j = chosen[j].first
        else:
            j -= 1
    return path[::-1]


def _expected(n: int, segments: list[_Segment], weights: np.ndarray) -> np.ndarray:
    """Features expected under the model: each segment's features by its probability."""
    scores = [float(weights @ s.features) for s in segments]
    forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    forward[0] = backward[n] = 0.0
    for j in range(1, n + 1):
        forward[j] = forward[j - 1]
        for s, value in zip(segments, scores):
            if s.last == j:
                forward[j] = np.logaddexp(forward[j], forward[s.first] + value)
    for i in range(n - 1, -1, -1):
        backward[i] = backward[i + 1]
        for s, value in zip(segments, scores):
            if s.first == i:
                backward[i] = np.logaddexp(backward[i], backward[s.last] + value)
    chances = (np.exp(forward[s.first] + v + backward[s.last] - forward[n]) for s, v in zip(segments, scores))
    return sum((p * s.features for p, s in zip(chances, segments)), np.zeros(len(weights)))


def _training_lines(number: int, seed: int) -> list[tuple[str, set[tuple[int, int, int]]]]:
    """Made-up number runs with their true spans: entities and look-alikes side by side."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def card() -> str:
        body = digits(15)
        return next(body + c for c in "0123456789" if _luhn(body + c))

    makers = (
        (1, lambda: ".".join(str(draw.randrange(256)) for _ in range(4))),
        (2, card),
        (2, lambda: " ".join(re.findall("....", card()))),
        (3, lambda: f"+{draw.randrange(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"+{draw.randrange(1, 99)} {digits(3)} {digits(3)} {digits(4)}"),
        (3, lambda: f"+{digits(11)}"),
        (None, lambda: next(n for n in iter(lambda: digits(16), None) if not _luhn(n))),
        (None, lambda: f"{draw.randrange(256, 999)}.{digits(3)}.{digits(2)}.{digits(1)}"),
        (None, lambda: digits(draw.randrange(1, 9))),
        (None, lambda: f"{digits(4)}-{digits(2)}-{digits(2)}"),
        (None, lambda: f"{digits(2)}.{digits(2)}"),
    )
    lines = []
    for _ in range(number):
        text, spans = "", set()
        for rank, make in draw.choices(makers, k=draw.randrange(2, 4)):
            text += draw.choice((" ", " ", "  ", " - ", "-")) if text else ""
            start = len(text)
            text += make()
            if rank is not None:
                spans.add((start, len(text), rank))
        lines.append((text, spans))
    return lines


@lru_cache(maxsize=4)
def train(lines: int = 300, steps: int = 60, seed: int = 7) -> tuple[float, ...]:
    """Weights of the model, by gradient ascent on the likelihood of labelled lines."""
    examples = []
    for text, truth in _training_lines(lines, seed):
        bounds, segments = _segments(text)
        right = [s for s in segments if (bounds[s.first], bounds[s.last], s.rank) in truth]
        observed = sum((s.features for s in right), np.zeros(len(KINDS) * _FEATURES))
        examples.append((len(bounds) - 1, segments, observed))
    weights, scale = np.zeros(len(KINDS) * _FEATURES), np.full(len(KINDS) * _FEATURES, 1e-6)
    for _ in range(steps):
        slope = sum(observed - _expected(n, segments, weights) for n, segments, observed in examples) / lines
        slope -= 1e-4 * weights
        scale += slope**2
        weights = weights + slope / np.sqrt(scale)
    return tuple(weights)


def model_spans(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """Spans that the model finds in runs of numbers, clear of the known ones."""
    if not _DIGIT.search(text):
        return []
    added = []
    for region in _REGION.finditer(text):
        inside = [s for s in known if s.start < region.end() and s.end > region.start()]
        if any(s.start <= region.start() and s.end >= region.end() for s in inside):
            continue
        if len(_DIGIT.findall(region.group())) < 9 and region.group().count(".") < 3:
            continue  # too short for any kind
        bounds, segments = _segments(text, *region.span())
        taken = bytearray(region.end() - region.start())
        for k in inside:
            first, last = max(0, k.start - region.start()), min(len(taken), k.end - region.start())
            taken[first:last] = b"\1" * (last - first)
        clear = [s for s in segments if taken.find(1, bounds[s.first] - region.start(), bounds[s.last] - region.start()) < 0]
        added += [Span(bounds[s.first], s.rank, bounds[s.last]) for s in _best_path(len(bounds) - 1, clear, weights)]
    return added


# ---- Spark -------------------------------------------------------------------


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data.

    Returns doc_id, the number of pattern matches of each kind (n_email, n_ip,
    n_card, n_phone), base_sha256 (of the pattern matches written as
    kind:start:end, in order and joined by commas) and spans (all spans, written
    likewise).  Positions count code points.  A null or empty text has no span.
    Each input row gives one row; columns other than doc_id and text are ignored.
    """
    weights = np.array(train())
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, listed = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                counts.append([sum(s.rank == k for s in base) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(",".join(map(str, base)).encode()).hexdigest())
                listed.append(",".join(map(str, sorted(base + model_spans(text, base, weights)))))
            columns = np.array(counts, dtype=np.int64).reshape(-1, len(KINDS)).T
            yield pa.record_batch(
                [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in columns), pa.array(digests, pa.string()), pa.array(listed, pa.string())],
                names=names,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; null texts stay null."""
    weights = np.array(train())

    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        base = pattern_spans(text)
        out, last = [], 0
        for span in sorted(base + model_spans(text, base, weights)):
            if span.end > last:
                out += [text[last : max(last, span.start)], f"<{KINDS[span.rank]}>" if span.start >= last else ""]
                last = span.end
        return "".join(out) + text[last:]

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action=None)

    return docs.withColumn(text_col, mask(F.col(f"`{text_col}`")))
