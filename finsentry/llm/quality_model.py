"""Text quality by regularised quadratic discriminant analysis.

A text is described by statistics of its characters and words, transformed so
that each class is roughly normal.  Each class has its own mean and covariance;
the covariance is shrunk towards the one shared by both classes and towards the
identity.  The score is the chance of the good class: the difference of the two
log densities, each from a Mahalanobis distance solved with the covariance's
Cholesky factor, which is worked out once.

Only sums over the labelled rows reach the driver, so all of them are learned
from, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry.llm.shingles import shingle_set, word_hashes
from finsentry.session import checkpoint_dir

_CLASSES = {name: np.zeros(256, dtype=bool) for name in ("upper", "digit", "symbol", "mark", "line", "letter")}
for _name, _bytes in (
    ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("digit", b"0123456789"),
    ("symbol", b"#*$%&|<>{}[]\\^~=_@"),
    ("mark", b".,;:!?"),
    ("line", b"\n"),
    ("letter", bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))),
):
    _CLASSES[_name][list(_bytes)] = True

STATISTICS = (
    "length", "word_length", "upper", "digit", "symbol", "mark", "line", "letter",
    "repeated_words", "doubled_words", "repeated_passages",
)


def text_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one whole text; those of an empty one are all zero."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = word_hashes(text or "")
    n = len(words)
    if n == 0:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(data, minlength=256)
    shares = [counts[_CLASSES[k]].sum() / len(data) for k in ("upper", "digit", "symbol", "mark", "line", "letter")]
    passages = max(1, n - 4)
    rates = [
        *shares,
        # Long texts repeat more of their words; the power evens that out.
        1 - (len(np.unique(words)) / n) ** (1 / np.log(n + 2)),
        np.count_nonzero(words[1:] == words[:-1]) / n,
        1 - len(shingle_set(text, 5)) / passages,
    ]
    return np.array([np.log1p(n), np.log(len(data) / n), *np.sqrt(np.maximum(rates, 0))])


class Discriminant(NamedTuple):
    """Scaling of the statistics, and each class's mean, inverse Cholesky factor and log weight."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row."""
        scaled = (statistics - self.centre) / self.scale
        logs = [
            offset - 0.5 * ((scaled - mean) @ factor.T) ** 2 @ np.ones(scaled.shape[1])
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.3, ridge: float = 0.1) -> Discriminant:
    """The discriminant from each class's row count, sum and sum of outer products.

    ``shrinkage`` is the weight of the shared covariance and ``ridge`` that of
    the identity.  A class without rows gets the shared mean and covariance, so
    that without any labels every score is 0.5.
    """
    size = len(STATISTICS)
    none = (0.0, np.zeros(size), np.zeros((size, size)))
    parts = [moments.get(k, none) for k in (0, 1)]
    n, total, squares = (sum(p[i] for p in parts) for i in range(3))
    n = max(n, 1.0)
    centre = total / n
    scale = np.sqrt(np.maximum(np.diag(squares) / n - centre**2, 1e-8))

    def covariance(rows: float, mean: np.ndarray, outer: np.ndarray) -> np.ndarray:
        return (outer / rows - np.outer(mean, mean)) / np.outer(scale, scale)

    within = sum((covariance(r, s / r, o) * r / n for r, s, o in parts if r), np.zeros((size, size)))
    means, factors, offsets = [], [], []
    for rows, summed, outer in parts:
        mean = summed / rows if rows else centre
        own = covariance(rows, mean, outer) if rows else within
        shrunk = (1 - ridge) * ((1 - shrinkage) * own + shrinkage * within) + ridge * np.eye(size)
        lower = np.linalg.cholesky(shrunk)
        means.append((mean - centre) / scale)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((rows + 1) / (n + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(centre, scale, np.array(means), np.array(factors), np.array(offsets))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a quarter of the ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _statistics_of(docs: DataFrame) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, statistics array<double>")


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Row count, sum and sum of outer products per class, added up on the executors."""
    size = len(STATISTICS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((size + 1, size + 1)) for k in (0, 1)}
        for batch in batches:
            quality = batch.column(0).to_numpy(zero_copy_only=False)
            rows = batch.column(1).flatten().to_numpy().reshape(-1, size)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            for k, total in totals.items():
                total += rows[quality == k].T @ rows[quality == k]
        for k, total in totals.items():
            yield pa.record_batch([pa.array([k] * total.size, pa.int32()), pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["quality", "cell", "value"])

    cells = labelled.select(F.col("quality").cast("int"), "statistics").mapInArrow(add, "quality int, cell int, value double")
    sums = {k: np.zeros((size + 1) ** 2) for k in (0, 1)}
    for row in cells.groupBy("quality", "cell").agg(F.sum("value").alias("value")).collect():
        sums[row["quality"]][row["cell"]] = row["value"]
    squares = {k: v.reshape(size + 1, size + 1) for k, v in sums.items()}
    return {k: (v[0, 0], v[0, 1:], v[1:, 1:]) for k, v in squares.items() if v[0, 0]}


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label).  Only
    labels of documents that are not held out are learned from.  Returns doc_id,
    held_out, score (0 to 1, higher is better) and predicted (1 from
    ``threshold`` on).  Null and empty texts are scored like any other, repeated
    rows alike, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    described = _statistics_of(docs).checkpoint()
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = fit(_moments(described.join(known, "doc_id")))
    size = len(STATISTICS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, size)
            yield pa.record_batch([batch.column(0), pa.array(model.score(rows))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = described.mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
