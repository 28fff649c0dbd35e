"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is cut into
short chunks, each chunk is compressed with every dictionary, and the language
whose dictionary gives the fewest bytes in all wins.  When the runner-up comes
close, the answer is marked as uncertain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 400  # labelled documents that one dictionary is made of, at most
SAMPLE_CHARACTERS = 300  # from each
SAMPLE_PLACES = 3  # that they are taken from
CHUNK_BYTES = 4096
UNKNOWN = "und"
_LEVEL = 6


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of the ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _sample(characters: int) -> Column:
    """Passages from all parts of a text, their places picked by a hash, so that a common opening is not all that is learned."""
    length, size = F.length("text"), max(1, characters // SAMPLE_PLACES)
    part = F.floor(length / SAMPLE_PLACES)
    starts = (
        part * k + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(part - size + 1, F.lit(1))) + 1 for k in range(SAMPLE_PLACES)
    )
    passages = (F.substring("text", start.cast("int"), F.lit(size)) for start in starts)
    return F.when(length <= characters, F.col("text")).otherwise(F.concat_ws("\n", *passages))


def learn_dictionaries(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """Sample text of each language from a bounded number of labelled documents, picked by a hash of their id."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    picked = labelled.select(
        "lang", F.xxhash64("doc_id").alias("order"), _sample(characters).alias("sample")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "sample"))
    samples: dict[str, list[str]] = {}
    for row in picked.withColumn("rank", rank).filter(F.col("rank") <= documents).orderBy("lang", "rank").collect():
        samples.setdefault(row["lang"], []).append(row["sample"])
    return {lang: "\n".join(texts).lower().encode("utf-8", "replace") for lang, texts in samples.items()}


class Compressors:
    """One compressor per language, in order of their names."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self._each = []
        for lang in self.languages:
            data = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                _LEVEL, source_size=CHUNK_BYTES, dict_size=len(dictionaries[lang]),
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            data.precompute_compress(compression_params=settings)
            self._each.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the whole text, in lower case, with each dictionary."""
        data = text.lower().encode("utf-8", "replace")
        chunks = [data[k : k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES)]
        return [sum(len(c.compress(chunk)) for chunk in chunks) for c in self._each]

    def identify(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, score and whether the runner-up is further off than ``margin``, as a share of its size."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = [s for k, s in enumerate(sizes) if k != best]
        gap = 1 - sizes[best] / min(others) if others else 1.0
        # Chances by size per character, so that a long text is not simply always certain.
        weights = [math.exp(-100 * (s - sizes[best]) / sizes[best]) for s in sizes]
        return self.languages[best], 1 / sum(weights), gap > margin


def identify_language(docs: DataFrame, margin: float = 0.01) -> DataFrame:
    """Every document's language.

    ``docs`` has doc_id, text and lang; lang is used only to learn, and only from
    documents that are not held out.  Returns doc_id, held_out, lang_pred, score
    (0 to 1) and certain (false when the margin to the next language is narrow).
    A text that is null or has no letter is "und" with score 0, as is every text
    when no language was learned.  Repeated rows get equal answers.
    """
    dictionaries = learn_dictionaries(docs)
    names = ["doc_id", "lang_pred", "score", "certain"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            found = [compressors.identify(text.as_py(), margin) for text in batch.column(1)]
            langs, scores, certain = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())], names=names
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, certain boolean")
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "certain")
