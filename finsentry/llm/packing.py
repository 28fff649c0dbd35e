"""Best-fit packing of tokenized documents into sequences of a fixed length.

The packing is planned over the histogram of piece lengths, which has at most
as many rows as a sequence has tokens, however many documents there are.  The
plan places whole counts: "so many pieces of length L go into the sequences
from s on, k in each, at offset o".  Documents then take the planned slots by
joining on their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finsentry.llm.slices import in_slices
from finsentry.session import checkpoint_dir, short_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MARKER = "<|endoftext|>"  # has an id of its own, the one after all ranks
_TOKENS_PER_BUCKET = 16_000_000
_ROW_TOKENS = 16  # what the other columns of a piece take, in tokens


class TokenBytes:
    """Token ids of texts as little-endian 32-bit bytes, from a file of byte-level BPE ranks.

    Each text is encoded in one call that returns its ids as an array, never as
    Python numbers.  No words are kept between texts: a large corpus has too many
    different ones for that to save time.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_MARKER: len(ranks)})

    def of(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special={_MARKER}).astype("<u4", copy=False).tobytes()


def tokenize_pieces(docs: DataFrame, ranks_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document's token ids, which end with the end-of-document id.

    Only documents longer than ``limit`` are cut; all their pieces but the first
    are ``limit`` long.  ``ranks_file`` must be readable on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenBytes(ranks_file)
        for batch in in_slices(batches):
            rows, pieces, starts, lengths, checks, parts = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.of(text.as_py() or "") + end
                total = len(data) // 4
                first = total % limit or limit
                for piece, stop in enumerate(range(first, total + 1, limit)):
                    start = max(0, stop - limit) if piece else 0
                    part = data[4 * start : 4 * stop]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    checks.append(zlib.crc32(part))
                    parts.append(part)
            ids = np.frombuffer(b"".join(parts), dtype="<i4")
            columns = {
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
                "ids": pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), pa.array(ids, pa.int32())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_slots(histogram: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: (length, first_rank, end_rank, each, first_sequence, offset).

    Ranks ``first_rank`` to ``end_rank`` of the pieces of a length go to the
    sequences from ``first_sequence`` on, ``each`` of them in one, from ``offset``.
    Sequences with equal room are handled as one run, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, sequences)
    rooms: list[int] = []
    opened = 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, number))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, number = limit, opened, -(-left // (limit // length))
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            slots.append((length, rank, rank + used * each, each, first, limit - room))
            put(room - each * length, first, used)
            put(room, first + used, number - used)
            rank += used * each
            left -= used * each
    return slots


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence and the offset that each takes; lengths are 1 to ``limit``.

    Pieces of one length are ranked in buckets of a bounded number of tokens, so a
    length that very many pieces share is not ranked in one task.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    largest = max((n * (length + _ROW_TOKENS) for length, n in histogram.items()), default=1)
    buckets = -(-largest // _TOKENS_PER_BUCKET)

    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("_rank", F.row_number().over(inside) - 1).join(offsets, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_bucket", "_before")

    schema = "length long, _first long, _end long, _each long, _sequence long, _offset long"
    slots = pieces.sparkSession.createDataFrame(plan_slots(histogram, limit), schema)
    place = F.col("_rank") - F.col("_first")
    return (
        # The plan's size depends on the sequence length alone.
        ranked.join(F.broadcast(slots), "length")
        .filter((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
        .select(
            *(F.col(f"`{c}`") for c in pieces.columns),
            (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + F.pmod(place, F.col("_each")) * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, ranks_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    Returns doc_id, piece, start, length, ids_crc32, ids, sequence_id and offset;
    the ids of a sequence's pieces, in order of offset, are its tokens.  A null or
    empty text is one piece that holds only the end-of-document id.
    Repeated rows are packed once each; an empty table gives an empty result;
    columns other than doc_id and text are ignored.
    """
    short_batches(docs.sparkSession)
    return pack(tokenize_pieces(docs, ranks_file, limit), limit)
