"""SentencePiece encoding and decoding, a batch of texts at a time.

A text becomes marked words: spaces turn into "▁", which begins the next word.
No piece of the vocabulary crosses into a following word, so each distinct word
is encoded once.  The distinct words of a batch are sorted, which lays out their
trie depth first: a word reuses the forward scores of the prefix that it shares
with the one before it, and only its own characters are worked out.

The vocabulary ranks merges.  A path through the lattice is the encoding exactly
when each two neighbouring pieces would stay apart if encoded alone, so every
prefix has one best last piece, and the path is read back from the word's end.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_ONE = (1,)
_KEPT_WORDS = 800_000
_KEPT_PAIRS = 1_000_000


class _Piece(dict):
    """A piece and the pieces tried after it: each has its own ``_Piece``, or False if it cannot follow."""

    __slots__ = ("text", "ids")

    def __init__(self, text: str, ids: bytes) -> None:
        self.text = text
        self.ids = ids


class WordEncoder:
    """Encodes marked words with a merge-ranked SentencePiece model."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self._ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # How long the pieces are that end in the same two or three characters, from the longest to a single character.
        ending = defaultdict(lambda: {1})
        for piece in sorted(self.ids, key=len):
            if len(piece) == 2:
                ending[piece].add(2)
            elif len(piece) > 2:
                if piece[-2:] in ending:
                    ending[piece[-3:]].add(2)
                ending[piece[-3:]].add(len(piece))
        self._lengths = {end: sorted(found, reverse=True) for end, found in ending.items()}
        self._met: dict[str, _Piece] = {}
        self._pairs = 0
        self._split: dict[str, tuple[str, str] | None] = {}
        self._known: dict[str, bytes] = {}
        self.pieces = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(size)
        ]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a piece last; None if merging its characters never makes it."""
        if piece not in self._split:
            parts, last = list(piece), None
            while len(parts) > 1:
                rank, k = min((self._ranks.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == np.inf:
                    last = None
                    break
                last = (parts[k], parts[k + 1])
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._split[piece] = last
        return self._split[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge would ever have crossed the border between two pieces.

        Going back in time, the later of the two pieces' merges is undone, and
        the parts that then met at the border must not have had a better rank.
        """
        ranks, until = self._ranks, np.inf
        while ranks.get(left + right, np.inf) >= until or left + right not in ranks:
            of_left = ranks[left] if len(left) > 1 else -1
            of_right = ranks[right] if len(right) > 1 else -1
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                until, left = of_left, self._halves(left)[1]
            else:
                # Of equal merges the one further left comes first, which here is the one across the border.
                until, right = of_right + 0.5, self._halves(right)[0]
        return False

    def _next(self, last: _Piece, text: str) -> _Piece | bool:
        """The piece ``text`` if it can follow ``last`` (an empty one at the start of a word), else False."""
        made = len(text) == 1 or self._halves(text) is not None
        fits = made and (not last.text or self._stay_apart(last.text, text))
        if fits and text not in self._met:
            # A character outside the vocabulary has the ids of its bytes.
            ids = [self.ids[text]] if text in self.ids else [self._bytes[b] for b in text.encode("utf-8", "replace")]
            self._met[text] = _Piece(text, b"".join(i.to_bytes(4, "little") for i in ids))
        last[text] = self._met[text] if fits else False
        self._pairs += 1
        return last[text]

    def learn(self, words: set[str]) -> None:
        """Encode words in trie order."""
        if len(self._known) + len(words) > _KEPT_WORDS:
            self._known.clear()
        lengths, vocabulary = self._lengths, self.ids
        # For each prefix of the word, its best last piece and its ids.
        before, last, ids = "", [_Piece("", b"")], [b""]
        for word in sorted(words):
            if self._pairs > _KEPT_PAIRS:
                for piece in self._met.values():
                    piece.clear()
                self._met.clear()
                self._pairs = 0
                before, last, ids = "", [_Piece("", b"")], [b""]
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[end - 3 : end]) or lengths.get(word[end - 2 : end], _ONE):
                    start = end - length
                    if start < 0:
                        continue
                    text = word[start:end]
                    piece = last[start].get(text)
                    if piece is None and (length == 1 or text in vocabulary):
                        piece = self._next(last[start], text)
                    if piece is not None and piece is not False:
                        last.append(piece)
                        ids.append(ids[start] + piece.ids)
                        break
                else:
                    raise ValueError(f"no encoding of {word[:end]!r}")
            self._known[word] = ids[-1]
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit bytes."""
        split = [_WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        words = set().union(*split) if split else set()
        new = words - self._known.keys()
        if new:
            # Learning may drop older words, so then all of the batch are learned anew.
            self.learn(new if len(self._known) + len(new) <= _KEPT_WORDS else words)
        return [b"".join(map(self._known.__getitem__, parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        data = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def _schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document's ids: doc_id and ids.  A null text has null ids, an empty one none.

    ``model_file`` must be readable on every executor.  Each input row gives one
    row; columns other than doc_id and text are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model_file)
        for batch in batches:
            texts = batch.column(1)
            # A few texts at a time bound the memory that their words take.
            for first in range(0, len(texts), 256):
                part = texts.slice(first, 256).to_pylist()
                ids = [None if t is None else np.frombuffer(b, dtype="<i4") for t, b in zip(part, encoder.encode(part))]
                yield pa.record_batch([batch.column(0).slice(first, 256), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, _schema(docs, "ids array<int>"))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Encoded documents (doc_id, ids) with their text; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model_file)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, _schema(encoded, "ids array<int>, text string"))


def encode_and_restore(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document's ids, their number, and the SHA-256 of the text that decoding them gives back."""
    restored = decode_documents(encode_documents(docs, model_file), model_file)
    return restored.select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("restored_sha256")
    )
