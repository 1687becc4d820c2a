"""Encoding text into the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over the pieces reports, at each position, every
piece that ends there (following its output links), and one pass of Viterbi
over those reports keeps the best-scoring segmentation.  Characters without a
piece become byte pieces, so decoding returns the exact text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.word_hashing import shards
from tripweather.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segmented words that a task remembers; beyond this many it starts anew.
REMEMBERED_WORDS = 200_000
#: Text that is encoded at once, to bound what a task holds.
SLICE_BYTES = 4 << 20


class PieceEncoder(dict):
    """Pieces of a model as an automaton; as a mapping, the ids of each word met so far.

    No piece spans certain places, such as the start of a word or a line feed.
    A text is cut there and its words are segmented one by one, which gives
    the best segmentation of the whole.
    """

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        plain = {pieces.id_to_piece(i): i for i in range(size)
                 if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [b""] * size
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for piece, i in plain.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
            self.automaton.add_word(piece, (len(piece), pieces.get_score(i), i))
        # below every piece, so that bytes are used only where no piece fits
        last_resort = 2 * min(pieces.get_score(i) for i in plain.values()) - 10
        known = set().union(*plain)
        for c in known - set(plain):
            self.automaton.add_word(c, (1, last_resort * len(c.encode()), -1))
        self.automaton.make_automaton()
        self.unknown = re.compile(f"([^{re.escape(''.join(sorted(known)))}])")

        marks = re.escape(string.punctuation)
        beside = re.compile(f"([^{marks}{SPACE}])[{marks}]|[{marks}]([^{marks}{SPACE}])")
        joined = {c for p in plain for pair in beside.findall(p) for c in pair if c}
        whole = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in plain)
        #: Characters that some piece joins with a punctuation mark.
        self.joined = re.compile(f"[{re.escape(''.join(sorted(joined)))}]") if joined else None
        self.words = re.compile("(?s).+" if whole else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.parts = re.compile("(?s).+" if whole else
                                f"\n|{SPACE}*(?:[^{SPACE}\n{marks}]+|[{marks}]+)|{SPACE}+")

    def segment(self, text: str) -> list[int]:
        """The ids of the best-scoring segmentation of known characters."""
        best, sizes, ids = [0.0] + [-inf] * len(text), [0] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (size, score, piece) in self.automaton.iter(text):
            end += 1
            score += best[end - size]
            if score > best[end]:
                best[end], sizes[end], ids[end] = score, size, piece
        found, at = [], len(text)
        while at:
            if ids[at] >= 0:
                found.append(ids[at])
            else:
                found.extend(self.byte_ids[b] for b in reversed(text[at - 1].encode()))
            at -= sizes[at]
        return found[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.unknown.split(word)):
            ids += [self.byte_ids[b] for b in part.encode()] if k % 2 else self.segment(part)
        found = array("i", ids).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, one after the other; an empty text has none."""
        if not text:
            return b""
        mark = array("i", [self.byte_ids[b] for b in SPACE.encode()]).tobytes()
        found = []
        for k, part in enumerate(text.split(SPACE)):  # a mark that the text itself has is written as bytes
            part = (part if k else " " + part).replace(" ", SPACE)
            cut = self.words if self.joined and self.joined.search(part) else self.parts
            found.append(b"".join(map(self.__getitem__, cut.findall(part))))
        return mark.join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that stands before a first word."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; without a path, the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encoded(text: Column, model: bytes) -> Column:
    """Piece ids of each text as an array; null for a null text, empty for an empty one."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in (part for batch in batches for part in shards(batch, SLICE_BYTES)):
            parts = [None if t is None else encoder.encode(t) for t in texts.to_pylist()]
            ends = np.cumsum([0, *(len(p or b"") // 4 for p in parts)], dtype=np.int32)
            yield pa.ListArray.from_arrays(
                pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(
                    b"".join(p for p in parts if p))]), mask=pa.array([p is None for p in parts]))

    return ids(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The texts of arrays of piece ids."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for batch in batches:
            flat, sizes = batch.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(batch).to_pylist()
            found, at = [], 0
            for n in sizes:
                found.append(None if n is None else encoder.decode(flat[at:at + n].tolist()))
                at += n or 0
            yield pa.array(found, pa.string())

    return texts(ids)


def with_pieces(docs: DataFrame, *, text: str = "text", column: str = "piece_ids",
                model_file: str | None = None) -> DataFrame:
    """Add the piece ids of each text; a column of that name is replaced."""
    return docs.withColumn(column, encoded(F.col(text), model_bytes(model_file)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    model = model_bytes()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = docs.withColumn("piece_ids", encoded(F.col("text"), model))
    return ids.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                      decoded(F.col("piece_ids"), model).eqNullSafe(F.col("text")).alias("round_trip"))
