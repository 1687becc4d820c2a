"""Language identification by rank-order profiles of letter n-grams.

The profile of a language lists its most frequent n-grams, one to three letters
long, by rank.  A text is given the language whose profile is closest: every
frequent n-gram of the text adds by how many places its rank is off, or the
length of a profile where the profile lacks it.

N-grams are taken within words: everything but letters is a gap, and a gap at
an edge is part of the n-gram.  Each is packed into one number with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweather.llm.word_hashing import shards
from tripweather.sources.tables import read_table

#: N-grams of a profile.
PROFILE_GRAMS = 400
#: More labels than there are languages mean that the column holds something else.
MOST_LANGUAGES = 10_000
#: What is written where a text has no letter.
UNDETERMINED = "und"
#: Bits that hold a letter; no letter lies beyond the third plane of Unicode.
BITS = 18
#: Letters that are counted at once, to bound memory.
PIECE = 1 << 20


@cache
def _small_letters() -> np.ndarray:
    """For every code point its small letter, or 0 if it is no letter."""
    return np.array([0 if not chr(c).isalpha() else ord(chr(c).lower()[0]) for c in range(0x110000)], dtype=np.int64)


def letters(text: str) -> np.ndarray:
    """The letters of a text in small form, with 0 for everything else and at both ends."""
    return _small_letters()[np.frombuffer(f" {text} ".encode("utf-32-le"), dtype=np.uint32)]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order with the sums of their counts."""
    values, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return values, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)


def gram_counts(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some letters, in ascending order, and how often each occurs."""
    parts = [(found[:0], found[:0])]
    for at in range(0, len(found) - 2, PIECE):
        c = found[at + 2:at + 2 + PIECE]
        a, b = found[at:at + len(c)], found[at + 1:at + 1 + len(c)]
        parts.append(np.unique((a | b << BITS | c << 2 * BITS)[b != 0], return_counts=True))
    # Every letter is in the middle of one group of three, so shorter n-grams follow from those.
    three, n = _summed(parts) if len(parts) > 2 else parts[-1]
    a, b, c = (three >> k * BITS & (1 << BITS) - 1 for k in range(3))
    last = c == 0
    one, two, size = b, a | b << BITS, 1 << 3 * BITS
    return _summed([(one + size, n), (two + 2 * size, n), (b[last] + 2 * size, n[last]), (three + 3 * size, n)])


@dataclass(frozen=True)
class Profiles:
    """Languages, the n-grams of all their profiles in order, and the rank of each n-gram in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def closest(self, text: str | None) -> tuple[str, float]:
        """Language of a text, and how close it is: 1 if all ranks agree, 0 if no n-gram is known."""
        grams, counts = gram_counts(letters(text or ""))
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        first = np.lexsort((grams, -counts))[:PROFILE_GRAMS]
        at = np.minimum(np.searchsorted(self.grams, grams[first]), len(self.grams) - 1)
        off = np.abs(self.ranks[:, at] - np.arange(len(first)))
        off[(self.ranks[:, at] < 0) | (self.grams[at] != grams[first])] = PROFILE_GRAMS
        distances = off.sum(axis=1)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PROFILE_GRAMS * len(first))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of the texts of each language, counted by batches of about a million letters."""
    for batch in batches:
        for texts, names in _aligned(batch):
            by_language: dict[str, list[str]] = {}
            for name, text in zip(names, texts):
                by_language.setdefault(name, []).append(text)
            for name, own in by_language.items():
                grams, counts = gram_counts(letters("\n".join(own)))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 names=["language", "gram", "n"])


def _aligned(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[str]]]:
    at = 0
    for texts in shards(batch.column(0), PIECE):
        yield texts.to_pylist(), batch.column(1).slice(at, len(texts)).to_pylist()
        at += len(texts)


def fit_profiles(docs: DataFrame, *, text: str = "text", language: str = "lang") -> Profiles:
    """Learn the profile of every language from all texts that are labelled with it.

    Rows without a text or a label teach nothing; a language whose texts have no
    letter gets no profile.  N-grams that occur equally often stand in the order
    of their letters.  The profiles are small: ``PROFILE_GRAMS`` for each label.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    counts = known.mapInArrow(_counted, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram")) - 1
    rows = counts.withColumn("rank", rank).where(F.col("rank") < PROFILE_GRAMS).limit(PROFILE_GRAMS * MOST_LANGUAGES + 1).select(
        "language", "gram", "rank").collect()
    if len(rows) > PROFILE_GRAMS * MOST_LANGUAGES:
        raise ValueError(f"column {language} has more than {MOST_LANGUAGES} labels")
    languages = sorted({r.language for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.int64))
    ranks = np.full((len(languages), len(grams)), -1)
    place = {name: k for k, name in enumerate(languages)}
    ranks[[place[r.language] for r in rows], np.searchsorted(grams, [r.gram for r in rows])] = [r.rank for r in rows]
    return Profiles(languages, grams, ranks)


def with_language(docs: DataFrame, profiles: Profiles, *, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each text and a score from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if no language was learned.  Equally close languages are decided by name.
    """
    def closest(text: Column) -> Column:
        @F.arrow_udf("struct<language:string,score:double>")
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                names, scores = zip(*[profiles.closest(t.as_py()) for t in batch])
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["language", "score"])

        return found(text)

    return docs.withColumn("__found", closest(F.col(text))).withColumns(
        {language: F.col("__found.language"), score: F.col("__found.score")}).drop("__found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of those that have a label."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = fit_profiles(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")
