"""The language of each text, told by which languages know its letter sequences.

What is learned is one bit-sliced Bloom filter for all languages.  A slot holds
a bit per language, so looking up a sequence gives at once every language that
contains it.  A text belongs to the language that knows most of its sequences,
after taking off those that the filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import id_type
from tidemark.llm.staging import read_documents, written
from tidemark.llm.words import slices, windows

UNDETERMINED = "und"
LETTERS = 4
# A language contains a sequence that makes up this share of its text, so it contains at most 1 / LEAST_SHARE of them.
LEAST_SHARE = 1e-5
# Slots of the filter, 8 MB for every 64 languages, and how many of them each sequence sets.
SLOT_BITS, HASHES = 20, 3

_TEXT_AT_ONCE = 1 << 20
_PAD = "\x01"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of four letters or word ends, where those of each text begin, and which texts have a letter."""
    texts = [text.lower() if text else "" for text in column.to_pylist()]
    chars = np.frombuffer("".join(f"{_PAD}{text}{_PAD}{_PAD}" for text in texts).encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 3)
    letter = _is_letter()[chars]
    # Other characters between two words count as one space.
    kept = letter | (chars == ord(_PAD))
    kept[1:] |= letter[:-1]
    before = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
    letters = np.diff(np.concatenate(([0], np.cumsum(letter)))[np.concatenate(([0], ends))])
    found = windows(np.where(letter, chars, ord(" "))[kept].astype(np.uint64), LETTERS)
    inside = np.ones(before[-1], bool)
    for k in range(1, LETTERS):
        inside[before[1:] - k] = False
    return found[inside[: len(found)]], np.concatenate(([0], np.cumsum(np.diff(before) - LETTERS + 1))), letters > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, limit=_TEXT_AT_ONCE)):
        found, begin, lettered = _sequences(part.column("text"))
        names = part.column("lang").dictionary_encode()
        lang = np.repeat(np.where(lettered, names.indices.to_numpy(), -1), np.diff(begin))
        for k, name in enumerate(names.dictionary.to_pylist()):
            grams, counts = np.unique(found[lang == k], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[i]`` has bit ``k % 64`` of word ``k // 64`` set if a sequence of language ``k`` falls there."""

    languages: list[str]
    slots: np.ndarray

    def chance(self) -> np.ndarray:
        """For each language, the share of unknown sequences that it seems to contain."""
        full = [np.mean(self.slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(self.languages))]
        return np.array(full) ** HASHES

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """The languages that contain each sequence, as bits."""
        out = self.slots[grams & np.uint64((1 << SLOT_BITS) - 1)]
        for k in range(1, HASHES):
            out &= self.slots[grams >> np.uint64(k * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)]
        return out


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """A filter of the languages in ``docs`` (``text``, ``lang``), from all texts that have a letter and a ``lang``.

    Only the finished filter reaches the driver, whose size does not depend on the number of documents.
    """
    counts = docs.where("lang is not null").select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(_count, "lang string, gram long, n long")
    counts = written(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-sequences")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # The language with the most text comes first, which also settles ties.
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    number = F.array_position(F.array(*map(F.lit, languages)) if languages else F.array().cast("array<string>"), F.col("lang")).cast("int") - 1
    contained = counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("gram", number.alias("number"))
    places = F.array(*(F.shiftrightunsigned("gram", k * SLOT_BITS).bitwiseAND((1 << SLOT_BITS) - 1) for k in range(HASHES)))
    bits = contained.select(F.explode(places).alias("slot"), F.floor(F.col("number") / 64).alias("word"), F.expr("shiftleft(1L, number % 64)").alias("bit"))
    bits = bits.groupBy("slot", "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64)), np.uint64)
    slots[bits["slot"].to_numpy(), bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, slots)


def _identify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageFilter = shared.value
        chance = known.chance()
        names = pa.array([*known.languages, UNDETERMINED], pa.string())
        for part in (part for batch in batches for part in slices(batch, limit=_TEXT_AT_ONCE)):
            found, begin, lettered = _sequences(part.column("text"))
            n, masks = np.diff(begin), known.containing(found)
            shares = np.zeros((len(names), len(n)))
            for k, by_chance in enumerate(chance):
                hits = np.concatenate(([0], np.cumsum(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1), dtype=np.int64)))
                shares[k] = np.clip((np.diff(hits[begin]) / n - by_chance) / max(1 - by_chance, 1e-9), 0, 1)
            first = np.where(lettered, shares.argmax(axis=0), len(names) - 1)
            columns = {"doc_id": part.column("doc_id"), "lang_pred": names.take(pa.array(first)), "score": shares[first, np.arange(len(n))]}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """The language of each whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the share, from 0 to 1, of the text's letter sequences that the
    language contains.  A text that is null or has no letter is ``und`` with score 0, as is every text if no
    language is known.  One without any known sequence gets the language with the most text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    return docs.select("doc_id", "text").mapInArrow(_identify(shared), f"doc_id {id_type(docs)}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = learn_languages(docs.where(~held_out))
    return identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
