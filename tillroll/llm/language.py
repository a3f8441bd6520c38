"""Language identification with a Bloom filter whose slots hold sets of languages.

An ordinary Bloom filter answers whether an n-gram belongs to one language.
Here every slot holds one bit per language, so one lookup returns all languages
that contain the n-gram.  A text's hits are counted per language, the hits that
chance explains are taken off, and the language with the largest remaining
share of the text's n-grams wins.

Null texts and texts without a letter get the language ``und`` and the score 0.
Repeated rows get equal results, and columns other than the text are never read.
With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import mix, read_table

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: ASCII bytes that are no letters count as blanks.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
HASHES = 3
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageFilter:
    """Learned languages and, for each slot, the bits of those that use it."""

    languages: list[str]
    slots: np.ndarray  # (slots, words of 64 languages)

    def false_positive_rates(self) -> np.ndarray:
        """Chance that an n-gram unknown to a language is still reported for it."""
        used = [np.mean(self._bit(self.slots, i)) for i in range(len(self.languages))]
        return np.array(used) ** HASHES

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Number of n-grams that the filter reports for each language."""
        found = None
        for at in positions(grams, len(self.slots)):
            found = self.slots[at] if found is None else found & self.slots[at]
        return np.array([np.count_nonzero(self._bit(found, i)) for i in range(len(self.languages))])


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The 4-byte n-grams of the lower-cased letters of a whole text, piece by piece."""
    for start in range(0, len(text), PIECE):
        letters = b" %b " % text[start : start + PIECE].lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
        raw = np.frombuffer(letters, np.uint8).astype(np.uint32)
        if len(raw) > 3:
            grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
            yield grams[grams != 0x20202020]


def positions(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each hash function."""
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((spread >> np.uint64(20 * i)) & np.uint64(slots - 1)).astype(np.int64) for i in range(HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for language, texts in frame.groupby("lang")["text"]:
            grams, counts = np.unique(
                np.concatenate([g for t in texts for g in ngrams(t)] or [np.zeros(0, np.uint32)]), return_counts=True
            )
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([language] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)}
            )


def learn_languages(
    labelled: DataFrame, max_texts: int = 2000, slots: int = 1 << 18, share: float = 0.25
) -> LanguageFilter:
    """Learn the filter from the columns ``doc_id``, ``text`` and ``lang``.

    About ``max_texts`` texts of each language, chosen by a hash of their id,
    are read in full.  An n-gram belongs to every language that uses it at
    least ``share`` times as often as the language that uses it most.
    ``slots`` (a power of two, at most 2**20) bounds the size of the filter.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    masks = np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64)
    if languages:
        spark = labelled.sparkSession
        rates = spark.createDataFrame(
            [(x, i, min(1.0, max_texts / sizes[x])) for i, x in enumerate(languages)], "lang string, bit int, rate double"
        )
        chosen = labelled.join(F.broadcast(rates), "lang").where(
            F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("rate") * 1_000_000
        )
        counts = chosen.select("lang", "text").mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint")
        counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1")
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        used = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.expr("n / total"))
        per_gram = used.groupBy("gram").agg(F.collect_list(F.struct("rate", "lang")).alias("uses"))
        bits = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
        kept = per_gram.select(
            "gram", F.explode(F.expr(f"filter(uses, u -> u.rate >= {share} * array_max(uses).rate)")).alias("u")
        ).select("gram", bits[F.col("u.lang")].alias("bit"))
        slotted = kept.mapInArrow(_slots_of(slots), "slot int, part int, mask bigint")
        filled = slotted.groupBy("slot", "part").agg(F.bit_or("mask").alias("mask")).toArrow()  # a row for each slot at most
        masks[filled["slot"].to_numpy(), filled["part"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks)


def _slots_of(slots: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            mask = (np.uint64(1) << (bit % 64).astype(np.uint64)).view(np.int64)
            for at in positions(batch.column("gram").to_numpy(), slots):
                yield pa.RecordBatch.from_pydict(
                    {"slot": at.astype(np.int32), "part": (bit // 64).astype(np.int32), "mask": mask}
                )

    return place


def language_of(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the share of the text's n-grams that speak for it."""
    shared = spark.sparkContext.broadcast(model)  # at most 2**20 slots

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        chance = known.false_positive_rates()
        for texts in batches:
            found = [_decide(known, chance, t) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return detect(text)


def _decide(known: LanguageFilter, chance: np.ndarray, text: str | None) -> tuple[str, float]:
    if not text or not known.languages or not LETTER.search(text):
        return UNDETERMINED, 0.0
    hits, total = np.zeros(len(known.languages)), 0
    for grams in ngrams(text):
        hits += known.hits(grams)
        total += len(grams)
    shares = (hits / max(total, 1) - chance) / np.maximum(1 - chance, 1e-9)
    best = int(np.argmax(shares))
    return known.languages[best], float(np.clip(shares[best], 0, 1))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, by a checksum of the id, that is not learned from.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", F.expr("coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)").alias("held_out")
    )
    model = learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
