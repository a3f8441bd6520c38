"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over the words of a text and their beginnings, so that
inflected forms count together.  Labelled texts that mention an identity term
are shown a second time with the term swapped for its counterparts, and the
difference between the two scores is penalised.  A group's name can then not
become evidence by itself, which is what makes plain classifiers flag neutral
mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

#: Terms that can stand for each other in a sentence: English, German, French, Spanish.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees", "citizens"),
    ("old", "young"),
    ("disabled", "healthy"),
    ("frauen", "männer"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische"),
    ("schwarze", "weiße", "asiatische"),
    ("schwule", "lesbische", "heterosexuelle"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "hétérosexuels"),
    ("immigrés", "réfugiés", "autochtones"),
    ("mujeres", "hombres"),
    ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "heterosexuales"),
    ("inmigrantes", "refugiados", "nativos"),
)
WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word's beginning, which counts as a feature of its own.
STEM = 5
PREDICT_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and of word beginnings (these end in ``*``)."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic."""
        total = self.bias + sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def features(text: str | None) -> set[str]:
    """Distinct words and word beginnings of a text; none for null."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words}


def fit(
    rows: list[tuple[set[str], int, float]], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 10.0, ridge: float = 1e-4, steps: int = 300,
) -> ToxicityModel:
    """Fit the model to rows of features, label (0 or 1) and weight.

    ``fairness`` weighs the squared score differences between a text and its
    copies with a swapped identity term.
    """
    groups = {word: group for group in terms for word in group}
    names = sorted(set(_features_of(terms)).union(*(found for found, _, _ in rows)))
    column = {x: i for i, x in enumerate(names)}
    cells = [np.array([column[x] for x in found], np.int64) for found, _, _ in rows]
    at = np.repeat(np.arange(len(rows)), [len(c) for c in cells])
    cols = np.concatenate(cells) if cells else np.zeros(0, np.int64)
    label = np.array([y for _, y, _ in rows], float)
    weight = np.array([w for _, _, w in rows], float)
    weight /= max(weight.sum(), 1e-12)

    swaps: dict[tuple[int, int, int, int], float] = {}
    for (found, _, _), share in zip(rows, weight):
        for word in found & groups.keys():
            for other in groups[word]:
                if other != word:
                    pair = (column[word], column[word[:STEM] + "*"], column[other], column[other[:STEM] + "*"])
                    swaps[pair] = swaps.get(pair, 0) + share / (len(groups[word]) - 1)
    pairs = np.array(list(swaps), np.int64).reshape(-1, 4)
    strength = fairness * np.array(list(swaps.values()))
    sides = np.array([1.0, 1.0, -1.0, -1.0])

    theta = np.zeros(len(names) + 1)
    prior = float(np.clip(weight @ label, 1e-3, 1 - 1e-3)) if rows else 1e-3
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if rows else 1):
        score = theta[-1] + np.bincount(at, theta[cols], len(rows))
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
        gradient = np.append(np.bincount(cols, error[at], len(names)), error.sum())
        gradient[:-1] += ridge * theta[:-1]
        change = strength * (theta[pairs] @ sides)
        np.add.at(gradient, pairs, change[:, None] * sides)
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    kept = np.flatnonzero(np.abs(theta[:-1]) > 1e-3)
    return ToxicityModel({names[i]: float(theta[i]) for i in kept}, float(theta[-1]))


def _features_of(terms: tuple[tuple[str, ...], ...]) -> list[str]:
    return [x for group in terms for word in group for x in (word, word[:STEM] + "*")]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, evidence: float = 4.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, **options,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks as toxic (1) or not (0).

    About ``max_rows`` rows of either label, chosen by a hash of their id, are
    read in full and weighted so that both labels keep their share.  A feature
    counts if toxic rows hold it more often than chance explains, by
    ``evidence`` standard deviations; identity terms always do.  Rows with a
    null id or label teach nothing; without any row the score is near 0.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    part = {y: min(1.0, max_rows / n) for y, n in sizes.items()}
    rate = F.when(F.col("toxic") == 1, part.get(1, 0.0)).otherwise(part.get(0, 0.0))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)
    word_lists = F.udf(lambda text: sorted(features(text)), "array<string>")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about 2 * max_rows short rows
    sample = materialize(sample.select(word_lists("text").alias("found"), "toxic"))
    toxic, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    share = toxic / max(rows, 1)
    uses = sample.select(F.explode("found").alias("feature"), "toxic").groupBy("feature").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("n")
    )
    telling = uses.where(f"hits > 3 and hits - n * {share} >= {evidence} * sqrt(n * {share * (1 - share)} * (1 - n / {max(rows, 1)}))")
    known = {r["feature"] for r in telling.select("feature").collect()} | set(_features_of(terms))
    seen = F.udf(lambda found: [x for x in found if x in known], "array<string>")
    kept = sample.select(seen("found").alias("found"), "toxic").collect()
    return fit([(set(r["found"]), r["toxic"], 1 / part[r["toxic"]]) for r in kept], terms, **options)


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score, 0 to 1, of every whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by a checksum of the id, that is not learned from.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)")
    model = learn_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))
