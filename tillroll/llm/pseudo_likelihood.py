"""Language-model scores from a masked window network.

Every word is predicted from the two words before and the two after it; the sum
of the log-probabilities of a document's words is its pseudo-log-likelihood.
The network is small enough to score every word of a corpus: the neighbours'
vectors are added, squashed, and a two-step softmax first predicts a group of
words and then the word within the group.

The vocabulary comes from the word counts of all documents and grows with them.
A word outside it is predicted in two steps as well: the network gives the
probability of an unlisted word of its length, and pairs of neighbouring bytes,
counted in all unlisted words, give that of its spelling.  So the probabilities of all
possible words add up to 1, and unknown words never look likelier than known ones
for sharing an id.

Training uses every window of every document once, in a few passes that each take
their own share.  Each task trains a copy of the network on its own windows, the copies
are averaged by number of windows, and the average starts the next pass.

Null texts and texts without words have no windows and score 0 over 0 words; an empty
table trains nothing.  Repeated rows count each time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table

SIDE = 2
#: Ids before the frequent words: 0 for the edge of a text, the others for unlisted words by their length in bytes.
RARE = 24
#: Words scored in one step.
BLOCK = 1 << 14


class Vocabulary(dict):
    """Word ids, and the log-probabilities of a byte after another in unlisted words."""

    def __init__(self, words: dict[str, int], pairs: np.ndarray) -> None:
        super().__init__(words)
        self.size = RARE + len(words)
        seen = pairs + 0.1
        seen[:, 32] = 0  # a blank ends a word; its length is known already
        self.spelling = np.log(seen / seen.sum(1, keepdims=True), where=seen > 0, out=np.zeros((256, 256)))

    def numbered(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of a text, and the bytes of the unlisted ones with blanks around each."""
        words = (text or "").lower().split()
        ids = np.fromiter(map(self.get, words, itertools.repeat(0)), np.int64, len(words))
        unlisted = ids == 0
        raw = _joined(list(itertools.compress(words, unlisted.tolist())))
        ids[unlisted] = np.minimum(np.diff(np.flatnonzero(raw == 32)) - 1, RARE - 1)
        return ids, raw

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of all words of a text."""
        return self.numbered(text)[0]

    def spelling_log_probability(self, text: str | None) -> float:
        """Sum over the unlisted words of a text: the log-probability of each among all words of its id."""
        return self.spelled(self.numbered(text)[1])

    def spelled(self, raw: np.ndarray) -> float:
        """The same for the bytes of the unlisted words."""
        total = float(self.spelling.ravel()[raw[:-1].astype(np.int64) << 8 | raw[1:]].sum())
        lengths = np.diff(np.flatnonzero(raw == 32)) - 1
        return total - math.log(2) * float(np.maximum(lengths - (RARE - 2), 0).sum())  # the last id holds all longer words


def _joined(words: list[str]) -> np.ndarray:
    """The bytes of all words, with a blank before and after each."""
    return np.frombuffer(" ".join(["", *words, ""]).encode("utf-8", "replace") or b" ", np.uint8)


@dataclass
class WindowNetwork:
    """Parameters: neighbour vectors for each side position, and the two softmax layers."""

    near: np.ndarray  # (2 * SIDE, words, width)
    group: np.ndarray  # (width + 1, groups), the last row is the bias
    member: np.ndarray  # (width, words in a group)
    bias: np.ndarray  # (groups, words in a group)

    @staticmethod
    def initial(words: int, width: int) -> "WindowNetwork":
        """A network for this many word ids, in about as many groups as a group has words."""
        rng = np.random.default_rng(7)
        members = math.isqrt(words - 1) + 1
        groups = -(-words // members)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return WindowNetwork(
            draw(2 * SIDE, words, width), draw(width + 1, groups), draw(width, members), np.zeros((groups, members), np.float32)
        )

    def parts(self) -> list[np.ndarray]:
        return [self.near, self.group, self.member, self.bias]

    def packed(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([x.ravel() for x in self.parts()])

    def unpacked(self, row: np.ndarray) -> "WindowNetwork":
        """A network of the same shape with these parameters."""
        cuts = np.cumsum([x.size for x in self.parts()])[:-1]
        return WindowNetwork(*(x.reshape(y.shape).astype(np.float32) for x, y in zip(np.split(row, cuts), self.parts())))

    def forward(self, around: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hidden layer and, before their softmax, all groups and the members of the word's own group."""
        hidden = self.near[0].take(around[:, 0], 0)
        for i in range(1, 2 * SIDE):
            hidden += self.near[i].take(around[:, i], 0)
        np.tanh(hidden, out=hidden)
        return hidden, hidden @ self.group[:-1] + self.group[-1], hidden @ self.member + self.bias[word // self.bias.shape[1]]

    def log_probability(self, ids: np.ndarray) -> float:
        """Sum of the log-probabilities of all words, each given its neighbours."""
        padded, total = np.pad(ids, SIDE), 0.0
        for start in range(0, len(ids), BLOCK):
            word = ids[start : start + BLOCK]
            around = windows(padded[start : start + len(word) + 2 * SIDE])
            _, group, member = self.forward(around, word)
            size = member.shape[1]
            total += float(np.log(_chance(group, word // size) * _chance(member, word % size) + 1e-30).sum(dtype=np.float64))
        return total

    def train(self, around: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One step down the gradient of the mean negative log-probability."""
        hidden, group, member = self.forward(around, word)
        group, member = _softmax(group), _softmax(member)
        row, size = np.arange(len(word)), member.shape[1]
        group[row, word // size] -= 1
        member[row, word % size] -= 1
        back = (group @ self.group[:-1].T + member @ self.member.T) * (1 - hidden**2)
        step = np.float32(rate / len(word))
        self.group[:-1] -= step * (hidden.T @ group)
        self.group[-1] -= step * group.sum(0)
        self.member -= step * (hidden.T @ member)
        _subtract_rows(self.bias, word // size, step * member)
        back *= step
        for i in range(2 * SIDE):
            _subtract_rows(self.near[i], around[:, i], back)


def _subtract_rows(table: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
    """Subtract each row of ``change`` from a row of ``table``; rows may repeat.  Single numbers are faster to add up than rows."""
    width = table.shape[1]
    np.subtract.at(table.reshape(-1), (rows.astype(np.int64)[:, None] * width + np.arange(width)).ravel(), change.ravel())


def _exponentials(x: np.ndarray) -> np.ndarray:
    """Exponentials of every row, its largest as 1, with rows and columns exchanged: numbers far apart are faster to compare and add up."""
    x = np.array(x.T, order="C")
    x -= x.max(0)
    return np.exp(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = _exponentials(x)
    x /= x.sum(0)
    return x.T


def _chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen column of every row's softmax."""
    x = _exponentials(x)
    return x[chosen, np.arange(len(chosen))] / x.sum(0)


def windows(padded: np.ndarray) -> np.ndarray:
    """The neighbours of every word of a text that has ``SIDE`` edge ids at either end."""
    size = len(padded) - 2 * SIDE
    return np.stack([padded[i : i + size] for i in range(2 * SIDE + 1) if i != SIDE], 1)


def learn_vocabulary(docs: DataFrame, growth: float = 4) -> Vocabulary:
    """The most frequent words of all texts, ids in order of frequency, and the spelling of the others.

    There are ``growth`` times the cube root of the number of words in all texts, so
    that the network grows with the corpus but still fits a task: 7,000 words for 30 GB,
    100,000 for 100 TB.
    """
    counts = materialize(
        docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word <> ''").groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    top = counts.orderBy(F.desc("count"), "word").limit(math.ceil(growth * math.cbrt(total))).collect()
    listed = {r["word"]: RARE + i for i, r in enumerate(top)}
    known = docs.sparkSession.sparkContext.broadcast(listed)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16)
        for batch in batches:
            words = batch.column("word").to_pylist()
            unlisted = np.array([word not in known.value for word in words], bool)
            raw = _joined(list(itertools.compress(words, unlisted))).astype(np.int64)
            times = np.repeat(batch.column("count").to_numpy()[unlisted], np.diff(np.flatnonzero(raw == 32)))
            sums += np.bincount(raw[:-1] << 8 | raw[1:], times, 1 << 16)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": sums[seen]})

    pairs = np.zeros(1 << 16)
    for r in counts.mapInArrow(count_pairs, "pair bigint, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[r["pair"]] = r["n"]
    return Vocabulary(listed, pairs.reshape(256, 256))


def learn_network(
    docs: DataFrame, vocabulary: Vocabulary, width: int = 24, stride: int = 1, passes: int = 3, rate: float = 2.0
) -> WindowNetwork:
    """Train on the windows of all words of all texts of ``docs``, dealt over the ``passes``; a ``stride`` above 1 skips some."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The word ids of the texts, with edges before, between and after them."""
        for batch in batches:
            edge = np.zeros(SIDE, np.int32)
            rows = [edge]
            for text in batch.column("text"):
                rows += [shared.value.ids(text.as_py()).astype(np.int32), edge]
            yield pa.RecordBatch.from_pydict({"words": [np.concatenate(rows).tobytes()]})

    examples = materialize(docs.select("text").mapInArrow(number, "words binary"))
    network = WindowNetwork.initial(vocabulary.size, width)
    for share in range(passes):
        start = spark.sparkContext.broadcast(network)
        sums = examples.mapInArrow(_trainer(start, rate / (1 + share), share, passes, stride), "n double, row binary")
        for parts in (max(1, math.isqrt(examples.rdd.getNumPartitions())), 1):
            sums = sums.repartition(parts).mapInArrow(_weighted_sum, "n double, row binary")
        total = sums.first()
        if total and total["n"]:
            network = network.unpacked(np.frombuffer(total["row"], np.float64) / total["n"])
    return network


def shared_windows(words: np.ndarray, share: int, shares: int, stride: int = 1) -> np.ndarray:
    """Positions of the words that one of the ``shares`` trains on, in random order."""
    return np.random.default_rng(len(words)).permutation(np.flatnonzero(words)[::stride])[share::shares]


def _trainer(start, rate: float, share: int, shares: int, stride: int):
    around = np.delete(np.arange(-SIDE, SIDE + 1), SIDE)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, count = start.value.unpacked(start.value.packed()), 0
        for batch in batches:
            for blob in batch.column("words"):
                words = np.frombuffer(blob.as_py(), np.int32)
                chosen = shared_windows(words, share, shares, stride)
                for i in range(0, len(chosen), 256):
                    step = chosen[i : i + 256]
                    network.train(words[step[:, None] + around], words[step], rate)
                count += len(chosen)
        yield pa.RecordBatch.from_pydict({"n": [float(count)], "row": [(network.packed() * np.float64(count)).tobytes()]})

    return train


def _weighted_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, total = 0.0, np.zeros(1)
    for batch in batches:
        for n, row in zip(batch.column("n"), batch.column("row")):
            count += n.as_py()
            total = total + np.frombuffer(row.as_py(), np.float64)
    yield pa.RecordBatch.from_pydict({"n": [count], "row": [total.tobytes()]})


def log_likelihood(spark: SparkSession, vocabulary: Vocabulary, network: WindowNetwork, text: Column) -> Column:
    """A struct of the number of ``words`` and their summed ``log_probability``; 0 and 0 for null."""
    shared = spark.sparkContext.broadcast((vocabulary, network))

    @F.pandas_udf("words bigint, log_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, model = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                ids, unlisted = known.numbered(text)
                rows.append((len(ids), model.log_probability(ids) + known.spelled(unlisted)))
            yield pd.DataFrame(rows, columns=["words", "log_probability"])

    return score(text)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them.

    ``mean_log_probability`` is per word, null for a text without words.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    vocabulary = learn_vocabulary(docs)
    network = learn_network(docs, vocabulary)
    found = docs.select("doc_id", log_likelihood(spark, vocabulary, network, F.col("text")).alias("found"))
    return found.select("doc_id", "found.words", "found.log_probability").withColumn(
        "mean_log_probability", F.expr("try_divide(log_probability, words)")
    )
