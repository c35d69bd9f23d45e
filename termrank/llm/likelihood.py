"""Scoring documents by how well each word fits the words on both of its sides.

A word is predicted in two steps. A small network sees two words to its left and two to its right
and predicts its class, one of a few hundred; the vocabulary, which holds every word of the corpus
with its count, gives the word's share of its class. The sum of the log-probabilities of all words
is the document's pseudo-log-likelihood: word salad, tables, misspelt and broken text score low.

The network is trained on the corpus that it scores, with every word masked in one of the rounds.
Every task trains a copy on all of its documents, and the copies are averaged, weighted by their
words, before the next round. Spark adds up the parameters, so no machine holds more than a few
copies of them. The vocabulary stays a Spark table: only words that make up a fixed share of the
corpus, whose number is bounded by that, go to every task, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termrank.llm.tokens import bounded_slices
from termrank.session import materialize

CLASSES, SIDE, WIDTH, HIDDEN = 256, 2, 16, 32
ROUNDS = 2
BATCH = 2048
RATE = 0.01
#: A word is common if it is at least one in so many; there are at most as many common words.
COMMON = 2**17
SHAPES = {"words": (CLASSES + 1, WIDTH), "mix": (2 * SIDE * WIDTH, HIDDEN), "bend": (HIDDEN,), "out": (HIDDEN, CLASSES + 1), "base": (CLASSES + 1,)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


#: Scores below this have exponentials whose sum is a 32-bit number.
LARGEST = 80


def grow(scores: np.ndarray) -> np.ndarray:
    """Replaces scores by their exponentials and returns the sum of each row."""
    np.exp(scores, out=scores)
    return scores @ np.ones((scores.shape[1], 1), np.float32)


class Network:
    """The network over one flat array of parameters; word class 0 marks the edge of a text."""

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat.astype(np.float32), 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def fresh(cls) -> Network:
        made = cls(np.random.default_rng(0).normal(0, 0.1, SIZE))
        made.bend[:] = made.base[:] = 0
        return made

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values and log-probabilities for rows of surrounding word classes."""
        seen, hidden, scores = self._scored(around)
        return seen, hidden, scores - np.log(grow(scores.copy()))

    def _scored(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, hidden values and scores small enough for their exponentials."""
        seen = self.words.take(around.ravel(), axis=0).reshape(len(around), -1)
        hidden = np.tanh(seen @ self.mix + self.bend)
        scores = hidden @ self.out
        scores += self.base
        # Hidden values lie between -1 and 1, so the parameters alone tell how large a score can be.
        if not (np.abs(self.out).sum(axis=0) + np.abs(self.base)).max() < LARGEST:
            scores -= scores.max(axis=1, keepdims=True)
        return seen, hidden, scores

    def chances(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-probability of each given word class between its surrounding ones."""
        _, _, scores = self._scored(around)
        own = scores[np.arange(len(word)), word]
        return own - np.log(grow(scores)[:, 0])

    def slope(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss, flat."""
        seen, hidden, wrong = self._scored(around)
        sums = grow(wrong)
        grown = Network(np.zeros(SIZE, np.float32))
        wrong /= sums * np.float32(len(word))
        wrong[np.arange(len(word)), word] -= np.float32(1 / len(word))
        grown.out[:], grown.base[:] = hidden.T @ wrong, np.ones(len(word), np.float32) @ wrong
        back = (wrong @ self.out.T) * (1 - hidden**2)
        grown.mix[:], grown.bend[:] = seen.T @ back, back.sum(axis=0)
        # Rows of one class are added up after sorting, which is faster than adding them one by one.
        flat = around.ravel().astype(np.int16)
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        rows = (back @ self.mix.T).reshape(-1, WIDTH).take(order, axis=0)
        grown.words[flat[order[first]]] = np.add.reduceat(rows, first, axis=0)
        return grown.flat


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the place among them of every word of all texts, and where each text begins, plus the end."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = pa.ListArray.from_arrays(words.offsets, words.values)
    coded = words.flatten().dictionary_encode()
    distinct, places = coded.dictionary, coded.indices.to_numpy()
    edges = words.offsets.to_numpy() - words.offsets[0].as_py()
    real = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[places]  # leading and trailing white space leaves empty words
    return distinct, places[real], np.append(0, np.cumsum(real))[edges]


def classes_of(distinct: pa.Array) -> np.ndarray:
    """The class (from 1) of each word."""
    words = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(crc32, words), np.int64, len(words)) % CLASSES + 1


def word_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class (from 1) of every word of all texts, and where each text begins, plus the end."""
    distinct, places, edges = split_words(texts)
    return classes_of(distinct)[places], edges


def vocabulary(docs: DataFrame) -> DataFrame:
    """Every ``word`` of the texts with ``common`` and ``share``, its log-probability within its class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_slices(b.column(0))):
            distinct, places, _ = split_words(part)
            counts = np.bincount(places, minlength=len(distinct))
            yield pa.record_batch({"word": distinct, "n": pa.array(counts, pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word_counts").withColumn("class", F.crc32(F.col("word").cast("binary")) % CLASSES)
    classes = counted.groupBy("class").agg(F.sum("n").alias("of_class"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    return counted.join(F.broadcast(classes), "class").select(
        "word", (F.col("n") * COMMON >= total).alias("common"), F.log(F.col("n") / F.col("of_class")).alias("share")
    )


def surroundings(classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For every word the classes of its neighbours on both sides, 0 beyond its text."""
    # Every text is followed by SIDE zeros, and the first one has them before it too.
    at = np.arange(len(classes)) + np.repeat(np.arange(1, len(edges)) * SIDE, np.diff(edges))
    spaced, out = np.zeros(len(classes) + len(edges) * SIDE, np.int64), np.empty((len(classes), 2 * SIDE), np.int64)
    spaced[at] = classes
    for k, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        out[:, k] = spaced[at + step]
    return out


def masked_in(turn: int, rounds: int, edges: np.ndarray) -> np.ndarray:
    """Places of the words to predict in a round: scattered over each text, and each word in one round."""
    within = np.arange(edges[-1]) - np.repeat(edges[:-1], np.diff(edges))
    return np.flatnonzero((within * 2654435761 % 2**32 >> 12) % rounds == turn)


def train(docs: DataFrame, rounds: int = ROUNDS) -> Network:
    """The network after averaging the tasks' copies ``rounds`` times; learns from every word."""
    network = Network.fresh()
    for turn in range(rounds):
        begin = network.flat

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, rng = Network(begin.copy()), np.random.default_rng([turn, TaskContext.get().partitionId()])
            mean, square, steps, total = np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0, 0
            for part in (p for b in batches for p in bounded_slices(b.column(0))):
                classes, edges = word_classes(part)
                masked = masked_in(turn, rounds, edges)
                around, total = surroundings(classes, edges), total + len(classes)
                rng.shuffle(masked)
                for some in np.split(masked, range(BATCH, len(masked), BATCH)) if len(masked) else []:
                    slope, steps = own.slope(around[some], classes[some]), steps + 1
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    own.flat -= RATE * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)
            if total:
                values = own.flat.astype(np.float64) * total
                yield pa.record_batch({"at": pa.array(np.arange(SIZE), pa.int32()), "value": values, "weight": np.full(SIZE, float(total))})

        copies = docs.select("text").mapInArrow(learn, "at int, value double, weight double")
        mixed = copies.groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).collect()
        if mixed:
            network = Network(np.array([r["value"] for r in sorted(mixed)]))
    return network


def log_likelihood(text: Column, network: Network, shares: dict[str, float] | None = None) -> Column:
    """``n_words``, ``log_likelihood`` and ``rest`` of a text; 0, 0.0 and no words without words.

    ``shares`` has log-probabilities of words within their classes. Words that it lacks count with
    their class alone and are listed in ``rest``.
    """
    flat, shares = network.flat, shares or {}

    @F.arrow_udf("struct<n_words: bigint, log_likelihood: double, rest: array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        own, out = Network(flat), []
        for part in bounded_slices(texts):
            distinct, places, edges = split_words(part)
            classes, share = classes_of(distinct)[places], np.array([shares.get(w, np.nan) for w in distinct.to_numpy(zero_copy_only=False)], float)[places]
            around, logs = surroundings(classes, edges), np.zeros(len(classes) + 1)
            for i in range(0, len(classes), BATCH):
                some = classes[i : i + BATCH]
                logs[i + 1 : i + 1 + len(some)] = own.chances(around[i : i + BATCH], some)
            missing = np.isnan(share)
            logs[1:] += np.where(missing, 0, share)
            rest = distinct.take(pa.array(places[missing]))
            ends = pa.array(np.append(0, np.cumsum(missing))[edges], pa.int32())
            sums = pa.array(np.diff(np.cumsum(logs)[edges]), pa.float64())
            columns = [pa.array(np.diff(edges), pa.int64()), sums, pa.ListArray.from_arrays(ends, rest)]
            out.append(pa.StructArray.from_arrays(columns, ["n_words", "log_likelihood", "rest"]))
        kind = pa.struct({"n_words": pa.int64(), "log_likelihood": pa.float64(), "rest": pa.list_(pa.string())})
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return score(text)


def score_documents(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``log_likelihood`` and ``per_word`` (null without words), trained on ``docs``.

    Every row stays; null texts have no words. Columns with the added names are replaced.
    """
    words = materialize(vocabulary(docs), "vocabulary")
    common = {r["word"]: r["share"] for r in words.where("common").collect()}  # at most COMMON
    scored = docs.withColumns({"_score": log_likelihood(F.col("text"), train(docs), common), "_row": F.monotonically_increasing_id()})
    # Written, so that row numbers stay the same in both uses.
    scored = materialize(scored, "likelihood_scores")
    rare = scored.select("_row", F.explode("_score.rest").alias("word")).join(words.where("NOT common"), "word")
    joined = scored.join(rare.groupBy("_row").agg(F.sum("share").alias("_rare")), "_row", "left")
    total = F.col("_score.log_likelihood") + F.coalesce("_rare", F.lit(0.0))
    return joined.withColumns({
        "n_words": F.col("_score.n_words"),
        "log_likelihood": total,
        "per_word": F.try_divide(total, "_score.n_words"),
    }).drop("_score", "_row", "_rare")
