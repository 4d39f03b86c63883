"""Log probabilities of texts under a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times that of
the word within its class.  The class follows a softmax over hashed features: the last word,
the one before it (a skip feature), and both together.  Tasks train that part by gradient
steps on their own documents, and Spark averages their weights.  Within a class, words go by
their counts in all training documents, so the whole model is a proper distribution.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.toxicity import held_out
from citylens.workspace import shared_root

#: The most frequent words, whose counts every task holds; all others are looked up by a join.
SHARED_WORDS = 150_000
#: Words with a class of their own, and classes that others share by their last two letters.
OWN_CLASSES, ENDING_CLASSES = 12, 20
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: Hashed values of each of the three features.
FEATURE_ROWS = 4096
TOKENS_PER_STEP = 50_000
RATE = 0.3
COUNTED_WORDS = 500_000
END = b""


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all of ``texts`` (column ``text``); the empty word counts the texts."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts: Counter = Counter()
        for batch in itertools.chain(batches, [None]):
            for text in batch.column(0) if batch is not None else ():
                counts.update(_tokens(text.as_py()))
            if counts and (batch is None or len(counts) > COUNTED_WORDS):
                words = pa.array(list(counts), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()))], ["word", "n"])
                counts.clear()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word.decode()[-2:].encode()) % ENDING_CLASSES


class Vocabulary:
    """Counts, classes and hashes of the shared words."""

    def __init__(self, words: list[str], counts: np.ndarray) -> None:
        encoded = [w.encode() for w in words]
        self.place = {w: i for i, w in enumerate(encoded)}
        self.counts = counts
        # The last entry stands for all other words until :meth:`read` fills it in.
        self.classes = np.array([*(i if i < OWN_CLASSES else _ending_class(w) for i, w in enumerate(encoded)), 0], np.int32)
        self.codes = np.array([*map(zlib.crc32, encoded), 0], np.int64)

    def read(self, texts: list[str | None]) -> Iterator[tuple]:
        """Slices of whole texts: their first number, sizes, word places, classes, features, other words."""
        lo, held, sizes = 0, [], []
        for i, text in enumerate(texts):
            tokens = _tokens(text)
            held += tokens
            sizes.append(len(tokens))
            if len(held) >= TOKENS_PER_STEP or i == len(texts) - 1:
                place = np.fromiter(map(self.place.get, held, itertools.repeat(-1)), np.int64, len(held))
                other = np.flatnonzero(place < 0)
                words = [held[k] for k in other]
                classes, codes = self.classes[place], self.codes[place]
                classes[other] = [_ending_class(w) for w in words]
                codes[other] = [zlib.crc32(w) for w in words]
                yield lo, np.array(sizes), place, classes, _features(codes, np.array(sizes)), (other, words)
                lo, held, sizes = i + 1, [], []


def _features(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of the weights that each token's history switches on."""
    starts = np.cumsum(sizes) - sizes
    last, skipped = np.roll(codes, 1), np.roll(codes, 2)
    last[starts] = skipped[starts] = 7
    skipped[starts[sizes > 1] + 1] = 7
    both = (last * 0x9E3779B1 ^ skipped * 0x85EBCA6B) >> 7
    return np.stack([last % FEATURE_ROWS, FEATURE_ROWS + skipped % FEATURE_ROWS, 2 * FEATURE_ROWS + both % FEATURE_ROWS])


def class_log_probabilities(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log probability of every class after each history."""
    score = weights[features[0]] + weights[features[1]] + weights[features[2]] + prior
    score -= score.max(1, keepdims=True)
    return score - np.log(np.exp(score).sum(1, keepdims=True))


def train_classes(texts: DataFrame, vocabulary: Vocabulary, prior: np.ndarray) -> np.ndarray:
    """Weights of the class model, averaged over tasks by how often each saw a feature."""
    columns = [f"w{c}" for c in range(CLASSES)]

    def train(batches: Iterator) -> Iterator:
        import pyarrow as pa

        weights = np.zeros((3 * FEATURE_ROWS, CLASSES), np.float32)
        squares = np.full_like(weights, 1e-3)
        seen = np.zeros(len(weights))
        for batch in batches:
            for _, _, _, classes, features, _ in vocabulary.read(batch.column(0).to_pylist()):
                error = np.exp(class_log_probabilities(weights, prior, features))
                error[np.arange(len(classes)), classes] -= 1
                for f in features:
                    used = np.bincount(f, minlength=len(weights))
                    rows = np.flatnonzero(used)
                    slope = np.stack([np.bincount(f, e, len(weights))[rows] for e in error.T], 1).astype(np.float32)
                    slope /= np.sqrt(used[rows, None])
                    squares[rows] += slope**2
                    weights[rows] -= RATE * slope / np.sqrt(squares[rows])
                    seen += used
        rows = np.flatnonzero(seen)
        sums = (weights[rows] * seen[rows, None]).T
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, sums)], ["row", "n", *columns])

    schema = "row long, n double, " + ", ".join(f"{c} double" for c in columns)
    mean = [(F.sum(c) / F.sum("n")).alias(c) for c in columns]
    found = texts.select("text").mapInArrow(train, schema).groupBy("row").agg(*mean).toArrow()
    weights = np.zeros((3 * FEATURE_ROWS, CLASSES), np.float32)
    if len(found):
        weights[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], 1)
    return weights


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Scores of all ``docs`` (``doc_id``, ``text``) by a model of those that ``learns`` names.

    One row per row of ``docs``: ``doc_id, learned, n_tokens, n_known`` (tokens that training
    texts hold), ``train_tokens``, and two log10 probabilities of the text: ``base_score`` by
    word counts alone, smoothed by one, and ``score`` by the model.  Null text counts as
    empty, which leaves the end token.  Without training texts every word is unknown.
    """
    shared_root(docs.sparkSession)
    rows = docs.select("text", "doc_id", F.coalesce(learns, F.lit(False)).alias("learned"))
    learning = rows.where("learned")
    counts = count_words(learning).checkpoint()
    ending = OWN_CLASSES + F.crc32(F.right("word", F.lit(2)).cast("binary")) % ENDING_CLASSES
    shared = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    vocabulary = Vocabulary(shared["word"].to_pylist(), shared["n"].to_numpy())
    by_class = counts.groupBy(ending.alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, words = sum(r.n for r in by_class), sum(r.words for r in by_class)
    mass = np.zeros(CLASSES)
    mass[OWN_CLASSES:] = 1  # one unknown word for each
    for r in by_class:
        mass[r.c] += r.n + r.words
    own = vocabulary.counts[:OWN_CLASSES] + 1
    mass[: len(own)] += own
    np.subtract.at(mass, [_ending_class(w.encode()) for w in shared["word"].to_pylist()[:OWN_CLASSES]], own)
    prior = np.log(np.maximum(mass, 1e-9) / mass.sum()).astype(np.float32)
    weights = train_classes(learning, vocabulary, prior)
    within, counted = np.log10(np.maximum(mass, 1e-9)), np.log10(vocabulary.counts + 1.0)

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for lo, sizes, place, classes, features, (other, rest) in vocabulary.read(batch.column(0).to_pylist()):
                doc = np.repeat(np.arange(len(sizes)), sizes)
                sums = lambda x: np.bincount(doc, x, len(sizes))
                likely = class_log_probabilities(weights, prior, features)[np.arange(len(classes)), classes]
                shared_part = np.zeros(len(place))
                shared_part[place >= 0] = counted[place[place >= 0]]
                ends = np.searchsorted(other, np.concatenate([[0], np.cumsum(sizes)])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(number, number + len(sizes))),
                        *[c.slice(lo, len(sizes)) for c in batch.columns[1:]],
                        pa.array(sizes),
                        pa.array(sums(place >= 0).astype(np.int64)),
                        pa.array(sums(shared_part)),
                        pa.array(sums(likely / np.log(10) - within[classes])),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(rest, pa.binary()).cast(pa.string())),
                    ],
                    ["row", "doc_id", "learned", "n_tokens", "known", "counted", "classed", "rest"],
                )
                number += len(sizes)

    kind = rows.schema["doc_id"].dataType.simpleString()
    read = rows.mapInArrow(
        score,
        f"row long, doc_id {kind}, learned boolean, n_tokens long, known long, counted double, classed double, rest array<string>",
    ).checkpoint()
    rare = read.select("row", F.explode("rest").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rarely"))
    total = F.col("counted") + F.coalesce("rarely", F.lit(0.0))
    return read.join(rare, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (total + F.col("classed")).alias("score"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by id, isn't learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(F.col("doc_id"), 7, 2))
    return scored.withColumnRenamed("learned", "held_out").withColumn("held_out", ~F.col("held_out"))
