"""Toxicity scores for whole documents, read through common disguises.

Writers hide words behind look-alike characters (``1d10t``), stretched letters
(``idiooot``), marks between letters (``i.d.i.o.t``) or spaces (``y o u i d i o t``).  Each
such stretch is a noisy copy of plain words: every character offers the letters it may stand
for, marks and spaces between letters may be noise or the end of a word, each at a cost, and a
Viterbi search picks the reading that a character model of the corpus finds likeliest.  A sparse logistic regression then scores the restored words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the classifier is fitted on, about; a random subset if there are more.
TRAINING_ROWS = 12_000
FEATURE_BITS = 18
#: Features seen in fewer training documents are left out.
MIN_DOCUMENTS = 3
PASSES = 150
FEATURES_AT_ONCE = 1_000_000
PENALTY = 0.05
#: Words whose features a task remembers.
CACHED_WORDS = 100_000

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = ".-_*'~"
SWAPPED, DROPPED, KEPT, STRETCHED = 1.0, 1.0, 3.0, 0.5
#: Steps after which a reading is settled, which keeps the search in long words linear.
SETTLED_STEPS = 200

# 0: between words, 1-26: letters, 27: any other letter.
CLASSES = 28
EDGE_MARKS = re.compile(r"^[\"'(\[{<]+|([^\w\s])\1{2,}$|[.,;:!?\"')\]}>|]+$")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
ODD = re.compile(r"[\W\d_]|(.)\1\1")


def _class_of(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27 if character.isalpha() else 0


def character_costs(texts: DataFrame) -> np.ndarray:
    """Negative log probability of each character class after any two, over all ``text``.

    Counted in the tasks on UTF-8 bytes and summed by Spark; the table has 28^3 cells.
    """

    def count(batches: Iterator) -> Iterator:
        classes = np.zeros(256, np.int32)
        classes[128:] = 27
        classes[65:91] = classes[97:123] = np.arange(1, 27)
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = classes[np.frombuffer(text.as_py().encode(), np.uint8)]
                if len(c) > 2:
                    total += np.bincount(c[:-2] * CLASSES**2 + c[1:-1] * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counted = texts.select("text").where("text is not null").mapInArrow(count, "cell long, n long")
    found = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(CLASSES**3, 0.1)
    counts[found["cell"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return -np.log(counts / counts.sum(2, keepdims=True))


def readings(character: str, times: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, each with its cost."""
    if character == " ":
        return [(" ", 0.0), ("", 0.0)]
    letters = LOOKALIKES.get(character, "")
    plain = KEPT if letters or character in SEPARATORS else 0.0
    options = [(character * min(times, 2), plain)]
    if times > 2:
        options.append((character, plain + STRETCHED))
    for letter in letters:
        options += [(letter * n, SWAPPED + STRETCHED * (n != times)) for n in {1, min(times, 2)}]
    if character in SEPARATORS:
        options += [("", DROPPED), (" ", DROPPED)]
    return options


def restore_words(stretch: str, costs: np.ndarray) -> str:
    """The likeliest plain reading of a lower-case word, or of letters set apart by spaces.

    The reading may hold several words.  Time grows with the length of the stretch.
    """
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    settled = []

    def settle(ends: dict) -> tuple[int, int]:
        state = min(ends, key=lambda k: (ends[k][0], k))
        parts, rest = [], ends[state][1]
        while rest:
            rest, part = rest
            parts.append(part)
        settled.extend(reversed(parts))
        return state

    for step, run in enumerate(re.finditer(r"(.)\1*", stretch, re.S), 1):
        options = [(o, tuple(map(_class_of, o)), cost) for o, cost in readings(run[1], len(run[0]))]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, text) in best.items():
            for option, classes, extra in options:
                total, p, q = cost + extra, a, b
                for c in classes:
                    total, p, q = total + costs[p, q, c], q, c
                if (p, q) not in after or total < after[p, q][0]:
                    after[p, q] = total, (text, option)
        best = after
        if step % SETTLED_STEPS == 0:
            best = {settle(best): (0.0, ())}
    settle({(a, b): (cost + costs[a, b, 0], text) for (a, b), (cost, text) in best.items()})
    return "".join(settled)


def distinct_words(text: str) -> set[str]:
    """The lower-case words of a text; letters set apart by single spaces stay together."""
    text = text.lower()
    spaced = {m[0] for m in SPACED.finditer(text)}
    return spaced.union((SPACED.sub(" ", text) if spaced else text).split())


def word_features(word: str, costs: np.ndarray) -> list[int]:
    """Hashed features of one word: its restored form and the first letters of that."""
    word = EDGE_MARKS.sub("", EDGE_MARKS.sub("", word))
    if ODD.search(word) and any(map(str.isalpha, word)):
        word = restore_words(word, costs)
    parts = [p for w in word.split() or [""] for p in (w, "3" + w[:3], "4" + w[:4], "5" + w[:5])]
    return [zlib.crc32(p.encode()) >> (32 - FEATURE_BITS) for p in parts]


def fit_weights(features: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Sparse logistic regression on the presence of features: weights and intercept.

    ``features`` holds the distinct features of one document after another, ``sizes`` their
    numbers.  Documents are gone through a part at a time, which keeps memory small.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    share = np.clip(toxic.sum() / (len(toxic) + 1), 1e-6, 1 - 1e-6)
    intercept = float(np.log(share / (1 - share)))
    if not len(toxic) or toxic.min() == toxic.max():
        return weights, intercept
    ends = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + FEATURES_AT_ONCE, FEATURES_AT_ONCE)).clip(max=len(sizes)))
    times = np.zeros(len(weights), np.int64)
    for lo, hi in zip(cuts, cuts[1:]):
        times += np.bincount(features[ends[lo] : ends[hi]], minlength=len(weights))
    used = np.flatnonzero(times >= MIN_DOCUMENTS)
    place = np.full(len(weights), len(used), np.int32)  # one last place for all rare features
    place[used] = np.arange(len(used))
    w, squares, penalty = np.zeros(len(used) + 1), np.full(len(used) + 1, 1e-8), PENALTY / np.sqrt(len(toxic))
    parts = []
    for lo, hi in zip(cuts, cuts[1:]):
        found, row = place[features[ends[lo] : ends[hi]]], np.repeat(np.arange(hi - lo, dtype=np.int32), sizes[lo:hi])
        parts.append((toxic[lo:hi], found[found < len(used)], row[found < len(used)]))
    for _ in range(PASSES):
        slope, off = np.zeros(len(w)), 0.0
        for wanted, found, row in parts:
            score = np.bincount(row, w[found], len(wanted)) + intercept
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - wanted
            slope += np.bincount(found, error[row], len(w)) / len(toxic)
            off += error.sum() / len(toxic)
        squares += slope**2
        step = 0.1 / np.sqrt(squares)
        w -= step * slope
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        intercept -= 0.5 * off
    weights[used] = w[:-1]
    return weights, float(intercept)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents that take no part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """All columns of ``docs`` as ``document``, with ``toxicity`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1),
    of which a fifth, chosen by id, is never learned from.  Only the text is scored, all of
    it; null and empty texts get the score of a text without known words.  Without labels
    every score is close to 0.  Repeated rows are scored alike, once per row.
    """
    costs = character_costs(docs)

    def features(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [
                np.unique([f for w in distinct_words(t or "") for f in word_features(w, costs)]).astype(np.int32)
                for t in batch.column(0).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["features", "toxic"]
            )

    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where(~held_out(F.col("doc_id"), 5, 0))
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    fitted = sample.mapInArrow(features, "features array<int>, toxic int").toArrow()
    toxic = fitted["toxic"].to_numpy().astype(float)
    found = [c.flatten().to_numpy() for c in fitted["features"].chunks]
    sizes = [c.value_lengths().to_numpy() for c in fitted["features"].chunks]
    none = [np.zeros(0, np.int32)]
    weights, intercept = fit_weights(np.concatenate(found + none), np.concatenate(sizes + none), toxic)
    del fitted, found
    telling = {int(f): float(weights[f]) for f in np.flatnonzero(weights)}

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class Telling(dict):
            def __missing__(self, word: str) -> tuple[int, ...]:
                found = tuple({f for f in word_features(word, costs) if f in telling})
                if len(self) < CACHED_WORDS and len(word) < 40:
                    self[word] = found
                return found

        by_word = Telling()
        for batch in texts:
            sums = [
                intercept + sum(telling[f] for f in set().union(*map(by_word.__getitem__, distinct_words(t.as_py() or ""))))
                for t in batch
            ]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))), pa.float64())

    # Only the text travels to Python.  Called nondeterministic so that a filter on the
    # score doesn't compute it a second time.
    toxicity = F.arrow_udf(score, "double").asNondeterministic()
    return docs.select(F.struct("*").alias("document"), toxicity("text").alias("toxicity"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that don't score as toxic, with their own columns."""
    return score_toxicity(docs, labels).where("toxicity < 0.5").select("document.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the learner."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    doc_id = F.col("document.doc_id")
    return scored.select(
        doc_id.alias("doc_id"),
        held_out(doc_id, 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
