"""Text quality by weak supervision: simple rules vote, and their agreement tells how far to trust each.

A rule looks at one property of a text and votes for good, for bad, or not at all.  No
labels are needed: expectation-maximisation over the votes of all documents estimates how
often each rule is right about good and about bad texts, and gives every document the
probability that it is good.  One failed rule alone therefore doesn't remove a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.workspace import shared_root

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A word as running text has it: letters, with at most one mark before and after them.
PLAIN_WORD = re.compile(r"[\"'(«„“]?[^\W\d_]+(?:['’-][^\W\d_]+)*[.,;:!?\"')»“”]?")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Frequent short words of English, French, German and Spanish, which running text can't avoid.
FUNCTION_WORDS = (
    "the of and to in is that it for was with on as are be by this have from at "
    "le la les de des du un une et est que qui dans pour par sur au pas "
    "der die das und ist von zu den mit ein eine im für auf nicht dem "
    "el los las del y en es una por con para se no lo su"
)

#: Each rule by its name: when it votes for bad, and when for good; otherwise it abstains.
RULES: dict[str, tuple[str, str]] = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "plain words": ("n_plain < 0.6 * n_words", "n_plain > 0.8 * n_words"),
    "bare marks": ("n_marks > 0.1 * n_words", "n_marks < 0.02 * n_words"),
    "shouting": ("n_shouted > 0.3 * n_words", "n_shouted < 0.1 * n_words"),
    "running text": ("n_function_words < 0.05 * n_words", "n_function_words > 0.1 * n_words"),
    "word length": ("word_chars NOT BETWEEN 3 * n_words AND 12 * n_words", "word_chars BETWEEN 4 * n_words AND 9 * n_words"),
    "repeated lines": ("n_dup_lines > 0.3 * n_lines", "n_lines > 1 AND n_dup_lines = 0"),
    "repeated passages": ("n_repeat_words > 0.15 * n_words", "n_repeat_words = 0"),
    "variety": ("n_distinct < 0.1 * least(n_words, 1000)", "n_distinct > 0.3 * least(n_words, 1000)"),
}
GOOD, BAD = 1, -1
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_plain", "n_marks", "n_shouted", "n_function_words", "n_distinct",
]


def words_in_repeats(codes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    ``codes`` numbers the words of one text, equal words alike.  Runs are numbered in turn
    by the numbers of their two halves, so memory grows with the text, not with the runs.
    """
    names, length = codes.astype(np.int64), 1
    if len(names) < window + 1:
        return 0
    while length < window:
        step = min(length, window - length)
        pairs = names[: len(names) - step] * (len(codes) + 1) + names[step:]
        names, length = np.unique(pairs, return_inverse=True)[1], length + step
    repeated = np.bincount(names)[names] > 1
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure_text(text: str | None, function_words: set[bytes]) -> tuple[int, ...]:
    """The :data:`MEASURES` of one text; words lie between ASCII white space, null text has none."""
    text = text or ""
    words = text.encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    times = np.bincount(codes, minlength=len(numbers))
    bare = [w.strip(PUNCTUATION) for w in numbers]
    count = lambda chosen: int(times[np.fromiter(chosen, bool, len(numbers))].sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(codes),
        len(lines),
        count(PLAIN_WORD.fullmatch(w.decode()) is not None for w in numbers),
        count(not w for w in bare),
        count(len(w) > 1 and w.isupper() for w in bare),
        count(w.lower() in function_words for w in bare),
        len(numbers),
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the :data:`MEASURES` of each row's whole ``text``."""
    function_words = {w.encode() for w in FUNCTION_WORDS.split()}

    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = [measure_text(text.as_py(), function_words) for text in batch.column(1)]
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *MEASURES])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """The share of good texts, and per rule how often its votes are right about good and bad ones.

    ``votes`` has a row per pattern of votes and ``counts`` how many texts show it.  Rules
    are first taken to be right four times in five, which settles which class is the good one.
    """
    good, right = 0.5, np.full((votes.shape[1], 2), 0.8)
    for _ in range(rounds):
        likely = counts * posterior(votes, good, right)
        unlikely = counts - likely
        new = np.stack(
            [
                ((votes == cls) * mass[:, None]).sum(0) + 0.8 * 10
                for cls, mass in ((GOOD, likely), (BAD, unlikely))
            ],
            1,
        ) / np.stack([((votes != 0) * mass[:, None]).sum(0) + 10 for mass in (likely, unlikely)], 1)
        share = (likely.sum() + 5) / (counts.sum() + 10)
        if np.abs(new - right).max() < 1e-9 and abs(share - good) < 1e-9:
            break
        good, right = share, new
    return float(good), right


def vote_weights(right: np.ndarray) -> np.ndarray:
    """Per rule, what a vote for bad, no vote and a vote for good add to the log odds of a good text."""
    right = np.clip(right, 1e-6, 1 - 1e-6)
    return np.stack([np.log((1 - right[:, 0]) / right[:, 1]), np.zeros(len(right)), np.log(right[:, 0] / (1 - right[:, 1]))], 1)


def posterior(votes: np.ndarray, good: float, right: np.ndarray) -> np.ndarray:
    """Probability of a good text for each row of ``votes``."""
    odds = np.log(good / (1 - good)) + vote_weights(right)[np.arange(votes.shape[1]), votes + 1].sum(1)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def judge_texts(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """The measures of each row of ``docs`` (``doc_id``, ``text``), and ``quality`` from 0 to 1.

    ``rules`` are SQL conditions on :data:`MEASURES`.  A text without words gets no votes
    and so the share of good texts; null counts as empty.  Repeated rows are judged alike
    and all count; other columns are ignored.  Only the number of texts per pattern of
    votes, at most 3 to the number of rules, reaches the driver.
    """
    shared_root(docs.sparkSession)
    vote = [
        F.when(F.col("n_words") == 0, 0).when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(0)
        for bad, good in rules.values()
    ]
    measured = measure_texts(docs).withColumn("votes", F.array(*vote)).checkpoint()
    patterns = measured.groupBy("votes").count().collect()
    votes = np.array([r["votes"] for r in patterns], int).reshape(-1, len(rules))
    good, right = learn_accuracies(votes, np.array([r["count"] for r in patterns], float))
    odds: Column = F.lit(float(np.log(good / (1 - good))))
    for i, weights in enumerate(vote_weights(right).tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, weights)), F.col("votes")[i] + 2)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept.

    Texts of under 20 words, or with over 30 % of their words in repeated passages, fail in
    any case; the others are kept if they are more likely good than bad.
    """
    judged = judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
