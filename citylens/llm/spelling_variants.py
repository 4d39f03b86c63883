"""Spelling variants of frequent words, found with blocked Gram matrices.

One inserted, deleted or replaced letter changes a word's letter counts by a squared
distance of at most two, and its length by at most one.  So words are put into blocks by
length and by how many vowels and frequent consonants they have, the distances of all words
of two adjacent blocks come from one matrix product of their letter counts, and only pairs
that are close enough are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.workspace import shared_root

RUN = re.compile("[a-zÀ-ÿ]+")
#: Words that meet in one task: this many of each of two blocks, on average.
WORDS_PER_BLOCK = 8192
ROWS_PER_PRODUCT = 512
COUNTED_WORDS = 500_000
#: Letters that are counted apart to tell blocks of one length from each other.
LETTER_GROUPS = ["aeiou", "nrstl"]
# How a block's length and two group counts change with one letter more, or another letter.
LONGER = [(1, 0, 0), (1, 1, 0), (1, 0, 1)]
OTHER_LETTER = [(0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, -1)]


def count_letter_runs(docs: DataFrame, min_length: int, slip_every: int | None = None) -> DataFrame:
    """``word, n``: runs of letters of at least ``min_length``, A-Z lower-cased, over all whole texts.

    With ``slip_every``, about one in so many words of a document loses a letter, chosen by
    a checksum of ``doc_id`` and word: typing slips to test a search for variants with.
    """

    def slip(doc_id: object, word: str) -> str:
        code = zlib.crc32(f"{doc_id}:{word}".encode())
        at = code % len(word)
        return word if code % slip_every else word[:at] + word[at + 1 :]

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                runs = Counter(RUN.findall((text.as_py() or "").encode().lower().decode()))
                for word, n in runs.items():
                    if len(word) >= min_length:
                        word = slip(doc_id.as_py(), word) if slip_every else word
                        if len(word) >= min_length:
                            counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str], length: int):
    """Code points of equally long words, one row each."""
    import numpy as np

    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _letter_counts(words, alphabet):
    import numpy as np

    # Whole numbers stay exact: products of counts are far below the type's limit.
    kind = np.float32 if words.shape[1] < 2000 else np.float64
    return np.stack([(words == letter).sum(1) for letter in alphabet], 1).astype(kind)


def one_edit_apart(short, long):
    """Which rows of two matrices of letters differ by exactly one replaced or inserted letter."""
    import numpy as np

    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    same, moved = short == long[:, :width], short == long[:, 1:]
    first = np.where(same.all(1), width, np.argmin(same, 1))
    rest = np.cumsum(~moved[:, ::-1], 1)[:, ::-1]
    rest = np.concatenate([rest, np.zeros((len(rest), 1), rest.dtype)], 1)
    return rest[np.arange(len(rest)), first] == 0


def _near_in_blocks(left, right):
    """For each word of two blocks, its near words in the other block: how many, and the most frequent."""
    import numpy as np
    import pyarrow as pa

    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    if not len(left) or not len(right):
        return schema.empty_table()
    same = left["i"][0].as_py() == left["j"][0].as_py()
    sides = []
    for table in (left, right):
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        words = [words[i] for i in order]
        sides.append((words, n[order], _letters(words, len(words[0]))))
    (a_words, a_n, a), (b_words, b_n, b) = sides
    alphabet = np.union1d(a, b)
    x, y = _letter_counts(a, alphabet), _letter_counts(b, alphabet)
    # With their own squares and ones beside them, the product gives squared distances at once.
    square = lambda m: (m**2).sum(1, keepdims=True)
    x = np.concatenate([-2 * x, square(x), np.ones((len(x), 1), x.dtype)], 1)
    y = np.ascontiguousarray(np.concatenate([y, np.ones((len(y), 1), y.dtype), square(y)], 1).T)
    # Words are sorted by frequency, so the best form has the lowest place.
    near = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
    form = [np.full(len(a), len(b)), np.full(len(b), len(a))]
    for lo in range(0, len(a), ROWS_PER_PRODUCT):
        i, j = np.divmod(np.flatnonzero(x[lo : lo + ROWS_PER_PRODUCT] @ y <= 2), len(b))
        i += lo
        for at in range(0, len(i), 1 << 18):
            p, q = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
            edited = one_edit_apart(a[p], b[q])
            p, q = p[edited], q[edited]
            for side, here, there in ((0, p, q), (1, q, p)):
                np.add.at(near[side], here, 1)
                np.minimum.at(form[side], here, there)
    found = []
    for side, words, others, n in ((0, a_words, b_words, b_n), (1, b_words, a_words, a_n)):
        if side and same:  # both sides hold the same words
            continue
        for k in np.flatnonzero(near[side]):
            best = form[side][k]
            found.append((words[k], int(near[side][k]), others[best], int(n[best])))
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, schema.types)], schema=schema)


def _adjacent(words: DataFrame, sizes: DataFrame, sign: int) -> DataFrame:
    """Each word once for every block that it meets, with ``sign`` 1 as the left side and -1 as the right.

    Blocks are (cell, number); ``i`` is the left one of each pair and ``j`` the right one.
    """
    steps = F.array(*[F.array(*[F.lit(sign * d) for d in step]) for step in OTHER_LETTER + LONGER])
    met = words.withColumn("step", F.explode(steps)).withColumn("other", F.zip_with("cell", "step", lambda c, d: c + d))
    met = met.join(sizes.select(F.col("cell").alias("other"), F.col("blocks").alias("others")), "other")
    met = met.withColumn("o", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    own, other = F.struct("cell", "b").alias("own"), F.struct(F.col("other").alias("cell"), F.col("o").alias("b")).alias("met")
    # Blocks of one cell meet once, the smaller number on the left.
    once = (F.col("other") != F.col("cell")) | (sign * (F.col("o") - F.col("b")) >= 0)
    sides = ("own", "met") if sign > 0 else ("met", "own")
    names = dict(zip(("word", "n", *sides), ("word", "n", "i", "j")))
    # New columns throughout, so that the two sides share none.
    return met.where(once).select("word", "n", own, other).select(*[F.col(c).alias(name) for c, name in names.items()])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_word, near_n``: how many words are one edit away, and the most frequent of them.

    ``words`` has distinct non-empty ``word`` and ``n``.  Of equally frequent near words the
    first by code points counts.  Words without near ones have no row.  A crowded cell is cut
    into several blocks.  Each pair of blocks returns at most one row per word.
    """
    grouped = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    placed = words.select("word", "n", F.array(F.length("word"), *grouped).alias("cell"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / WORDS_PER_BLOCK).cast("int").alias("blocks")).checkpoint()
    dealt = placed.join(sizes, "cell").withColumn("b", F.pmod(F.xxhash64("word"), "blocks").cast("int")).drop("blocks").checkpoint()
    left, right = (_adjacent(dealt, sizes, sign).groupBy("i", "j") for sign in (1, -1))
    found = left.cogroup(right).applyInArrow(_near_in_blocks, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.n")).alias("near_n")
    )


def follow_forms(words: DataFrame) -> DataFrame:
    """``word, root`` for every ``word`` with a ``form``: the last one reached by going from form to form.

    A form must be more frequent than its word, so there are no circles.  Each round doubles
    the steps taken.
    """
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        stepped = stepped.checkpoint()
        if stepped.where("moved").isEmpty():
            return roots
        roots = stepped.select("word", "root")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Frequent words with the form that each is probably a variant of.

    ``words`` has distinct ``word`` and ``n``; other columns are ignored.  A word's ``form`` is
    its most frequent near word (one letter inserted, deleted or replaced), if that is at
    least ``times`` as frequent, else null; ``times`` must be over 1.  Returns ``word, form,
    root, n, n_near, form_n``, where ``root`` is reached by following forms to the last.
    """
    shared_root(words.sparkSession)
    words = words.select("word", "n").where("word <> ''").checkpoint()
    is_form = F.col("near_n") >= times * F.col("n")
    formed = (
        words.join(near_words(words), "word", "left")
        .select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("near_word")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        )
        .checkpoint()
    )
    rooted = formed.join(follow_forms(formed), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among all words of six letters or more that the documents hold five times or more.

    The words of the documents are first given typing slips, one in 199.
    """
    counts = count_letter_runs(spark.read.parquet(f"{data_dir}/documents.parquet"), min_length=6, slip_every=199)
    return group_variants(counts.where("n >= 5"))
