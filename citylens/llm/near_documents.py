"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is the weighted set of its five-word shingles, each as heavy as it is frequent.
Every unit of weight throws hashed darts: each has a time, as in a Poisson process, and one
of the signature's coordinates.  The earliest dart of a coordinate is its value, so two
documents agree in a coordinate with the probability of their weighted Jaccard similarity.
Throwing stops at a time by which a document has hit nearly all coordinates, so the work
follows its length, not its length times the signature's.

Signatures only propose pairs.  A pair is linked by the similarity of its shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.components import connected_components, merge, roots
from citylens.llm.tables import if_small
from citylens.workspace import shared_root

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
COORDINATES = BANDS * BAND_ROWS
#: Weighted Jaccard similarity from which documents are near duplicates.
MIN_SIMILARITY = 0.8
#: Agreement from which a pair's shingles are compared: 3.5 standard deviations below that.
MIN_AGREEMENT = 0.7
WORDS_AT_ONCE = 1 << 18
#: A bucket with more open members, or longer ones, is split, and its parts are compared pair by pair.
ROWS_PER_PART, WORDS_PER_PART = 2048, 1 << 22


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _units(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per shingle and occurrence, and the document it belongs to."""
    step = np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[doc] - np.arange(len(words))
    # A shorter document is one shingle; its missing words count as 0.
    first = (left >= SHINGLE_WORDS) | ((sizes[doc] < SHINGLE_WORDS) & (left == sizes[doc]))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingle = np.zeros(first.sum(), np.uint64)
    at = np.flatnonzero(first)
    for k in range(SHINGLE_WORDS):
        shingle = _mixed(shingle + np.where(left[at] > k, padded[at + k], np.uint64(0)) + step)
    doc = doc[at]
    order = np.argsort(_mixed(shingle + doc.astype(np.uint64) * step))
    shingle, doc = shingle[order], doc[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    run = np.flatnonzero(fresh)
    times = np.arange(len(doc)) - np.repeat(run, np.diff([*run, len(doc)]))
    return _mixed(shingle + times.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), doc


def signatures(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signatures of documents whose hashed words follow one another, as 32-bit values."""
    unit, doc = _units(words, sizes)
    weight = np.maximum(np.bincount(doc, minlength=len(sizes)), 1)
    until = COORDINATES * (np.log(COORDINATES) + 2) / weight
    earliest = np.full(len(sizes) * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    time, turn = np.zeros(len(unit)), 0
    while len(unit):
        turn += 1
        dart = _mixed(unit + np.uint64(turn * 0x2545F4914F6CDD1D % (1 << 64)))
        time = time - np.log(((dart >> np.uint64(11)) + 0.5) * 2.0**-53)
        hit = time <= until[doc]
        unit, doc, time, dart = unit[hit], doc[hit], time[hit], _mixed(dart[hit])
        place = doc * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        value = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        np.minimum.at(earliest, place, value)
    return earliest.astype(np.uint32).reshape(-1, COORDINATES)


def similarities(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each document in ``a`` and its partner in ``b``."""
    sizes = np.array([*map(len, a), *map(len, b)])
    ends = np.cumsum(sizes[: len(a)] + sizes[len(a) :])
    found, lo = [np.zeros(0)], 0
    while lo < len(a):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + WORDS_AT_ONCE, "right")))
        unit, doc = _units(np.concatenate(a[lo:hi] + b[lo:hi]), np.concatenate([sizes[lo:hi], sizes[len(a) + lo : len(a) + hi]]))
        pair = doc % (hi - lo)
        key = _mixed(unit + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key)
        key = key[order]
        common = np.bincount(pair[order[1:]][key[1:] == key[:-1]], minlength=hi - lo)
        found.append(common / (np.bincount(pair, minlength=hi - lo) - common))
        lo = hi
    return np.concatenate(found)


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all documents of an Arrow column, and their numbers."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint32), sizes


def _each(column) -> list[np.ndarray]:
    words, sizes = _flat(column)
    return np.split(words, np.cumsum(sizes)[:-1]) if len(sizes) else []


def _sign(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        words, sizes = _flat(batch.column(1))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        lo = 0
        while lo < len(sizes):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + WORDS_AT_ONCE, "right")) - 1)
            found = signatures(words[ends[lo] : ends[hi]], sizes[lo:hi])
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (hi - lo, BANDS))
            for r in range(BAND_ROWS):
                key = _mixed(key * np.uint64(31) + found[:, r::BAND_ROWS])
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (hi - lo + 1) * BANDS, BANDS), pa.int32()), pa.array(key.view(np.int64).ravel())
            )
            rows = pa.array([r.tobytes() for r in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), rows, bands], ["id", "signature", "bands"])
            lo = hi


def _hashed_words(text: Column) -> Column:
    """Hashes of the lower-case words of a text; none for null and blank texts.

    32 bits a word halve what a task holds; a shingle mixes five of them into 64 bits.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.hash(w))


def _compare(pairs: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in pairs:
        alike = similarities(_each(batch.column(2)), _each(batch.column(3)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(alike)], ["id", "center", "alike"])


def _stars(group: list) -> tuple[np.ndarray, np.ndarray]:
    """Links among the members of one bucket, each to the smallest member it leads to.

    Members are ``id, part, settled, signature, words``, and the settled ones belong together.
    """
    ids, parts, settled = (np.array([r[k] for r in group]) for k in range(3))
    rows = np.frombuffer(b"".join(r[3] for r in group), np.uint32).reshape(len(ids), -1)
    words, across = [r[4] for r in group], len(set(parts)) > 1
    parent, step = np.arange(len(ids)), max(1, (1 << 22) // (len(ids) * COORDINATES))
    joined, single = np.flatnonzero(settled), np.flatnonzero(~settled)
    merge(parent, joined[1:], joined[:-1])
    for lo in range(0, len(single), step):
        left = single[lo : lo + step]
        agreement = (rows[left, None] == rows[None]).mean(2)
        near = (agreement >= MIN_AGREEMENT) & (settled | (left[:, None] < np.arange(len(ids))))
        if across:
            near &= parts[left, None] != parts
        a, b = np.nonzero(near)
        # The likeliest pairs come first: most others are then connected and need no comparison.
        order = np.argsort(-agreement[a, b])
        a, b, take = left[a[order]], b[order], len(left)
        while len(a):
            alike = similarities([words[k] for k in a[:take]], [words[k] for k in b[:take]]) >= MIN_SIMILARITY
            merge(parent, a[:take][alike], b[:take][alike])
            a, b, take = a[take:], b[take:], 2 * take
            apart = roots(parent, a) != roots(parent, b)
            a, b = a[apart], b[apart]
    root = roots(parent, np.arange(len(ids)))
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def _bucket_links(batches: Iterator) -> Iterator:
    """Links within runs of rows with equal ``key, i, j``, which may span batches."""
    import itertools

    import pyarrow as pa

    rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns[:-1]], _each(b.columns[-1])))
    for _, group in itertools.groupby(rows, key=lambda r: r[:3]):
        a, b = _stars([r[3:] for r in group])
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def similar_pairs(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all ``id`` whose signatures share a band and whose texts are similar.

    ``signed`` has ``id, signature, bands`` and ``texts`` the ``text`` of each ``id``.
    Every bucket compares its members with its smallest one, which settles it when all are
    similar to that, however many they are.  Members that aren't stay open, with those that
    the triangle inequality doesn't keep from being similar to them; the open ones are
    compared with each other inside the tasks, in parts of bounded size.
    """
    banded = signed.select("id", F.explode("bands").alias("key"))
    centers = banded.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center <> last")
    members = banded.join(if_small(centers.select("key", "center").checkpoint()), "key").where("id <> center").checkpoint()
    met = members.select(F.explode(F.array("id", "center")).alias("id")).distinct().checkpoint()
    words = texts.join(if_small(met), "id").select("id", _hashed_words(F.col("text")).alias("words")).checkpoint()
    compared = (
        members.select("id", "center").distinct().join(words, "id")
        .join(words.select(F.col("id").alias("center"), F.col("words").alias("other")), "center")
        .select("id", "center", "words", "other")
        .mapInArrow(_compare, "id long, center long, alike double")
        .checkpoint()
    )
    similar = F.col("alike") >= MIN_SIMILARITY
    settled = compared.where(similar).select(F.col("id").alias("a"), F.col("center").alias("b"))
    judged = members.join(compared, ["id", "center"])
    far = judged.where(~similar).groupBy("key").agg(F.max("alike").alias("nearest"))
    reach = 1 - MIN_SIMILARITY + 1e-9
    rest = judged.join(far, "key").where(~similar | (F.col("alike") <= F.col("nearest") + reach))
    rest = rest.select("key", "id", similar.alias("settled")).join(words.select("id", F.size("words").alias("n")), "id").checkpoint()
    sizes = rest.groupBy("key").agg(F.count("*").alias("count"), F.sum("n").alias("volume")).where("count > 1")
    parts = F.ceil(F.greatest(F.col("count") / ROWS_PER_PART, F.col("volume") / WORDS_PER_PART))
    open_members = (
        rest.join(sizes, "key")
        .withColumn("parts", parts.cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(signed.select("id", "signature"), "id")
        .join(words, "id")
        .select("key", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"), "id", "part", "settled", "signature", "words")
    )
    dealt = open_members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return settled.union(dealt.mapInArrow(_bucket_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``docs`` (``doc_id`` long, and ``text``).

    A class joins documents that are linked by similarities of 0.8 or more, computed exactly; ``class_id`` is
    its smallest ``doc_id``, whose row is ``kept``.  Case and white space don't count, and
    documents of the same words are compared once.  Null, empty and blank texts equal each
    other.  Rows with one ``doc_id`` count as one document (by the first of its classes), and
    rows without one are left out.
    """
    shared_root(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    worded = texts.select("id", _hashed_words(F.col("text")).alias("words"))
    content = [F.xxhash64("words").alias("content"), F.coalesce(F.size("words"), F.lit(0)).alias("n")]
    copies = worded.select("id", *content).checkpoint()
    first = copies.groupBy("content", "n").agg(F.min("id").alias("first"))
    members = copies.join(first, ["content", "n"]).select("id", "first")
    once = if_small(first.where("n > 0").select(F.col("first").alias("id")).checkpoint())
    signed = worded.where(F.size("words") > 0).join(once, "id").select("id", "words").mapInArrow(
        _sign, "id long, signature binary, bands array<long>"
    )
    classes = connected_components(similar_pairs(signed.checkpoint(), texts))
    found = members.join(classes.select(F.col("id").alias("first"), "component"), "first", "left")
    class_id = F.min(F.coalesce("component", "first")).alias("class_id")
    return found.groupBy(F.col("id").alias("doc_id")).agg(class_id).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` less the rows that a document of a smaller ``doc_id`` nearly repeats."""
    repeats = near_duplicates(docs).where("not kept").select("doc_id").checkpoint()
    return docs.join(if_small(repeats), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
