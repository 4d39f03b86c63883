"""Pack tokenized documents into training sequences by harmonic classes.

A piece of ``r`` tokens belongs to class ``k`` when ``k`` such pieces, but not ``k + 1``,
fit a sequence.  Each class fills its own sequences with exactly ``k`` pieces, so a task
places a piece as soon as it has read it, without sorting, shuffling or knowing any other
task's pieces.  Documents may be cut, which keeps the classes full: a remainder that
would leave more than ``max_padding`` of its sequence empty first gives up one piece of
exactly ``capacity // (k + 1)`` tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1
MAX_PADDING = 0.03
#: Entries a task keeps of the words it has encoded; later words are encoded each time.
CACHED_WORDS = 200_000

# How byte-level BPE vocabularies of this family cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def text_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit bytes.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.  A space
    between two other characters always starts a new word, so text is split there and
    each word's ids are remembered.  Text with runs of white space or with a special
    token is encoded whole.
    """
    import re

    import numpy as np
    import tiktoken
    from tokenizers import Tokenizer

    @lru_cache
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary = spec["model"].get("vocab", {})
    added = [t["content"] for t in spec.get("added_tokens", [])]
    merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"].get("merges", [])]
    in_rank_order = merges and all(
        vocabulary.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges)
    )
    split = spec.get("pre_tokenizer") or {}

    def whole(text: str) -> bytes:
        return np.array(tokenizer().encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    if not in_rank_order or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
        return whole
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in t): i for t, i in vocabulary.items() if t not in added}
    ordinary = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def fresh(text: str) -> bytes:
        ids = ordinary.encode_ordinary(text)
        return pack(f"<{len(ids)}I", *ids)

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = fresh(" " + word)
            if len(self) < CACHED_WORDS and len(word) < 40:
                self[word] = ids
            return ids

    words = Words()
    special = re.compile("|".join(map(re.escape, added))) if added else None
    double_space = re.compile(r" \s|\s |^ | $")

    def encode(text: str) -> bytes:
        if special and special.search(text):
            return whole(text)
        if double_space.search(text):
            return fresh(text)
        first, *rest = text.split(" ")
        return fresh(first) + b"".join(map(words.__getitem__, rest))

    return encode


def cut_lengths(length: int, capacity: int, max_padding: float) -> list[int]:
    """Lengths of the pieces of one document, in order."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        if capacity - fit * rest <= max_padding * capacity:
            pieces.append(rest)
            break
        share = capacity // (fit + 1)
        pieces.append(share)
        rest -= share
    return pieces


def _pack(batches: Iterator, tokenizer_file: str, capacity: int, end_id: int, max_padding: float) -> Iterator:
    import pyarrow as pa

    encode = text_encoder(tokenizer_file)
    end = end_id.to_bytes(4, "little")
    open_bins: dict[int, list[tuple]] = {}
    next_id = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    kind = None

    def close(pieces: list[tuple]) -> None:
        nonlocal next_id
        offset = 0
        for doc, start, total, ids in pieces:
            size = len(ids) // 4
            rows.append((doc, start, size, total, next_id, offset, ids))
            offset += size
        next_id += 1

    def packed() -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 5, pa.binary()]
        out = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        rows.clear()
        return out

    for batch in batches:
        kind = batch.schema.field(0).type
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            start, total = 0, len(ids) // 4
            for size in cut_lengths(total, capacity, max_padding):
                fit = capacity // size
                held = open_bins.setdefault(fit, [])
                held.append((doc, start, total, ids[4 * start : 4 * (start + size)]))
                start += size
                if len(held) == fit:
                    close(open_bins.pop(fit))
            if len(rows) >= 5000:
                yield packed()
    # What is left of all classes shares sequences, cut at their ends.
    current: list[tuple] = []
    room = capacity
    for doc, start, total, ids in [p for fit in sorted(open_bins) for p in open_bins[fit]]:
        while ids:
            part, ids = ids[: 4 * room], ids[4 * room :]
            current.append((doc, start, total, part))
            start += len(part) // 4
            room -= len(part) // 4
            if not room:
                close(current)
                current, room = [], capacity
    if current:
        close(current)
    if rows:
        yield packed()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens made of all of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document is
    its text's tokens followed by ``end_id``; null text counts as empty, which leaves one
    token.  Repeated rows are packed once per row.  No documents give no pieces.  One row
    per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and ``ids`` (the piece's
    token ids as little-endian unsigned 32-bit integers).  Each task leaves at most one
    sequence partly filled.
    """
    source = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator) -> Iterator:
        return _pack(batches, tokenizer_file, capacity, end_id, max_padding)

    return source.mapInArrow(
        packed,
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids instead of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
