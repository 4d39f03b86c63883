import os

import numpy as np
from tokenizers import Tokenizer

from citylens.llm.packing import cut_lengths, default_tokenizer_file, pack_documents

# Texts made up for the test: white space runs, special tokens, other scripts, a long word.
TEXTS = [
    None, "", " ", "a", "plain words, with points. And more", "two  spaces\n\n and \t tabs ",
    "ends with space ", "it's John's 12 34x", "naïve façade größer", "<|endoftext|> inside <|endoftext|>",
    "x" * 9000, "word " * 5000 + "end", "日本語 テキスト 🙂", "line\nline two\n", " odd space x",
]


def test_pieces_rebuild_every_document(spark):
    docs = spark.createDataFrame([(i, t, "src", i) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, ids string, start int")
    rows = pack_documents(docs.repartition(3), default_tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS * 2):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    open_sequences = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        used = sum(r.length for r in pieces)
        assert used <= 2048
        open_sequences += used < 0.96 * 2048
    assert open_sequences <= 3


def test_cuts_cover_the_document_and_leave_little_room():
    for length in range(1, 6000, 7):
        pieces = cut_lengths(length, 2048, 0.03)
        assert sum(pieces) == length
        for p in pieces:
            assert 2048 - 2048 // p * p <= max(0.03 * 2048, 2048 // p)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, default_tokenizer_file()).count() == 0
