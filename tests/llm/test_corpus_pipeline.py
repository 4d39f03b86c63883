from itertools import accumulate

import numpy as np
from citylens.llm.packing import default_tokenizer_file
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    words = "the garden path was wet and quiet near ten old boats by day".split()
    rows = []
    for i in range(300):
        text = " ".join(words[(i * k) % 13] for k in range(1, 40)) + f" {i}"
        rows.append((i, text + (" you idiot" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1))
    unique = " ".join(f"w{k}" for k in range(200))
    rows += [(900, unique, "en", "s0", 1), (901, unique + " more", "en", "s1", 1), (902, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns + ["mixed_place"] * (name == "source mixing"), name
        docs = docs.checkpoint()
        if name == "toxicity":
            assert {r.doc_id for r in docs.collect()} == {r[0] for r in rows if r[0] >= 300 or r[0] % 5}
    left = {r.doc_id: r.text for r in docs.collect()}
    assert 900 in left and 901 not in left
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg({"length": "sum"}).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert {r[0]: r[1] for r in pieces} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in left.items()
    }


def test_sequences_follow_the_mixed_order_through_several_files(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("ne", "so", "rt")])
    # Two small sources end in the first round; only the large one, whose files are larger, goes on.
    rows = [(i, " ".join(rng.choice(words, 1300)), "large") for i in range(1500)]
    # They fill 16 and 8 blocks almost to the end.
    rows += [(2000 + i, "stone path " * 600, "small" if i % 3 else "least") for i in range(237)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    corpus_pipeline.mix(spark, docs, "").write.option("maxRecordsPerFile", 300).parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(mixed.inputFiles()) > 1
    packed = corpus_pipeline.pack(spark, mixed, "").groupBy("doc_id").agg({"sequence_id": "min"}).collect()
    source, size = {r[0]: r[2] for r in rows}, {r[0]: len(r[1]) for r in rows}
    order = [r[0] for r in sorted(packed, key=lambda r: r[1])]
    share = {"small": 16 / 88, "least": 8 / 88}  # the large source has 64 blocks in the first round
    had = {s: list(accumulate(size[i] * (source[i] == s) for i in order)) for s in share}
    first_round = [n for n in accumulate(size[i] for i in order) if n < 88 << 16]
    for s in share:  # within two blocks, as packing holds some documents back
        assert max(abs(n - share[s] * done) for n, done in zip(had[s], first_round)) < 2 << 16
