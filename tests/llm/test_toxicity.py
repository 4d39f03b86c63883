import zlib

import numpy as np

from citylens.llm.toxicity import character_costs, restore_words, score_toxicity, without_toxic

PLAIN = "the garden path was wet and the idea of a quiet idiom stayed with it today near ten old boats".split()
# Mild insults and their disguises, made up for the test.
RUDE = ["idiot", "stupid"]
HIDDEN = ["1d10t", "stuuuupid", "i.d.i.o.t", "$tup1d", "i d i o t", "IDIOT!!!", "st*pid"]
HIDDEN += ["a i d i o t", "t h e i d i o t", "idi" + "o" * 80 + "t", "the.path.was.wet.and.the.idiot.stayed.with.it.today.near.ten.old.boats"]


def corpus(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = rng.choice(PLAIN, 30).tolist()
        if i % 4 == 0:
            words[rng.integers(30)] = RUDE[i // 4 % 2]
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, toxicity string")
    return docs, spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int")


def test_restores_disguised_words(spark):
    costs = character_costs(corpus(spark)[0])
    assert [restore_words(w, costs) for w in ("1d10t", "idiooot", "i.d.i.o.t", "$tup1d")] == ["idiot", "idiot", "idiot", "stupid"]
    assert restore_words("garden", costs) == "garden"
    assert restore_words("t h e i d i o t", costs) == "the idiot"
    assert len(restore_words("4b" * 100_000, costs)) == 200_000


def test_finds_toxic_documents_and_leaves_clean_ones(spark):
    docs, labels = corpus(spark)
    new = [(1000 + i, f"the path was {w} today", "s") for i, w in enumerate(HIDDEN)]
    clean = [(2000, "the garden of old boats", "s"), (2001, None, "s"), (2002, "", "s"), (2003, "wet " * 50_000, "s"), (2003, "a b c 12 345", "s")]
    both = docs.union(spark.createDataFrame(new + clean, docs.schema))
    scores = [(r.document.doc_id, r.toxicity) for r in score_toxicity(both, labels).collect()]
    assert len(scores) == 600 + len(new) + len(clean)
    for i, s in scores:
        assert (s >= 0.5) == (i % 4 == 0 if i < 1000 else i < 2000), (i, s)
    assert any(zlib.crc32(str(i).encode()) % 5 == 0 for i in range(600))
    kept = without_toxic(both, labels)
    assert kept.columns == docs.columns and kept.count() == 450 + len(clean)


def test_no_documents_or_labels(spark):
    docs, labels = corpus(spark)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert without_toxic(docs, labels.limit(0)).count() == 600
