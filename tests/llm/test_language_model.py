import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.llm import language_model
from citylens.llm.language_model import score_texts


@pytest.mark.parametrize("shared", [20, 150_000])
def test_counts_and_base_match_brute_force_and_the_model_beats_it(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    rng = np.random.default_rng(0)
    topics = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("na", "so", "ße", "qu")]
    texts = [" ".join(rng.choice(topics[i % 4], 60)) + (f" Rare{i}" if i % 9 == 0 else "") for i in range(400)]
    texts += [None, "", " \t\n", "UPPER É x\x1cy \x0b end", "new words only", "long " * 30_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in score_texts(df.repartition(3), F.col("doc_id") % 7 != 2).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 7 != 2 for w in ws)
    n, v = counts.total(), len(counts)
    assert len(got) == len(texts)
    for i, words in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held = [i for i in range(400) if i % 7 == 2]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 5 * len(held)


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_texts(df, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
