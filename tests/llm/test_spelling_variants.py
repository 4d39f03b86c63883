import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from citylens.llm import spelling_variants
from citylens.llm.spelling_variants import count_letter_runs, document_spelling_variants, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute(counts):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [5, 4096])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_BLOCK", block)
    rng = np.random.default_rng(8)
    words = {"".join(w) for n in (1, 2, 3) for w in itertools.product("abé", repeat=n)}
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "stressed", "desserts", "ÿ÷×"}
    counts = {w: int(5 ** rng.integers(0, 5)) for w in sorted(words)}
    df = spark.createDataFrame([(w, n, "f") for w, n in [*counts.items(), ("", 9)]], "word string, n long, form string")
    got = group_variants(df).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == brute(counts)
    assert group_variants(df.limit(0)).count() == 0


def test_words_of_documents(spark, tmp_path):
    texts = ["Garden, GARDEN garden's ÀRBRES àrbres harbour1harbour", "gardens gardenß " * 3, None, "", "harbour " * 200_000]
    docs = [(i, texts[i % len(texts)], 1) for i in range(400)]
    docs.append(docs[0])
    df = spark.createDataFrame(docs, "doc_id long, text string, word int")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    plain, slipped = Counter(), Counter()
    for i, text, _ in docs:
        for run, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", text or "")).items():
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{i}:{word}".encode())
            at = code % len(word)
            plain[word] += n
            slipped[word if code % 199 else word[:at] + word[at + 1 :]] += n
    got = {r.word: r.n for r in count_letter_runs(df, 6).collect()}
    assert got == {w: n for w, n in plain.items() if len(w) >= 6}
    kept = {w: n for w, n in slipped.items() if len(w) >= 6 and n >= 5}
    assert set(map(tuple, document_spelling_variants(spark, str(tmp_path)).collect())) == brute(kept)
    assert set(kept) != {w for w in plain if len(w) >= 6}
