import numpy as np

from citylens.llm.quality_rules import MEASURES, document_quality, judge_texts, learn_accuracies, measure_text

PLAIN = "the path to the old garden was wet and the boats of the town lay near it for a day with no wind".split()


def brute_repeats(words):
    covered = set()
    for i in range(len(words) - 7):
        if any(words[j : j + 8] == words[i : i + 8] for j in range(len(words) - 7) if j != i):
            covered |= set(range(i, i + 8))
    return len(covered)


def test_measures_match_a_direct_count():
    rng = np.random.default_rng(3)
    for size in (0, 1, 7, 8, 9, 15, 16, 17, 60, 300):
        words = rng.choice(["a", "b#", "é|c"], size).tolist()
        text = "".join(w + str(rng.choice([" ", "\n", "\t\x0b", "\r\n"])) for w in words)
        got = dict(zip(MEASURES, measure_text(text, {b"a"})))
        lines, seen = 0, set()
        for line in text.split("\n"):
            lines += bool(line.split()) and line in seen
            seen.add(line)
        assert got["n_words"] == size and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == text.count("#") + text.count("|")
        assert got["n_dup_lines"] == lines and got["n_repeat_words"] == brute_repeats(words)
    # A no-break space joins words, as only ASCII white space separates them.
    assert measure_text("x y z", set())[:2] == (2, 4)
    assert measure_text(None, set()) == (0,) * len(MEASURES)


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    good = rng.random(50_000) < 0.8
    right = np.array([[0.95, 0.9], [0.9, 0.6], [0.7, 0.8], [0.85, 0.85]])
    correct = rng.random((len(good), 4)) < np.where(good[:, None], right[:, 0], right[:, 1])
    votes = np.where(correct == good[:, None], 1, -1) * (rng.random(correct.shape) < 0.9)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, found = learn_accuracies(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.03 and np.abs(found - right).max() < 0.06


def corpus(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        words = rng.choice(PLAIN, 60).tolist()
        if i % 8 == 0:  # junk made up for the test
            words = [w + "###" if k % 2 else "|" for k, w in enumerate(words)]
        rows.append((i, " ".join(words), 1))
    odd = [(1000, None, 1), (1001, "", 1), (1002, "wet " * 300_000, 1), (1, rows[1][1], 1)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, n_words int")


def test_keeps_good_texts_and_drops_junk(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_quality(spark, str(tmp_path)).collect()
    assert len(got) == 404
    assert all(r.kept == (r.doc_id % 8 > 0) for r in got if r.doc_id < 1000)
    assert not any(r.kept for r in got if r.doc_id >= 1000) and all(r.base_failed for r in got if r.doc_id >= 1000)
    assert next(r.n_repeat_words for r in got if r.doc_id == 1002) == 300_000


def test_empty_table(spark):
    assert judge_texts(corpus(spark).limit(0)).count() == 0
