import random

from citylens.llm.line_dedup import dedup_lines


def within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def brute(docs, near_length=20):
    seen, out = [], {}
    for i, text in sorted(docs.items()):
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip(" ")
            known = bare and any(bare == s or (min(len(bare), len(s)) >= near_length and within_one(bare, s)) for s in seen)
            if bare:
                seen.append(bare)
            if not known:
                kept.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abc d", k=rng.choice([5, 19, 20, 21, 45]))) + "x" for _ in range(25)]

    def line():
        text = rng.choice(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "é", text[at] + "z"]) + text[at + 1 :]
        return text

    docs = {i: "\n".join(line() for _ in range(rng.randrange(6))) for i in range(120)}
    docs |= {200: None, 201: "", 202: "\n\n", 203: "  " + docs[5], 204: "long " * 9000 + "\nend of the long text", 205: "long " * 9000}
    df = spark.createDataFrame([(i, i, t, "s") for i, t in docs.items()], "at int, doc_id long, text string, removed string")
    result = dedup_lines(df.repartition(4))
    assert result.columns == df.columns
    rows = result.collect()
    assert len(rows) == len(docs)
    want = brute(docs)
    for r in rows:
        assert r.text == want[r.doc_id], r.doc_id
    want = brute(docs, 0)
    assert all(r.text == want[r.doc_id] for r in dedup_lines(df, near_length=0).collect())


def test_text_of_equal_lines(spark):
    docs = spark.createDataFrame([(4, "\n".join(["the same line again"] * 500_000))], "doc_id long, text string")
    assert [r.text for r in dedup_lines(docs).collect()] == ["the same line again"]


def test_no_documents_and_rows_without_id(spark):
    df = spark.createDataFrame([(None, "a\na"), (1, "a\na"), (1, "a\na")], "doc_id long, text string")
    assert sorted(r.text for r in dedup_lines(df).collect()) == ["a", "a", "a\na"]
    assert dedup_lines(df.limit(0)).count() == 0
