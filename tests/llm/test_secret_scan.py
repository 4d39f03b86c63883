import random
import string

from pyspark.sql import functions as F

from citylens.llm.secret_scan import find_candidates, judge_findings, scan_documents

# All credentials here are random strings made up for the test.


def made_up(rng, secret):
    if secret:
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=rng.choice([24, 32, 40]))) + "7"
        return rng.choice(['token = "{}"', "the secret: {}", "export API_KEY={}"]).format(value)
    number = str(rng.randrange(10**17, 10**18))
    return rng.choice([f"call {number} today", f"see /reports/yearly/report-{number[:4]}.html", f"order-number-{number[:6]} shipped"])


def test_forest_separates_held_out_findings(spark):
    rng = random.Random(1)
    rows = [(i, f"some words here {made_up(rng, i % 3 == 0)} and more words", "x") for i in range(600)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "short 12", "x"), (1003, "a1" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    found = find_candidates(docs).checkpoint()
    assert {r.doc_id for r in found.select("doc_id").collect()} == {*range(600), 1003}
    labelled = found.where("doc_id < 300").withColumn("secret", (F.col("doc_id") % 3 == 0).cast("int"))
    judged = judge_findings(found, labelled).where("doc_id between 300 and 599").collect()
    right = sum((r.likelihood >= 0.5) == (r.doc_id % 3 == 0) for r in judged)
    assert right >= 0.97 * len(judged)
    text = {r[0]: r[1] for r in rows}
    assert all(text[r.doc_id][r.start :].startswith(r.value) for r in judged)


def test_no_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "number 1234567890123456789")], "doc_id long, text string")
    found = find_candidates(docs)
    none = found.limit(0).withColumn("secret", F.lit(1))
    assert [r.likelihood for r in judge_findings(found, none).collect()] == [0.0]
    assert judge_findings(find_candidates(docs.limit(0)), none).count() == 0


def test_harmless_strings_need_no_bare_numbers(spark):
    rng = random.Random(4)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n - 1)) + "7"
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=36))
    rows = []
    for i in range(80):
        uuid = "-".join(hexes(n) for n in (8, 4, 4, 4, 12))
        rows += [
            (6 * i, f"sha256 of the file is {hexes(64)}"),
            (6 * i + 1, f"stored under /srv/data/2024/report-{i}.csv"),
            (6 * i + 2, f"request {uuid} was served"),
            (6 * i + 3, f"export API_KEY={key()}"),
            (6 * i + 4, f"Use ghp_{key()}."),
            (6 * i + 5, f"the mirror mirror-{i}.downloads.example.org is down"),
        ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert scan_documents(docs.union(spark.createDataFrame([(480, "a1/" * 100_000 + "!")], docs.schema))).count() == 481
    found = scan_documents(docs).collect()
    assert {r.doc_id for r in found} == set(range(480))
    assert all((r.likelihood >= 0.5) == (r.doc_id % 6 in (3, 4)) for r in found)
    assert all(r.value in dict(rows)[r.doc_id] and "=" not in r.value and r.value[-1] != "." for r in found)
    checksums = scan_documents(docs.where("doc_id % 6 in (0, 4)")).where("likelihood >= 0.5").collect()
    assert {r.doc_id % 6 for r in checksums} == {4}
