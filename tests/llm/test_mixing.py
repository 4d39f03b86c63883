from collections import Counter

from citylens.llm.mixing import in_mixed_order, mix_sources, round_schedules


def test_every_source_stays_within_one_block_of_its_share(spark):
    weights = {"a": 7, "b": 3, "c": 3, "d": 2, "e": 1}
    blocks = {"a": 75, "b": 30, "c": 100, "d": 31, "e": 40}
    sources = spark.createDataFrame([(s, w, blocks[s]) for s, w in weights.items()], "source string, weight long, blocks long")
    order = {}
    for r in round_schedules(sources).collect():
        later = [f for f in runs(weights, blocks) if f > r.first_round]
        for i in range(r.first_round, min(later, default=r.first_round + 1)):
            order[r.rounds_from + (i - r.first_round) * r.slots + r.slot] = (r.source, i * weights[r.source] + r.turn)
    assert sorted(order) == list(range(sum(blocks.values())))
    had = Counter()
    for slot in sorted(order):
        source, block = order[slot]
        assert block == had[source]
        had[source] += 1
        if slot < 160:  # until the first source ends
            assert all(abs(had[s] - (slot + 1) * w / 16) < 1 for s, w in weights.items())
    assert had == blocks


def runs(weights, blocks):
    return {0} | {blocks[s] // w + e for s, w in weights.items() for e in (0, 1)}


def test_keeps_every_row_and_follows_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 3 else "small", 1) for i in range(3000)]
    rows += [(5000, None, None, 1), (5001, "", "small", 1), (5001, "", "small", 1), (5002, "y" * 5000, "long", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    weights = spark.createDataFrame([("small", 2), ("big", 1)], "source string, weight int")
    mixed = mix_sources(docs, weights, block_chars=100).collect()
    assert Counter(tuple(r.document) for r in mixed) == Counter(rows)
    at = Counter((r.slot, r.document.source) for r in mixed)
    assert len({s for s, _ in at}) == len(at)  # one source per slot
    early = Counter(s for slot, s in at if 4 <= slot < 100)
    assert abs(early["small"] - 2 * early["big"]) <= 3
    laid = in_mixed_order(docs)
    assert laid.columns == docs.columns and Counter(map(tuple, laid.collect())) == Counter(rows)


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
