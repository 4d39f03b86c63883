from pyspark.sql import functions as F

from citylens.llm import url_filter
from citylens.llm.url_filter import RULES, build_cascades, judge_pages


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)  # many false positives, so many levels
    monkeypatch.setattr(url_filter, "BITS_PER_SHARD", 4000)
    universe = spark.range(5000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = spark.range(0, 9000, 3).select(F.concat(F.lit("host"), "id").alias("key"))
    cascades = build_cascades(listed, universe)
    assert len(cascades) > 1 and len(cascades[0].levels) > 2
    shard = url_filter.shard_of(F.col("key"), len(cascades))
    found = 0
    for i, cascade in enumerate(cascades):
        found += sum(
            int(r.key[4:]) % 3 == 0 or 1 / 0 for r in universe.where(shard == i).where(cascade.contains(F.col("key"))).collect()
        )
    assert found == 1667


def test_rules_then_list(spark):
    urls = {  # url: host, path, rule, verdict
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://x.com/fr/1": ("x.com", "/fr/1", "com/fr/", "allow"),
        "https://bad.com/fr/": ("bad.com", "/fr/", "com/fr/", "allow"),
        "https://bad.com/en/": ("bad.com", "/en/", None, "block"),
        "https://bad.com#/de/": ("bad.com", "", None, "block"),
        "https://ok.com?u=http://bad.com/de/": ("ok.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a\n://É.com/de/ö": ("É.com", "/de/ö", "com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "host") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.com",), ("never.seen",)], "key string")
    rows = judge_pages(pages, listed, RULES).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == [*urls.values()][r.page_id], [*urls][r.page_id]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_pages(pages, spark.createDataFrame([("a",)], "key string"), RULES).count() == 0
