"""URL verdicts against a plain comparison with every rule."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from shoplens.llm import url_filter


def test_cascade_is_exact(spark):
    keys = spark.range(40_000).select(F.format_string("host%d/", "id").alias("key"))
    listed = spark.range(0, 40_000, 41).select(F.format_string("host%d/", "id").alias("key"))
    cascade = url_filter.Cascade(listed, keys)
    assert len(cascade.levels) > 2
    found = {r.key for r in keys.filter(cascade.holds(F.col("key"))).collect()}
    assert found == {r.key for r in listed.collect()}
    assert keys.filter(url_filter.Cascade(listed.limit(0), keys).holds(F.col("key"))).count() == 0


URLS = [None, "", "no scheme", "http://", "HTTP://EXAMPLE.NET", "http://example.net/en", "http://a.Example.net/en/x?y=/de/",
        "http://example.com/de/1#a", "http://notexample.com/de/", "https://x.org/fr/\n2", "http://net/", "http://a.net?b/", "x://y://z.net/",
        "http://a..net/", "http://example.net/en/", "http://example.net/en/"]


def test_verdicts(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    for r in url_filter.judge_urls(pages, rules).collect():
        url = URLS[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fit = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fit, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_page_verdicts_equal_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(sf_dir, 'pages.parquet')}')")
    expected = Counter(con.execute(url_filter.PAGE_VERDICTS_SQL).fetchall())
    assert Counter(map(tuple, url_filter.page_verdicts(spark, sf_dir).collect())) == expected
