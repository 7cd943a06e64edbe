"""Approximate jobs stay within their stated error bounds of the exact answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.plans import behavior


def test_hot_items_approx_bounds(spark, duck, sf_dir):
    exact = defaultdict(dict)
    for end, item, cnt in duck.execute(behavior.VIEWS_PER_SLIDING_HOUR_SQL).fetchall():
        exact[end][item] = cnt
    approx = defaultdict(list)
    for row in behavior.hot_items_approx(spark, sf_dir).collect():
        approx[row.window_end].append((row.rank, row.item_id, row.est))
    assert set(approx) == set(exact)
    for end, counts in exact.items():
        n = sum(counts.values()) / 12 * 12
        total = sum(counts.values())
        err = total / 1000
        ranked = sorted(counts.values(), reverse=True)
        c5 = ranked[4] if len(ranked) >= 5 else 0
        rows = sorted(approx[end])
        assert [r for r, _, _ in rows] == list(range(1, min(5, len(counts)) + 1))
        returned = {item for _, item, _ in rows}
        for _, item, est in rows:
            c = counts[item]
            assert c <= est <= c + err
            assert c >= c5 - err
        for item, c in counts.items():
            if c > c5 + err:
                assert item in returned
        ests = [(-est, item) for _, item, est in rows]
        assert ests == sorted(ests)
        assert n >= 0


def test_unique_visitors_approx_bounds(spark, duck, sf_dir):
    exact = dict(duck.execute(behavior.HOURLY_DISTINCT_VIEWERS_SQL).fetchall())
    got = {r.window_end: r.uv_est for r in behavior.unique_visitors_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for hour, uv in exact.items():
        if uv <= 100:
            assert got[hour] == uv
        assert abs(got[hour] - uv) <= 0.05 * uv


def test_unique_visitors_approx_large_hours(spark):
    # Invented views: 20 hours with 5,000 to 100,000 distinct users each.
    rows = spark.range(0, 20).select((F.col("id") * 3600).alias("h"), (F.col("id") + 1).alias("k"))
    views = (rows.select("h", F.explode(F.sequence(F.lit(1), F.col("k") * 5000)).alias("user_id"))
             .select("user_id", (F.col("h") + F.col("user_id") % 3600).alias("epoch_s")))
    from shoplens.functions.time import HOUR, bucket_end
    from shoplens.operators.sketches import approx_distinct
    est = approx_distinct(views.select(bucket_end("epoch_s", HOUR).alias("hour"), "user_id"), "hour", "user_id")
    for r in est.collect():
        true = (r.hour // 3600) * 5000
        assert abs(r.uv_est - true) <= 0.05 * true
