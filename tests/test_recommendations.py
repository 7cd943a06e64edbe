"""Recommendations on small logs made up for the tests."""

import random
from collections import defaultdict

import pytest

from shoplens.plans.recommendations import NEXT_ITEMS, PURCHASE_WEIGHT, best_related, item_recommendations
from shoplens.sources.schemas import USER_BEHAVIOR


def recommended(spark, folder, events):
    rows = [(user, item, 1, behavior, at, seq) for seq, (user, item, behavior, at) in enumerate(events)]
    spark.createDataFrame(rows, USER_BEHAVIOR).write.parquet(f"{folder}/user_behavior.parquet")
    found = defaultdict(list)
    for row in item_recommendations(spark, str(folder)).orderBy("user_id", "rank").collect():
        found[row.user_id].append((row["rank"], row.item_id, row.score))
    return dict(found)


def test_related_items_come_first_then_popular_ones(spark, tmp_path):
    events = [(1, 10, "pv", 0), (1, 11, "pv", 5), (1, 12, "buy", 9),
              (2, 10, "pv", 0), (2, 10, "pv", 0),
              (3, 20, "pv", 0), (3, 21, "pv", 100_000), (4, 20, "pv", 7),
              (5, 10, "cart", 3)]
    found = recommended(spark, tmp_path, events)
    # Items 20 and 21 were viewed on different days, so they aren't related.
    assert found[1] == [(1, 20, None), (2, 21, None)]
    assert found[2] == [(1, 12, PURCHASE_WEIGHT), (2, 11, 1), (3, 20, None), (4, 21, None)]
    assert found[3] == [(1, 10, None), (2, 11, None), (3, 12, None)]
    assert found[5] == [(1, 10, None), (2, 20, None), (3, 11, None), (4, 12, None), (5, 21, None)]


@pytest.mark.parametrize("users, shop, views", [(12, 45, 260), (60, 300, 4000)])
def test_every_user_gets_ten_new_items_by_the_plain_rule(spark, tmp_path, users, shop, views):
    rng = random.Random(5)
    events = [(rng.randrange(users), int(rng.paretovariate(0.6)) % shop, rng.choice(["pv", "pv", "buy", None]), rng.randrange(200_000))
              for _ in range(views)]
    events += [(99, item, "pv", item) for item in range(40)]  # one user has viewed most of the shop
    found = recommended(spark, tmp_path, events)

    known, days = defaultdict(set), defaultdict(dict)
    for user, item, behavior, at in events:
        if behavior:
            known[user].add(item)
            first, weight = days[user, at // 86400].get(item, (at, 1))
            days[user, at // 86400][item] = min(first, at), max(weight, PURCHASE_WEIGHT if behavior == "buy" else 1)
    weights = defaultdict(int)
    for items in days.values():
        order = sorted(items, key=lambda item: (items[item][0], item))
        for i, a in enumerate(order):
            for b in order[i + 1:i + 1 + NEXT_ITEMS]:
                weights[a, b] += items[b][1]
                weights[b, a] += items[a][1]
    shop = set().union(*known.values())
    popular = sorted(shop, key=lambda item: (-sum(item in k for k in known.values()), item))
    for user in {event[0] for event in events}:
        scores = defaultdict(int)
        for (a, b), weight in weights.items():
            if a in known[user] and b not in known[user]:
                scores[b] += weight
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))
        rest = [(item, None) for item in popular if item not in known[user] and item not in scores]
        assert found.get(user, []) == [(n, *x) for n, x in enumerate((best + rest)[:10], 1)]


def test_cells_of_any_size_give_the_same(spark):
    rng = random.Random(3)
    known = spark.createDataFrame(list({(rng.randrange(40), rng.randrange(80)) for _ in range(600)}), "user_id long, item_id long")
    links = spark.createDataFrame([(a, b, rng.randrange(1, 4)) for a in range(80) for b in range(80) if a != b and rng.random() < 0.3],
                                  "item_id long, other long, weight long")
    whole, cut = (sorted(best_related(known, links, *sizes).collect()) for sizes in ((10_000, 10_000), (200, 500)))
    assert whole == cut and len(whole) == 400


@pytest.mark.parametrize("hot_items, step", [(12, 2), (3, 4), (0, 3)])
def test_items_with_few_links_are_scored_where_they_may_be_among_the_best(spark, hot_items, step):
    rng = random.Random(8)
    draw = lambda: int(rng.paretovariate(0.7)) % 90
    known = {(rng.randrange(50), draw()) for _ in range(700)} | {(50, item) for item in range(60)} | {(51, 88)}
    links = {(a, b): rng.randrange(1, 4) for a, b in ((draw(), draw()) for _ in range(2500)) if a != b}
    found = best_related(spark.createDataFrame(list(known), "user_id long, item_id long"),
                         spark.createDataFrame([(*pair, weight) for pair, weight in links.items()], "item_id long, other long, weight long"),
                         hot_items, step).collect()

    scores = defaultdict(int)
    for user, item in known:
        for (a, b), weight in links.items():
            if a == item and (user, b) not in known:
                scores[user, b] += weight
    expected = []
    for user in {user for user, _ in known}:
        best = sorted((-score, item) for (owner, item), score in scores.items() if owner == user)[:10]
        expected += [(user, item, -score, rank) for rank, (score, item) in enumerate(best, 1)]
    assert sorted(tuple(row[name] for name in ("user_id", "item_id", "score", "rank")) for row in found) == sorted(expected)


def test_empty_log(spark, tmp_path):
    assert recommended(spark, tmp_path, []) == {}
