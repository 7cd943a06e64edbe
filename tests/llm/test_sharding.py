"""Shards against their promises: equal sizes, gapless slots, and linked documents together."""

import random
from collections import Counter, defaultdict

import pytest

from shoplens.llm.sharding import shard_documents

from .rows import documents, odd_texts


@pytest.mark.parametrize("hot", [0, 700])
def test_shards(spark, hot):
    pick = random.Random(1)
    texts = odd_texts() + [f"text {pick.randrange(2500)}" for _ in range(1500)] + ["everywhere"] * hot
    rows = shard_documents(documents(spark, texts), 20).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert set(slots) == set(range(20)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    counts = [len(x) for x in slots.values()]
    assert max(counts) - min(counts) <= 1
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id] or ""].add(r.shard)
    groups = [text for text, n in Counter(text or "" for text in texts).items() if n > 1 and text != "everywhere"]
    assert sum(len(where[text]) == 1 for text in groups) > 0.85 * len(groups)
    assert not hot or len(where["everywhere"]) < 16


def test_few_rows(spark):
    assert shard_documents(documents(spark, []), 40).count() == 0
    rows = shard_documents(documents(spark, ["a", "a", None]), 40).collect()
    assert sorted(r.slot for r in rows) == [0, 0, 0] and len({r.shard for r in rows}) == 3


def test_copies_meet_however_many_rounds_it_takes(spark):
    """With enough room, hardly any group that fits a shard is left apart."""
    pick = random.Random(4)
    texts = [f"group {g}" for g in range(120) for _ in range(pick.choice([2, 5, 30, 60]))] + [f"single {i}" for i in range(4000)]
    pick.shuffle(texts)
    where = defaultdict(set)
    for r in shard_documents(documents(spark, texts), 10).collect():
        where[texts[r.doc_id]].add(r.shard)
    assert sum(len(where[f"group {g}"]) > 1 for g in range(120)) <= 2
