"""Fingerprints and components against plain Python over all pairs."""

import random

import pytest
import xxhash

from shoplens.llm import simhash
from shoplens.llm.components import smallest_reachable

from .rows import documents, odd_texts, prose


def plain_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fps: list[int], bits: int) -> list[int]:
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i in range(len(fps)):
            for j in range(i):
                if label[i] != label[j] and (fps[i] ^ fps[j]).bit_count() <= bits:
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    return label


def test_fingerprint():
    for text in odd_texts()[:-4] + ["one", "One two\tTHREE", prose(60)]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize(("bits", "block"), [(4, 32768), (4, 20), (1, 32768), (7, 50)])
def test_links_connect_all_that_is_near(spark, bits, block):
    pick = random.Random(bits)
    fps = [0, 2**64 - 1]
    for _ in range(12):  # families of fingerprints some bits apart, the first a large one
        base = pick.getrandbits(64)
        for _ in range(120 if len(fps) == 2 else 12):
            fps.append(base ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))))
    fps = list(dict.fromkeys(fps))
    signed = [fp - (fp >> 63 << 64) for fp in fps]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node bigint, fp bigint")
    links = simhash.near_links(nodes, bits, block)
    rows = links.collect()
    assert all((fps[a] ^ fps[b]).bit_count() <= bits for a, b in rows)
    found = {r.node: r.smallest for r in smallest_reachable(links).collect()}
    assert [found.get(i, i) for i in range(len(fps))] == plain_components(fps, bits)


def test_near_duplicates(spark):
    long = prose(400, 7).split(" ")
    edited = " ".join(long[:200] + ["changed"] + long[201:])
    texts = odd_texts() + [" ".join(long), edited, " ".join(long).upper()]
    fps = [plain_fingerprint(text) for text in texts]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts).repartition(3)).collect()}
    assert [rows[i].fp % 2**64 for i in range(len(texts))] == fps
    assert [rows[i].component_id for i in range(len(texts))] == plain_components(fps, 4)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_rows_without_id(spark):
    rows = [(None, "alone in the world today"), (None, "same words here"), (5, "same words here"), (5, "same words here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_long_path_of_links(spark):
    path = spark.range(300).selectExpr("(id * 7919) % 301 AS a", "((id + 1) * 7919) % 301 AS b")
    assert {r.smallest for r in smallest_reachable(path).collect()} == {0}
    assert smallest_reachable(path.limit(0)).count() == 0
