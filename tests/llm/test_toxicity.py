"""Segments against all sub-ranges, and accuracy on documents held out from learning."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import toxicity

from .rows import documents, odd_texts, prose


def plain_segments(scores: list, at: int = 0) -> list:
    """The best range (the shortest of equals, then the first), then the same to its left and right."""
    ranges = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not ranges or max(ranges)[0] <= 0:
        return []
    total, _, _, a, b = max(ranges)
    return plain_segments(scores[:a], at) + [(at + a, at + b, total)] + plain_segments(scores[b:], at + b)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-999, 999).map(lambda i: i + random.Random(i).randrange(997) * 1000 * (1 if i > 0 else -1)), max_size=12))
def test_segments(scores):
    assert toxicity.segments(np.array(scores, "f8")) == plain_segments(scores)


def test_held_out_accuracy(spark):
    pick, bad = random.Random(4), ["vilestone", "vilestones", "grubber", "mudface"]  # words made up for the test
    texts, toxic = [], []
    for i in range(600):
        words = prose(pick.randrange(20, 200), i).split(" ")
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(bad))
        texts.append(" ".join(words))
    odd = odd_texts()
    docs = documents(spark, texts + odd)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i % 3] + [(None, 1), (600, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(rows) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in rows.values())
    held_out = range(0, 600, 3)
    assert sum((rows[i].score >= 0.3) == toxic[i] for i in held_out) >= 0.97 * len(held_out)
    found = [texts[i][p.start:p.end] for i in range(600) if toxic[i] for p in rows[i].passages]
    assert found and all(any(word in passage for word in bad) for passage in found)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_scripts_without_spaces_are_read_to_the_end():
    stems = toxicity.Stems()
    clause, ending = "今日は良い天気", "ですね"
    assert list(stems.of(clause + ending)) == [*stems.of(clause), *stems.of(ending)]
    assert len(stems.of("naïve words42 x_y")) == 3
