"""Leaked items against exact containment over all pairs."""

import random
import re

from shoplens.llm import decontamination
from shoplens.llm.decontamination import clean_documents, find_items
from shoplens.session import write_and_read

from .rows import documents, odd_texts, prose


def plain_shingles(text, size=5) -> set:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_leaks(spark):
    pick = random.Random(2)
    items = [prose(n, 1000 + n) for n in (5, 8, 14, 20, 21, 36, 40, 60, 90, 200)] + [None, "", "too few words", prose(20, 1020), "!"]
    texts = odd_texts() + ["There are too few words.", "too few other words"]
    for n, item in enumerate(items[:10] * 6):
        words = item.split(" ")
        if n % 3 == 1:  # a word is changed
            words[pick.randrange(len(words))] = "changed"
        if n % 3 == 2:  # only a part is there
            words = words[:round(len(words) * pick.uniform(0.6, 1))]
        around = prose(pick.choice([0, 30, 5000]), n).split(" ")
        at = pick.randrange(len(around))
        texts.append(" ".join(around[:at] + words + around[at:]).upper().replace(" THE", ", the"))
    table = spark.createDataFrame(list(enumerate(items)) + [(None, items[3])], "item_id int, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.containment for r in find_items(docs, table).collect()}
    wanted = {}
    for i, item in enumerate(items):
        size = min(5, len(re.findall(r"\w+", item or ""))) or 5
        own = plain_shingles(item, size)
        for d, text in enumerate(plain_shingles(text, size) for text in texts):
            if own and len(own & text) >= 0.8 * len(own):
                wanted[d, i] = len(own & text) / len(own)
    assert found == wanted and len(wanted) > 30
    clean = clean_documents(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in wanted}
    assert find_items(docs, table.limit(0)).count() == 0 and find_items(docs.limit(0), table).count() == 0


def test_items_of_five_words_are_found(spark):
    texts = [" ".join(f"w{i}x{k}" if k != 20 else "one item of five words" for k in range(40)) for i in range(1000)]
    items = spark.createDataFrame([(1, "One item of five words.")], "item_id long, text string")
    assert find_items(documents(spark, texts), items).count() == 1000


def test_shared_instructions_make_no_pairs(spark, monkeypatch):
    """Documents that quote only what all items begin with are compared with none of them."""
    opening = prose(12, 1)
    items = spark.createDataFrame([(i, f"{opening} {prose(25, 100 + i)}") for i in range(60)], "item_id long, text string")
    docs = documents(spark, [f"{prose(40, 500 + i)} {opening} {prose(40, 900 + i)}" for i in range(80)] + [f"{opening} {prose(25, 107)}"])
    sizes = {}

    def write_and_count(df, purpose):
        written = write_and_read(df, purpose)
        sizes[purpose] = written.count()
        return written

    monkeypatch.setattr(decontamination, "write_and_read", write_and_count)
    assert [(r.doc_id, r.item_id) for r in find_items(docs, items).collect()] == [(80, 7)]
    assert sizes["candidates"] <= 5 and sizes["candidate-shingles"] <= 10 * 81 + 40
