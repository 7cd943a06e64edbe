"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import collocations


def plain_collocations(rows, top, least):
    lower = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})
    by_lang = {}
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            by_lang.setdefault(lang or "und", []).append(re.findall(r"[^\x20\x09]+", piece))
    out = []
    for lang, pieces in by_lang.items():
        f = Counter(tuple(words[i:i + k]) for words in pieces for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        found = []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = {part for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if (part := p[i:j]) != p and f[p] >= f[part]}
        for p in candidates:
            if p not in covered:
                a = f[p]
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"{c}{i}" for i in range(12) for c in ("w", "É", "x-")] + ["La", "la", "LA"]
    fixed = ["new york city hall", "Et al", "a b a b a b", "one two three four five six seven"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words[:int(rng.paretovariate(0.7)) % len(words) + 1]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice([" ", "  ", "\t", " "]).join(parts).replace("w3 ", "w3. "), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", "fr"), ("...!\n\r", "de"), (" \t ", None), ("word " * 400, "es"), rows[0], rows[0]]


@pytest.mark.parametrize(("top", "least", "step"), [(5, 8, 4), (2000, 5, 1000)])
def test_equals_plain_count(spark, monkeypatch, top, least, step):
    monkeypatch.setattr(collocations, "STEP", step)
    rows = corpus(top)
    docs = spark.createDataFrame([(i, text, lang, "x") for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, a string")
    got = sorted(tuple(r) for r in collocations.collocations(docs.repartition(3), top, least).collect())
    assert got == plain_collocations(rows, top, least) and got


def test_no_documents_and_no_frequent_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(none).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b", "en")], none.schema)).count() == 0
