"""The manifest against a tree built level by level in plain Python."""

import zlib
from hashlib import sha256

import pytest

from shoplens.llm import manifest

from .rows import documents, odd_texts


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def climb(nodes):
    """The root, and every leaf's siblings with its place among them."""
    paths, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 8):
            run = level[i:i + 8]
            for k, (_, members) in enumerate(run):
                for leaf in members:
                    paths[leaf].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            above.append((digest("".join(n for n, _ in run)), [leaf for _, members in run for leaf in members]))
        level = above
    return level[0][0], paths


def plain_manifest(rows):
    """doc_id, leaf, subroot, root, proof_sha256, folded_root, verified of (doc_id, text, lang, source, n_chars) rows."""
    fields = lambda r, text: (r[0], r[3], r[2], r[4], text)
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(fields(r, r[1])))):
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf_of(fields(r, r[1])) for r in groups[lang]]) for lang in langs}
    root, tops = climb([trees[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        for r, path in zip(groups[lang], trees[lang][1]):
            text = r[1]
            if text is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(fields(r, text))
            for before, after in path + top:
                node = digest(before + node + after)
            out.append((r[0], leaf_of(fields(r, r[1])), trees[lang][0], root, digest("".join(b + a for b, a in path + top)), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, "fr": 8, None: 3}, {f"l{i}": 1 + i % 3 for i in range(12)}, {"en": 700, "é": 65, "de": 130, "": 1}])
def test_equals_plain_tree(spark, tmp_path, sizes):
    texts = odd_texts() + ["Some Text", "small"]
    rows, key = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            key += 7
            rows.append((key, texts[key % len(texts)], lang, None if key % 5 else "src", key % 11 or None))
    rows += rows[-1:]
    spark.createDataFrame(rows, documents(spark, []).schema).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path), block_levels=1).collect()]
    assert sorted(got) == sorted(plain_manifest(rows))


def test_empty_table(spark):
    assert manifest.manifest(documents(spark, [])).count() == 0
