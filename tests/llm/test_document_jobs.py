"""Every column that the jobs over ``documents`` return, against plain Python. The credentials are made up."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shoplens.llm import best_fit, packing, quality, secrets, sharding, simhash, token_counts, token_files, toxicity

from .rows import documents, odd_texts, prose
from .test_quality import plain_measures

TEXTS = odd_texts() + [prose(60, 7), prose(60, 7) + " more", prose(700, 8), 'token = "Abc123+/x" PASSWORD:hunter2hunter2 secret=abc',
                       "key AKIA" + "Q7" * 9 + " and " + "0af9" * 8 + " api_key='" + "de" * 14 + "'"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    documents(spark, TEXTS).repartition(3).write.parquet(str(path / "documents.parquet"))
    labels = [(i, 1, i % 2) for i in range(len(TEXTS)) if i != 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def ids_of(name: str, end: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for text in TEXTS]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(("job", "file", "end"), [(packing.packed_documents, "word_bpe_49k.json", 2),
                                                  (best_fit.tightly_packed_documents, "byte_bpe_50k.json", 0)])
def test_packed(spark, folder, job, file, end):
    ids, starts = ids_of(file, end), [0] * len(TEXTS)
    for r in job(spark, folder).orderBy("doc_id", "start").collect():
        assert r.start == starts[r.doc_id] and r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
        assert "doc_tokens" not in r or r.doc_tokens == len(ids[r.doc_id])
        starts[r.doc_id] += r.length
    assert starts == [len(own) for own in ids]


def test_token_counts_and_files(spark, folder):
    ids, start = ids_of("byte_bpe_50k.json", 2), 0
    counted = token_counts.document_token_counts(spark, folder).orderBy("doc_id").collect()
    written = token_files.document_token_files(spark, folder).orderBy("doc_id").collect()
    for i, (count, row) in enumerate(zip(counted, written, strict=True)):
        assert tuple(count) == (i, len((TEXTS[i] or "").encode()), len(ids[i]) - 1, len(ids[i]) - 1 > 512)
        assert tuple(row)[:4] == (i, start, len(ids[i]), checksum(ids[i]))
        start += len(ids[i])


def test_quality(spark, folder):
    for r in quality.document_quality(spark, folder).collect():
        n_words, *_, repeated = plain = plain_measures(TEXTS[r.doc_id])
        failed = n_words < 10 or 100 * repeated > 20 * n_words
        assert tuple(r)[1:7] == (*plain, failed) and not (failed and r.kept)


def test_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        component = [min(component[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 4) for own in prints]
    found = simhash.document_near_duplicates(spark, folder).orderBy("doc_id").collect()
    assert [tuple(r)[:3] for r in found] == [(i, f"{own:016x}", component[i]) for i, own in enumerate(prints)]


def test_secrets(spark, folder):
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for r in secrets.document_secrets(spark, folder).collect():
        text = TEXTS[r.doc_id] or ""
        found = [("assign", m) for m in re.finditer(assign, text) if len(m[1]) >= 6]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = ["assign", "access", "hex"]
        spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(found, key=lambda x: (x[1].start(), kinds.index(x[0]))))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(kind == k for k, _ in found) for kind in kinds]
        assert r.base_sha256 == sha256(spans.encode()).hexdigest() and set(filter(None, spans.split(","))) <= set(r.spans.split(","))


def test_toxicity_and_shards(spark, folder):
    for r in toxicity.document_toxicity(spark, folder).collect():
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == len(TEXTS) and {r.slot for r in rows} == {0}
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, crc32(data), "rows", None) and 0 <= r.shard < 40
