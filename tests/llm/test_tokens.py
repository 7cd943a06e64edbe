"""Ids, counts, packed sequences and token files against the tokenizers library on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm import token_files, wordwise
from shoplens.llm.packing import pack, piece_lengths, write_buckets
from shoplens.llm.token_counts import count_memo, count_tokens
from shoplens.session import shared_dir

from .rows import documents, odd_texts, prose

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def library_ids(file: str, text) -> list[int]:
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


MEMOS = {file: (wordwise.id_memo(file), Tokenizer.from_file(file)) for file in (BYTES, WORDS)}
COUNTS = count_memo(BYTES)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'sT1e\u0301 \n\t\x0b\x1c\x85\xa0 　,.<|>日") | st.characters(codec="utf-8"), max_size=40))
def test_word_by_word_equals_whole_text(text):
    for memo, tokenizer in MEMOS.values():
        ids = np.frombuffer(wordwise.ids_of(memo, text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(map(sum, COUNTS.of(text))) == len(MEMOS[BYTES][1].encode(text, add_special_tokens=False).ids)


class CountingTokenizer:
    """Passes texts on to the library and counts them."""

    def __init__(self, file: str):
        self.tokenizer, self.texts = Tokenizer.from_file(file), 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode(self, text, **options):
        self.texts += 1
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("file", [BYTES, WORDS])
def test_new_words_are_encoded_together(file):
    texts = [prose(2000, seed) for seed in range(5)] + odd_texts() + ["nul\0 in a text", "e\u0301. ő, x—. 3.5 a.b,c"]
    counting = CountingTokenizer(file)
    memo = wordwise.IdMemo(counting)
    found = list(memo.of(pa.array(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library_ids(file, text) for text in texts]
    assert len(memo.words) > 3000 and counting.texts < 100


def test_words_are_looked_up_once_for_many_texts(monkeypatch):
    memo, looked_up = wordwise.IdMemo(Tokenizer.from_file(BYTES)), []
    monkeypatch.setattr(memo, "_look_up", lambda words: looked_up.extend(words.to_pylist()) or wordwise.IdMemo._look_up(memo, words))
    text = prose(300)
    found = list(memo.of(pa.array([text] * 500)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in set(found)] == [library_ids(BYTES, text)] and len(found) == 500
    assert 100 < len(looked_up) == len(set(looked_up))


def test_full_memo_keeps_words_in_use():
    texts = [prose(300, seed) for seed in range(40)]
    counting = CountingTokenizer(BYTES)
    memo = wordwise.IdMemo(counting)
    memo.most_chars = 20_000
    for _ in range(2):
        found = list(memo.of(pa.array(texts)))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library_ids(BYTES, text) for text in texts]
        assert all(sum(map(len, words)) <= memo.most_chars for words in (memo, memo.aside))
    assert len(memo.aside.words) > 0


def test_blocks_join_to_the_text():
    text = "".join(random.Random(3).choices("ab \n", k=5000))
    parts = list(wordwise.blocks(text, 50))
    assert "".join(parts) == text and len(parts) > 50
    assert all(part[0].isspace() for part in parts[1:])


def test_piece_lengths():
    assert piece_lengths(1) == [1]
    assert piece_lengths(4096) == [4096]
    assert piece_lengths(2 * 4096 + 5) == [4096, 4096, 4, 1]


def test_pack_keeps_every_id_once(spark, tmp_path):
    texts = odd_texts()
    packed = pack(documents(spark, texts), WORDS)
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == library_ids(WORDS, text) + [2]
        assert [r.length for r in pieces] == piece_lengths(len(ids))
        assert all(r.doc_tokens == len(ids) and r.offset == 0 for r in pieces)
    write_buckets(packed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).filter("bucket <> length").count() == 0
    assert pack(documents(spark, []), WORDS).count() == 0
    with pytest.raises(ValueError):
        pack(documents(spark, []), WORDS, longest=1000)


def test_counts(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in count_tokens(documents(spark, texts), BYTES, limit=3).collect()}
    for doc, text in enumerate(texts):
        expected = len(library_ids(BYTES, text))
        assert (rows[doc].n_bytes, rows[doc].n_tokens) == (len((text or "").encode()), expected)
        assert rows[doc].over_limit == (expected > 3)
    assert count_tokens(documents(spark, []), BYTES).count() == 0


def test_token_files_round_trip(spark):
    texts = odd_texts()
    folder = shared_dir(spark, "test-files")
    docs = documents(spark, texts).repartition(5)
    files = token_files.write_token_files(docs, BYTES, folder, length=16)
    rows = token_files.read_documents(files, folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = library_ids(BYTES, text) + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = token_files.write_token_files(documents(spark, []), BYTES, folder)
    assert token_files.read_documents(empty, folder).count() == 0


@pytest.mark.parametrize("largest, size", [(65_535, 2), (65_536, 4)])
def test_sequences_are_views_with_masks(tmp_path, largest, size):
    import pyarrow as pa

    path = str(tmp_path / "x.arrow")
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, 8, largest)
        for part in np.split(np.arange(10_003, dtype="<u4"), [3, 4, 9000]):
            writer.add(part.tobytes())
        writer.close()
    with pa.memory_map(path) as source:
        reader = token_files.SequenceReader(source)
        ids, mask = reader.sequence(700)
        assert ids.tolist() == list(range(5600, 5608)) and mask.tolist() == [True] * 8
        assert ids.itemsize == size and not ids.flags.owndata
        ids, mask = reader.sequence(1250)
        assert ids.tolist() == [10_000, 10_001, 10_002, 0, 0, 0, 0, 0] and mask.tolist() == [1] * 3 + [0] * 5
        assert np.concatenate(list(reader.ranges(4090, 5000))).tolist() == list(range(4090, 9090))
        with pytest.raises(ValueError):
            list(reader.ranges(10_000, 5))
