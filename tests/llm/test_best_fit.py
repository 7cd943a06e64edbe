"""Bin completion against an exhaustive search, and packed documents against the tokenizer."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from shoplens.llm.best_fit import best_fit, complete, fewest, pack_tightly

from .rows import documents, odd_texts, prose


def exhaustive(pieces, capacity):
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - pieces[i]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_search_finds_the_smallest_packing():
    pick, better = random.Random(5), 0
    for trial in range(150):
        capacity = pick.choice([20, 30, 50])
        pieces = sorted((pick.randint(1, int(capacity * pick.choice([0.5, 0.7, 1]))) for _ in range(pick.randint(1, 10))), reverse=True)
        counts = np.bincount(pieces, minlength=capacity + 1)
        packing = complete(counts, capacity)
        assert all(sum(filling) <= capacity for filling, _ in packing)
        assert Counter(x for filling, times in packing for x in filling * times) == Counter(pieces)
        size, least = sum(times for _, times in packing), exhaustive(pieces, capacity)
        assert fewest(counts, capacity) <= least == size, (capacity, pieces)
        better += size < sum(times for _, times in best_fit(counts.tolist(), capacity))
    assert better  # some cases need more than the best-fit packing


def test_no_pieces_and_very_many():
    assert complete(np.zeros(9, int), 8) == []
    counts = np.array([0, 10**12, 0, 0, 0, 10**12, 0, 3 * 10**12, 1])
    assert sum(times for _, times in complete(counts, 8)) == fewest(counts, 8)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_documents_are_whole_and_sequences_tight(spark, capacity):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts() + [prose(n, n) for n in range(1, 400, 3)]
    rows = pack_tightly(documents(spark, texts).repartition(5), file, capacity, with_ids=True).collect()
    tokenizer, found, sequences = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.piece == len(found[r.doc_id]) and r.start == sum(x.length for x in found[r.doc_id])
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == crc32(r.ids) and (r.length == capacity or r.piece == 0)
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in found[i]), "<u4").tolist() == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_empty_table(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_tightly(documents(spark, []), file).count() == 0
