"""Exact token counts without producing tokens.

Byte-pair encoding starts from a word's single bytes and repeatedly joins the
adjacent pair of lowest rank. The number of tokens is the number of bytes
less the number of joins, so a heap of pairs and a linked list of symbols
are enough, and no vocabulary ids are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .wordwise import WordMemo

#: How byte-level BPE splits text into the parts within which it merges.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_LIMIT = 512


def byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the code points from 256.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(other)}


def load_ranks(tokenizer_file: str) -> tuple[dict[tuple[bytes, bytes], int], list[str]]:
    """Merge ranks by pair of byte strings, and the texts of special tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    names = byte_names()
    to_bytes = lambda symbol: bytes(map(names.__getitem__, symbol))
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
    ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
    return ranks, [token["content"] for token in spec["added_tokens"]]


def count_after_merges(part: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Tokens of one part: its bytes less the merges, lowest rank first and leftmost among equals."""
    n = len(part)
    if n < 2:
        return n
    symbols: list[bytes | None] = [part[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    count = n
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has been merged since
        joined = symbols[i] = left + right
        symbols[j] = None
        after[i] = k = after[j]
        count -= 1
        if k < n:
            before[k] = i
            if (rank := ranks.get(pair := (joined, symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], joined))) is not None:
            heapq.heappush(heap, (rank, h, pair))
    return count


@cache
def count_memo(tokenizer_file: str) -> WordMemo:
    """A memo of token counts by word, which a Python worker keeps from task to task. A special token's text counts as one token, as in the library."""
    import regex

    ranks, special = load_ranks(tokenizer_file)
    parts = regex.compile(PARTS)
    specials = regex.compile("|".join(map(regex.escape, special))) if special else None
    known: dict[str, int] = {}

    def of_word(word: str) -> int:
        texts = specials.split(word) if specials else [word]
        total = len(texts) - 1
        for text in texts:
            for part in parts.findall(text):
                count = known.get(part)
                if count is None:
                    count = count_after_merges(part.encode(), ranks)
                    if len(part) <= 32:
                        known[part] = count
                total += count
        return total

    def learn(words: list[str]) -> list[int]:
        if len(known) > 500_000:
            known.clear()
        return list(map(of_word, words))

    return WordMemo(learn)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's JSON
    format. A null text counts as empty, with no tokens; extra columns are
    ignored; repeated rows are counted once each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = count_memo(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = [sum(map(sum, memo.of(text.as_py()))) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast("int64"), pa.array(tokens, "int64")],
                ["doc_id", "n_bytes", "n_tokens"])

    key = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to see which exceed a model's context."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
