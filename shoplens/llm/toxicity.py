"""Toxic passages as maximal-scoring segments of token log-odds.

A token is a word's stem (its first letters, so that inflected forms count
together) or, in scripts without spaces, a character. It is hashed into a fixed
number of buckets. Its score is the log-odds of the bucket in toxic against clean documents, with a Dirichlet prior
that follows the bucket's share of the whole corpus, less a constant that makes
ordinary text lose. Passages are all maximal-scoring segments, found in one
linear scan. By extreme-value theory, the best chance segment of n tokens scores
about ln(n) / lambda; passages are compared with that. The outcome is a
document's evidence, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_and_read

STEM = 5
BUCKETS = 1 << 18
#: The prior, in tokens: as a whole, dealt out by the corpus's shares, and for every bucket. These values and the
#: constant that ordinary text loses by had the least log loss in cross-validation over labelled documents.
PRIOR_TOKENS, PRIOR_EACH = 5000.0, 1.0
DRIFT = 2.0
#: The classifier learns from at most this many labelled documents, chosen by hash.
TRAIN_ROWS = 200_000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese: scripts that put no spaces between words.
UNSPACED = (r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W{UNSPACED}]+|\w")
THRESHOLD = 0.3
#: The evidence of a text in which no token speaks for toxicity.
NO_EVIDENCE = -10.0


class Stems(dict):
    """Word -> bucket of its stem."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > 1_000_000:
            self.clear()
        self[word] = bucket = xxhash.xxh32_intdigest(word[:STEM].encode()) % BUCKETS
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text.lower()) if text else []
        return np.fromiter(map(self.__getitem__, words), "i4", len(words))


@cache
def known_stems() -> Stems:
    """One for each Python worker, which keeps it from task to task."""
    return Stems()


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), in linear time.

    Each positive score starts a segment. It joins earlier ones while the sum
    up to it keeps rising above theirs.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype="f8")])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last segment that begins lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, sums[at], sums[at + 1]
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
            lower = len(found) - 1
        found.append((start, at + 1, before, after, lower))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def decay_rate(scores: np.ndarray, weights: np.ndarray) -> float:
    """The lambda at which the mean of exp(lambda x score) over ordinary tokens is 1: how fast chance segments get rare."""
    mean = lambda rate: float(np.dot(weights, np.exp(rate * scores)))
    if not (scores[weights > 0] > 0).any():
        return 1.0
    low, high = 0.0, 1.0
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def count_stems(docs: DataFrame, classes: dict) -> np.ndarray:
    """Counts by bucket over all documents (row 0), and over those that ``classes`` calls clean (1) and toxic (2)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, totals = known_stems(), np.zeros((3, BUCKETS), "i8")
        for batch in batches:
            held: tuple[list, ...] = ([], [], [])
            size = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = stems.of(text.as_py())
                size += len(ids)
                held[0].append(ids)
                if doc in classes:
                    held[1 + classes[doc]].append(ids)
                if size > 1_000_000:
                    _add(totals, held)
                    size = 0
            _add(totals, held)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()  # three rows per bucket at most
    totals = np.zeros(3 * BUCKETS)
    totals[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return totals.reshape(3, BUCKETS)


def _add(totals: np.ndarray, held: tuple[list, ...]) -> None:
    for row, parts in enumerate(held):
        if parts:
            totals[row] += np.bincount(np.concatenate(parts), minlength=BUCKETS)
            parts.clear()


def token_scores(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Score of every bucket, and lambda."""
    every, clean, toxic = counts
    share = every / max(1.0, every.sum())
    prior, both = PRIOR_TOKENS * share + PRIOR_EACH, max(1.0, clean.sum() + toxic.sum())
    # The prior is split like the tokens of the classes, so that it speaks for neither.
    rates = [(own + prior * max(1.0, own.sum()) / both) / max(1.0, own.sum()) for own in (toxic, clean)]
    odds = np.log(rates[0]) - np.log(rates[1])
    scores = np.where(every > 0, odds, 0.0) - DRIFT
    return scores.astype("f4"), decay_rate(scores, share)


def weigh(ids: np.ndarray, scores: np.ndarray, rate: float) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's evidence, and its passages that chance doesn't explain."""
    chance = np.log(max(1, len(ids)))
    found = [(a, b, rate * s - chance) for a, b, s in segments(scores[ids])]
    best = max((x[2] for x in found), default=NO_EVIDENCE)
    found = [x for x in found if x[2] > 0]
    # The best passage counts even if chance could explain it, the others as far as it can't.
    return float(sum(x[2] for x in found) if found else max(NO_EVIDENCE, best)), found


def find_passages(docs: DataFrame, scores: np.ndarray, rate: float) -> DataFrame:
    """doc_id, evidence and passages (start, end, score; in characters) of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = known_stems()
        for batch in batches:
            evidence, passages = [], []
            for text in batch.column(1):
                text = text.as_py()
                found, own = weigh(stems.of(text), scores, rate)
                evidence.append(found)
                # Lower-casing may change a text's length, so places are those of the words in the text itself.
                places = [m.span() for m in WORD.finditer(text)] if own else []
                passages.append([{"start": places[a][0], "end": places[b - 1][1], "score": s} for a, b, s in own if b <= len(places)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(evidence, "float64"), pa.array(passages, PASSAGES)],
                                             ["doc_id", "evidence", "passages"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, evidence double, passages array<struct<start:bigint,end:bigint,score:double>>")


PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def logistic(evidence: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the probability of a toxic label, from counts by evidence; slightly held back."""
    x = np.stack([np.ones(len(evidence)), evidence])
    hold, w = np.diag([1e-3, 1e-1]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (total * p * (1 - p))) @ x.T + hold, x @ (toxic - total * p) - hold @ w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and passages of every row of ``docs``.

    Learns from ``labels`` (doc_id, toxic; nulls are ignored), scores by text
    alone. Null and empty texts have no evidence and get the lowest score given;
    without labels every score is 0.5. Repeated rows are scored alike.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = write_and_read(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS), "toxicity-labels")
    table = sample.toArrow()
    classes = dict(zip(table["doc_id"].to_pylist(), table["toxic"].to_pylist()))
    scores, rate = token_scores(count_stems(docs, classes))
    found = write_and_read(find_passages(docs, scores, rate), "toxic-passages")
    level = F.least(F.round(F.col("evidence") * 4), F.lit(400)).alias("level")  # at most 441 rows
    levels = found.join(sample, "doc_id").groupBy(level).agg(F.sum("toxic"), F.count("*")).collect()
    at, toxic, total = np.array([tuple(map(float, row)) for row in levels]).reshape(-1, 3).T
    a, b = logistic(at / 4, toxic, total)
    return found.select("doc_id", (1 / (1 + F.exp(-(F.lit(a) + b * F.col("evidence"))))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest are held out to measure it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = score_toxicity(docs, labels.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
