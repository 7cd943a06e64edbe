"""Phrase collocations by best-first growth with admissible bounds.

A phrase of ``a`` occurrences, cut into a first part with ``l`` and a rest with
``r``, scores ``1000 a n / (l r)`` in a language of ``n`` words; its lowest cut
counts. As a phrase is never more frequent than its rest, no phrase that begins
with a word of ``f`` occurrences scores above ``1000 n / f``. So phrases are grown
from the rarest first words on, which have the highest bounds, in batches that
share the passes over the corpus. Growth ends in a language once the best phrases
found so far score higher than any phrase not grown yet can.

Words are numbered by a 64-bit hash of language and word, and a phrase is the
concatenation of its words' numbers (eight bytes each): a part of a phrase is a
part of that binary value. Tasks leave out what can't be frequent by bit masks of
limited size, which may let other phrases pass but lose none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import arrow_batches_of, write_and_read

LONGEST, LEAST, TOP = 5, 100, 2000
#: First words of up to this many times the lowest open count are grown at once.
STEP = 1000
#: What ends a phrase; words stand between spaces and tabs.
MARKS = r"[.,;:!?\n\v\f\r]+"
#: Texts are read in parts of this size and stored in rows of about so many words, which end where phrases do.
TEXT_BYTES, ROW_WORDS, SCAN_WORDS = 8 << 20, 2048, 1 << 18
KNOWN_WORDS = 500_000
MOST_MASK_BITS = 1 << 28
SCHEMA = pa.schema([("words", pa.binary()), ("lang", pa.string()), ("word", pa.string()), ("id", pa.binary()), ("f", pa.int64())])

Mask = np.ndarray
States = list[np.ndarray]


class Lexicon:
    """The words of a language that a task has met, with their numbers and counts."""

    def __init__(self, lang: str):
        self.lang, self.ids, self.counts = lang, {"\n": 0, "": 0}, Counter()

    def id_of(self, word: str) -> int:
        import xxhash

        number = self.ids.get(word)
        if number is None:
            number = self.ids[word] = xxhash.xxh64_intdigest(f"{self.lang}\0{word}".encode()) or 1
        return number

    def numbers(self, texts: pa.Array) -> np.ndarray:
        """All words of the texts in order; zeros stand for marks and line breaks, and for the end of a text."""
        spaced = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
        spaced = pc.binary_join_element_wise(pc.replace_substring_regex(spaced, MARKS, " \n "), " \n", "")
        found = pc.split_pattern(spaced, " ").flatten().dictionary_encode()
        places, words = found.indices.to_numpy(), found.dictionary.to_pylist()
        for word, count in zip(words, np.bincount(places, minlength=len(words)).tolist()):
            self.counts[word] += count
        ids, blank = np.fromiter(map(self.id_of, words), "u8", len(words)), np.array([word == "" for word in words])
        return ids[places[~blank[places]]]

    def batch(self) -> pa.RecordBatch:
        words = [word for word in self.counts if self.ids[word]]
        columns = [pa.nulls(len(words), pa.binary()), pa.array([self.lang] * len(words), pa.string()), pa.array(words, pa.string()),
                   pa.array([self.ids[word].to_bytes(8, "little") for word in words], pa.binary()),
                   pa.array([self.counts[word] for word in words], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, schema=SCHEMA)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of lang and text into parts of about TEXT_BYTES."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype="i8") // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]))


def encode(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: ``words``, a stretch of text as word numbers, and ``lang, word, id, f``, a task's word counts."""
    def stretches(numbers: np.ndarray) -> list[bytes]:
        ends = np.flatnonzero(numbers == 0)
        wanted = np.searchsorted(ends, np.arange(ROW_WORDS, len(numbers) - 1, ROW_WORDS))
        return [part.tobytes() for part in np.split(numbers, ends[np.unique(wanted)] + 1) if len(part)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Lexicon] = {}
        for batch in (part for batch in batches for part in slices(batch)):
            for lang in batch.column(0).unique().to_pylist():
                lexicon = known.setdefault(lang, Lexicon(lang))
                rows = stretches(lexicon.numbers(batch.column(1).filter(pc.equal(batch.column(0), lang))))
                columns = [pa.array(rows, pa.binary()), *(pa.nulls(len(rows), field.type) for field in list(SCHEMA)[1:])]
                yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)
            if sum(len(lexicon.ids) for lexicon in known.values()) > KNOWN_WORDS:
                yield from (lexicon.batch() for lexicon in known.values())
                known = {}
        yield from (lexicon.batch() for lexicon in known.values())

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text <> ''")
    return texts.mapInArrow(run, "words binary, lang string, word string, id binary, f bigint")


def joined(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A number for a phrase from that of its beginning and its last word; zero if either is."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return np.where((first != 0) & (word != 0), mixed, np.uint64(0))


def states_of(words: np.ndarray, longest: int) -> States:
    """For every length k, the number of the phrase of k words at each place; zero where there is none."""
    states = [words]
    for k in range(2, longest + 1):
        states.append(joined(states[-1][:-1], words[k - 1:]) if len(words) >= k else np.zeros(0, "u8"))
    return states


def has(mask: Mask, numbers: np.ndarray) -> np.ndarray:
    bit = (numbers >> np.uint64(17)) & np.uint64(64 * len(mask) - 1)
    return (mask[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).view("i8").astype(bool) & (numbers != 0)


def mask_of(phrases: DataFrame) -> Mask:
    """Bits of all phrases in ``words``: about 32 for each phrase, and 32 MB at most."""
    bits = min(MOST_MASK_BITS, max(1 << 16, 1 << (32 * phrases.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[bytes]] = {}
            for words in batch.column(0).to_pylist():
                by_length.setdefault(len(words) // 8, []).append(words)
            for length, rows in by_length.items():
                table = np.frombuffer(b"".join(rows), "u8").reshape(-1, length)
                number = table[:, 0]
                for k in range(1, length):
                    number = joined(number, table[:, k])
                bit = (number >> np.uint64(17)) & np.uint64(bits - 1)
                yield pa.RecordBatch.from_arrays([pa.array(bit.astype("i8"))], ["bit"])

    marked = phrases.select("words").mapInArrow(mark, "bit bigint").groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    mask = np.zeros(bits // 64, "u8")
    mask[marked["at"].to_numpy()] = marked["bits"].to_numpy().view("u8")
    return mask


def count_phrases(corpus: DataFrame, lengths: range, wanted: Callable[[States, int], np.ndarray], least: int) -> DataFrame:
    """``words`` and ``a``, the number of occurrences, of phrases with at least ``least``.

    ``wanted`` says for a length at which places of a text such a phrase is to be
    counted. It must depend on the phrase alone, so that all its occurrences are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in batch.column(0):
                held.append(row.as_buffer())
                size += held[-1].size
                if size > 8 * SCAN_WORDS:
                    yield from count(np.frombuffer(b"".join(held), "u8"))
                    held, size = [], 0
            if held:
                yield from count(np.frombuffer(b"".join(held), "u8"))

    def count(words: np.ndarray) -> Iterator[pa.RecordBatch]:
        states = states_of(words, lengths[-1])
        for length in lengths:
            places = np.flatnonzero(wanted(states, length))
            if len(places):
                _, first, counts = np.unique(states[length - 1][places], return_index=True, return_counts=True)
                phrases = words[places[first][:, None] + np.arange(length)].tobytes()
                ends = pa.py_buffer(np.arange(0, len(phrases) + 1, 8 * length, dtype="i4"))
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(counts), [None, ends, pa.py_buffer(phrases)]),
                                                  pa.array(counts, pa.int64())], ["words", "a"])

    counted = corpus.mapInArrow(run, "words binary, a bigint").groupBy("words").agg(F.sum("a").alias("a"))
    return counted.filter(F.col("a") >= least)


def words_in(words: str | Column) -> Column:
    return (F.octet_length(words) / 8).cast("int")


def part(words: str, start: int | Column, length: int | Column) -> Column:
    """``length`` words of a phrase from the ``start``-th on, counted from 0."""
    at, size = (8 * (x if isinstance(x, Column) else F.lit(x)) for x in (start, length))
    return F.substring(words, at + 1, size)


def grow(corpus: DataFrame, starts: DataFrame, common: Mask, least: int, longest: int) -> DataFrame:
    """All phrases of two words and more that begin with one of ``starts``, with ``a``."""
    grown, begun = None, starts.select(F.col("id").alias("words"))
    for length in range(2, longest + 1):
        mask = mask_of(begun)

        def follows(states: States, k: int) -> np.ndarray:
            places = len(states[k - 1])
            return (states[k - 1] != 0) & has(mask, states[k - 2][:places]) & has(common, states[0][k - 1:])

        longer = count_phrases(corpus, range(length, length + 1), follows, least)
        begun = write_and_read(longer.join(starts, part("words", 0, 1) == F.col("id"), "left_semi"), "grown-phrases")
        grown = begun if grown is None else grown.unionByName(begun)
        if begun.isEmpty():
            break
    return grown


def survivors(corpus: DataFrame, grown: DataFrame, frequent: DataFrame, common: Mask, least: int, longest: int) -> DataFrame:
    """Phrases that no longer phrase accounts for, with their lowest cut: words, a, l, r, n, lang and score."""
    rests = grown.select(F.explode(F.expr("transform(sequence(1, octet_length(words) div 8 - 1), i -> substring(words, 8 * i + 1))")).alias("words"))
    rest_mask, inner_mask = mask_of(rests.filter(words_in("words") > 1).distinct()), mask_of(grown.filter(words_in("words") < longest))

    def rest_or_preceded(states: States, k: int) -> np.ndarray:
        state = states[k - 1]
        preceded = has(inner_mask, states[k - 2][1:]) & has(common, states[0][:len(state)]) if k > 2 else False
        return (state != 0) & (has(rest_mask, state) | preceded)

    others = write_and_read(count_phrases(corpus, range(2, longest + 1), rest_or_preceded, least), "phrase-parts")
    # A phrase counted twice has the same count twice.
    counts = others.unionByName(grown).unionByName(frequent.select(F.col("id").alias("words"), F.col("f").alias("a"))).groupBy("words").agg(F.max("a").alias("a"))
    counts = write_and_read(counts, "phrase-counts")
    size = words_in("words")
    within = F.explode(F.array(part("words", 0, size - 1), part("words", 1, size - 1)))
    widest = counts.filter(size > 2).select("a", within.alias("words")).groupBy("words").agg(F.max("a").alias("longer"))
    kept = grown.join(widest, "words", "left").filter("longer IS NULL OR longer < a").drop("longer")

    cut = F.explode(F.sequence(F.lit(1), size - 1))
    cuts = kept.select("words", "a", cut.alias("cut")).withColumns({"left": part("words", 0, F.col("cut")), "right": part("words", F.col("cut"), size)})
    known = lambda side, count: counts.select(F.col("words").alias(side), F.col("a").alias(count))
    language = frequent.select(F.col("id").alias("first"), "lang", "n")
    cuts = (cuts.join(known("left", "l"), "left").join(known("right", "r"), "right")
            .withColumn("first", part("words", 0, 1)).join(language, "first"))
    # Products may pass 64 bits.
    score = F.expr("(1000BD * a * n) div (cast(l AS decimal(19)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")
    return cuts.groupBy("words", "a", "lang", "n").agg(lowest).select("words", "lang", "a", "low.l", "low.r", "n", "low.score")


def spelled(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``phrase``, the words' texts joined by spaces."""
    each = phrases.select("words", F.posexplode(F.expr("transform(sequence(0, octet_length(words) div 8 - 1), i -> substring(words, 8 * i + 1, 8))")).alias("at", "id"))
    texts = each.join(frequent.select("id", "word"), "id").groupBy("words").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    return phrases.join(texts, "words")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``.
    Letters A-Z count as a-z. Phrases don't cross ``.,;:!?`` or line breaks.
    Phrases of fewer than ``least`` occurrences are left out, as are those that
    lie in a longer phrase just as frequent. Ties go to the more frequent phrase,
    then to the first in byte order. Repeated rows count once each, and other
    columns are ignored. Two words with one hash would be taken for one: the
    chance is about 1 in 40 million for a million words.
    """
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lambda phrases: phrases.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    with arrow_batches_of(docs.sparkSession, "8m"):
        encoded = write_and_read(encode(docs), "phrase-corpus")
        corpus = encoded.filter("words IS NOT NULL").select("words")
        vocabulary = encoded.filter("word IS NOT NULL").groupBy("lang", "word", "id").agg(F.sum("f").alias("f"))
        vocabulary = write_and_read(vocabulary, "vocabulary")
        frequent = vocabulary.filter(F.col("f") >= least).join(vocabulary.groupBy("lang").agg(F.sum("f").alias("n")), "lang")
        frequent = write_and_read(frequent, "frequent-words")
        common = mask_of(frequent.select(F.col("id").alias("words")))

        found, expanded = None, 0
        while True:
            waiting = frequent.filter(F.col("f") >= expanded)
            if found is not None:
                last = ranked(found).filter(F.col("rank") == top).select("lang", F.col("score").alias("to_beat"))
                waiting = waiting.join(last, "lang", "left").filter("to_beat IS NULL OR (1000BD * n) div f >= to_beat")
            lowest = waiting.agg(F.min("f")).first()[0]
            if lowest is None and found is not None:
                break
            expanded = STEP * (lowest or 1)
            starts = write_and_read(waiting.filter(F.col("f") < expanded).select("id"), "first-words")
            grown = grow(corpus, starts, common, least, longest)
            new = write_and_read(spelled(survivors(corpus, grown, frequent, common, least, longest), frequent), "collocations")
            found = new if found is None else found.unionByName(new)
    return ranked(found).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
