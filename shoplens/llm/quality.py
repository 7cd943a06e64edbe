"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Every text is measured with built-in functions only. Besides fixed limits, a
score, the worst of four measures in units of a usual limit, gets a cutoff per
language. A cutoff may be used only if labelled good documents show, by an exact
binomial test, that it rejects at most a set share of good documents; the error
level is divided by the number of tests made (Bonferroni), so all guarantees hold
at once. Among the proven cutoffs the one that rejects most bad documents is used.
One score needs far fewer labels than a cutoff for every measure: in four
languages, about 160 good documents of a language can prove one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_and_read

SPACE = " \t\n\x0b\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Good documents that a language's cutoff may reject, and the chance that this is exceeded anywhere.
MAX_FALSE_REJECTIONS = 0.04
ERROR_LEVEL = 0.05
#: Cutoffs tried for the score.
CUTOFFS = [0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0]
#: Shares of a text: symbols and runs of capitals per word, repeated lines per line, repeated words per word. Each has
#: a usual limit, which is fixed: one taken from the labelled documents would void the proof.
SHARES = {"symbols": ("n_symbols", "n_words", 0.1), "capitals": ("n_capitals", "n_words", 0.1),
          "lines": ("n_dup_lines", "n_lines", 0.3), "repeats": ("n_repeat_words", "n_words", 0.2)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text; windows are compared by a 64-bit hash."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(F.transform(o, lambda x, k: F.when(
            F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False)),
            x["i"])), lambda i: i.isNotNull()))
        # A window adds the words that the one before it doesn't hold.
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("sum"))
        add = lambda s, i: F.struct(i.alias("last"), (s["sum"] + F.least(F.lit(WINDOW), i - s["last"])).alias("sum"))
        return F.aggregate(F.sort_array(twice), zero, add, lambda s: s["sum"])

    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(found)


def measures(text: Column) -> Column:
    """A struct of counts over a whole text. Words stand between ASCII white space; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                             repeated_words(w).alias("repeats")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("twice")))
    both = F.struct(of_words.alias("w"), of_lines.alias("l"))
    columns = lambda b: {"n_words": b["w"]["n"], "word_chars": b["w"]["chars"],
                         "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_dup_lines": b["l"]["twice"],
                         "n_repeat_words": b["w"]["repeats"], "n_lines": b["l"]["n"],
                         "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2,}"))}
    return let(both, lambda b: F.struct(*(c.cast("long").alias(name) for name, c in columns(b).items())))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def score(m: Column) -> Column:
    """The worst share of a text in units of its usual limit."""
    return F.greatest(*(m[part] / F.greatest(m[whole], F.lit(1)) / limit for part, whole, limit in SHARES.values()))


def stratum(lang: Column) -> Column:
    """Two-letter language codes; all else is one stratum. So there are at most 677, whatever the data hold."""
    return F.when(lang.rlike("^[a-z]{2}$"), lang).otherwise("other")


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """The binomial probability of at most k hits in n tries; 1 where k is no less than expected, which proves nothing."""
    step = lambda s, i: F.when(i == 0, s).otherwise(_term(s, i, n, rate))
    zero = let(n * F.log1p(F.lit(-rate)), lambda log: F.struct(log.alias("log"), F.exp(log).alias("sum")))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), k), zero, step, lambda s: s["sum"])
    return F.when(k < rate * n, total).otherwise(1.0)


def _term(s: Column, i: Column, n: Column, rate: float) -> Column:
    odds = F.lit(rate / (1 - rate))
    return let(s["log"] + F.log((n - i + 1) / i * odds), lambda log: F.struct(log.alias("log"), (s["sum"] + F.exp(log)).alias("sum")))


def calibrate(measured: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE_REJECTIONS,
              error: float = ERROR_LEVEL) -> DataFrame:
    """stratum and cutoff: the score above which documents are rejected, for strata where one is proven.

    ``measured`` has doc_id, stratum, copy (a hash of the text) and m (see
    ``measures``); ``labels`` has doc_id and quality (1 good, 0 bad; null is
    ignored). Documents that fail the fixed limits don't take part. Copies of a text
    are no further evidence, so they count once, as good if one of them is. Too few
    labels prove nothing, so a small stratum rejects nothing here.
    """
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    m = F.col("m")
    tried = F.explode(F.transform(F.array(*map(F.lit, CUTOFFS)), lambda c: F.struct(c.alias("cutoff"), (F.col("score") > c).alias("hit"))))
    good, hit = F.col("quality") == 1, F.col("t.hit")
    texts = (measured.filter(~base_failed(m)).join(known, "doc_id").groupBy("stratum", "copy")
             .agg(F.max("quality").alias("quality"), F.max(score(m)).alias("score")))
    tests = (texts
             .select("stratum", "quality", tried.alias("t")).groupBy("stratum", "t.cutoff")
             .agg(F.count_if(good).alias("good"), F.count_if(good & hit).alias("lost"), F.count_if(~good & hit).alias("caught")))
    tests = write_and_read(tests, "cutoff-tests")
    level = error / max(1, tests.count())
    proven = tests.filter(chance_of_at_most(F.col("lost"), F.col("good"), max_false) <= level).filter("caught > 0")
    return proven.groupBy("stratum").agg(F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept. The cutoffs have at most 677 rows, so every task gets them all."""
    m = F.col("m")
    failed, beyond = base_failed(m), F.coalesce(score(m) > F.col("cutoff"), F.lit(False))
    # One comparison, as Spark would move a condition on the text alone before the join and measure the text twice.
    kept = F.greatest(failed.cast("int"), beyond.cast("int")) == 0
    return (measured.join(F.broadcast(cutoffs), "stratum", "left")
            .withColumns({"base_failed": failed, "kept": kept}).drop("cutoff"))


def measured_rows(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of every row with its stratum and measures."""
    return docs.select(*keep, stratum(F.col("lang")).alias("stratum"), measures(F.col("text")).alias("m"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, stratum, copy and m of every row, written once for calibration and judgement."""
    return write_and_read(measured_rows(docs, "doc_id", F.xxhash64("text").alias("copy")), "quality-measures")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns. ``docs`` needs doc_id, text and lang.

    Texts are measured once more rather than written or shuffled with their measures.
    """
    cutoffs = calibrate(measure_documents(docs), labels)
    return judge(measured_rows(docs, F.struct(*docs.columns).alias("row")), cutoffs).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    measured = measure_documents(docs)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured, calibrate(measured, labels)).select("doc_id", *(f"m.{name}" for name in counts), "base_failed", "kept")
