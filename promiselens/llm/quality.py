"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures some fault (symbols, capitals, repeats) against a level that good texts may well reach. The worst of
them is a document's fault, so that all rules reject together by one cutoff. A cutoff is used only if labelled good
documents show, by an exact binomial test, that it rejects at most a stated share of the good documents of a stratum.
The error probability is divided by the number of strata, so that all limits hold together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.llm.words import IS_SPACE, shingle_hashes, texts, word_hashes
from promiselens.session import run_dir, small_batches
from promiselens.sources.sinks import write_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
RULES = {  # a fault as part of a whole, and the part that is bearable
    "symbols": ("n_symbols", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "repeats": ("n_repeat_words", "n_words", 0.2),
    "dup_lines": ("n_dup_lines", "n_words", 0.05),
}
BEARABLE = 100  # fault of a document that reaches a bearable part
MAX_FAULT = 1000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BROADCAST_STRATA = 10_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>]")] = True


def _counts(data: np.ndarray) -> tuple[int, ...]:
    words = word_hashes(data)
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    windows = shingle_hashes(words, 5)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(words.size, bool)
    if again.size:
        found = np.flatnonzero(np.isin(windows, again))
        for i in range(5):
            covered[found + i] = True
    of_byte = np.bincount(data, minlength=256)
    code_points = int(of_byte[:128].sum() + of_byte[192:].sum())
    return (
        words.size,
        code_points - int(of_byte[IS_SPACE].sum()),
        int(of_byte[_SYMBOL].sum()),
        len(lines) - len(set(lines)),
        int(covered.sum()),
        int(of_byte[65:91].sum()),
    )


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(column: pa.Array) -> pa.Array:
    """Words, their characters, symbols, repeated lines, words in repeated 5-word windows, and capitals A-Z."""
    rows = np.array([_counts(x) if x is not None else (0,) * len(COUNTS) for x in texts(column)], np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.reshape(-1, len(COUNTS)).T], list(COUNTS))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum, the counts of ``text_counts`` and ``base_failed`` of every document.

    A null text has no words and fails the base rule; a null stratum counts as the stratum "".
    """
    counted = docs.select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_counts("text").alias("counts")
    ).select("doc_id", "stratum", "counts.*")
    return counted.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))


def _base_failed(n_words, n_repeat_words):
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _fault():
    """The worst of all rules, in hundredths of what is bearable."""
    levels = (F.floor(F.col(part) * (BEARABLE / most) / F.greatest(F.col(whole), F.lit(1))) for part, whole, most in RULES.values())
    return F.least(F.greatest(*levels), F.lit(MAX_FAULT)).cast("int")


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) of X ~ Bin(n, p): the regularised incomplete beta function at 1 - p, by its continued fraction."""
    if k >= n or p <= 0:
        return 1.0
    if k < 0 or p >= 1:
        return 0.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_fraction(b, a, p)
    return _beta_fraction(a, b, x)


def _beta_fraction(a: float, b: float, x: float) -> float:
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    value = d
    for m in range(1, 100_000):
        for step in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            d = 1 / ((1 + step * d) or tiny)
            c = (1 + step / c) or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return front * value


def certified_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.02,
    error: float = 0.05,
    false_cost: float = 10.0,
) -> DataFrame:
    """stratum and ``cutoff``, the fault from which on documents are rejected there.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored; of several labels the lowest counts). In each
    stratum cutoffs are tested from the loosest to stricter ones, stopping at the first that fails, so a stratum costs
    one test. With probability 1 - ``error``, at most ``max_false_rejection`` of the good documents of every stratum
    that pass the base rule are rejected. Among the certified cutoffs, the one with the largest share of bad documents
    caught, less ``false_cost`` times the share of good ones, is taken. Strata without a row reject nothing: no cutoff
    gains anything, or there are too few labels (with four strata, 217 good documents are enough if none is lost).
    """
    truth = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    found = (
        measured.where("NOT base_failed")
        .join(truth, "doc_id")
        .groupBy("stratum", _fault().alias("fault"))
        .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad"))
    )
    found = write_table(found, run_dir(measured.sparkSession, "faults"))  # read twice, but measured once
    whole = Window.partitionBy("stratum")  # at most MAX_FAULT + 1 rows each
    stricter = whole.orderBy(F.desc("fault"))
    sums = found.select(
        "stratum", "fault",
        F.sum("good").over(stricter).alias("good_lost"), F.sum("good").over(whole).alias("good"),
        F.sum("bad").over(stricter).alias("bad_caught"), F.sum("bad").over(whole).alias("bad"),
        F.lit(1).alias("one"),
    ).where("fault > 0")
    strata = found.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"), F.lit(1).alias("one"))

    @F.arrow_udf("boolean")
    def certified(lost: pa.Array, good: pa.Array, strata: pa.Array) -> pa.Array:
        rows = zip(lost.to_pylist(), good.to_pylist(), strata.to_pylist())
        return pa.array([binomial_cdf(k, n, max_false_rejection) <= error / s for k, n, s in rows], pa.bool_())

    gain = F.col("bad_caught") / F.greatest("bad", F.lit(1)) - F.lit(false_cost) * F.col("good_lost") / F.greatest("good", F.lit(1))
    return (
        sums.join(F.broadcast(strata), "one")  # a single row
        .where(certified("good_lost", "good", "strata"))
        .withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("stratum")
        .agg(F.max_by("fault", F.struct("gain", "fault")).alias("cutoff"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: the base rule passed and the fault below the stratum's cutoff."""
    spark = measured.sparkSession
    rows = cutoffs.limit(BROADCAST_STRATA + 1).collect()  # a number for each stratum
    if len(rows) <= BROADCAST_STRATA:
        cutoffs = F.broadcast(spark.createDataFrame(rows, cutoffs.schema))
    below = F.coalesce(_fault() < F.col("cutoff"), F.lit(True))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & below).drop("cutoff")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs certified per language on the labelled ones."""
    measured = measure(spark.read.parquet(f"{data_dir}/documents.parquet"))
    cutoffs = certified_cutoffs(measured, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(measured, cutoffs).select("doc_id", *COUNTS[:5], "base_failed", "kept", "n_capitals", "stratum")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, stored with their own columns; their texts are measured again instead of shuffled."""
    with small_batches(docs.sparkSession):
        return write_table(_good(docs, labels), run_dir(docs.sparkSession, "good"))


def _good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    cutoffs = certified_cutoffs(measure(docs), labels)
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    counted = docs.select(
        own.alias("row"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"), text_counts("text").alias("counts")
    ).select("row", "stratum", "counts.*")
    counted = counted.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return judge(counted, cutoffs).where("kept").select("row.*")
