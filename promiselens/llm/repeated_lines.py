"""Lines that repeat an earlier line of the corpus, exactly or but for one edit.

Two lines within one edit (a character added, dropped or changed) agree in one of two halves. So each line is split
into two segments, and found by the one that is intact among lines of the same length or one less. Where many lines
share a segment, these are split further: they must agree in all but one of many segments. Candidates are confirmed
with Spark's banded edit distance. Everything is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

LEAST_CHARS = 30  # shorter lines are left alone: headings, list items, code
MAX_EDITS = 1
FEW = 50  # lines that share a segment and are compared directly
FINE_SEGMENTS = 64
COPY_LENGTH = 0.7  # of the longer document, from which on the shorter one may be its near copy
BUCKETS = 1 << 20  # of ids, to skip most lines that aren't wanted before the shuffle


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, line_no (from 0) and line of every line of ``least_chars`` characters or more."""
    lines = docs.select("doc_id", F.posexplode(_split(F.col("text"))).alias("line_no", "line"))
    return lines.where(F.char_length("line") >= least_chars)


def segment_key(line: Column, segments: int, i: Column, dropped: int) -> Column:
    """A hash of all but segment ``i``, as cut in a line of ``dropped`` characters less.

    Lines within one edit have one of these in common: what stands before the edited segment is counted from the
    start, what follows it from the end.
    """
    size = F.char_length(line) - dropped
    start = F.floor(i * size / segments).cast("int")
    following = (size - F.floor((i + 1) * size / segments)).cast("int")
    return F.xxhash64(size, i, F.substring(line, F.lit(1), start), F.substring(line, size + dropped - following + 1, following))


def segment_keys(line: Column, segments: int, dropped: int) -> Column:
    """The keys of all segments."""
    return F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), lambda i: segment_key(line, segments, i, dropped))


def _keyed(lines: DataFrame, own: Column, shorter: Column) -> DataFrame:
    """(id, key, longer): each line by its keys among lines of its length, and of one character less."""
    return lines.select("id", F.explode(own).alias("key"), F.lit(False).alias("longer")).union(
        lines.select("id", F.explode(shorter).alias("key"), F.lit(True).alias("longer"))
    )


def _pairs(keyed: DataFrame) -> DataFrame:
    """Pairs of lines with a common key: of equal length, or one of them longer by a character."""
    one = keyed.where("NOT longer").select(F.col("id").alias("a"), "key")
    other = keyed.select(F.col("id").alias("b"), "key", "longer")
    pairs = one.join(other, "key").where("longer OR a < b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _wanted(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines with a wanted id. A set of at most BUCKETS numbers keeps most others out of the shuffle."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    some = lines.select("*", bucket).join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "left_semi")
    return some.drop("bucket").join(wanted, "id")


def _compared(docs: DataFrame, few: int, least_chars: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All long lines by their hashes, the first one of each text, and pairs (a, b) of these that are nearly equal."""
    spark, line = docs.sparkSession, F.col("line")
    keys = {
        f"{name}{i}": segment_key(line, MAX_EDITS + 1, F.lit(i), dropped)
        for dropped, name in enumerate(("own", "shorter"))
        for i in range(MAX_EDITS + 1)
    }
    found = long_lines(docs, least_chars).select(
        F.struct("doc_id", "line_no").alias("id"),
        F.xxhash64(line).alias("h1"),
        F.xxhash64(F.lit(1), line).alias("h2"),
        *(key.alias(name) for name, key in keys.items()),
    )
    distinct = write_table(
        found.groupBy("h1", "h2", *keys).agg(F.min("id").alias("id")), run_dir(spark, "lines")
    )
    own, shorter = (F.array(*(k for k in keys if k.startswith(name))) for name in ("own", "shorter"))
    keyed = _keyed(distinct, own, shorter)
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("lines"), F.min("longer").alias("all_longer"))
    keyed = write_table(
        keyed.join(shared.where("lines > 1 AND NOT all_longer"), "key").drop("all_longer"), run_dir(spark, "segments")
    )
    few_share = F.col("lines") <= few
    pairs = write_table(_pairs(keyed.where(few_share)).distinct(), run_dir(spark, "candidates"))
    many = keyed.where(~few_share).select("id").distinct()
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(many).distinct()
    lines = long_lines(docs, least_chars).select(F.struct("doc_id", "line_no").alias("id"), "line")
    lines = write_table(_wanted(lines, wanted).dropDuplicates(["id"]), run_dir(spark, "texts"))
    fine = _pairs(
        _keyed(lines.join(many, "id"), segment_keys(line, FINE_SEGMENTS, 0), segment_keys(line, FINE_SEGMENTS, 1))
    )
    texts = lines.select(F.col("id").alias("a"), F.col("line").alias("earlier"))
    near = (
        pairs.union(fine)
        .distinct()
        .join(texts, "a")
        .join(lines.withColumnRenamed("id", "b"), "b")
        .where(F.levenshtein("earlier", "line", MAX_EDITS) >= 0)
    )
    return found.select("id", "h1", "h2"), distinct.select("id", "h1", "h2"), near.select("a", "b")


def first_lines(docs: DataFrame, few: int = FEW, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``id`` (doc_id, line_no) of every long line without an equal or nearly equal one before it.

    Lines are ordered by doc_id and line_no. Rows that repeat a doc_id, or have none, count as one document.
    """
    _, distinct, near = _compared(docs, few, least_chars)
    return distinct.select("id").join(near.select(F.col("b").alias("id")), "id", "left_anti")


def line_holders(docs: DataFrame, few: int = FEW, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, line_no, holder and first of every long line.

    ``holder`` is the first document with this line or a nearly equal one; ``first`` is false for repeats.
    """
    found, distinct, near = _compared(docs, few, least_chars)
    earlier = near.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("earlier"))
    origins = distinct.join(earlier, "id", "left").select("h1", "h2", F.coalesce("earlier", "id").alias("origin"))
    return found.join(origins, ["h1", "h2"]).select(
        "id.*", F.col("origin.doc_id").alias("holder"), F.col("id").eqNullSafe(F.col("origin")).alias("first")
    )


def _related(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents that may be near copies of each other: about as long, and one repeats a line of the other."""
    sizes = docs.groupBy("doc_id").agg(F.sum(F.char_length("text")).alias("size"))
    pairs = lines.where("doc_id <> holder").select("doc_id", "holder").distinct()
    sized = pairs.join(sizes, "doc_id").join(sizes.select(F.col("doc_id").alias("holder"), F.col("size").alias("other")), "holder")
    alike = sized.where(F.least("size", "other") >= COPY_LENGTH * F.greatest("size", "other"))
    return alike.select(F.explode(F.array("doc_id", "holder")).alias("doc_id")).distinct()


def _first_numbers(docs: DataFrame, few: int, least_chars: int) -> DataFrame:
    firsts = first_lines(docs, few, least_chars)
    return firsts.groupBy(F.col("id.doc_id").alias("_id")).agg(F.sort_array(F.collect_list("id.line_no")).alias("_firsts"))


def repeated_lines(docs: DataFrame, few: int = FEW, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, n_lines, n_long_lines, n_repeated and first_lines, the numbers of its long lines that aren't repeats.

    A null text is one empty line.
    """
    size = F.size(F.filter("lines", lambda x: F.char_length(x) >= least_chars))
    counted = docs.select("doc_id", _split(F.col("text")).alias("lines")).select(
        "doc_id", F.size("lines").alias("n_lines"), size.alias("n_long_lines")
    )
    firsts = _first_numbers(docs, few, least_chars)
    firsts_or_none = F.coalesce("_firsts", F.array().cast("array<int>"))
    return counted.join(firsts, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_lines", "n_long_lines", (F.col("n_long_lines") - F.size(firsts_or_none)).alias("n_repeated"), firsts_or_none.alias("first_lines")
    )


def _with_lines(docs: DataFrame, numbers: DataFrame, text: Column) -> DataFrame:
    """The documents with a text made from their line ``numbers`` (by _id); ``n_chars`` follows it."""
    joined = docs.join(numbers, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def drop_repeated_lines(docs: DataFrame, few: int = FEW, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without their repeated lines; ``n_chars`` follows the new text.

    Of a document whose long lines are all repeats, only the short lines stay.
    """
    first = lambda i: F.coalesce(F.array_contains("_firsts", i), F.lit(False))
    kept = F.filter(_split(F.col("text")), lambda x, i: (F.char_length(x) < least_chars) | first(i))
    text = F.when(F.col("text").isNotNull(), F.array_join(kept, "\n"))
    return _with_lines(docs, _first_numbers(docs, few, least_chars), text)


def drop_lines_of_unlike(docs: DataFrame, few: int = FEW, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without lines that repeat those of quite different ones; ``n_chars`` follows the new text.

    Possible copies and their originals stay whole, so that a search of near-duplicates sees what they share. Lines
    that one of them was the first to have stay everywhere, as that document may be dropped. Once one of each group
    is left, ``drop_repeated_lines`` takes out the rest.
    """
    lines = write_table(line_holders(docs, few, least_chars), run_dir(docs.sparkSession, "holders"))
    related = write_table(_related(docs, lines), run_dir(docs.sparkSession, "related"))
    repeats = lines.where("NOT first").join(related, "doc_id", "left_anti")
    repeats = repeats.join(related.withColumnRenamed("doc_id", "holder"), "holder", "left_anti")
    numbers = repeats.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_repeats"))
    kept = F.filter(_split(F.col("text")), lambda x, i: ~F.array_contains("_repeats", i))
    text = F.when(F.col("_repeats").isNotNull() & F.col("text").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    return _with_lines(docs, numbers, text)


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and which are first."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
