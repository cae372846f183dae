"""Passages of benchmark items in documents, by a set join on each passage's rarest words.

Items are cut into windows of consecutive words. A window can only occur where all of its shingles do, so its rarest
one is enough to find every candidate place. The window must fit between the ends of the text there, and is then
compared word by word. The texts are read once: each place with a shingle of any window is stored with the words
around it.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

WINDOW = 10  # words
SHINGLE = 5  # words
WINDOWS_AT_ONCE = 200_000  # sent to all executors: about 50 MB
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and small letters


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(words, at + i) for i in range(size)))


def item_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """item_id and ``window``, each run of ``length`` consecutive words; an item of fewer words is one window."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), length).alias("window")
    )


def _shingles(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """window, offset and shingle: all shingles of each window, of SHINGLE words or of the whole if it is shorter."""
    found = F.lit(None).cast("long")
    for size in sizes:
        found = F.when(F.least(F.size("window"), F.lit(SHINGLE)) == size, _shingle(F.col("window"), F.col("offset"), size)).otherwise(found)
    offsets = F.sequence(F.lit(0), F.greatest(F.size("window") - SHINGLE, F.lit(0)))
    return windows.select("window", F.explode(offsets).alias("offset")).select("window", "offset", found.alias("shingle"))


def _places(documents: DataFrame, shingles: DataFrame, sizes: list[int], reach: int) -> DataFrame:
    """Every place in a text with a wanted shingle, and up to ``reach`` words before and after the shingle's start."""
    placed = documents.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    found = [_shingle(F.col("words"), F.col("at"), size) for size in sizes]
    placed = placed.select("doc_id", "text_key", "words", "at", (F.explode(F.array(*found)) if len(sizes) > 1 else found[0]).alias("shingle"))
    before = F.least("at", F.lit(reach))
    around = F.slice("words", F.col("at") - before + 1, before + reach)
    return placed.join(F.broadcast(shingles), "shingle", "left_semi").select(
        "doc_id", "text_key", "at", "shingle", before.alias("before"), around.alias("around")
    )


def find_windows(documents: DataFrame, windows: DataFrame, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """doc_id, text_key, start (in words, from 0) and ``window`` for every place where one of ``windows`` occurs.

    ``documents`` has doc_id, text_key and ``words``. Windows go to all executors, ``at_once`` at a time, so the
    documents are never shuffled; more windows take more passes.
    """
    folder = run_dir(documents.sparkSession, "benchmark-windows")
    windows = write_table(windows.select("window").distinct(), f"{folder}/all")
    lengths = dict(map(tuple, windows.groupBy(F.size("window")).count().collect()))  # one row for each length in words
    passes, found = -(-sum(lengths.values()) // at_once), []
    sizes = sorted({min(length, SHINGLE) for length in lengths})
    for i in range(passes):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        shingles = write_table(_shingles(own, sizes), f"{folder}/shingles-{i}")
        places = write_table(_places(documents, shingles.select("shingle").distinct(), sizes, max(lengths)), f"{folder}/places-{i}")
        counts = shingles.join(places.groupBy("shingle").count(), "shingle", "left")
        rarest = counts.groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "shingle")).alias("best"))
        rarest = rarest.where("best.n > 0").select("window", "best.offset", "best.shingle")
        skipped = F.col("before") - F.col("offset")
        same = F.slice("around", F.greatest(skipped, F.lit(0)) + 1, F.size("window")) == F.col("window")
        met = places.join(F.broadcast(rarest), "shingle").where((skipped >= 0) & same)
        found.append(met.select("doc_id", "text_key", (F.col("at") - F.col("offset")).alias("start"), "window"))
    nothing = documents.select("doc_id", "text_key", F.lit(0).alias("start"), F.col("words").alias("window")).limit(0)
    return reduce(DataFrame.union, found, nothing)


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """doc_id, n_words, ``hit_words`` and ``item_ids`` for every row of ``documents``.

    ``hit_words`` lists the places (from 0, ascending) of all words inside a passage of ``length`` words that a benchmark
    item has too; ``item_ids`` lists those items. Both are empty where nothing is shared. Null and empty texts have no
    words; repeated rows each get the same result; an item with a null id marks words but isn't listed. Other columns
    are ignored.
    """
    keyed = documents.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    shared = item_windows(benchmark, length)
    met = find_windows(keyed.select("doc_id", "text_key", words_of(F.col("text")).alias("words")), shared.select("window"), at_once)
    met = write_table(met, run_dir(documents.sparkSession, "benchmark-passages"))
    inside = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.size("window") - 1)))
    key = ["doc_id", "text_key"]
    hits = met.groupBy(*key).agg(F.sort_array(F.array_distinct(inside)).alias("hit_words"))
    listed = met.select(*key, "window").distinct().join(shared.where("item_id IS NOT NULL").distinct(), "window")
    items = listed.groupBy(*key).agg(F.collect_set("item_id").alias("item_ids"))
    out = keyed.select(*key, F.size(words_of(F.col("text"))).alias("n_words"))
    for part in (hits, items):
        part = part.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
        out = out.join(part, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").drop("_id", "_key")
    none = {c: F.coalesce(c, F.array().cast(out.schema[c].dataType)).alias(c) for c in ("hit_words", "item_ids")}
    return out.select("doc_id", "n_words", *none.values())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of benchmark passages in every document, with a checksum of the items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
