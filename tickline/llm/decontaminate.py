"""Benchmark decontamination: documents that contain passages of benchmark items.

A prefix-filtered set join. A passage ("window") of an item can only occur where its rarest word
occurs, so every window is filed under the word of it that is rarest in the documents, and only
places with such a word are looked at. There the window must fit between the ends of the document
and agree word for word. All of it runs inside one pass over the texts; only hits are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.frames import identity, packed
from tickline.session import checkpointed

WINDOW_WORDS = 10
INDEX_ROWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """ASCII letters and digits and all other characters beyond ASCII form words; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)), F.array().cast("array<string>"))


def folded(words: Column) -> Column:
    """Words as one space-joined text with A-Z in lower case, for exact comparison."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``passage width items words``, the last with the place of each word.

    A window is ``width`` consecutive words; a shorter item is one window, an item without words none.
    """
    found = items.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = found.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start")).select(
        "item", F.slice("words", F.col("start") + 1, F.lit(width)).alias("words"))
    return (windows.withColumn("passage", folded(F.col("words")))
            .groupBy("passage").agg(F.collect_set("item").alias("items"), F.first("words").alias("words"))
            .withColumn("width", F.size("words")))


def _in_parts(index: DataFrame, key: str, rows: int, most: int) -> list[DataFrame]:
    """``index`` cut by hash into broadcast tables of about ``most`` rows, so each has a known bound."""
    parts = max(1, math.ceil(rows / most))
    return [F.broadcast(index.where(F.pmod(F.xxhash64(key), F.lit(parts)) == n)) for n in range(parts)]


def word_counts(docs: DataFrame, wanted: DataFrame, text: str = "text", index_rows: int = INDEX_ROWS) -> DataFrame:
    """How often each ``wanted`` word occurs in all documents: ``word n``; absent words have no row."""
    words = docs.select(F.explode(words_of(F.col(text))).alias("found")).select(F.lower("found").alias("word"))
    counts = [words.join(part, "word").groupBy("word").agg(F.count("*").alias("n"))
              for part in _in_parts(wanted, "word", wanted.count(), index_rows)]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def prefix_index(windows: DataFrame, docs: DataFrame, text: str = "text", index_rows: int = INDEX_ROWS) -> DataFrame:
    """Windows filed under their rarest word: ``word place width passage items``.

    As a window must occur whole, one word is prefix enough. Windows with a word that no document has
    are left out. Ties go to the smaller word, then to its first place.
    """
    placed = windows.select("passage", F.posexplode("words").alias("place", "raw")).select("passage", "place", F.lower("raw").alias("word"))
    counts = checkpointed(word_counts(docs, placed.select("word").distinct(), text, index_rows))
    ranked = placed.join(counts, "word", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
    return (ranked.where("rarest.n > 0").join(windows, "passage")
            .select("rarest.word", "rarest.place", "width", "passage", "items"))


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 width: int = WINDOW_WORDS, index_rows: int = INDEX_ROWS) -> DataFrame:
    """What each document shares with the items: ``key name content n_words spans items``, one row per row of ``docs``.

    ``name`` and ``content`` identify the text. ``spans`` are the disjoint runs [start, end)
    of words inside any occurrence of a window, in order; ``items`` the sorted ids (as text) of the items whose windows occur. Words compare with A-Z in
    lower case. Both lists are empty for clean, null and empty texts and for an empty item table.
    Repeated rows and keys stay rows of their own; items that share an id count once, and an item
    without an id marks words but is not listed. The items' index is broadcast in parts of at most
    about ``index_rows`` rows; more items mean more passes over the texts, not more memory.
    """
    windows = checkpointed(item_windows(items, item, text, width))
    index = checkpointed(prefix_index(windows, docs, text, index_rows))
    # The empty word matches the end of every document, which gives each one a row with its word count.
    ends = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(0).alias("place"), F.lit(0).alias("width"),
                                             F.lit("").alias("passage"), F.array().cast("array<string>").alias("items"))
    read = docs.select(F.col(key).alias("key"), *identity(key, text), words_of(F.col(text)).alias("words"))
    at = F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "raw")
    hits = None
    for n, part in enumerate(_in_parts(index, "word", index.count(), index_rows)):
        table = F.broadcast(part.unionByName(ends)) if n == 0 else part
        start = F.col("at") - F.col("place")
        fits = (start >= 0) & (start + F.col("width") <= F.size("words"))
        same = (F.col("width") == 0) | (folded(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width"))) == F.col("passage"))
        found = (read.select("key", "name", "content", "words", at).withColumn("word", F.lower("raw")).join(table, "word")
                 .where(fits & same).select("key", "name", "content", start.alias("start"), (start + F.col("width")).alias("end"), "items"))
        hits = found if hits is None else hits.unionByName(found)
    end = F.when(F.col("start") == F.col("end"), F.col("start"))
    gathered = hits.groupBy("key", "name", "content").agg(
        F.max(end).alias("n_words"), F.count(end).alias("rows"),
        F.sort_array(F.collect_set(F.when(F.col("start") < F.col("end"), F.struct("start", "end")))).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    each = gathered.withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows"))))  # repeated rows were one group
    return each.select(F.col("key").alias(key), "name", "content", "n_words", merged(F.col("found")).alias("spans"), "items")


def merged(spans: Column) -> Column:
    """Sorted spans joined where they touch or overlap."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= span.start), joined).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, add)


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a passage of an item; all columns stay."""
    found = contaminated(docs, items, key, text).where("size(spans) > 0").select("name", "content")
    return packed(docs, *identity(key, text)).join(found, ["name", "content"], "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document: word counts and a digest of the items concerned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
