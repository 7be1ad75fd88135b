"""Importance resampling: draw the documents whose words are distributed like those of a target corpus.

Words and runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more common it is in
the target than in the documents, and a document's weight is the mean gain of its features. Random noise is
added to the weights, so taking the highest scores draws without replacement in proportion to the weights. The scores
are stored once; the cut-off is then found by counting rows below thresholds, again and again, so nothing is
sorted but the rows drawn.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.frames import packed
from tickline.session import checkpointed

LONGEST_RUN = 2
BUCKETS = 10_000
SEED = 7
PIECE_BYTES = 4 << 20
THRESHOLDS = 15
# Rows in order of their draw: highest score first, then smallest key; the last two only tell repeated rows apart.
DRAW_ORDER = ("below_best", "key_order", "content", "row_id")
# A-Z in lower case; everything else in ASCII but letters and digits parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: bytes, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all features of a UTF-8 text, piece by piece.

    Features are all runs of 1 to ``longest`` words, joined by one space and hashed by CRC-32.
    """
    plain, start, held = text.translate(LETTERS), 0, []
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        new = plain[start:end].split()
        words, start = held + new, end
        hashes = list(map(crc32, words))
        found = hashes[len(held):]
        for width in range(2, longest + 1):
            hashes = list(map(crc32, words[width - 1:], map(crc32, repeat(b" "), hashes)))
            found += hashes[max(0, len(held) - width + 1):]  # earlier ones ended in the piece before
        held = words[max(0, len(words) - longest + 1):]
        yield len(new), np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; only one number per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in feature_buckets(value.as_py() or b"", longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, one added to every count."""
    in_source, in_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(key: int | None, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on key and seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance(gains: np.ndarray, key: str, text: str, longest: int, seed: int) -> Column:
    """``n_words n_features weight score`` of a whole text; a text without words has weight 0."""
    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint,score:bigint>")
    def rate(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 4), np.int64)
        for row, name, value in zip(rows, keys, texts):
            for words, found in feature_buckets(value.as_py() or b"", longest, len(gains)):
                row[:3] += words, len(found), gains[found].sum()
            row[2] //= max(row[1], 1)
            row[3] = row[2] + noise(name.as_py(), seed)
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], ["n_words", "n_features", "weight", "score"])

    return rate(key, F.col(text).cast("binary"))


def rated(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
          longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` whole as ``row``, with ``n_words n_features weight score`` and the columns of its draw order."""
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    rows = packed(docs, importance(gains, key, text, longest, seed).alias("made"), F.xxhash64(key, text).alias("content"))
    return rows.select("row", "made.*", (-F.col("made.score")).alias("below_best"),
                       F.coalesce(F.col(f"row.{key}").cast("long"), F.lit((1 << 63) - 1)).alias("key_order"), "content",
                       F.monotonically_increasing_id().alias("row_id"))


def first_rows(rows: DataFrame, order: tuple[str, ...], wanted: int) -> Column:
    """Condition that exactly the first ``wanted`` rows meet.

    ``order`` names columns of whole numbers without nulls, of which all together are distinct. Each job counts the
    rows up to ``THRESHOLDS`` numbers at once, which narrows the range of the cut-off like four halvings.
    """
    chosen, tied = F.lit(False), F.lit(True)
    for name in order:
        low, high, upto = rows.where(tied).agg(F.min(name), F.max(name), F.count("*")).first()
        if wanted in (0, upto):
            break
        before = 0  # rows below ``low``; ``upto`` counts those up to ``high``
        while low < high:
            cuts = sorted({low + (high - low) * n // (THRESHOLDS + 1) for n in range(1, THRESHOLDS + 1)})
            counts = list(rows.where(tied).agg(*[F.count_if(F.col(name) <= cut) for cut in cuts]).first())
            at = bisect_left(counts, wanted)
            if at:
                low, before = cuts[at - 1] + 1, counts[at - 1]
            if at < len(cuts):
                high, upto = cuts[at], counts[at]
        chosen, tied = chosen | (tied & (F.col(name) < low)), tied & (F.col(name) == low)
        wanted -= before
    return chosen | tied if wanted else chosen


def drawn(rows: DataFrame, share: int, least_words: int) -> Column:
    """Condition that the drawn rows meet: ``share`` percent, rounded down, of the rows of ``least_words`` words or more."""
    fit = F.col("n_words") >= least_words
    able = rows.where(fit)
    return fit & first_rows(able, DRAW_ORDER, able.count() * share // 100)


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, **choices) -> DataFrame:
    """The rows of ``docs`` drawn to resemble ``target``, with all their columns; ``choices`` are those of ``rated``.

    Documents of under ``least_words`` words, null and empty texts among them, are never drawn. A null key has a draw
    of its own and loses ties. Repeated rows are drawn one by one. Reruns agree. Empty tables are allowed: without
    documents nothing is drawn, and without a target the weights favour rare words.
    """
    rows = checkpointed(rated(docs, target, **choices))
    return rows.where(drawn(rows, share, least_words)).select("row.*")


def ranked(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``rank``, their place in ``order`` from 1; sorted in ranges, which are then counted off."""
    placed = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)  # the upper bits number the range, the lower ones the rows in it
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row per range
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    return (placed.withColumn("part", part).join(starts, "part")
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).select(*rows.columns, "rank"))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document against the benchmark texts, and the rank of those drawn."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = checkpointed(rated(docs.select("doc_id", "text"), target).select("row.doc_id", "n_words", "n_features", "weight", "score", *DRAW_ORDER))
    chosen = drawn(rows, share=25, least_words=20)
    found = ranked(rows.where(chosen), DRAW_ORDER).unionByName(rows.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
