"""Mixing sources to target weights by pivotal rounding.

Every document of a source should appear target / size times, a number that is rarely whole. The
pivotal method rounds these copy counts so that the source's total hardly moves: two documents with
fractional parts meet, and a random draw shifts words from one to the other until one of them is
whole. The draw keeps each document's expected count. Blocks of documents are rounded in parallel;
each leaves at most one fractional document, and those meet again, many blocks at a time, until one
is left per source.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.frames import packed
from tickline.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
BLOCK_ROWS = 20_000
FAN_IN = 1_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Target words per source from its size: columns ``source source_size nth target``.

    Sources in order of code points, null last, take the weights in turn and share the words of all
    sources. No target passes ``most`` times its source's size; what is cut off is shared again by
    weight. Sources are filled in order of their ceiling per weight: once one stays below its
    ceiling, all later ones do, so a running sum finds the level at which everything is shared.
    ``sizes`` has one row per source, which is why windows over all of it are safe.
    """
    by_name, by_ceiling = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8")), Window.orderBy("ceiling", "nth")
    before, onwards = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("nth", F.row_number().over(by_name))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = (ranked.withColumn("weight", weight)
              .withColumn("ceiling", most * F.col("source_size") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(onwards)))
    level = F.max(F.when(F.col("level") <= F.col("ceiling"), F.col("level"))).over(everything)
    return (filled.withColumn("shared", level)
            .select("source", "source_size", "nth",
                    F.when(F.col("shared") < F.col("ceiling"), F.col("shared") * F.col("weight"))
                    .otherwise((most * F.col("source_size")).cast("double")).alias("target")))


def pivotal_round(size: list[float], copies: list[float], draws: list[float]) -> list[float]:
    """Round all copy counts but at most one to whole numbers; the sum of size * copies stays as it is.

    ``draws`` holds a uniform number per document, used when it meets the one carried along.
    """
    copies, tiny, held = list(copies), 1e-9, -1
    for i in range(len(copies)):
        if copies[i] == round(copies[i]):
            continue
        if held < 0:
            held = i
            continue
        up = min((math.ceil(copies[held]) - copies[held]) * size[held], (copies[i] - math.floor(copies[i])) * size[i])
        down = min((copies[held] - math.floor(copies[held])) * size[held], (math.ceil(copies[i]) - copies[i]) * size[i])
        moved = up if draws[i] * (up + down) < down else -down
        copies[held] += moved / size[held]
        copies[i] -= moved / size[i]
        pair, held = (held, i), -1
        for j in pair:
            if abs(copies[j] - round(copies[j])) <= tiny:
                copies[j] = float(round(copies[j]))
            else:
                held = j
    return copies


def close_gap(size: np.ndarray, wanted: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Undo what rounding one long document did to the total, by one copy of shorter ones, longest first.

    ``size`` descends. Every count stays next to the wanted one.
    """
    gap = float((size * (wanted - copies)).sum())
    for i in range(len(size)):
        step = 1.0 if gap > 0 else -1.0
        if size[i] < 2 * abs(gap) and abs(copies[i] + step - wanted[i]) < 1:
            copies[i] += step
            gap -= step * size[i]
    return copies


def _round_blocks(rows: DataFrame, last: bool = False) -> DataFrame:
    """Round within each (source, block); where a source has one block left, nothing stays fractional.

    Long documents go first: they meet others of their length, and what stays fractional is short.
    """
    def round_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "draw", "copies"], ascending=False, kind="stable")
        rng = np.random.default_rng([int(block["nth"].iloc[0]), int(block["block"].iloc[0]), last])
        size, wanted = block["size"].to_numpy(), block["copies"].to_numpy()
        copies = np.array(pivotal_round(size.tolist(), wanted.tolist(), rng.random(len(block)).tolist()))
        if last or block["blocks"].iloc[0] == 1:
            copies = close_gap(size, wanted, np.rint(copies))
        return block.assign(copies=copies)

    return rows.groupBy("nth", "block").applyInPandas(round_block, rows.schema)


def copy_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often each document enters the mix: ``key draw size source_size target copies``, a row per row.

    ``size`` counts the words of a document (null text: 0) and ``copies`` is 0 to 3. A source's taken
    words differ from its target by half a document at most, a short one as a rule. Documents without
    words cost nothing and are kept once; a null source is a source of its own. ``draw`` identifies a document's
    content, and all random choices follow from it, so a rerun gives the same mix. Texts are read
    once and not shuffled. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"),
                                     F.xxhash64(key, text).alias("draw")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = checkpointed(source_targets(sources, weights).join(sources.withColumnRenamed("source", "same").drop("source_size"),
                                                                 F.col("source").eqNullSafe(F.col("same"))).drop("same"))
    blocks = F.ceil(F.col("docs") / block_rows)
    left = sources.agg(F.max(blocks)).first()[0] or 1
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = (sized.join(sources.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same")))
            .select("key", "draw", "size", "source_size", "target", "nth", blocks.alias("blocks"),
                    F.pmod(F.hash("draw"), blocks).cast("long").alias("block"), ratio.alias("copies")))
    whole = F.col("copies") == F.round("copies")
    done, rounded = [], checkpointed(_round_blocks(rows))
    while left > 1:
        done.append(rounded.where(whole))
        left = math.ceil(left / FAN_IN)
        rounded = checkpointed(_round_blocks(rounded.where(~whole).withColumn("block", F.floor(F.col("block") / FAN_IN))))
    done += [rounded.where(whole), _round_blocks(rounded.where(~whole), last=True)]
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(F.col("key").alias(key), "draw", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``copy_counts`` says, with its own columns.

    Exactly repeated rows are counted off against each other's copies, so each gets its own number.
    """
    counts = copy_counts(docs, key, text, source, weights).where("copies > 0")
    same = Window.partitionBy("key", "draw").orderBy(F.lit(1))
    marked = packed(docs, F.col(key).alias("key"), F.xxhash64(key, text).alias("draw")).withColumn("nth", F.row_number().over(same))
    chosen = (counts.select(F.col(key).alias("same_key"), F.col("draw").alias("same_draw"), "copies")
              .withColumn("same_nth", F.row_number().over(Window.partitionBy("same_key", "same_draw").orderBy(F.desc("copies")))))
    joined = marked.join(chosen, F.col("key").eqNullSafe(F.col("same_key")) & (F.col("draw") == F.col("same_draw"))
                         & (F.col("nth") == F.col("same_nth")))
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with source weights 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return copy_counts(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
