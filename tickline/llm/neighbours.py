"""Approximate nearest neighbours by cosine: a forest of random-projection trees.

A tree halves the vectors again and again by planes between random pairs of them, so near vectors tend to
end in the same leaf. A query walks all trees with one shared priority queue and visits the leaves on
the nearer sides of the closest planes first, whichever tree they are in. All vectors of the leaves
it visits are then compared with it exactly.

Equal vectors are collapsed before they are indexed, so a vector with very many copies is one entry.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.session import checkpointed

TREES = 24
SAMPLE_ROWS = 20_000
LEAF_ROWS = 400
LEAST_VISITS, VISITED_SHARE = 96, 0.02
BLOCK_ROWS = 8_000


@dataclass(frozen=True)
class Tree:
    """Inner node i sends a vector right if ``normals[i] @ v > offsets[i]``; a negative child -1-n is leaf n."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int


def grow_tree(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    normals, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            for _ in range(5):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                side = sample[rows] @ (a - b)
                middle = float(np.median(side))
                right = side > middle
                if 0 < right.sum() < len(rows):
                    at = len(normals)
                    normals.append(a - b)
                    offsets.append(middle)
                    children.append((0, 0))
                    children[at] = (grow(rows[~right]), grow(rows[right]))
                    return at
        leaves += 1
        return -leaves

    grow(np.arange(len(sample)))
    return Tree(np.array(normals, np.float32).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children, int).reshape(-1, 2), leaves)


def own_leaves(forest: list[Tree], vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree; leaves are numbered through the forest."""
    result, first = np.empty((len(vectors), len(forest)), np.int32), 0
    for t, tree in enumerate(forest):
        at = np.zeros(len(vectors), int) if len(tree.normals) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            here = at[inner]
            right = (vectors[inner] * tree.normals[here]).sum(axis=1) > tree.offsets[here]
            at[inner] = tree.children[here, right.astype(int)]
        result[:, t] = first - 1 - at
        first += tree.leaves
    return result


def visited_leaves(forest: list[Tree], query: np.ndarray, count: int) -> list[int]:
    """Leaves in order of how far across planes they lie from the query, over all trees at once."""
    sides = [(tree.normals @ query - tree.offsets).tolist() for tree in forest]
    firsts = np.concatenate(([0], np.cumsum([tree.leaves for tree in forest])))
    queue = [(-math.inf, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(forest)]
    found: list[int] = []
    while queue and len(found) < count:
        nearness, t, node = heapq.heappop(queue)
        if node < 0:
            found.append(int(firsts[t]) - 1 - node)
            continue
        side = sides[t][node]
        left, right = forest[t].children[node].tolist()
        near, far = (right, left) if side > 0 else (left, right)
        heapq.heappush(queue, (nearness, t, near))
        heapq.heappush(queue, (max(nearness, abs(side)), t, far))
    return found


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return np.stack(column.to_numpy()).astype(float)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Distinct rows ``id vector`` whose vector is neither null, empty nor zero and has finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))).distinct())


def fit_forest(entries: DataFrame, total: int, trees: int, leaf_rows: int, sample_rows: int, seed: int = 7) -> list[Tree]:
    """A forest from at most ``sample_rows`` vectors, picked by hash, whose leaves will hold about ``leaf_rows`` of all."""
    sample = entries.orderBy("hash", "least").limit(sample_rows).select("vector").toPandas()["vector"]
    vectors = unit_rows(_matrix(sample))
    in_leaf = max(8, leaf_rows * len(vectors) // max(total, 1))
    return [grow_tree(vectors, in_leaf, np.random.default_rng([seed, t])) for t in range(trees)]


def nearest(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, trees: int = TREES,
            leaf_rows: int = LEAF_ROWS, visits: int = LEAST_VISITS, share: float = VISITED_SHARE, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: ``query_id rank vec_id score``, rank from 1.

    Both tables have ``key`` and ``vector``. Equal scores go to the smaller id; a query is not its own
    neighbour, nor is another row with its id. Rows without an id and vectors that are null, empty, zero
    or not finite take no part; exact repeats count once. All vectors must have one length. The forest
    is fitted on a bounded sample, so it can be sent to every task, and every row is indexed in it. A
    query visits the ``share`` of all leaves nearest to it, and ``visits`` at least: a fixed number would
    find ever fewer of the true neighbours as the forest grows. A leaf of more than ``block_rows`` vectors is searched in blocks. Without usable rows the result is empty.
    """
    usable = usable_vectors(rows, key, vector)
    marked = usable.withColumn("hash", F.xxhash64("vector"))
    copies = Window.partitionBy("hash", "vector").orderBy("id")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    kind = dict(usable.dtypes)["vector"]  # single precision stays so while vectors are moved; scores are in double
    entries = checkpointed(marked.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
                           .groupBy("hash", "vector").agg(F.min("id").alias("least"), F.sort_array(F.collect_list("id")).alias("ids")))
    total = entries.count()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not total:
        return rows.sparkSession.createDataFrame([], result)
    forest = fit_forest(entries, total, trees, leaf_rows, sample_rows)
    visits = max(visits, math.ceil(share * sum(tree.leaves for tree in forest)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = own_leaves(forest, unit_rows(_matrix(batch.column("vector")))) if len(batch) else np.empty((0, trees), np.int32)
            offsets = np.arange(0, leaves.size + 1, trees, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vector"), batch.column("ids"), pa.ListArray.from_arrays(offsets, leaves.ravel())],
                                             ["vector", "ids", "leaves"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [visited_leaves(forest, q, visits) for q in unit_rows(_matrix(batch.column("vector")))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("ask"), batch.column("vector"), pa.array(leaves, pa.list_(pa.int32()))],
                                             ["ask", "vector", "leaves"])

    filed = (entries.select("vector", "ids").mapInArrow(index, f"vector {kind}, ids array<bigint>, leaves array<int>")
             .select("vector", "ids", F.explode("leaves").alias("leaf")))
    asking = usable_vectors(queries, key, vector)
    # Candidates are many, so they carry the number of the vector that asks, not the vector.
    asks = checkpointed(asking.select("vector").distinct().withColumn("ask", F.monotonically_increasing_id()))
    asked = (asks.mapInArrow(walk, f"ask bigint, vector {kind}, leaves array<int>")
             .select("ask", "vector", F.explode("leaves").alias("leaf")))
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))  # as many rows as the forest has leaves
    filed = filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int")).drop("blocks")
    asked = asked.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(held: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"ask": [], "ids": [], "score": []}
        if len(held) and len(sought):
            vectors, asks = unit_rows(_matrix(held["vector"])), unit_rows(_matrix(sought["vector"]))
            most = min(len(held), k + 9)
            for n, near in enumerate(asks @ vectors.T):
                best = np.argpartition(-near, most - 1)[:most]
                exact = (vectors[best] * asks[n]).sum(axis=1)  # does not depend on the other rows of the block
                for j in np.lexsort((held["ids"].iloc[best].map(lambda ids: ids[0]), -exact))[:k + 1]:
                    out["ask"].append(sought["ask"].iloc[n])
                    out["ids"].append(held["ids"].iloc[best[j]])
                    out["score"].append(float(exact[j]))
        kinds = {"ask": "int64", "ids": object, "score": float}  # also when there are none
        return pd.DataFrame({name: pd.Series(out[name], dtype=of) for name, of in kinds.items()})

    found = (asked.groupBy("leaf", "block").cogroup(filed.groupBy("leaf", "block"))
             .applyInPandas(lambda sought, held: compare(held, sought), "ask bigint, ids array<bigint>, score double"))
    by_ask = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    best = (found.select("ask", "score", F.explode("ids").alias("id")).groupBy("ask", "id").agg(F.max("score").alias("score"))
            .withColumn("nth", F.row_number().over(by_ask)).where(F.col("nth") <= k + 1).join(asks, "ask"))
    by_query = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "id")
    return (asking.withColumnRenamed("id", "query_id").join(best, "vector").where("id <> query_id")
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every 50th one, searched among all."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
