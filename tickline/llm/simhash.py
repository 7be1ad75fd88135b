"""SimHash near-duplicates: fingerprints that differ in few bits belong to one group.

A fingerprint bit is the majority of that bit over the hashes of all word shingles. Two fingerprints
that differ in at most ``d`` bits agree on ``blocks - d`` of any ``blocks`` pieces they are cut into, so
only fingerprints that share such pieces are compared. Equal fingerprints are collapsed first, and a
bucket of candidates reports the links that join its members, not every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.frames import extended, identity, meeting_parts, packed, without
from tickline.session import checkpointed

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
BUCKET_ROWS = 4_096


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of all ``words``-word shingles of a text, repeats included."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the text column, plus ``simhash`` (the fingerprint's bits as a signed long)."""
    kept = without(docs, ("simhash",))
    names = [c for c in kept.columns if c != text]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), words) for t in batch.column(text)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(prints.view(np.int64))], [*names, "simhash"])

    return kept.mapInArrow(convert, extended(kept.select(*names), {"simhash": "bigint"}))


def block_count(rows: int, distance: int) -> int:
    """Pieces to cut fingerprints into so that a shared key has more bits than there are rows to tell apart."""
    pieces = distance + 1
    while pieces < distance + 8 and 64 * (pieces - distance) // pieces < math.log2(rows + 1) + 1:
        pieces += 1
    return pieces


def block_keys(simhash: str, pieces: int, distance: int) -> list[F.Column]:
    """One key for every choice of ``pieces - distance`` pieces: which were chosen, and their bits."""
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for nth, chosen in enumerate(combinations(masks, pieces - distance)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(nth).alias("nth"), F.col(simhash).bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # unsigned: the sign would hide bits


def bucket_links(prints: np.ndarray, left: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join every two members at most ``distance`` bits apart, directly or through others.

    ``left`` marks the members of the first half when a bucket was split; pairs within the second
    half belong to another task. Each member is compared with all, and one link per newly joined
    member is kept, so a bucket of n members gives fewer than n links.
    """
    group = np.arange(len(prints))
    links = []
    for i in np.flatnonzero(left):
        near = np.flatnonzero(differing_bits(prints, prints[i]) <= distance)
        for other in np.unique(group[near]):
            if other != group[i]:
                member = near[group[near] == other][0]
                links.append((int(prints[i]), int(prints[member])))
                group[group == other] = group[i]
    return links


def sorted_bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """``bucket_links`` of every bucket in a stream sorted by bucket; only one bucket is held over."""
    held: pd.DataFrame | None = None
    names = ["nth", "bits", "low", "high"]

    def links(rows: pd.DataFrame) -> pa.RecordBatch:
        keys = rows[names].to_numpy(np.int64)
        starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(rows)]))
        prints, first = rows["simhash"].to_numpy(np.int64), rows["own"].to_numpy() == rows["low"].to_numpy()
        sizes = np.diff(starts)
        # Most buckets hold two rows; they are compared all at once.
        two = starts[:-1][sizes == 2]
        two = two[(differing_bits(prints[two], prints[two + 1]) <= distance) & (first[two] | first[two + 1])]
        found = list(zip(prints[two].tolist(), prints[two + 1].tolist()))
        for at, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += bucket_links(prints[at:at + size], first[at:at + size], distance)
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        rows = batch.to_pandas()
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = (rows[names] == rows[names].iloc[-1]).all(axis=1).to_numpy()
        cut = len(rows) - int(last.sum())
        held = rows.iloc[cut:]
        if cut:
            yield links(rows.iloc[:cut])
    if held is not None:
        yield links(held)


def near_links(prints: DataFrame, distance: int = DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one row per distinct ``simhash``. Buckets larger than ``bucket_rows`` are cut into parts
    that meet two by two, so no task holds a large one and no pair is lost.
    """
    pieces = block_count(prints.count(), distance)
    keys = F.explode(F.array(*block_keys("simhash", pieces, distance)))
    keyed = prints.select("simhash", keys.alias("key")).select("simhash", "key.nth", "key.bits")
    buckets = meeting_parts(keyed, ["nth", "bits"], "simhash", bucket_rows)
    order = ["nth", "bits", "low", "high"]
    return (buckets.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(lambda batches: sorted_bucket_links(batches, distance), "a bigint, b bigint"))


def fingerprint_groups(docs: DataFrame, key: str, text: str, words: int, distance: int) -> DataFrame:
    """``key name content simhash root component_id`` per row; rows with one ``root`` are one group."""
    printed = checkpointed(fingerprints(docs.select(F.col(key).alias("key"), *identity(key, text), F.col(text).alias("text")), words=words))
    distinct = checkpointed(printed.groupBy("simhash").agg(F.min("key").alias("least")))
    roots = connected_components(near_links(distinct.select("simhash"), distance))
    rooted = (distinct.join(roots, distinct.simhash == roots.node, "left")
              .select("simhash", "least", F.coalesce("root", "simhash").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return printed.join(rooted.join(named, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """Near-duplicate groups: ``key simhash component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest key that can be reached over fingerprints at most ``distance``
    bits apart, the row's own included. Texts without words (null, empty, blank) have fingerprint 0
    and are linked like any other. Rows without a key keep their row and count for no smallest key; a
    group of only such rows has a null id. Repeated rows and keys are rows of their own. Texts are
    read once, whole, and never shuffled. An empty table gives an empty result.
    """
    return fingerprint_groups(docs, key, text, words, distance).select(F.col("key").alias(key), "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key; all columns stay."""
    groups = fingerprint_groups(docs, key, text, words, distance)
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "name", "content"))
    kept = groups.groupBy("root").agg(first.alias("first")).select("first.name", "first.content")
    again = Window.partitionBy("name", "content").orderBy(F.lit(1))  # exactly repeated rows
    return (packed(docs, *identity(key, text)).join(kept, ["name", "content"], "left_semi")
            .withColumn("nth", F.row_number().over(again)).where("nth = 1").select("row.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
