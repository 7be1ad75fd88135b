"""Removal of long repeated passages, found with suffix arrays.

A passage of ``length`` bytes that stands anywhere twice is removed everywhere it stands. One suffix
array over all texts would not fit a machine, so places that could be equal are brought together
first: every window of ``length`` bytes is filed under the least-hashed short string inside it (its
anchor), which equal windows share. Neighbouring windows mostly have the same anchor and travel as
one excerpt. Anchors that occur once are dropped. The excerpts of the others meet anchor by anchor,
equal excerpts as one with a count, and a suffix array of each batch shows by its adjacent common
prefixes which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.frames import identity, meeting_parts
from tickline.llm.suffix_array import byte_words, common_prefixes, suffix_array
from tickline.session import checkpointed

LENGTH = 200
GRAM = 32
PIECE_BYTES = 1_000_000
BATCH_BYTES = 1_000_000
GROUP_ROWS = 4_096

PLACE_BITS = np.uint64(28)


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the ``gram`` bytes (a power of two) from every place that has as many."""
    values, width = data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < gram:
        values = values[:-width] * np.uint64(factor) + values[width:]
        factor, width = (factor * factor + 2 * width) % 2**64, 2 * width
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def anchored_runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: hash of the anchor, first window, number of windows.

    The anchor of a window is its string with the least hash, the first of equal ones.
    """
    hashes = gram_hashes(data, gram)
    least = (hashes & ~((np.uint64(1) << PLACE_BITS) - np.uint64(1))) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    anchors = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    return hashes[anchors[starts]].view(np.int64), starts, np.diff(np.concatenate((starts, [len(anchors)])))


def text_runs(texts: list[bytes | None], length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """For all texts, arrays of: number of the text, anchor hash, excerpt hash, first window, windows, times.

    In periodic text one excerpt follows itself again and again; that is one row, with its ``times``.

    Short texts are measured together and long ones in pieces. A window depends on nothing outside
    it, so cutting between windows changes no anchor.
    """
    digest, n = xxhash.xxh64_intdigest, 0
    while n < len(texts):
        own, joined, bounds = n, bytearray(), [0]
        while n < len(texts) and (n == own or len(joined) + len(texts[n] or b"") <= PIECE_BYTES):
            joined += texts[n] or b""
            bounds.append(len(joined))
            n += 1
        whole, edges = bytes(joined), np.array(bounds)
        data = np.frombuffer(whole, np.uint8)
        for piece in range(0, len(data) - length + 1, PIECE_BYTES):
            anchors, starts, counts = anchored_runs(data[piece:piece + PIECE_BYTES + length - 1], length)
            starts = starts + piece
            text = np.searchsorted(edges, starts, side="right") - 1
            # Windows that reach into the next text do not count; a run may begin with those of the text before.
            ends = starts + counts
            crossing = np.flatnonzero(ends > edges[text + 1] - length + 1)
            pieces = [(anchors, text, starts, np.minimum(ends, edges[text + 1] - length + 1))]
            for i in crossing:
                for later in range(text[i] + 1, len(edges) - 1):
                    if edges[later] >= ends[i]:
                        break
                    pieces.append((anchors[i:i + 1], np.array([later]), edges[later:later + 1],
                                   np.array([min(ends[i], edges[later + 1] - length + 1)])))
            anchors, text, starts, ends = (np.concatenate(c) for c in zip(*pieces))
            real = ends > starts
            anchors, text, starts, ends = anchors[real], text[real], starts[real], ends[real]
            excerpts = np.array([digest(whole[a:b]) for a, b in zip(starts.tolist(), (ends + length - 1).tolist())], np.uint64)
            again = (excerpts[1:] == excerpts[:-1]) & (anchors[1:] == anchors[:-1]) & (starts[1:] == ends[:-1]) & (text[1:] == text[:-1])
            heads = np.flatnonzero(np.concatenate((np.ones(min(len(text), 1), bool), ~again)))
            times = np.diff(np.concatenate((heads, [len(text)])))
            text, starts, ends = text[heads], starts[heads], ends[heads]
            yield own + text, anchors[heads], excerpts.view(np.int64)[heads], starts - edges[text], ends - starts, times


def repeated_windows(excerpts: list[bytes], firsts: np.ndarray, counts: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For distinct excerpts with the places they stand at, the runs [start, end) of bytes inside repeated windows.

    All excerpts form one text with one suffix array. ``firsts`` tells excerpts of different anchors apart;
    their windows are never equal.
    """
    text = np.frombuffer(b"".join(excerpts), np.uint8)
    sizes = np.array([len(e) for e in excerpts])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(excerpts)), sizes)
    window = np.arange(len(text)) <= (begins + sizes - length)[owner]
    words = byte_words(text)
    order = suffix_array(text, words, length)
    order = order[window[order]]
    same = common_prefixes(order[:-1], order[1:], words, length) >= length
    same &= firsts[owner[order[:-1]]] == firsts[owner[order[1:]]]
    repeated = counts[owner[order]] > 1
    repeated[:-1] |= same
    repeated[1:] |= same
    marks = np.zeros(len(text) + 1, bool)
    marks[order[repeated]] = True
    runs: list[list[tuple[int, int]]] = [[] for _ in excerpts]
    places = np.flatnonzero(marks)
    if len(places):
        breaks = np.flatnonzero((np.diff(places) > length) | (np.diff(owner[places]) != 0)) + 1
        for a, b in zip(places[np.concatenate(([0], breaks))].tolist(), places[np.concatenate((breaks - 1, [-1]))].tolist()):
            runs[owner[a]].append((a - int(begins[owner[a]]), b + length - int(begins[owner[a]])))
    return runs


def _judge_excerpts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``repeated_windows`` of a stream sorted by anchor, in batches of whole anchors."""
    keys = ["anchor", "low", "high"]

    def judge(rows: pd.DataFrame) -> pa.RecordBatch:
        rows = rows.drop_duplicates([*keys, "excerpt"])
        runs = repeated_windows(rows["bytes"].tolist(), rows.groupby(keys, sort=False).ngroup().to_numpy(), rows["places"].to_numpy(), length)
        flat = [(a, e, start, end) for a, e, own in zip(rows["anchor"], rows["excerpt"], runs) for start, end in own]
        columns = list(zip(*flat)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "excerpt", "start", "end"])

    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 2_000):
            part = batch.slice(at, 2_000).to_pandas()
            held.append(part)
            size += int(part["bytes"].map(len).sum())
            if size >= BATCH_BYTES:
                rows = pd.concat(held, ignore_index=True)
                last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
                if not last.all():
                    yield judge(rows[~last])
                    rows = rows[last]
                held, size = [rows], int(rows["bytes"].map(len).sum())
    if held and sum(map(len, held)):
        yield judge(pd.concat(held, ignore_index=True))


def _cut_excerpts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The excerpts that ``runs`` asks of each packed text."""
    names = ["anchor", "excerpt", "places", "low", "high"]
    for batch in batches:
        for data, runs in zip(batch.column("packed"), batch.column("runs")):
            text, rows = unpack(data.as_py()), runs.values
            starts, windows = (rows.field(c).to_pylist() for c in ("first", "windows"))
            cut = pa.array([text[a:a + n + length - 1] for a, n in zip(starts, windows)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in names), cut], [*names, "bytes"])


def repeated_spans(docs: DataFrame, packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of repeated passages in ``docs`` (``name content bytes``): ``name content spans``, for texts that have any.

    ``name`` and ``content`` identify a text; rows that share both are copies of each other. ``packed`` has the
    same texts compressed, as ``name content packed``.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, contents = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("name", "content"))
            for text, *columns in text_runs(batch.column("bytes").to_pylist(), length):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names[text], contents[text], *columns)], names_of_runs)

    names_of_runs = ["name", "content", "anchor", "excerpt", "first", "windows", "times"]
    runs = docs.mapInArrow(measure, ", ".join(f"{c} bigint" for c in names_of_runs))
    shared = checkpointed(runs.withColumn("n", F.sum("times").over(Window.partitionBy("anchor"))).where("n > 1"))
    kinds = shared.groupBy("anchor", "excerpt").agg(F.sum("times").alias("places"), F.min(F.struct("name", "content", "first", "windows")).alias("at"))
    crowded = shared.where(F.col("n") > GROUP_ROWS).select("anchor", "excerpt").distinct()
    wanted = (meeting_parts(kinds, ["anchor"], "excerpt", GROUP_ROWS, crowded)
              .groupBy("at.name", "at.content").agg(F.collect_list(F.struct("anchor", "excerpt", "places", "low", "high", "at.first", "at.windows")).alias("runs")))
    excerpts = packed.join(wanted, ["name", "content"]).select("packed", "runs").mapInArrow(
        lambda batches: _cut_excerpts(batches, length), "anchor bigint, excerpt bigint, places bigint, low int, high int, bytes binary")
    order = ["anchor", "low", "high"]
    found = (excerpts.repartition(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: _judge_excerpts(batches, length), "anchor bigint, excerpt bigint, start bigint, end bigint"))
    # An excerpt that follows itself is repeated as a whole, so its span runs on to the end of the last one.
    end = F.col("first") + F.col("end") + (F.col("times") - 1) * F.col("windows")
    span = F.struct((F.col("first") + F.col("start")).alias("start"), end.alias("end"))
    return shared.join(found, ["anchor", "excerpt"]).groupBy("name", "content").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def pack(text: Column) -> Column:
    """Texts compressed one by one, as they are shuffled twice."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([len(t).to_bytes(8, "big") + pa.compress(t, "zstd", asbytes=True) for t in texts.to_pylist()], pa.binary())

    return packed(text)


def unpack(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "big")
    return pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""


def _cut(packed: Column, spans: Column) -> Column:
    """The bytes outside ``spans`` (sorted, may overlap) and the number of separate runs removed."""
    @F.arrow_udf("struct<kept:binary,n_spans:bigint>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept, counts = [], []
        for data, own in zip(texts, removed):
            text, at, parts, runs = unpack(data.as_py()), 0, [], 0
            for span in own.as_py() or ():
                if span["start"] > at or not runs:
                    parts.append(text[at:span["start"]])
                    runs += 1
                at = max(at, span["end"])
            kept.append(b"".join([*parts, text[at:]]))
            counts.append(runs)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])

    return cut(packed, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key n_bytes kept n_spans`` for every row: what is left of its text, as UTF-8 bytes.

    Each byte inside a string of ``length`` bytes that also starts anywhere else, in any text or the
    same one, is removed; all judgements are made on the texts as given. ``kept`` is binary, as a cut
    may part a character. ``n_spans`` counts the separate removed runs. A null text is empty, texts
    shorter than ``length`` stay whole, and repeated rows are copies of each other. ``key`` is an integer
    and may be null or repeated.
    """
    given = docs.select(F.col(key).alias("key"), *identity(key, text), F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("bytes"))
    packed = given.select("key", "name", "content", F.octet_length("bytes").cast("long").alias("n_bytes"), pack(F.col("bytes")).alias("packed"))
    spans = repeated_spans(given.select("name", "content", "bytes"), packed.select("name", "content", "packed"), length)
    cut = packed.join(spans, ["name", "content"], "left").select("key", "n_bytes", _cut(F.col("packed"), F.col("spans")).alias("cut"))
    return cut.select(F.col("key").alias(key), "n_bytes", "cut.kept", "cut.n_spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte passages takes from each document, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
