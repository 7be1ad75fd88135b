"""Fill-in-the-middle: texts cut into prefix, middle and suffix and put together in another order.

Cuts lie between lines, at places that a document's id decides. To find the n-th line end, a text is cut
into chunks where a rolling hash of its bytes says so, which makes the same passage fall into the same
chunks wherever it stands. The lines and characters of a chunk are counted once and remembered under its
content; the sum over a document's chunks tells in which one a cut lies, and only that one is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CHUNK_BITS = 11
LONGEST_CHUNK = 1 << 15
KNOWN_BYTES = 32 << 20
PIECE_BYTES = 4 << 20
# Any fixed table of random numbers will do: the hash only chooses where chunks end.
GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: bytes) -> Iterator[int]:
    """Ends of the chunks of ``data``: where the hash of the last 16 bytes has its upper bits 0, or at the longest size."""
    last = 0
    for start in range(0, len(data), PIECE_BYTES):
        lead = min(start, 15)  # bytes before the piece that its first hashes cover
        rolling = GEAR[np.frombuffer(data[start - lead:start + PIECE_BYTES], np.uint8)]
        for width in (1, 2, 4, 8):
            rolling[width:] += rolling[:-width] << width
        for end in (np.flatnonzero(rolling[lead:] >> (32 - CHUNK_BITS) == 0) + start + 1).tolist():
            yield from range(last + LONGEST_CHUNK, end, LONGEST_CHUNK)
            yield (last := end)
    yield from range(last + LONGEST_CHUNK, len(data), LONGEST_CHUNK)
    if last < len(data):
        yield len(data)


def characters(data: bytes) -> int:
    """Code points of valid UTF-8: all bytes but those that continue a character."""
    return len(data) - int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80))


class LineIndex:
    """Line ends and characters of texts, from counts that are remembered per chunk."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def counts(self, chunk: bytes) -> tuple[int, int]:
        """Line ends and characters of a chunk."""
        found = self.known.get(chunk)
        if found is None:
            if self.size > KNOWN_BYTES:
                self.known, self.size = {}, 0
            self.known[chunk] = found = chunk.count(b"\n"), characters(chunk)
            self.size += len(chunk)
        return found

    def measure(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Chunk bounds of a text, and the line ends and characters before each bound."""
        bounds = [0, *chunk_ends(data)]
        each = [(0, 0), *(self.counts(data[a:b]) for a, b in zip(bounds, bounds[1:]))]
        return np.array(bounds), np.cumsum(np.array(each), axis=0)

    @staticmethod
    def cut(data: bytes, measured: tuple[np.ndarray, np.ndarray], lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines; the last line may lack its end."""
        bounds, before = measured
        if lines == 0:
            return 0, 0
        if lines > before[-1, 0]:
            return len(data), int(before[-1, 1])
        chunk = int(np.searchsorted(before[:, 0], lines)) - 1
        at = start = int(bounds[chunk])
        for _ in range(lines - int(before[chunk, 0])):
            at = data.index(b"\n", at) + 1
        return at, int(before[chunk, 1]) + characters(data[start:at])


def arranged(index: LineIndex, data: bytes, key: int | None, seed: int, rate: int, suffix_first: int) -> dict:
    """One text cut and put together again; see ``fill_in_middle``."""
    measured = index.measure(data)
    lines = int(measured[1][-1, 0]) + (data[-1:] not in (b"", b"\n"))
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    first, second, chance, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    if not data or chance % 100 >= rate or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return {"n_lines": lines, "form": "plain", "prefix_chars": None, "middle_chars": None, "formatted": data}
    places = sorted((first % (lines + 1), second % (lines + 1)))
    (a, a_chars), (b, b_chars) = (index.cut(data, measured, place) for place in places)
    parts = [PREFIX + data[:a], SUFFIX + data[b:], MIDDLE + data[a:b]]
    form = "psm"
    if order % 100 < suffix_first:
        form, parts[:2] = "spm", parts[1::-1]
    return {"n_lines": lines, "form": form, "prefix_chars": a_chars, "middle_chars": b_chars - a_chars, "formatted": b"".join(parts)}


FORMATTED = "struct<n_lines:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,formatted:binary>"


def fill_in_middle(key: str | Column = "doc_id", text: str | Column = "text", seed: int = 7, rate: int = 100,
                   suffix_first: int = 50) -> Column:
    """A text for infilling: ``n_lines form prefix_chars middle_chars formatted`` (UTF-8 bytes).

    ``rate`` percent of the texts are cut into prefix, middle and suffix between lines; any part may be
    empty. Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, and ``spm``, which ``suffix_first``
    percent of the cut ones get, ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. All choices follow from the key
    and the seed, so a rerun and repeated rows agree; a null key counts as one key. Form ``plain`` is the text as
    it is, with null character counts: for the other texts, empty and null ones, and those that contain a mark.
    """
    @F.arrow_udf(FORMATTED)
    def formatted(keys: pa.Array, texts: pa.Array) -> pa.Array:
        index = LineIndex()
        rows = (arranged(index, text.as_py() or b"", key.as_py(), seed, rate, suffix_first) for key, text in zip(keys, texts))
        return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                                         ("middle_chars", pa.int64()), ("formatted", pa.binary())]))

    return formatted(key, (F.col(text) if isinstance(text, str) else text).cast("binary"))


def restored(form: Column, formatted: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its form and the formatted text (as a string)."""
    part = F.split(formatted, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(formatted))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document arranged for infilling, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", fill_in_middle().alias("made"))
    formatted = F.col("made.formatted")
    return docs.select("doc_id", F.col("made.n_lines").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
                       F.sha2(formatted, 256).alias("output_sha256"),
                       F.sha2(restored(F.col("made.form"), formatted.cast("string")).cast("binary"), 256).alias("restored_sha256"))
