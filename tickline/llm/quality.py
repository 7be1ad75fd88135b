"""Document quality from its lines: a linear-chain conditional random field labels every line.

Each line is good or bad. Its evidence is the make-up of its characters and of the lines beside it,
and neighbouring labels tend to agree. Forward-backward gives every line's probability of being good; a
document's quality is their mean, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_DOCUMENTS = 3_000
CHUNK_CHARS = 4_000_000

SPACE, LOWER, UPPER, DIGIT, POINT, SYMBOL = range(6)


def _character_kinds() -> np.ndarray:
    """Kind of each byte; bytes of characters beyond ASCII count as lower-case letters."""
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[128:] = LOWER
    for kind, chars in ((SPACE, b"\t\n\v\f\r "), (LOWER, bytes(range(97, 123))), (UPPER, bytes(range(65, 91))),
                        (DIGIT, b"0123456789"), (POINT, b".,;:'\"()-?")):
        kinds[list(chars)] = kind
    return kinds


KINDS = _character_kinds()


def _repeated_words(data: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words per line that look like the word before them: same length, same sum of bytes."""
    solid = np.concatenate(([False], kinds != SPACE, [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    begins, ends = edges[::2], edges[1::2]
    total = np.concatenate(([0], np.cumsum(data, dtype=np.int64)))
    look = (total[ends] - total[begins]) * 65_536 + (ends - begins)
    line = np.searchsorted(starts, begins, side="right") - 1
    same = np.flatnonzero((look[1:] == look[:-1]) & (line[1:] == line[:-1])) + 1
    return np.bincount(line[same], minlength=len(starts))


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts, each line's length in bytes, and the number of lines per text.

    A null or empty text is one empty line.
    """
    texts = [t or "" for t in texts]
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    kinds = KINDS[data]
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], axis=1).astype(float)
    size = (ends - starts).astype(float)
    letters, solid = counts[:, LOWER] + counts[:, UPPER], size + 1 - counts[:, SPACE]
    some = np.maximum(solid, 1)
    capitals = counts[:, UPPER] / np.maximum(letters, 1)
    signs, digits = counts[:, SYMBOL] / some, counts[:, DIGIT] / some
    word = solid / counts[:, SPACE]  # the line feed counts as a space, so there is always one
    again = np.minimum(_repeated_words(data, kinds, starts) * word / some, 1)
    own = np.stack([again, np.minimum(again * 5, 1), capitals, np.minimum(capitals * 3, 1), signs, np.minimum(signs * 10, 1), digits, np.minimum(digits * 5, 1),
                    counts[:, POINT] / some, np.minimum(word, 30) / 30, np.log1p(size) / 8, size == 0], axis=1)
    lines = np.array([t.count("\n") + 1 for t in texts], np.int64)
    first = np.zeros(len(own), bool)
    first[np.cumsum(lines)[:-1]] = True
    first[:1] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.column_stack([np.ones(len(own)), first, last, own, before, after]).astype(np.float32), size + 1, lines


@dataclass(frozen=True)
class LineField:
    """``weights`` score a line as good against bad; ``steps[a, b]`` score label b after label a (0 bad, 1 good)."""

    weights: np.ndarray
    steps: np.ndarray


def marginals(field: LineField, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbouring labels.

    All texts advance together, line by line, the longest first, so that the running ones stand in front.
    """
    score = np.clip(features @ field.weights, -30, 30)
    good = 1 / (1 + np.exp(-score))
    local = np.stack([1 - good, good], axis=1)
    step = np.exp(field.steps - field.steps.max())
    order = np.argsort(-lines, kind="stable")
    starts = (np.cumsum(lines) - lines)[order]
    running = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")  # texts with more than t lines
    forward, pairs = np.empty_like(local), np.zeros((2, 2))
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    result, backward = np.empty(len(local)), np.ones((len(lines), 2))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        both = forward[at] * backward[:n]
        result[at] = both[:, 1] / both.sum(axis=1)
        if t:
            ahead = local[at] * backward[:n]
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            earlier = ahead @ step.T
            backward[:n] = earlier / earlier.sum(axis=1, keepdims=True)
    return result, pairs


def fit_field(features: np.ndarray, lines: np.ndarray, good: np.ndarray, rounds: int = 500, rate: float = 0.3,
              decay: float = 1e-5) -> LineField:
    """Maximum conditional likelihood by gradient steps; ``good`` is the label of each text's lines."""
    label = np.repeat(good.astype(float), lines)
    kept = lines - 1
    seen = np.array([[kept[~good].sum(), 0], [0, kept[good].sum()]], float)
    params = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for n in range(1, rounds + 1):
        field = LineField(params[:-4], params[-4:].reshape(2, 2))
        chance, pairs = marginals(field, features, lines)
        slope = np.concatenate([features.T @ (label - chance), (seen - pairs).ravel()]) / len(label) - decay * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return LineField(params[:-4], params[-4:].reshape(2, 2))


def document_scores(field: LineField, texts: list[str | None]) -> np.ndarray:
    """Length-weighted mean probability of good lines, for each whole text."""
    scores, start = [], 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end] or "") <= CHUNK_CHARS):
            chars += len(texts[end] or "")
            end += 1
        features, size, lines = line_features(texts[start:end])
        chance, _ = marginals(field, features, lines)
        at = np.cumsum(lines) - lines
        scores.append(np.add.reduceat(chance * size, at) / np.add.reduceat(size, at))
        start = end
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> LineField:
    """Fit the field on up to ``documents`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left out), ``docs`` has
    ``doc_id`` and ``text``. Lines inherit their document's label. The bound keeps the sample small
    enough to fit on the driver; line features are computed where the texts are. Without labelled
    documents of both kinds nothing tells good from bad, and the field gives every text a score of 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))

    def measure(batches):
        for batch in batches:
            features, _, lines = line_features(batch.column("text").to_pylist())
            at = np.cumsum(lines) - lines
            data = [features[a:a + n].tobytes() for a, n in zip(at, lines)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(data, pa.binary())], ["quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(measure, "quality int, features binary").collect()
    rows.sort(key=lambda r: (r.features, r.quality))  # the order of arrival must not change the fit
    good = np.array([r.quality == 1 for r in rows], bool)
    width = line_features([""])[0].shape[1]
    if not good.any() or good.all():
        return LineField(np.zeros(width), np.zeros((2, 2)))
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows]
    return fit_field(np.concatenate(parts), np.array([len(p) for p in parts]), good)


def quality_score(field: LineField, text: str | Column = "text") -> Column:
    """Quality of a whole text between 0 and 1; a null or empty text is judged as one empty line."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(document_scores(field, texts.to_pylist()), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids, chosen by checksum, is held out of training."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    field = train_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(field).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
