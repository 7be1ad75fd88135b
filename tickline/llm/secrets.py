"""Secret scan: candidates are found by pattern, and a random forest throws out the false alarms.

Candidates are key-like strings, strings that begin like issued keys, and whatever is assigned to a credential word.

The forest sees a candidate's length, how often its characters change kind, how much of it is made
of dictionary words, whether it stands in a path or URL, and the words beside it. It learns from
labelled findings; each tree is grown by its own task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.secret_examples import labelled_findings

TREES, DEPTH, THRESHOLD = 30, 10, 0.5

# A run of at least 12 key characters with a digit in it, and the padding of an encoded one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
# How issued keys of well-known services begin.
ISSUED = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "pk_live_", "xoxb-", "xoxp-", "AIza", "glpat-")
ISSUED_KEY = re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(ISSUED)})[A-Za-z0-9_-]+")
NEAR = 48

# Words beside a string that say it is a credential, and words that say it is something else.
GIVEAWAYS = ("token", "secret", "password", "passwd", "pwd", "key", "auth", "bearer", "credential", "login", "private", "access")
HARMLESS = ("commit", "sha", "checksum", "digest", "uuid", "revision", "etag", "version", "order", "number", "call", "phone", "isbn",
            "image", "class", "id")
DICTIONARY = ("about", "after", "button", "cache", "center", "class", "color", "config", "content", "data", "default", "error", "event",
              "field", "file", "first", "footer", "form", "group", "header", "home", "image", "index", "info", "input", "item", "label",
              "last", "layout", "left", "level", "line", "link", "list", "main", "menu", "message", "model", "module", "name", "news",
              "next", "node", "north", "number", "object", "option", "order", "page", "panel", "path", "post", "product", "query",
              "release", "render", "report", "request", "response", "result", "right", "section", "server", "service", "session", "site",
              "size", "source", "state", "status", "string", "style", "summer", "system", "table", "test", "text", "time", "title",
              "type", "update", "user", "value", "version", "view", "widget", "window", "world", "year")

# A name with such a word in it, what assigns to it, and the value: all between quotes, or up to a space, the next field or a tag.
NAMED = re.compile(rf"""(?i:{'|'.join(GIVEAWAYS)})[\w-]{{0,40}}["'\])]{{0,3}}\s{{0,3}}\Z""")
ASSIGNS = re.compile(r"[=:]{1,3}>?\s{0,3}(?:(?:Bearer|Basic)\s+)?")
QUOTED = re.compile(r""""(?:[^"\\\n]|\\.)+"|'(?:[^'\\\n]|\\.)+'""")
BARE = re.compile(r"""(?:(?![&,;]["']?\w{1,40}["']?[=:]|</?[A-Za-z])\S)*""")
BRACKETS = {")": "(", "]": "[", "}": "{", ">": "<"}

WORDS_BESIDE = re.compile(r"[A-Za-z]+")
DICTIONARY_WORD = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))

SPANS = "array<struct<start:int,end:int,score:double>>"


def assignments(text: str) -> Iterator[tuple[int, int]]:
    """Where each assignment to a credential word begins (0 if its name is too long to tell), and where its value does."""
    for m in ASSIGNS.finditer(text):
        left = max(0, m.start() - 60)
        if word := NAMED.search(text, left, m.start()):
            name = word.start()
            while name > left and (text[name - 1].isalnum() or text[name - 1] in "_-"):
                name -= 1
            yield name if name > left else 0, m.end()


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Places of all values assigned to credential words.

    A value without quotes ends at a space, the next field or a tag, or where something parts it from the next assignment.
    Each run without spaces is scanned once, so the work stays in proportion to the text.
    """
    found = list(assignments(text))
    run_end = 0
    for (_, start), (name, _) in zip(found, [*found[1:], (len(text), 0)]):
        if quoted := QUOTED.match(text, start):
            yield start + 1, quoted.end() - 1
            continue
        start += text.startswith(('"', "'"), start)
        if start >= run_end:
            run_end = BARE.match(text, start).end()
        stop = name - 1 if start < name < run_end else run_end
        for _ in range(8):  # punctuation of the sentence or code around it is not part of it
            if stop > start and (text[stop - 1] in ".,;:\"'" or BRACKETS.get(text[stop - 1], "") not in text[start:stop]):
                stop -= 1
        if stop > start:
            yield start, stop


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of all strings that may be secrets, in order; they may overlap."""
    found = {m.span() for pattern in (CANDIDATE, ISSUED_KEY) for m in pattern.finditer(text)}
    return sorted(found.union(assigned_values(text)))


def candidate_features(text: str, start: int, end: int) -> list[float]:
    value = text[start:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in value]
    share, size = Counter(kinds), len(value)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    before = {w.lower() for w in WORDS_BESIDE.findall(text[max(0, start - NEAR):start])[-3:]}
    after = {w.lower() for w in WORDS_BESIDE.findall(text[end:end + NEAR])[:2]}
    covered = sum(len(w) for w in DICTIONARY_WORD.findall(value.lower()))
    left = text[max(0, start - NEAR):start].rpartition(" ")[2]
    return [
        size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size, covered / size, entropy,
        share["d"] / size, share["u"] / size, share["l"] / size, share["s"] / size,
        float("/" in left or "://" in left), float(text[start - 1:start] in ("=", ":", '"', "'")),
        float(any(w in part for part in before for w in GIVEAWAYS)), float(bool(before & set(HARMLESS))),
        float(any(w in part for part in after for w in GIVEAWAYS)), float(set(value.lower()) <= set("0123456789abcdef")),
        float(value.startswith(ISSUED)), float((value[0] in "$<{[(%") + (value[-1] in ")]}>%")), float(" " in value),
    ]


def grow_tree(features: np.ndarray, labels: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> list[tuple[int, float, int, int, float]]:
    """One tree on a bootstrap sample, as nodes (feature, threshold, left, right, share of secrets); a leaf has feature -1."""
    nodes: list[tuple[int, float, int, int, float]] = []

    def best_split(rows: np.ndarray) -> tuple[float, int, float]:
        best = (math.inf, -1, 0.0)
        for f in rng.choice(features.shape[1], max(1, math.isqrt(features.shape[1]) + 1), replace=False):
            order = np.argsort(features[rows, f], kind="stable")
            value, hits = features[rows[order], f], np.cumsum(labels[rows[order]])
            cut = np.flatnonzero(value[1:] > value[:-1])
            if len(cut):
                n, total, all_hits = cut + 1, len(rows), hits[-1]
                left, right = hits[cut], all_hits - hits[cut]
                impurity = left * (n - left) / n + right * (total - n - right) / (total - n)
                k = int(np.argmin(impurity))
                best = min(best, (float(impurity[k]), int(f), float(value[cut[k]] + value[cut[k] + 1]) / 2))
        return best

    def grow(rows: np.ndarray, left: int) -> int:
        at, share = len(nodes), float(labels[rows].mean())
        nodes.append((-1, 0.0, -1, -1, share))
        if left and 0 < share < 1 and len(rows) >= 4:
            _, feature, threshold = best_split(rows)
            if feature >= 0:
                low = features[rows, feature] <= threshold
                nodes[at] = (feature, threshold, grow(rows[low], left - 1), grow(rows[~low], left - 1), share)
        return at

    grow(rng.integers(0, len(labels), len(labels)), depth)
    return nodes


def train_forest(spark: SparkSession, findings: list[tuple[str, int, int, bool]], trees: int = TREES) -> list[np.ndarray]:
    """A forest from labelled findings (text, start, end, secret); tasks grow the trees, which are small."""
    features = np.array([candidate_features(text, start, end) for text, start, end, _ in findings])
    labels = np.array([secret for *_, secret in findings], float)

    def grow(batches):
        for batch in batches:
            for seed in batch["id"]:
                nodes = grow_tree(features, labels, np.random.default_rng(int(seed)))
                yield pd.DataFrame({"seed": [int(seed)], "nodes": [np.array(nodes).tobytes()]})

    rows = spark.range(trees).mapInPandas(grow, "seed bigint, nodes binary").collect()
    return [np.frombuffer(r.nodes).reshape(-1, 5) for r in sorted(rows, key=lambda r: r.seed)]


def secret_chance(forest: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    """Mean share of secrets in the leaves that each row of ``features`` reaches."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for nodes in forest:
        at = np.zeros(len(features), int)
        while (inner := nodes[at, 0] >= 0).any():
            here = nodes[at]
            low = features[rows, here[:, 0].astype(int)] <= here[:, 1]
            at = np.where(inner, np.where(low, here[:, 2], here[:, 3]).astype(int), at)
        total += nodes[at, 4]
    return total / len(forest)


def find_secrets(forest: list[np.ndarray], texts: list[str | None], threshold: float = THRESHOLD) -> list[list[tuple[int, int, float]]]:
    """Spans (start, end, score) of the secrets in each whole text, in order; none in a null or empty one.

    Secrets that overlap are one span with the highest of their scores.
    """
    places = [(n, start, end) for n, text in enumerate(texts) if text for start, end in candidates(text)]
    found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    if places:
        scores = secret_chance(forest, np.array([candidate_features(texts[n], start, end) for n, start, end in places]))
        for (n, start, end), score in zip(places, scores.tolist()):
            if score >= threshold:
                if found[n] and start < found[n][-1][1]:
                    first, last, best = found[n].pop()
                    start, end, score = first, max(last, end), max(best, score)
                found[n].append((start, end, score))
    return found


def secret_spans(forest: list[np.ndarray], text: str | Column = "text", threshold: float = THRESHOLD) -> Column:
    """Character spans of secrets with their scores; an empty list for a clean, null or empty text."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        found = find_secrets(forest, texts.to_pylist(), threshold)
        return pa.array([[dict(start=s, end=e, score=p) for s, e, p in own] for own in found], kind)

    return spans(text)


def redact(forest: list[np.ndarray], text: str | Column = "text", mask: str = "[SECRET]", threshold: float = THRESHOLD) -> Column:
    """The text with ``mask`` in place of every secret; clean, null and empty texts stay as they are."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        result = texts.to_pylist()
        for n, own in enumerate(find_secrets(forest, result, threshold)):
            for start, end, _ in reversed(own):
                result[n] = f"{result[n][:start]}{mask}{result[n][end:]}"
        return pa.array(result, pa.string())

    return masked(text)


def default_forest(spark: SparkSession) -> list[np.ndarray]:
    return train_forest(spark, labelled_findings())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with the forest's score of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(default_forest(spark)).alias("secrets"))
    return found.select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), "secrets")
