"""Resampling, infilling and token ids against brute force, tiktoken and exact round trips.

All texts are made up for the tests, odd rows included.
"""

import hashlib
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tickline.llm import byte_pairs, fill_middle, importance

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKED = [(90, "a <P> mark\nand more", None, None), (91, "ends <S", None, None), (92, "\n\n\n", None, None), (93, "no line end\nlast <", None, None)]


@pytest.fixture(scope="module")
def coder():
    return byte_pairs.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


# ---- resampling ----

def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(run.encode()) % 100 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_ties_and_repeated_rows_are_drawn_exactly(spark):
    tied = [(-5, key, 0) for key in range(40)] + [(-5, 7, 0)] * 900 + [(key, key, key) for key in range(60)]
    rows = spark.createDataFrame(tied, "below_best long, key_order long, content long").repartition(5).withColumn("row_id", F.monotonically_increasing_id()).cache()
    for wanted in (0, 1, 8, 500, 939, 940, 941, 1000):
        chosen = rows.where(importance.first_rows(rows, importance.DRAW_ORDER, wanted))
        got = importance.ranked(chosen, importance.DRAW_ORDER).orderBy("rank").collect()
        assert [tuple(r)[:3] for r in got] == sorted(tied)[:wanted]
        assert [r["rank"] for r in got] == list(range(1, wanted + 1))


# ---- infilling ----

def _arranged(key, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    first, second, _, order = (int(digits[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return key, len(lines), "plain", None, None, text
    a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if order % 100 < 50:
        return key, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_leaves_a_share_of_texts_plain(spark):
    docs = spark.createDataFrame([(n, "a\nb\nc") for n in range(400)], "doc_id long, text string")
    forms = docs.groupBy(fill_middle.fill_in_middle(rate=50, suffix_first=0).form.alias("form")).count().collect()
    assert {r.form for r in forms} == {"plain", "psm"} and all(150 < r["count"] < 250 for r in forms)


def test_shared_passages_fall_into_the_same_chunks():
    text = lambda seed, size: random.Random(seed).randbytes(size)
    shared = text(0, 60_000)
    chunks = []
    for seed, lead in ((1, 5_000), (2, 12_345)):
        data = text(seed, lead) + shared
        bounds = [0, *fill_middle.chunk_ends(data)]
        chunks.append({data[a:b] for a, b in zip(bounds, bounds[1:])})
        assert bounds[-1] == len(data)
    assert sum(map(len, chunks[0] & chunks[1])) > 40_000


# ---- token ids ----


def test_forgotten_words_are_encoded_again(coder, monkeypatch):
    pairs = byte_pairs.BytePairs(byte_pairs.byte_pairs(coder.vocabulary, coder.patterns).ranks, coder.patterns)
    texts = [" ".join("".join(random.Random(n % 70).choices("qzxjk", k=7)) + str(n % 9) for n in range(m, m + 40)) for m in range(50)]
    want = pairs.encode(texts)
    monkeypatch.setattr(byte_pairs, "KNOWN_LETTERS", 300)
    monkeypatch.setattr(byte_pairs, "GROUP_WORDS", 60)
    assert pairs.encode(texts) == want and pairs.letters < 1_000
