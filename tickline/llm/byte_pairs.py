"""Byte-level BPE: texts to token ids and back, by a public vocabulary of ranked byte strings.

A text is split into words, and in each word the neighbouring pair of lowest rank is joined until no
pair has a rank. Pairs wait in one bucket per rank, and a bitmap over bitmaps finds the lowest rank in
use. Words are linked lists, so a join touches only its neighbours, and a word of a million letters
costs little more per letter than a short one. Pairs that a join has changed stay in their bucket and
are skipped when their turn comes.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_LETTERS = 3_000_000
GROUP_WORDS = 200_000


def split_pattern(last: int = 0x10FFFF) -> str:
    r"""The vocabularies' split pattern, with the characters of each class up to ``last`` written out.

    It is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Which characters are
    letters, digits or spaces depends on the Unicode version, so tiktoken is asked.
    """
    every = "".join(map(chr, [*range(min(last + 1, 0xD800)), *range(0xE000, last + 1)]))
    single = {bytes([value]): value for value in range(256)}

    def members(kind: str) -> str:
        splitter = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks=single, special_tokens={})
        codes = np.array(sorted(map(ord, splitter.decode(splitter.encode_ordinary(every)))))
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    letter, digit, space = members(r"\p{L}+"), members(r"\p{N}+"), members(r"\s+")
    return (rf"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


class KnownWords(dict):
    """Packed ids by word. A word that is new here and was not known ``earlier`` gets an empty place, noted in ``new``."""

    def __init__(self, earlier: dict[str, bytes]):
        super().__init__()
        self.earlier = earlier
        self.new: list[tuple[str, bytearray]] = []

    def __missing__(self, word: str) -> bytes | bytearray:
        found = self.earlier.get(word)
        if found is None:
            found = bytearray()
            self.new.append((word, found))
        self[word] = found
        return found


class BytePairs:
    """Encoder and decoder of one vocabulary; ids are packed as little-endian unsigned 32-bit numbers.

    ``patterns`` are the split pattern for texts without characters beyond U+FFFF, which is fast, and for any
    text. Words are remembered: recent ones of up to ``KNOWN_LETTERS`` in all, and as many from before those.
    """

    def __init__(self, ranks: dict[bytes, int], patterns: tuple[str, str]):
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # The byte FF stands between words: no UTF-8 text has it, so tokens that join it with others can go.
        self.ranks = {token: rank for token, rank in ranks.items() if len(token) == 1 or b"\xff" not in token}
        self.one = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        self.two = np.full(1 << 16, -1, np.int64)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.two[token[0] << 8 | token[1]] = rank
        self.known = KnownWords({})
        self.letters = 0
        self.plain, self.full = map(re.compile, patterns)
        self.beyond = re.compile("[\U00010000-\U0010ffff]")

    def join_pairs(self, text: bytes) -> np.ndarray:
        """Ids of words with FF between them: the pair of lowest rank is joined first, of equal ones the leftmost."""
        rank_of, end = self.ranks.get, len(text)
        codes = np.frombuffer(text, np.uint8)
        first = np.append(self.two[codes[:-1].astype(np.int64) << 8 | codes[1:]], -1)
        token = array("q", self.one[codes].tobytes())  # at the place where it starts
        pair = array("q", first.tobytes())  # rank of a token joined with the next one
        after, before = array("q", range(1, end + 1)), array("q", range(-1, end))
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
        in_use, starts = np.unique(first[order], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(in_use.tolist(), np.split(order, starts[1:]))}
        used = [0] * (len(self.tokens) // 256 + 1)  # a bit for every rank with places
        top = 0  # a bit for every number in ``used`` that is not 0
        for rank in places:
            used[rank >> 8] |= 1 << (rank & 255)
            top |= 1 << (rank >> 8)
        while top:
            block = (top & -top).bit_length() - 1
            rank = block << 8 | (used[block] & -used[block]).bit_length() - 1
            waiting, lowest = places[rank], True
            while waiting and lowest:
                place = heappop(waiting)
                if pair[place] != rank:
                    continue  # one of the two tokens has been joined with another neighbour since
                joined = after[place]
                token[place], token[joined], pair[joined] = rank, -1, -1
                after[place] = second = after[joined]
                before[second] = place
                for left, right in ((before[place], place), (place, second)):
                    new = rank_of(text[left:after[right]], -1) if left >= 0 and right < end else -1
                    pair[left] = new  # left of the first place comes the last one, which never has a pair
                    if new < 0:
                        continue
                    if new in places:
                        heappush(places[new], left)
                    else:
                        places[new] = [left]
                        used[new >> 8] |= 1 << (new & 255)
                        top |= 1 << (new >> 8)
                    lowest &= new > rank
            if not waiting:
                del places[rank]
                used[block] ^= 1 << (rank & 255)
                if not used[block]:
                    top ^= 1 << block
        ids = np.frombuffer(token, np.int64)
        return ids[ids >= 0]

    def learn(self) -> None:
        """Find the ids of all new words, and fill the places that wait for them."""
        new, self.known.new = self.known.new, []
        if not new:
            return
        raw = [word.encode() for word, _ in new]
        ids = self.join_pairs(b"\xff".join(raw))
        ends = np.append(np.flatnonzero(ids == self.ranks[b"\xff"]), len(ids)).tolist()
        packed, start = ids.astype("<u4").tobytes(), 0
        for (word, place), token, end in zip(new, raw, ends):
            whole = self.ranks.get(token)
            self.known[word] = found = packed[4 * start:4 * end] if whole is None else whole.to_bytes(4, "little")
            place[:] = found
            start = end + 1
        self.letters += sum(map(len, raw))
        if self.letters > KNOWN_LETTERS:
            self.known, self.letters = KnownWords(dict(self.known)), 0

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of a bounded size."""
        pattern = self.plain if text.isascii() or not self.beyond.search(text) else self.full
        if len(text) <= GROUP_WORDS:
            yield pattern.findall(text)
        else:
            found = (m[0] for m in pattern.finditer(text))
            while part := list(islice(found, GROUP_WORDS)):
                yield part

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text. Groups of short texts, or of a long one's words, are looked up together."""
        packed: list[list[bytes]] = []
        group, size = [], 0

        def finish() -> None:
            self.learn()
            for own, ids in group:
                own.append(b"".join(ids))
            group.clear()

        for text in texts:
            packed.append([])
            for words in self.words(text):
                group.append((packed[-1], list(map(self.known.__getitem__, words))))
                size += len(words)
                if size >= GROUP_WORDS:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in packed]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(vocabulary: bytes, patterns: tuple[str, str]) -> BytePairs:
    """The coder for a rank file's content; each worker process builds it once."""
    lines = map(bytes.split, vocabulary.splitlines())
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in lines}, patterns)


class Tokenizer:
    """Columns that encode and decode with the vocabulary in the rank file at ``path``.

    The session's own process reads the file, under a megabyte, and sends its content along with the tasks.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.vocabulary = file.read()
        self.patterns = split_pattern(0xFFFF), split_pattern()

    def encode(self, text: str | Column = "text") -> Column:
        """Token ids of a whole text as packed little-endian unsigned 32-bit numbers.

        Null and empty texts have none. Strings that look like special tokens are ordinary text.
        """
        vocabulary, patterns = self.vocabulary, self.patterns

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            coder = byte_pairs(vocabulary, patterns)
            return pa.array(coder.encode(text.as_py() or "" for text in texts), pa.binary())

        return encoded(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that packed token ids stand for; null ids stand for none, and unknown ids are an error."""
        vocabulary, patterns = self.vocabulary, self.patterns

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            coder = byte_pairs(vocabulary, patterns)
            return pa.array((coder.decode(row.as_py() or b"") for row in rows), pa.binary())

        return decoded(ids)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to.

    ``vocabulary`` is a rank file; by default the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    coder = Tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", coder.encode("text").alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(coder.decode("ids"), 256).alias("decoded_sha256"))
