"""Main text of web pages: a recurrent network reads a page's blocks in order and labels each.

A page is a sequence of text blocks. Each is described by its path of tags with their class and id words,
and by hashed words of its text. A bidirectional LSTM reads the sequence both ways, so the label of
a block depends on the whole page. The network is small, written in NumPy and trained on made-up pages.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.sample_pages import labelled_page

PATH_WIDTH, WORD_WIDTH, HIDDEN = 128, 32, 16
INPUTS = PATH_WIDTH + WORD_WIDTH + 4
PADDED_BLOCKS = 40_000

# A head is not hidden as a whole: its end may be left out, and what may stand in it is hidden by itself or has no text.
# Of a formula, annotations only repeat what is shown.
HIDDEN_TAGS = frozenset(("script", "style", "title", "noscript", "template", "svg", "iframe", "object", "annotation", "annotation-xml", "select",
                         "textarea"))
BLOCK_TAGS = frozenset(("address", "article", "aside", "blockquote", "body", "button", "center", "dd", "details", "dialog", "div", "dl", "dt",
                        "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
                        "label", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
                        "tfoot", "th", "thead", "tr", "ul", "caption"))
VOID_TAGS = frozenset(("hr",))
# A start tag that ends an open element of the same kind, as the end tags may be left out.
IMPLIED_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
LIMITS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
NAME_WORDS = re.compile(r"[a-z]+")


# What a page ends with when its last tag is not finished.
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?]")


@lru_cache(maxsize=100_000)
def _slot(word: str, width: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % width


class BlockReader(HTMLParser):
    """Collects (path, text, share of link characters) of every non-empty text block of a page.

    A path is a bit set of the hashed tags and names around a block. Each element adds its own to those of its parent, so
    deep nesting costs no more than flat pages.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, float]] = []
        self.open: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = {tag: [] for tag in BLOCK_TAGS}
        self.text: list[str] = []
        self.linked = self.links = self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def innermost(self, names: tuple[str, ...]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def open_element(self, tag: str, parts: list[str]) -> None:
        path = self.open[-1][1] if self.open else 0
        for part in parts:
            path |= 1 << _slot(part, PATH_WIDTH)
        self.places[tag].append(len(self.open))
        self.open.append((tag, path))

    def close_element(self, names: tuple[str, ...], limits: tuple[str, ...] = ()) -> None:
        place = self.innermost(names)
        if place >= 0 and place >= self.innermost(limits):
            while len(self.open) > place:
                self.places[self.open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        elif tag in BLOCK_TAGS:
            if tag == "body":
                self.hidden = 0
            self.flush()
            self.close_element(IMPLIED_ENDS.get(tag, ("p",)), LIMITS.get(tag, ("td", "th", "button")))
            if tag not in VOID_TAGS:
                names = [f"{tag}.{w}" for k, v in attrs if k in ("class", "id", "role") and v for w in NAME_WORDS.findall(v.lower())]
                self.open_element(tag, [tag, *names, *(f".{n.partition('.')[2]}" for n in names)])
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden = max(0, self.hidden - 1)
        elif tag in BLOCK_TAGS:
            self.flush()
            self.close_element((tag,))
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * bool(self.links)


def page_blocks(html: str | None) -> list[tuple[int, str, float]]:
    """Text blocks of a page in order. A tag that the page ends in the middle of is dropped with all after it."""
    html = html or ""
    end = html.rfind(">") + 1
    reader = BlockReader()
    reader.feed(html[:end] + UNFINISHED_TAG.split(html[end:], maxsplit=1)[0])
    reader.close()
    reader.flush()
    return reader.blocks


def block_inputs(blocks: list[tuple[int, str, float]]) -> np.ndarray:
    result = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text, linked) in zip(result, blocks):
        row[:PATH_WIDTH] = np.unpackbits(np.frombuffer(path.to_bytes(PATH_WIDTH // 8, "little"), np.uint8), bitorder="little")
        words = text.lower().split()
        for word in words:
            row[PATH_WIDTH + zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_WIDTH] += 1 / len(words)
        row[-4:] = linked, min(1, len(words) / 50), math.log1p(len(text)) / 8, text[-1] in ".!?"
    return result


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    net = {"out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        net[f"{way}_in"] = rng.normal(0, 0.15, (INPUTS, 4 * HIDDEN))
        net[f"{way}_state"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        net[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
    return net


def run_lstm(net: dict[str, np.ndarray], way: str, inputs: np.ndarray, training: bool = False) -> tuple[np.ndarray, list]:
    """States for inputs (time, page, feature), and in training what the gradient needs."""
    given = inputs @ net[f"{way}_in"] + net[f"{way}_bias"]
    state = cell = np.zeros((inputs.shape[1], HIDDEN))
    states, kept = np.empty((*inputs.shape[:2], HIDDEN)), []
    for t in range(len(inputs)):
        gates = given[t] + state @ net[f"{way}_state"]
        enter, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = (state, cell), keep * cell + enter * new
        if training:
            kept.append((*before, enter, keep, show, new, cell))
        states[t] = state = show * np.tanh(cell)
    return states, kept


def lstm_gradient(net: dict[str, np.ndarray], way: str, inputs: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction's weights from the slope at each of its states."""
    to_state, to_cell = np.zeros(slope.shape[1:]), np.zeros(slope.shape[1:])
    gates, states = np.empty((*slope.shape[:2], 4 * HIDDEN)), np.empty_like(slope)
    for t in range(len(kept) - 1, -1, -1):
        state, cell, enter, keep, show, new, now = kept[t]
        shown, total = np.tanh(now), slope[t] + to_state
        to_cell = to_cell + total * show * (1 - shown**2)
        gates[t] = np.concatenate([to_cell * new * enter * (1 - enter), to_cell * cell * keep * (1 - keep),
                                   total * shown * show * (1 - show), to_cell * enter * (1 - new**2)], axis=1)
        states[t], to_state, to_cell = state, gates[t] @ net[f"{way}_state"].T, to_cell * keep
    flat = gates.reshape(-1, 4 * HIDDEN)
    return {f"{way}_in": inputs.reshape(-1, INPUTS).T @ flat, f"{way}_state": states.reshape(-1, HIDDEN).T @ flat, f"{way}_bias": flat.sum(axis=0)}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side as (time, page, feature), the order that turns each around, and which places are real."""
    longest, lengths = max(map(len, pages)), np.array([len(p) for p in pages])
    inputs = np.zeros((longest, len(pages), INPUTS), np.float32)
    for n, page in enumerate(pages):
        inputs[:len(page), n] = page
    time = np.arange(longest)[:, None]
    real = time < lengths
    return inputs, np.where(real, lengths - 1 - time, time), real


def _read_both_ways(net: dict[str, np.ndarray], inputs: np.ndarray, turned: np.ndarray,
                    training: bool = False) -> tuple[np.ndarray, tuple]:
    pages = np.arange(inputs.shape[1])
    ahead, kept = run_lstm(net, "ahead", inputs, training)
    back, kept_back = run_lstm(net, "back", inputs[turned, pages], training)
    states = np.concatenate([ahead, back[turned, pages]], axis=2)
    return states, (kept, kept_back)


def train_network(pages: int = 4_000, batch: int = 32, rate: float = 0.01, seed: int = 3) -> dict[str, np.ndarray]:
    """Train on ``pages`` made-up pages, each seen once."""
    made, rng = random.Random(seed), np.random.default_rng(seed)
    net = new_network(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, pages // batch + 1):
        drawn = [labelled_page(made) for _ in range(batch)]
        inputs, turned, real = _padded([block_inputs(page_blocks(html)) for html, _ in drawn])
        wanted = np.zeros(real.shape)
        for n, (_, labels) in enumerate(drawn):
            wanted[:len(labels), n] = labels
        states, (kept, kept_back) = _read_both_ways(net, inputs, turned, training=True)
        slope = np.where(real, _sigmoid(states @ net["out"] + net["bias"]) - wanted, 0) / real.sum()
        at_states, columns = slope[..., None] * net["out"], np.arange(batch)
        grads = {"out": np.einsum("tn,tnh->h", slope, states), "bias": slope.sum(keepdims=True).ravel()}
        grads |= lstm_gradient(net, "ahead", inputs, kept, at_states[..., :HIDDEN])
        grads |= lstm_gradient(net, "back", inputs[turned, columns], kept_back, at_states[turned, columns, HIDDEN:])
        for k, g in grads.items():
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
            net[k] = net[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def main_texts(net: dict[str, np.ndarray], pages: list[str | None]) -> list[str]:
    """Article text of each page: the blocks labelled as article, one per line; empty if there are none."""
    blocks = [page_blocks(html) for html in pages]
    order = sorted((n for n, own in enumerate(blocks) if own), key=lambda n: len(blocks[n]))
    texts, start = [""] * len(pages), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and len(blocks[order[end]]) * (end + 1 - start) <= PADDED_BLOCKS // 8:
            end += 1
        chosen = order[start:end]
        inputs, turned, _ = _padded([block_inputs(blocks[n]) for n in chosen])
        states, _ = _read_both_ways(net, inputs, turned)
        good = states @ net["out"] + net["bias"] > 0
        for column, n in enumerate(chosen):
            texts[n] = "\n".join(text for (_, text, _), keep in zip(blocks[n], good[:, column]) if keep)
        start = end
    return texts


def main_text(net: dict[str, np.ndarray], html: str | Column = "html") -> Column:
    """Article text of a whole page; empty for a null or empty one.

    Time and memory grow with the length of a page, also where tags are left open or unfinished.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(main_texts(net, pages.to_pylist()), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every crawled page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return (pages.select("page_id", "url", main_text(train_network()).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
