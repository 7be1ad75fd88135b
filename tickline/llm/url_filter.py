"""URL filter: pattern rules found through their rarest literal token.

A rule is written ``host/path``: it fits the host and all its subdomains when the URL's path starts
with the rule's path. A leading or inner ``*`` stands for any run of characters, so ``*casino*/``
fits every host with "casino" in its name. Each rule is filed under one literal token that every
URL it fits must contain: the one that fewest rules share. A URL looks its own tokens up, and only
the rules found that way run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.frames import extended, without

TOKEN = re.compile(r"[0-9A-Za-z]+")

# Longest fitting rule decides.
SITE_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

# Host-name words of unwanted sites; they decide where no site rule fits.
TOPIC_RULES = tuple(
    (pattern, "block")
    for word in ("casino", "poker", "slots", "bets", "betting", "pills", "viagra", "pharmacy", "porn", "xxx", "adult",
                 "escort", "spam", "warez", "ads", "adserver", "tracker", "clickbait")
    for pattern in (f"{word}.*/", f"{word}-*/", f"*-{word}.*/", f"*-{word}-*/")
)


@dataclass(frozen=True)
class Rule:
    text: str
    verdict: str
    token: str
    regex: re.Pattern


def _literal_tokens(pattern: str) -> list[str]:
    """Tokens that stand whole in every URL the pattern fits: those not cut by a ``*`` or the open end."""
    found = []
    for m in TOKEN.finditer(pattern):
        before = pattern[m.start() - 1] if m.start() else "."  # a host starts after a dot or at the front
        after = pattern[m.end()] if m.end() < len(pattern) else "*"
        if "*" not in (before, after):
            found.append(m.group())
    return found


def compile_rules(rules: Sequence[tuple[str, str]]) -> dict[str, list[Rule]]:
    """Rules by their rarest literal token; rules with none are filed under ``""`` and always run."""
    tokens = [set(_literal_tokens(text)) for text, _ in rules]
    shared = Counter(t for own in tokens for t in own)
    index: dict[str, list[Rule]] = defaultdict(list)
    for (text, verdict), own in zip(rules, tokens, strict=True):
        if verdict not in ("allow", "block"):
            raise ValueError(f"rule {text!r}: verdict must be allow or block, not {verdict!r}")
        if "/" not in text:
            raise ValueError(f"rule {text!r}: a rule needs a host and a path, like example.org/")
        token = min(own, key=lambda t: (shared[t], -len(t), t), default="")
        body = ".*".join(re.escape(part) for part in text.split("*"))
        index[token].append(Rule(text, verdict, token, re.compile(rf"(?:[^/]*\.)?{body}", re.DOTALL)))
    return dict(index)


def find_rule(index: dict[str, list[Rule]], address: str) -> Rule | None:
    """The longest rule that fits ``host + path``; the smaller text wins between equally long ones."""
    best = None
    for token in {"", *TOKEN.findall(address)}:
        for rule in index.get(token, ()):
            if (best is None or (-len(rule.text), rule.text) < (-len(best.text), best.text)) and rule.regex.match(address):
                best = rule
    return best


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[tuple[str, str]] = SITE_RULES,
    fallback: Sequence[tuple[str, str]] = TOPIC_RULES,
) -> DataFrame:
    """Judge every row's URL: all input columns but ``host path rule verdict``, then those four.

    ``rules`` decide first and are named in ``rule``; where none fits, ``rule`` is null and a fitting
    ``fallback`` rule gives the verdict, else the URL is allowed. ``host`` is what stands between the
    first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case; ``path`` runs on
    to ``?``, ``#`` or the end. A null URL or one without ``://`` has both empty and is allowed.
    Repeated rows are each judged; input columns named like an output column are replaced.
    The rule lists are part of the program, so their size does not depend on the data; rows are
    judged where they are read, without a shuffle.
    """
    kept = without(pages, ("host", "path", "rule", "verdict")).columns
    after = F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    frame = pages.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(lowered, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    first, second = compile_rules(rules), compile_rules(fallback)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, verdicts = [], []
            for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                rule = find_rule(first, h + p)
                deciding = rule or find_rule(second, h + p)
                named.append(rule.text if rule else None)
                verdicts.append(deciding.verdict if deciding else "allow")
            arrays = [*batch.columns, pa.array(named, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "rule", "verdict"])

    return frame.mapInArrow(judge, extended(frame, {"rule": "string", "verdict": "string"}))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site and topic rules for every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
