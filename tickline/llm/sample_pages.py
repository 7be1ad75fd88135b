"""Made-up web pages whose blocks are labelled, for training the main-text extractor."""

from __future__ import annotations

import random

MAIN = ('<article>', '<main>', '<div class="content">', '<div class="post-body">', '<div id="main-content">', '<div class="entry-content">',
        '<div class="article-text">', '<section class="story">')
ADVERTS = ("ad", "ads", "advert", "banner", "promo", "sponsored")
NOTICES = ("notice", "cookie-notice", "alert", "consent", "popup")
SIDES = ('<aside>', '<div class="sidebar">', '<aside class="related">', '<div id="sidebar">')
TALK = ('<section class="comments">', '<div id="comments">', '<div class="comment-list">')
CUES = {"menu": ("home", "about", "contact", "login"), "ad": ("buy", "offer", "sale", "sponsored"), "notice": ("cookies", "accept", "privacy"),
        "talk": ("reply", "wrote", "thanks"), "foot": ("copyright", "rights", "reserved", "imprint"), "side": ("related", "popular", "latest")}


def _words(rng: random.Random, least: int, most: int, cues: tuple[str, ...] = ()) -> str:
    made = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéèöüñ", k=rng.randint(1, 10))) for _ in range(rng.randint(least, most))]
    if cues and rng.random() < 0.5:
        made.insert(0, rng.choice(cues))
    return " ".join(made).capitalize() + rng.choice((".", ".", "", "!"))


def labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """HTML of a page, and for each of its text blocks whether it belongs to the article."""
    parts: list[str] = ["<html><head><title>", _words(rng, 2, 8), "</title></head><body>"]
    labels: list[bool] = []

    def block(tag: str, text: str, good: bool) -> None:
        name = tag.split()[0]
        parts.append(f"<{tag}>{text}" + (f"</{name}>" if name != "p" or rng.random() < 0.9 else ""))
        labels.append(good)

    def aside(kind: str) -> None:
        if kind == "menu":
            opening = rng.choice(("<nav>", '<div class="menu">', '<ul class="navigation">', "<header><nav>"))
            parts.append(opening)
            for _ in range(rng.randint(2, 8)):
                block("li", f'<a href="/{_words(rng, 1, 1)}">{_words(rng, 1, 2, CUES["menu"])}</a>', False)
            close(opening)
        elif kind in ("ad", "notice"):
            name = rng.choice(ADVERTS if kind == "ad" else NOTICES)
            block(f'div {rng.choice(("class", "class", "id"))}="{name}"', _words(rng, 2, 25, CUES[kind]), False)
        elif kind == "form":
            parts.append("<form>")
            block("label", _words(rng, 1, 4), False)
            block("button", _words(rng, 1, 2), False)
            parts.append("</form>")
        elif kind in ("side", "talk"):
            opening = rng.choice(SIDES if kind == "side" else TALK)
            parts.append(opening)
            for _ in range(rng.randint(1, 5)):
                block(rng.choice(("p", "li", "h3", 'div class="comment"' if kind == "talk" else "div")), _words(rng, 1, 40, CUES[kind]), False)
            close(opening)
        elif kind == "head":
            block("header", _words(rng, 1, 8), False)
        else:
            block("footer", "&copy; " + _words(rng, 1, 20, CUES["foot"]), False)

    def close(opening: str) -> None:
        for tag in reversed(opening.replace("<", " ").split(">")[:-1]):
            parts.append(f"</{tag.split()[0]}>")

    for kind in ("menu", "head", "notice", "ad", "side"):
        if rng.random() < 0.5:
            aside(kind)
    opening = rng.choice(MAIN + MAIN[:1] * 4)
    parts.append(opening)
    if rng.random() < 0.8:
        block("h1", _words(rng, 1, 12), True)
    for _ in range(rng.randint(1, 14)):
        draw = rng.random()
        if draw < 0.08:
            aside(rng.choice(("ad", "side", "form", "notice")))
        block("h2" if draw > 0.93 else "li" if draw > 0.88 else "blockquote" if draw > 0.85 else "p",
              rng.choice(("", "", "<b>")) + _words(rng, 1, rng.choice((3, 20, 90))), True)
    if rng.random() < 0.15:
        aside("talk")
    close(opening)
    for kind in ("talk", "side", "ad", "form", "foot"):
        if rng.random() < 0.4 + 0.3 * (kind == "foot"):
            aside(kind)
    parts.append("</body></html>")
    return "".join(parts), labels
