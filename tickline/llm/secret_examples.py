"""Labelled findings for training the secret scanner: made-up keys, and strings that only look like keys.

None of the values was ever issued by anyone; they are drawn from a seeded generator.
"""

from __future__ import annotations

import random
import string

HEX, WORDLIKE = "0123456789abcdef", string.ascii_letters + string.digits

SECRET_PLACES = ('token = "{}"', "api_key: {}", "password={}", "export SECRET_KEY={}", 'password="{}"', "Authorization: Bearer {}", "client_secret={}",
                 'the new access key is {} so', "auth_token: '{}'", "private key {}", "credential {} for login")
HARMLESS_PLACES = ("commit {}", "sha256: {}", "checksum {} ok", "see https://site.example/files/{}/view", "id {}", "/usr/lib/cache/{}",
                   'etag "{}"', "image digest {}", "order number {}", "uuid={}", "{}", "call {} today", "revision {} of", "class={}")
PLAIN_WORDS = ("data", "item", "page", "value", "model", "index", "table", "user", "report", "window", "center", "north", "summer",
               "release", "version", "module", "render", "button", "header", "update")
ASSIGNMENTS = ('password = "{}"', "password: {}", "password={}", "DB_PASSWORD={}", "pwd: '{}'", '"passwd": "{}"', "login_password = '{}'", 'secret = "{}"',
               "token: {}", "auth_key={}", "api_key = {}", 'private_key: "{}"', "access_token={}")
UNSET = ("None", "null", "true", "false", "required", "optional", "string", "str", "changed", "${{{}}}", "<{}>", "{{{{ {} }}}}", "get_{}()", "os.environ[{}]",
         "config.{}", "self.{}", "%{}%", "your {} here", "enter your {}", "the {} of the")
FILLER = ("lorem", "ipsum", "dolor", "sit", "amet", "tempor", "magna", "aliqua", "veniam", "nostrud")


def _drawn(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _issued(rng: random.Random) -> str:
    """A key whose form alone gives it away, wherever it stands."""
    return rng.choice((
        lambda: "AKIA" + _drawn(rng, string.ascii_uppercase + rng.choice((string.digits, "234567", "")), 16),
        lambda: "ghp_" + _drawn(rng, WORDLIKE, 36),
        lambda: rng.choice(("sk-", "pk_live_", "xoxb-")) + _drawn(rng, WORDLIKE, rng.randint(24, 48)),
    ))()


def _secret(rng: random.Random) -> str:
    return rng.choice((
        lambda: _drawn(rng, HEX, rng.choice((12, 16, 18, 20, 32, 40, 64))),
        lambda: _drawn(rng, WORDLIKE, rng.randint(12, 24)),
        lambda: _drawn(rng, WORDLIKE + "+/", rng.randint(24, 60)) + rng.choice(("", "=", "==")),
    ))()


def _password(rng: random.Random) -> str:
    """A chosen or drawn password: often short, often a word with digits and signs."""
    word, sign = rng.choice(PLAIN_WORDS + FILLER), lambda: rng.choice("!?#$%&*+-_.:@^~")
    return rng.choice((
        lambda: rng.choice((word, word.title())) + sign() + _drawn(rng, string.digits, rng.randint(1, 4)) + rng.choice(("", sign(), rng.choice(FILLER))),
        lambda: rng.choice((word, word.title())) + _drawn(rng, string.digits, rng.randint(1, 4)) + rng.choice(("", sign())),
        lambda: _drawn(rng, WORDLIKE + "!?#$%&*+-_.:@^~", rng.randint(7, 20)) + rng.choice(string.digits),
    ))()


def _unset(rng: random.Random) -> str:
    """What stands after a credential word without being one: a plain word, a number, a placeholder or code."""
    word = rng.choice((rng.choice(PLAIN_WORDS + FILLER), _drawn(rng, string.ascii_lowercase, rng.randint(1, 9)),
                       "_".join(rng.choices(PLAIN_WORDS, k=2)).upper()))
    return rng.choice((lambda: rng.choice((word, word.title())), lambda: rng.choice(UNSET).format(word), lambda: str(rng.randint(0, 999))))()


def _harmless(rng: random.Random) -> str:
    return rng.choice((
        lambda: _drawn(rng, HEX, rng.choice((12, 16, 20, 32, 40, 64))),
        lambda: "-".join(_drawn(rng, HEX, n) for n in (8, 4, 4, 4, 12)),
        lambda: _drawn(rng, string.digits, rng.randint(12, 22)),
        lambda: "-".join(rng.choices(PLAIN_WORDS, k=rng.randint(3, 5))) + f"-{rng.randint(1, 2030)}",
        lambda: "".join(w.title() for w in rng.choices(PLAIN_WORDS, k=rng.randint(3, 5))) + str(rng.randint(1, 99)),
        lambda: "_".join(rng.choices(PLAIN_WORDS, k=rng.randint(3, 5))) + f"_v{rng.randint(1, 9)}",
        lambda: "x" * rng.randint(12, 30) + str(rng.randint(0, 9)) * 8,
    ))()


def labelled_findings(count: int = 8_000, seed: int = 1) -> list[tuple[str, int, int, bool]]:
    """Rows (text, start, end, secret): a short text, the place of a key-like string in it, and what it is.

    Keys of a known form are secrets anywhere, passwords where they are assigned. Another random string in a harmless place is none, nor is a readable one after "token": only the
    string and its surroundings together tell.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        secret = rng.random() < 0.5
        if rng.random() < 0.3:
            value, place = (_password if secret else _unset)(rng), rng.choice(ASSIGNMENTS)
        elif secret and rng.random() < 0.4:
            value, place = _issued(rng), rng.choice(SECRET_PLACES + HARMLESS_PLACES + ("{}",) * 8)
        elif secret:
            value, place = _secret(rng), rng.choice(SECRET_PLACES)
        else:
            value = _harmless(rng)
            readable = sum(value.lower().count(w) for w in PLAIN_WORDS) >= 2 or value.startswith("xxx")
            place = rng.choice(HARMLESS_PLACES + (SECRET_PLACES if readable else ()))
        before, after = (" ".join(rng.choices(FILLER, k=rng.randint(0, 8))) for _ in range(2))
        head, tail = place.split("{}")
        text = f"{before} {head}{value}{tail} {after}"
        start = len(before) + 1 + len(head)
        rows.append((text, start, start + len(value), secret))
    return rows
