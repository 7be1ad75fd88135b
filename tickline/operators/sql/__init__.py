"""Reference SQL (DuckDB dialect) stating what several queries return, used as test oracles.

Each ``<query>.sql`` file in this folder reads the tables as views under their own names. A file whose
first line is ``-- continues <file>`` goes on where that file ends; those with a leading underscore
are such beginnings and no queries of their own.
"""

from __future__ import annotations

from importlib import resources

CONTINUES = "-- continues "


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    files = {f.name[:-4]: f.read_text() for f in resources.files(__package__).iterdir() if f.name.endswith(".sql")}

    def whole(text: str) -> str:
        first, _, rest = text.partition("\n")
        return whole(files[first.removeprefix(CONTINUES)]) + rest if first.startswith(CONTINUES) else text

    return {name: whole(text) for name, text in files.items() if not name.startswith("_")}
