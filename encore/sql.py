"""Reference SQL of the analyses, for checking results in another engine.

Each ``<name>.sql`` file beside an analysis's code states, in DuckDB SQL over
the input tables registered as views (``listens``, ``tracks``,
``fav_genre_saved``, ``night_owl_saved``), what the analysis ``<name>``
returns.  The SQL is written independently of the Spark plans (ranking windows
and joins where the Spark side folds work into single aggregates), so
agreement between the two is a real check.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("operators", "plans")


def reference_sql() -> dict[str, str]:
    """Reference SQL text keyed by analysis name."""
    root = Path(__file__).parent
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((root / folder).glob("*.sql")):
            found[path.stem] = path.read_text()
    return found
