"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` reads the stored tables as views named after them. Shared
building blocks (bronze and silver events, batch windows, offer rows) live in
``_*.sql`` files and are spliced in where a query names them in braces, e.g.
``{silver}``. Tests run these against DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent


def _part(name: str) -> str:
    return (_DIR / f"_{name}.sql").read_text().strip()


def load(name: str) -> str:
    """The reference SQL of job ``name`` with its building blocks spliced in."""
    text = (_DIR / f"{name}.sql").read_text()
    for block in ("silver", "windows", "offers", "times", "searches"):
        marker = "{" + block + "}"
        if marker in text:
            text = text.replace(marker, _part(block))
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
