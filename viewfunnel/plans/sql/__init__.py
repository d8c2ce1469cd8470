"""Reference SQL stating what queries return, one ``.sql`` file each.

Each file is plain SQL over the tables as views under their own names; the
tests run it in DuckDB and compare it with the Spark query of that name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
