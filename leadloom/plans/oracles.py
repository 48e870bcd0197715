"""Reference SQL (DuckDB dialect) kept beside the queries as ``<query>.sql`` files.

The batch queries keep theirs in this package, the streaming queries in ``leadloom.streaming``.

Each file states what its query returns over the stored tables registered as views under their
own names, with the default parameters; the test suite compares the Spark queries with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    files = [*_HERE.glob("*.sql"), *(_HERE.parent / "streaming").glob("*.sql")]
    return {p.stem: p.read_text() for p in sorted(files)}
