"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

``loaded_lines.sql`` holds the shared common table expressions: the first
delivery of every line, its parsed values and reject reason, the accepted
transaction rows and the three dimensions.  Each ``<job>.sql`` file is the
body that selects that job's result from them.  Rounded ratios use integer
arithmetic (``(2n + d) div 2d``) so half-up rounding is exact, and every output
column is cast to the job's declared type.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "loaded_lines"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over tables registered under their own names."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH"):
        return body
    return (_HERE / f"{_SHARED}.sql").read_text().rstrip() + "\n" + body
