"""DuckDB reference SQL for the jobs, one ``<job name>.sql`` file beside the job modules.

Each statement reads the same tables, registered as views under their file
names, and states what the job of the same name returns.  Tests run both and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
