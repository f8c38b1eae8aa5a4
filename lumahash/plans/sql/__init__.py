"""Expected-result SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file is named for what it computes and reads the corpus tables as
views of the same names.  Tests run these beside the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, name + ".sql"), encoding="utf-8") as f:
        return f.read()
