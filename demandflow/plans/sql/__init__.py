"""Reference SQL (DuckDB dialect) stating what some jobs compute, used by the tests.

A file may use another file's query as a sub-query by writing its name
between double underscores, e.g. ``__weekly_route_panel__``. Writing
``__route_backtest_kpis@noisy_model_splits__`` splices that query with its
(nested) use of ``model_splits`` replaced by ``noisy_model_splits``.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"__([a-z][a-z0-9_]*)(?:@([a-z][a-z0-9_]*))?__")


def load(name: str, splits: str | None = None) -> str:
    """Text of ``<name>.sql`` in this folder, with referenced queries spliced in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()

    def splice(m: re.Match) -> str:
        ref, swap = m.group(1), m.group(2) or splits
        if ref == "model_splits" and swap:
            ref, swap = swap, None
        return "\n" + _strip_comments(load(ref, swap)) + "\n"

    return _REF.sub(splice, text)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
