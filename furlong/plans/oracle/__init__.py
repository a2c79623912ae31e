"""DuckDB reference SQL for the jobs whose results can be stated exactly.

Each `<job>.sql` file is one query over views named after the input tables. Shared common
table expressions live in `_<fragment>.sql` files, each ending in a comma, and are spliced in
where a query writes `{{fragment}}`.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as f:
        return f.read()


def fragments() -> dict[str, str]:
    return {n[1:-4]: _read(n).strip() for n in os.listdir(HERE) if n.startswith("_") and n.endswith(".sql")}


def render(text: str, frags: dict[str, str]) -> str:
    """Splice fragments in; a fragment's trailing comma before the main SELECT is dropped."""
    for _ in range(4):
        text = re.sub(r"\{\{(\w+)\}\}", lambda m: frags[m.group(1)], text)
    return re.sub(r",\s*(\nSELECT\b)", r"\1", text)


def load(name: str) -> str:
    return render(_read(f"{name}.sql"), fragments())


def load_all() -> dict[str, str]:
    frags = fragments()
    return {n[:-4]: render(_read(n), frags) for n in sorted(os.listdir(HERE))
            if n.endswith(".sql") and not n.startswith("_")}
