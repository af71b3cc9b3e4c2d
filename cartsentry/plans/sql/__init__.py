"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``.sql`` file is named for what it computes and reads the source tables as views of the
same names. ``{{name}}`` placeholders include another file as a subquery, so composed queries
(history over the feature table) stay in step with their parts.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
