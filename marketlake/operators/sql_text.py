"""SQL statements that state what the operators return, for checking them.

Each ``sql/<name>.sql`` is one DuckDB statement over the warehouse tables as
views.  A statement may include another as ``{{other}}`` and pass it values as
``{{other|key=value}}``; a ``{{key}}`` with no value given becomes empty.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{([a-z_]+)((?:\|[a-z_]+=[^}|]*)*)\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str, **values: str) -> str:
    """The expanded text of ``sql/<name>.sql``."""
    text = (_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines)

    def expand(m: re.Match) -> str:
        key, args = m.group(1), m.group(2)
        given = dict(values)
        for part in filter(None, args.split("|")):
            k, v = part.split("=", 1)
            given[k] = v
        if (_DIR / f"{key}.sql").exists():
            return statement(key, **given)
        return given.get(key, "")

    return _INCLUDE.sub(expand, text)
