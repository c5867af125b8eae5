"""Load the reference SQL queries that specify each job's expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_specification(job: Callable) -> str | None:
    """Return the DuckDB query stored next to `job`, or None if it has no exact expected output.

    The query references tables by name. Each `{{name}}` placeholder in the file is expanded to
    the contents of `name.sql` as a subquery.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        (include_path,) = Path(__file__).parent.glob(f"*/{match[1]}.sql")
        return f"(\n{_expand_includes(include_path)})"

    return _INCLUDE_PATTERN.sub(render_subquery, path.read_text(encoding="utf-8"))
