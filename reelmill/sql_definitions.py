"""Load the plain DuckDB SQL reference definitions that queries are tested against.

A query's definition is in `sql/<function name>.sql` next to its module. Within it, `{{name}}`
includes another file from that folder, and `{{domain/terms}}` includes one from another package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `valid_events` and `like_tags`, to a statement."""
    return f"WITH {_expand_includes(_PACKAGE_DIR / 'domain' / 'sql' / 'terms.sql')} FROM ({statement})"


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        package, name = match.groups()
        return _expand_includes(
            (_PACKAGE_DIR / package / "sql" if package else path.parent) / f"{name}.sql"
        )

    return re.sub(
        r"\{\{(?:(\w+)/)?(\w+)\}\}", resolve_include, path.read_text(encoding="utf-8")
    )
