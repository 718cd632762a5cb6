"""Reference implementations of the plans in DuckDB SQL, used by the tests to verify results.

`<plan>.sql` reads the tables of a data folder as views. `$name` is a placeholder for another
statement or for a shared SQL fragment in `parts/`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def render_statements() -> dict[str, str]:
    """Render the statement for every plan that has an exact SQL equivalent, keyed by plan name."""
    names = (
        entry.name[:-4]
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )
    return {name: render_statement(name) for name in sorted(names)}


def render_statement(name: str) -> str:
    """Load a statement or fragment and recursively expand its placeholders."""
    plan_path = _SQL_FOLDER / f"{name}.sql"
    template = (
        plan_path if plan_path.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql"
    ).read_text("utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
