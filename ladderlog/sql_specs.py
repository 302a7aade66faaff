"""Reference SQL specs that define each query's expected result.

Each spec lives in the `sql` folder of its query's package and runs on DuckDB against views named
after the input tables. Specs ignore scalability, so they serve as both concise definitions and
independent test oracles.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_sql_spec(name: str) -> str:
    """Load the named spec as runnable SQL, with its references expanded."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_spec_references(path.read_text(encoding="utf-8"))


def expand_spec_references(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named spec as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql)
