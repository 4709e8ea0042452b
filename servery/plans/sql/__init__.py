"""Reference queries in DuckDB SQL that define each job's expected output over an export's datasets.

The queries favor clarity over scalability and share no code with the jobs.
A query can include another as a subquery with a `{name}` placeholder.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively inline the queries it references."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
