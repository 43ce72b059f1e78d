"""SQL statements (DuckDB dialect) of what each job returns.

Each file ``<job>.sql`` runs over the tables registered as views under their
own names (``trip_data``, ``trip_fare``, ``fare_lines``, ``term_lines``,
``freq_parts``) and returns the job's rows.  The tests compare every job
with its statement.  ``({job})`` stands for that job's statement
as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement of job ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\(\{([a-z_]+)\}\)", lambda inner: f"({load(inner[1])})", text)
