"""DuckDB statements of what some jobs return, one ``<job>.sql`` file per job.

A statement may include another one with ``@<job>@`` (as a subquery), so
the mart statements reuse the staging statement.  Tests run them over the
same tables, registered as views under their own names, and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL text of a job's statement with includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"@(\w+)@", lambda m: statement(m.group(1)), body)
