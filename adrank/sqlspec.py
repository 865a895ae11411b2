"""SQL statements stating what the jobs return, for checking them.

Each ``<job>.sql`` file beside the code of a job is a DuckDB (or any ANSI)
query over the input tables registered under their names.  It is written
independently of the Spark plan (for example, CTR as two counts and a left
join instead of one aggregate) so that comparing the two catches mistakes in
either.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("adrank.sources", "adrank.operators", "adrank.plans", "adrank.streaming")


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``; KeyError if no job has one."""
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    names = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[:-4])
    return sorted(names)
