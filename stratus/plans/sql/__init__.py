"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is one query over the landed tables registered as
views under their own names. A file may begin with ``{history}`` and
``{live}`` lines, which stand for the common table expressions in
``history.sql`` (partition recovery, normalisation, valid rows, baselines
and flags) and ``live.sql`` (payload parsing and live scoring);
:func:`reference_sql` expands them into one ``WITH`` clause. The test suite
runs these statements in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

BLOCKS = ("history", "live")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with the shared expressions expanded."""
    lines = _read(name).strip().splitlines()
    blocks = []
    while lines and lines[0].strip() in {"{" + b + "}" for b in BLOCKS}:
        blocks.append(_read(lines.pop(0).strip()[1:-1]).strip().rstrip(","))
    body = "\n".join(lines)
    if not blocks:
        return body
    if body.lstrip().upper().startswith("WITH"):
        body = ",\n" + body.lstrip()[4:]
    else:
        body = "\n" + body
    return "WITH " + ",\n".join(blocks) + body


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in BLOCKS
    )
