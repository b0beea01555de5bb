"""SQL statements (DuckDB dialect) that state what some jobs return.

Each ``.sql`` file inside the package sits beside the code of the job it
describes and is named after that job.  A statement runs over the source
tables registered as views under their own names, with the library's default
parameters written in as literals; the tests run the job and the statement
on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def _walk(folder):
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _walk(entry)
        elif entry.name.endswith(".sql"):
            yield entry


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in _walk(resources.files("paysplit"))}
