"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the landed Parquet tables (``ticks``,
``tick_messages``, ``symbols``, ``watchlists``, ``consumer_offsets``).  Some
queries have a DuckDB statement of their result beside them (``*.sql`` in this
package), which the tests use as an independent oracle.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str | None:
    """The DuckDB statement of query ``name``'s result, if one is written."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def oracle_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
