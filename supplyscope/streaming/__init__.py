"""Structured Streaming jobs over arriving order-line files.

Beside the code lie ``<job>.sql`` files: each job's final stored result as
plain SQL over the whole input, used to check the streams against an
independent engine.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """The plain-SQL statement of the final result of stream job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
