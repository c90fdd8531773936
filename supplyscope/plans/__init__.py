"""Parameterised reports over the order and supply tables.

Every report is a function from :class:`~supplyscope.sources.catalog.Tables`
and parameters to a lazy DataFrame.  Beside each module lie ``<report>.sql``
files: what the report returns with its default parameters, stated in SQL over
views named after the tables, to check the DataFrame plans against an independent
engine.  Many of them query the joined views that ``facts.sql`` defines.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources


def plain_sql(name: str) -> str:
    """The SQL statement of report ``name`` with its default parameters."""
    folder = resources.files(__package__)
    return folder.joinpath(f"{name}.sql").read_text().replace("{facts}", folder.joinpath("facts.sql").read_text())


def row_count_sql(names: Iterable[str]) -> str:
    """A statement that counts the rows of several reports: ``report_name, row_count``."""
    return " UNION ALL ".join(f"SELECT '{n}' AS report_name, count(*) AS row_count FROM ({plain_sql(n)})" for n in names)
