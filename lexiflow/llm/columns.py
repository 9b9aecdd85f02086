"""Column names that a join may add to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind it as it takes to differ from every column of ``docs``."""
    taken, found = {name.lower() for name in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
