"""Column names that cannot clash with those an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with numbered column names, and the new name of each column."""
    names = {name: f"_column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names
