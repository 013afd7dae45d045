"""Helpers for referencing columns with data-driven names, such as schema registry fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
