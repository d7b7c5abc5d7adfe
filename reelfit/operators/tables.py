"""Helpers for combining DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label: str, **tables: DataFrame) -> DataFrame:
    """Union the tables, appending each row's source table name as the column named by ``label``."""
    labelled_dfs = (df.withColumn(label, F.lit(name)) for name, df in tables.items())
    return reduce(DataFrame.unionByName, labelled_dfs)
