"""Running totals in a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup
from reelfit.sources.incremental import KeyedTable


def compute_updated_totals(table: KeyedTable, increments: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``increments``. Non-key columns must be additive."""
    if not table.exists():
        return increments
    increment_lookup = Lookup.build(increments, *table.key)
    existing_totals = table.read(only=increment_lookup).select(*increments.columns)
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    ]
    return (
        existing_totals.unionByName(increment_lookup.rows)
        .groupBy(*table.key)
        .agg(*sums)
    )
