"""Column expressions shared by the jobs. All use built-in Spark functions rather than UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value
