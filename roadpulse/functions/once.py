"""Optimizer barriers that evaluate expensive expressions only once per row.

When Spark pushes a filter below a projection, it inlines the projected expression at every
reference in the filter. A generator blocks this predicate pushdown, even if it yields a single row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def once(value: Column) -> Column:
    return explode(array(value))


def expand_struct(struct: Column) -> Column:
    """Expand the fields of a struct into top-level columns."""
    return inline(array(struct))
