"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*column_names: str) -> Column:
    """Return whether all named columns are non-null. Unlike `dropna`, supports filter pushdown."""
    return reduce(operator.and_, map(isnotnull, column_names))
