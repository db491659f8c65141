"""Vector expressions over ``array<double>`` columns.

With a known width they are unrolled into plain arithmetic, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column


def vsum(terms: list[Column]) -> Column:
    return reduce(add, terms)
