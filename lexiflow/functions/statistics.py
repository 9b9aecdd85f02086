"""Significance of counts by the log-likelihood ratio, as column expressions.

The ratio compares observed counts with those expected if two things were unrelated.  It is reliable for rare words too,
where a chi-squared test is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ratio that unrelated counts reach once in a thousand cases.
SIGNIFICANT = 10.83


def surprise(observed: Column, expected: Column) -> Column:
    """A cell's share of half the ratio: ``observed * ln(observed / expected)``, 0 where nothing was observed."""
    return F.when(observed > 0, observed * F.log(F.try_divide(observed.cast("double"), expected))).otherwise(0.0)


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How strongly two events go together: counts of both at once, of each at all, and of all cases."""
    rows, columns = (first, total - first), (second, total - second)
    observed = ((both, first - both), (second - both, total - first - second + both))
    cells = [surprise(observed[i][j], rows[i].cast("double") * columns[j] / total) for i in range(2) for j in range(2)]
    return 2 * (cells[0] + cells[1] + cells[2] + cells[3])
