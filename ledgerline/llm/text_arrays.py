"""Runs of neighbours and sliding minima over a column of hashes, in a few passes.

Both are built by doubling: a run of eight is two runs of four side by side, and a run of any other
width is two overlapping ones, so the number of passes grows with the logarithm of the width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sliding(df: DataFrame, values: str, width: int, combine: Callable[[Column, Column], Column],
                 output: str) -> DataFrame:
    """``df`` with an array in ``output``: for each full window of ``width`` neighbours in ``values``
    their combination. Arrays shorter than a window give an empty one.

    ``combine`` joins the results of two windows and must accept overlapping ones. Every pass is a
    column of its own, as an expression named inside a lambda would be evaluated for each element.
    For the same reason write the result to a table before filtering on it: the optimizer moves a
    filter below these columns by copying their expressions into it.
    """
    def paired(shift: int) -> Column:
        return F.transform(output, lambda x, i: combine(x, F.get(F.col(output), i + F.lit(shift))))

    df = df.withColumn(output, F.col(values))
    reach = 1
    while reach < width:
        shift = min(reach, width - reach)
        df = df.withColumn(output, paired(shift))
        reach += shift
    return df.withColumn(output, F.slice(output, F.lit(1), F.greatest(F.size(output) - F.lit(width - 1), F.lit(0))))


def with_run_hashes(df: DataFrame, hashes: str, width: int, output: str) -> DataFrame:
    """``df`` with a hash of every run of ``width`` neighbours in ``hashes``."""
    return with_sliding(df, hashes, width, lambda x, y: F.xxhash64(x, y), output)
