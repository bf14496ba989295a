"""Bounded recurrences over state columns, one independent sequence per seed row.

The whole sequence of a seed is built inside one row with ``aggregate`` over ``sequence(1, n)``,
each step reading the previous state, then exploded; seeds are spread over tasks like any rows and
no driver loop or recursive plan is involved.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_states(seeds: DataFrame, keys: list[str], init: Mapping[str, Column],
                   step: Callable[[Column], Mapping[str, Column]], n: int, step_col: str = "step") -> DataFrame:
    """Rows ``step = 0..n`` per seed: the initial state and ``n`` applications of ``step``.

    ``step`` receives the previous state as a struct column and returns the next state's fields
    (same names and types as ``init``).
    """
    first = F.struct(*[c.alias(k) for k, c in init.items()])
    names = list(init)

    def grow(acc, _i):
        nxt = step(F.element_at(acc, -1))
        return F.concat(acc, F.array(F.struct(*[nxt[k].cast(seeds.select(first.alias("_s")).schema["_s"]
                                                             .dataType[k].dataType).alias(k) for k in names])))

    chain = F.aggregate(F.sequence(F.lit(1), F.lit(n)), F.array(first), grow)
    return (seeds.select(*keys, F.posexplode(chain).alias(step_col, "_state"))
            .select(*keys, F.col(step_col).cast("int"), *[F.col(f"_state.{k}").alias(k) for k in names]))
