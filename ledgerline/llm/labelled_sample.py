"""Fitting a model on a bounded number of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def with_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Documents joined to their labels by doc_id, or about ``max_rows`` of them if there are more.

    They are drawn by a hash of doc_id before the join, so only the texts that are drawn move.
    """
    share = min(1.0, max_rows / max(docs.select("doc_id").join(labels, "doc_id").count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(BUCKETS)) < F.lit(int(share * BUCKETS))
    return docs.where(drawn).join(labels.where(drawn), "doc_id")


def fit_on_sample(rows: DataFrame, max_rows: int, fit: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str, each: str | None = None) -> DataFrame:
    """What ``fit`` returns for about ``max_rows`` of ``rows``, or for all if there are no more.

    With ``each``, that many distinct rows are drawn for every value of this column, so that rare ones
    are learned too.

    Rows are chosen by a hash of their values, so every run fits the same ones, and only they move to
    the one task that runs ``fit``. It gets them in an order of its own: fits should sort them.
    """
    place = F.pmod(F.xxhash64(F.lit("sample"), *rows.columns), F.lit(BUCKETS))
    if each is not None:
        shares = rows.groupBy(each).agg((F.lit(max_rows) / F.approx_count_distinct(place)).alias("_share"))
        chosen = rows.join(F.broadcast(shares), each).where(place < F.col("_share") * BUCKETS)
        return chosen.select(*rows.columns).distinct().groupBy().applyInPandas(fit, schema)
    share = min(1.0, max_rows / max(rows.count(), 1))
    return rows.where(place < F.lit(int(share * BUCKETS))).groupBy().applyInPandas(fit, schema)
