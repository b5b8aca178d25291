"""Reducing a large dimension to the rows that a smaller result mentions.

The keys are written first, so Spark knows their size in bytes when it plans the join: it
broadcasts few keys, which spares the dimension a shuffle, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.staging import stage


def restrict_to_keys(dim: DataFrame, dim_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of dim whose dim_key occurs in keys[key]."""
    ids = keys.select(F.col(key).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
    return dim.join(stage(ids, "lookup_keys", view=False), dim_key, "left_semi")
