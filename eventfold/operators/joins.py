"""Left equi-joins of the feature pipeline.

Keys match NULL to NULL (``<=>``), as the pipeline's joins always have, and
every match adds a row: nothing is deduplicated.  Spark plans a null-safe key
as an ordinary equi-join key, so these stay sort-merge or broadcast joins,
chosen at run time by adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left", null_safe: bool = True
) -> DataFrame:
    """Join ``right`` to ``left`` on equal ``keys``, keeping the left key columns.

    With ``null_safe`` NULL keys match each other; otherwise they never match.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    conds = [
        F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}") for k in keys
    ]
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
