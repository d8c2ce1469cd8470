"""Semi-joins against a key set whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.session import materialize

# The most distinct keys sent whole to every task.  A tenant scope holds one
# row per source database (hundreds at most); a larger key set is joined by
# shuffling both sides on the key instead.
BROADCAST_KEY_LIMIT = 100_000


def keep_keys(df: DataFrame, keys: DataFrame, column: str = "tenant", limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among those of ``keys``.

    The distinct keys are written once to the shared work folder and
    counted there.  Up to ``limit`` keys are broadcast, so the large side is
    filtered where it is read, with no shuffle; beyond that the semi-join
    shuffles.  NULL keys never match.
    """
    distinct = keys.select(column).distinct().transform(materialize)
    side = F.broadcast(distinct) if distinct.count() <= limit else distinct
    return df.join(side, column, "left_semi")
