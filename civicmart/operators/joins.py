"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.config import reliable_checkpoint

#: Rows of a key set small enough to ship to every executor (a few tens of MB).
BROADCAST_ROW_LIMIT = 2_000_000


def semi_join_checked(big: DataFrame, keys: DataFrame, on: list[str],
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` whose ``on`` columns appear in ``keys``.

    The key set is written once to the shared checkpoint folder and counted;
    when it is under
    ``limit`` rows it is broadcast, so the large side is filtered in place
    without a shuffle; otherwise both sides are shuffled on the keys.
    """
    keys = reliable_checkpoint(keys.select(*on))
    small = keys.count() <= limit
    return big.join(F.broadcast(keys) if small else keys, on, "left_semi")


def join_small_side(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                    limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it only after
    counting it.

    Under ``limit`` rows the small side is shipped to every task, so a key
    holding a large share of ``big`` is never gathered in one partition;
    beyond it the join shuffles both sides and adaptive execution splits
    skewed partitions.
    """
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
