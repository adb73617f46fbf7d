"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.session import checkpoint_root

#: Largest number of rows broadcast to every task by :func:`join_small`.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", *,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it has at most
    ``max_broadcast_rows`` rows and shuffling both sides otherwise.

    ``small`` is checkpointed (written once to the session's shared checkpoint folder) before
    it is counted and joined, so it is computed once and survives the loss of an executor.
    """
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    fits = small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    return big.join(F.broadcast(small) if fits else small, list(on), how)
