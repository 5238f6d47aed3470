"""Channel-set expressions over the 14 reading columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stillwater.schema import CHANNELS


def channel_names_where(condition: Callable[[str], Column], channels: Sequence[str] = CHANNELS) -> Column:
    """Sorted array of the channel names for which ``condition(name)`` holds.

    Channel names are listed in sorted order, so the compacted array is sorted
    without a sort step.
    """
    names = sorted(channels)
    return F.array_compact(F.array(*[F.when(condition(c), F.lit(c)) for c in names]))
