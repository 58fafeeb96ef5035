"""Remembering every message that a stream has consumed, for good.

The offsets of a topic partition are dense, so the consumed ones make few
runs. State holds the runs of each stretch of offsets: one pair of numbers once
a stretch is complete, however many messages it had.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets whose runs are kept together; a stretch is one group of the stream.
STRETCH = 1 << 16


def is_new(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Whether each offset lies outside all runs and is the first of its kind; runs ascend."""
    run = np.searchsorted(firsts, offsets, side="right") - 1
    known = (run >= 0) & (offsets <= np.append(lasts, -1)[run])
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    return first & ~known


def with_offsets(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs with new, distinct offsets in them; neighbouring runs join."""
    firsts, lasts = np.sort(np.concatenate([firsts, offsets])), np.sort(np.concatenate([lasts, offsets]))
    gap = firsts[1:] > lasts[:-1] + 1
    return firsts[np.append(True, gap)], lasts[np.append(gap, True)]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream's messages without those that came before, be it in the same batch or long ago.

    A message is identified by ``topic``, ``partition`` and ``offset``; rows
    without an offset are none.
    """

    def fresh(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts = (np.array(x, "i8") for x in (state.get if state.exists else ([], [])))
        for batch in batches:
            offsets = batch["offset"].to_numpy()
            new = is_new(offsets, firsts, lasts)
            firsts, lasts = with_offsets(offsets[new], firsts, lasts)
            yield batch.loc[new, columns]
        state.update((firsts.tolist(), lasts.tolist()))

    columns = messages.columns
    cut = messages.where("offset IS NOT NULL").withColumn("_stretch", F.call_function("div", F.col("offset"), F.lit(STRETCH)))
    return cut.groupBy("topic", "partition", "_stretch").applyInPandasWithState(
        fresh, messages.schema, "firsts array<long>, lasts array<long>", "append", GroupStateTimeout.NoTimeout
    )
