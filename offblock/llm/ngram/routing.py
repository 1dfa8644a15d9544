"""Multi-stage shuffle that routes windows to shards, avoiding tiny messages and skewed groups.

If every text block wrote to every shard, a large corpus would produce one window per message, and
the shard for a common phrase would receive messages from every block. Instead, each sender has a
bounded number of targets, each covering a range (*span*) of shards. A message group (*inbox*) that
covers a wide span is merged and forwarded to narrower spans in the next stage.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from offblock.llm.ngram.windows import Lexicon, pack_windows

MESSAGE_SCHEMA = "target int, sender long, message binary"

# Larger blocks allow more windows to be deduplicated before the shuffle.
BLOCK_BYTES = 8 * 2**20

# One stage covers enough shards for half a billion tokens; three cover over a hundred trillion.
FAN_OUT = 512

# With more groups than this, each task processes several groups sequentially.
MAX_TASKS = 2**16


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of the shuffle, in which each target covers `span` shards."""

    shards: int
    span: int
    fan_out: int

    @classmethod
    def first(cls, num_shards: int, fan_out: int) -> Self:
        """Create the first stage, which reads from the text blocks."""
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        return cls(num_shards, math.ceil(num_shards / fan_out), fan_out)

    def following(self) -> Self | None:
        """Return the next stage, or None if this stage already targets individual shards."""
        return (
            replace(self, span=math.ceil(self.span / self.fan_out))
            if self.span > 1
            else None
        )

    def send(
        self, windows: np.ndarray, lexicon: Lexicon, sender_id: int
    ) -> pa.RecordBatch:
        """Partition sorted, distinct windows into one `MESSAGE_SCHEMA` row per target."""
        groups = self._by_target(windows, lexicon)
        return pa.record_batch(
            {
                "target": pa.array(groups, pa.int32()),
                "sender": np.full(len(groups), sender_id, np.int64),
                "message": [
                    pack_windows(windows.take(group, axis=1))
                    for group in groups.values()
                ],
            }
        )

    def sending_order(self, windows: np.ndarray, lexicon: Lexicon) -> np.ndarray:
        """Return each window's position in the output of `send`, concatenated in target order."""
        send_order = np.concatenate(list(self._by_target(windows, lexicon).values()))
        positions = np.empty_like(send_order)
        positions[send_order] = np.arange(len(send_order))
        return positions

    def deliver(self, messages_df: DataFrame, num_groups: int) -> GroupedData:
        """Group messages by `inbox`, salting targets to split `num_groups` evenly (at least 1 each)."""
        num_targets = math.ceil(self.shards / self.span)
        num_salts = math.ceil(max(num_groups, 1) / num_targets)
        salted_key = col("target") * num_salts + pmod(F.hash("sender"), lit(num_salts))
        salted_df = messages_df.withColumn("inbox", salted_key)
        if self.span == 1:
            # Earlier stages keep hash partitioning so Spark can cogroup them with their responses.
            salted_df = salted_df.repartitionById(
                min(num_targets * num_salts, MAX_TASKS), "inbox"
            )
        return salted_df.groupBy("inbox")

    def _by_target(
        self, windows: np.ndarray, lexicon: Lexicon
    ) -> dict[int, np.ndarray]:
        targets = lexicon.shards_of(windows, self.shards) // self.span
        sort_order = np.argsort(
            targets.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        starts = np.flatnonzero(np.diff(targets[sort_order], prepend=-1))
        return dict(
            zip(targets[sort_order[starts]].tolist(), np.split(sort_order, starts[1:]))
        )
