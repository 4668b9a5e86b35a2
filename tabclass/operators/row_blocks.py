"""Rows kept as blocks of NumPy arrays, for trainers that pass over them dozens of times.

The rows are turned into arrays once. Each later pass is one small Spark job that
hands whole blocks to NumPy, and the tasks' sums are added up on their way to the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Up to so many numbers from all tasks, the driver adds them up itself.
FEW_NUMBERS = 1_000_000


def cached_blocks(rows: DataFrame, to_block: Callable[[pa.RecordBatch], Any]) -> RDD:
    """``to_block`` of every batch of ``rows``, cached for the caller to release."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(to_block(batch), pickle.HIGHEST_PROTOCOL)]})

    packed = rows.mapInArrow(pack, "block binary").rdd
    return packed.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK)


def block_sums(blocks: RDD, size: int, of_block: Callable[[Any], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the ``size`` numbers that ``of_block`` gives for each."""
    def task(own: Iterator[Any]) -> Iterator[np.ndarray]:
        total = np.zeros(size)
        for block in own:
            total += of_block(block)
        yield total

    few = size * blocks.getNumPartitions() <= FEW_NUMBERS
    return blocks.mapPartitions(task).treeReduce(np.add, depth=1 if few else 2)
