"""Per-block state that is updated on each iteration of a job and stored separately from the immutable blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import SparkSession

from cohortcast.models.blocks import UNCOMPRESSED, parallelize_unbatched
from cohortcast.workspace import delete_checkpoint, get_shared_root


class PartitionedState:
    """Per-block state for an RDD with one block per partition. Run a Spark action between calls to `advance`.

    `pairs` holds (block, state) tuples and `states` holds just the states. Only states are cached or checkpointed.
    Recomputing up to `cache_every` steps within a task can be cheaper than caching each one. After an executor is
    lost, at most `checkpoint_every` steps are recomputed from the checkpoint in shared storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        init_fn: Callable,
        cache_every: int,
        checkpoint_every: int,
    ):
        """Initialize each block's state with `init_fn(partition_index, block)`."""
        get_shared_root(spark)
        self.pairs = blocks.mapPartitionsWithIndex(
            lambda idx, items: ((block, init_fn(idx, block)) for block in items)
        )
        self.states = self.pairs.values()
        self._spark = spark
        self._blocks = blocks
        self._steps = 0
        self._cache_every = cache_every
        self._checkpoint_every = checkpoint_every
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._releases: list[Callable[[], None]] = []

    def advance(self, pairs: RDD, release: Callable[[], None] | None = None) -> None:
        """Advance to `pairs`, derived from the current pairs. `release` runs once the step cannot be recomputed."""
        self._tidy(keep=1, release=self._steps % self._checkpoint_every == 0)
        self._releases += [release] if release else []
        self._steps += 1
        self.pairs, self.states = pairs, parallelize_unbatched(pairs.values())
        is_checkpoint = self._steps % self._checkpoint_every == 0
        if is_checkpoint or self._steps % self._cache_every == 0:
            self._cached.append(self.states.persist(UNCOMPRESSED))
            self.pairs = self._blocks.zip(self.states)
        if is_checkpoint:
            self.states.checkpoint()
            self._checkpointed.append(self.states)

    def __enter__(self) -> PartitionedState:
        return self

    def __exit__(self, *exc_info) -> None:
        self._tidy(keep=0, release=True)

    def _tidy(self, keep: int, release: bool) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            delete_checkpoint(self._spark, self._checkpointed.pop(0))
        # Tasks still reference the checkpointed step's closure, so its resources are retained too.
        while release and len(self._releases) > keep:
            self._releases.pop(0)()
