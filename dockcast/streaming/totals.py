"""Running totals backed by a table of per-batch partial aggregates instead of Spark's state store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockcast.runtime import broadcast_if_small, hint_join_by_size
from dockcast.sources.tables import Table, Versions, list_day_partitions


class RunningTotals:
    """Running totals per key. ``merge_fn`` aggregates to one row per key and must accept its own output as input.

    Each batch writes only its own partial aggregates. Compaction merges older ones, so a key has at most a few rows.
    If ``by_day`` is set, it must be one of the keys, and reads are pruned to the requested day partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        by_day: str | None = None,
    ):
        self.table = Table(spark, path, condense=merge_fn)
        self._keys = list(keys)
        self._merged = merge_fn
        self._by_day = by_day

    def store(self, df: DataFrame, label: str, consumed: Versions = None) -> DataFrame:
        """Idempotently append a batch's partial aggregates and return them."""
        return self.table.append(self._merged(df), label, consumed, self._by_day)

    def add(self, df: DataFrame, label: str, consumed: Versions = None) -> DataFrame:
        """Idempotently append a batch's partial aggregates and return the updated totals for the affected keys."""
        partials_df = self.store(df, label, consumed)
        if self.table.version() == 1:
            return partials_df
        return self._totals(
            hint_join_by_size(partials_df.select(*self._keys)), self.table.days(label)
        )

    def of(self, keys: DataFrame) -> DataFrame:
        """Return the totals for the given keys, omitting keys that have no data."""
        keys_df = broadcast_if_small(keys.toDF(*self._keys).distinct())
        return self._totals(
            keys_df,
            (
                list_day_partitions(keys.toDF(*self._keys), self._by_day)
                if self._by_day
                else []
            ),
        )

    def _totals(self, keys_df: DataFrame, days: list[str]) -> DataFrame:
        return self._merged(
            self.table.read_days(days).join(keys_df, self._keys, "left_semi")
        )
