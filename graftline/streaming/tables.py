"""Persistent tables that hold the output and state of the streaming jobs.

Rows can arrive arbitrarily late, so no watermark could evict them from Spark's state store. History is therefore
kept in Parquet, where it uses no executor resources, and each batch writes only its new rows.
"""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from graftline.operators.dedup import last_per_key
from graftline.operators.frames import isin_with_pushdown
from graftline.operators.joins import lookup_join
from graftline.sources.store import Snapshot

PERIOD_COLUMN = "period"
_VERSION = "_version"
_REMOVED = "_removed"
_BUCKET = "_bucket"
_N_BUCKETS = 1024


@dataclass(frozen=True)
class StreamTable:
    """A table that writes one directory per batch and uses tiered compaction.

    Every ``fan_in`` directories of one tier are compacted into a single directory of the next. A million batches
    therefore leave a few dozen directories, and each row is rewritten only a few times.
    """

    name: str
    fan_in: int = field(default=16, kw_only=True)

    def append(self, store: Snapshot, rows: DataFrame) -> Snapshot:
        """Append a batch, compacting it with the most recent parts when a tier is full."""
        n_batches = store.version + 1
        n_parts_to_compact = 0
        while n_batches % self.fan_in == 0:
            n_batches = n_batches // self.fan_in
            n_parts_to_compact = n_parts_to_compact + self.fan_in - 1
        if n_parts_to_compact and self.name in store:
            rows = self._merged(
                rows.unionByName(store.newest_parts(self.name, n_parts_to_compact))
            )
            store = store.without_newest_parts(self.name, n_parts_to_compact)
        return store.append(**{self.name: rows})

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows


@dataclass(frozen=True)
class HistoryTable(StreamTable):
    """Historical rows for later batches to query, sorted by ``PERIOD_COLUMN`` (an integer such as a day number).

    A batch reads only the periods it touches, so its cost does not grow with the age of the stream.
    """

    def append(self, store: Snapshot, rows: DataFrame) -> Snapshot:
        return super().append(store, rows.sortWithinPartitions(PERIOD_COLUMN))

    def read(self, store: Snapshot, periods: Collection[int]) -> DataFrame:
        """Read the given periods. The filter is pushed down, so the scan skips the row groups of other periods."""
        return store[self.name].filter(isin_with_pushdown(PERIOD_COLUMN, periods))

    def unseen(self, store: Snapshot, rows: DataFrame) -> DataFrame:
        """Return the distinct rows that no earlier batch has stored. ``rows`` must not contain nulls."""
        distinct_df = rows.distinct()
        if self.name not in store:
            return distinct_df
        # Keep the history on the left so that a small batch is broadcast and the history is only scanned.
        existing_df = self.read(store, get_distinct_periods(rows)).join(
            distinct_df, rows.columns, "left_semi"
        )
        return distinct_df.join(existing_df, rows.columns, "left_anti")

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(
            PERIOD_COLUMN, xxhash64(*rows.columns)
        ).sortWithinPartitions(PERIOD_COLUMN)


def get_distinct_periods(rows: DataFrame) -> set[int]:
    """Collect a batch's distinct periods to the driver. They are calendar periods, so their number is bounded."""
    return {period for (period,) in rows.select(PERIOD_COLUMN).distinct().collect()}


@dataclass(frozen=True)
class KeyedTable(StreamTable):
    """A table with one current row per key: the last by ``order``, with ties going to the latest upsert.

    Rows are sorted by a hash bucket of the first key column, so a batch reads only the buckets of its own keys.
    """

    key: tuple[str, ...]
    order: tuple[str, ...] = ()

    def read(self, store: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``among``, a DataFrame of leading key columns."""
        changes_df = store[self.name]
        data_columns = changes_df.drop(_VERSION, _REMOVED, _BUCKET).columns
        if among is not None:
            buckets = [
                bucket
                for (bucket,) in among.select(self._bucket()).distinct().collect()
            ]
            changes_df = lookup_join(
                changes_df.filter(isin_with_pushdown(_BUCKET, buckets)),
                among.distinct(),
                among.columns,
                "left_semi",
            )
        if len(store.paths(self.name)) > 1:
            changes_df = self._current(changes_df)
        return changes_df.filter(~col(_REMOVED)).select(*data_columns)

    def with_stored(self, store: Snapshot, rows: DataFrame) -> DataFrame:
        """Union new rows with the stored rows for the same keys so that the caller can merge them."""
        return (
            rows.unionByName(self.read(store, rows.select(*self.key)))
            if self.name in store
            else rows
        )

    def upsert(
        self, store: Snapshot, rows: DataFrame, removed: DataFrame | None = None
    ) -> Snapshot:
        """Upsert ``rows`` and delete the ``removed`` rows. Each key may appear at most once per batch."""

        def add_metadata(df: DataFrame, is_removed: bool) -> DataFrame:
            return df.withColumns(
                {
                    _VERSION: lit(store.version + 1).cast("long"),
                    _REMOVED: lit(is_removed),
                }
            )

        changes_df = (
            add_metadata(rows, False)
            if removed is None
            else add_metadata(rows, False).unionByName(add_metadata(removed, True))
        )
        return self.append(
            store,
            changes_df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
                _BUCKET
            ),
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key[0]), lit(_N_BUCKETS))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (
            self._current(rows)
            .repartitionByRange(_BUCKET, *self.key)
            .sortWithinPartitions(_BUCKET)
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.key, [*self.order, _VERSION]).select(
            *rows.columns
        )
