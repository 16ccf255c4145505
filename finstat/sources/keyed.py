"""Stored tables with one row per key that many runs keep up to date.

A run writes only its own rows, merged among themselves, as a new set of changes; it neither
reads nor rewrites what the table held before, so what it writes follows the run and not the
table. Readers merge the newest base with the changes since. ``compact`` does that merge once and
stores it as the next base; run it as often as reading many sets of changes costs more than it does.

The merge must not depend on the order or number of its rows' arrivals: merging merged rows
again, or the same rows twice, gives the same table. Then a run that is repeated after a failure
changes nothing, and neither does the place where a stream is cut into runs. One writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finstat.sources.store import Store


def one_per_key(*key: str) -> Callable[[DataFrame], DataFrame]:
    """The merge of rows that are equal wherever their keys are."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in key]
        if not rest:
            return rows.distinct()
        return rows.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in rest]).select(*rows.columns)
    return merge


class KeyedTable:
    """The table ``name`` of ``store``; ``merge`` turns any rows of it into one row per key."""

    def __init__(self, store: Store, name: str, merge: Callable[[DataFrame], DataFrame]):
        self.store, self.name, self.merge = store, name, merge
        self._base, self._changes = f"{name}/base", f"{name}/changes"

    def _newest(self, name: str) -> str:
        return max(self.store.versions(name), default="")

    def exists(self) -> bool:
        return bool(self._newest(self._base) or self._newest(self._changes))

    def update(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table."""
        last = max(self._newest(self._base), self._newest(self._changes))
        # A clock that was set back must not put new changes before the base.
        version = max(time.time_ns(), int(last or 0) + 1)
        self.store.publish(self._changes, self.merge(rows), version=f"{version:020d}")

    def read(self) -> DataFrame:
        """The table as of the last complete run."""
        base = self._newest(self._base)
        changes = self.store.versions(self._changes, after=base)
        paths = [f"{self.store.path(self._changes)}/v={v}" for v in changes]
        if base:
            paths.insert(0, f"{self.store.path(self._base)}/v={base}")
        rows = self.store.spark.read.parquet(*paths)
        return self.merge(rows) if len(paths) > 1 else rows

    def compact(self) -> None:
        """Store the merged table as the new base. Files that it replaces stay for readers that
        started before; a later clean-up may delete them."""
        changes = self.store.versions(self._changes, after=self._newest(self._base))
        if changes:
            self.store.publish(self._base, self.read(), version=changes[-1])
