"""Hash-bucketed, merge-on-read tables that support upserts by key."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tradeloom.operators.frames import constant_table, first_per_key, project
from tradeloom.sources.store import PARTITION_COLUMN, Build, Release, Store, StoredTable
from tradeloom.sources.tables import TableSpec

# Cap the bucket count because each release lists the directories of every bucket.
MAX_BUCKETS = 16_384


class _BucketFragment(NamedTuple):
    path: str
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A `Store` table with one current row per key, where the cost of a batch scales with the keys it touches.

    Rows are hash-bucketed and sorted by key. Each bucket has a base fragment and subsequent deltas,
    which are merged on read. Only buckets containing the requested keys are read, and only those that
    a batch touches are compacted: fully once the deltas have more rows than the base, or just the
    deltas once there are more than `max_changes` of them. The table is rebucketed when it grows past
    twice `bucket_rows` rows per bucket.
    """

    spec: TableSpec
    bucket_rows: int = 1_000_000
    max_changes: int = 8

    def read(
        self,
        store: Store,
        release: Release | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to `keys`. A table that was never written is empty."""
        table = (release or store.release()).tables.get(self.spec.name)
        buckets = _fragments_by_bucket(table)
        if keys is not None and len(buckets) > 1:
            requested_buckets = (
                project(keys, bucket=self._bucket(table.buckets)).distinct().collect()
            )
            buckets = {
                row.bucket: buckets[row.bucket]
                for row in requested_buckets
                if row.bucket in buckets
            }
        return self._current(store, buckets.values(), keys).selectExpr(
            *self.spec.columns
        )

    def all_versions(self, store: Store, release: Release) -> DataFrame:
        """Read the current rows and those superseded since the last compaction. Unlike `read`, this needs no join."""
        table = release.tables.get(self.spec.name) or StoredTable(
            [], self._stored_columns
        )
        return store.load(table).selectExpr(*self.spec.columns)

    def upsert(self, build: Build, updates: DataFrame) -> None:
        """Upsert `updates`, which must have one row per key. The changes take effect when the build is published."""
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        )
        updates = project(updates, *cast_exprs, _release=f"{build.base.number + 1}L")
        table = build.base.tables.get(self.spec.name)
        buckets, num_buckets = _fragments_by_bucket(table), (
            table.buckets if table else self._buckets_for(updates.count())
        )
        for bucket, fragment in self._write(
            build, "changes", updates, num_buckets
        ).items():
            buckets[bucket].append(fragment)

        required_buckets = self._buckets_for(
            sum(
                max(fragment.rows for fragment in fragments)
                for fragments in buckets.values()
            )
        )
        if required_buckets > 2 * num_buckets:
            rebucketed = self._write(
                build,
                "base",
                self._current(build.store, buckets.values()),
                required_buckets,
            )
            buckets, num_buckets = {
                bucket: [fragment] for bucket, fragment in rebucketed.items()
            }, required_buckets
        else:
            buckets |= self._compact(build, buckets, num_buckets)

        entries = [
            (bucket, fragment)
            for bucket in sorted(buckets)
            for fragment in buckets[bucket]
        ]
        layout = StoredTable(
            [fragment.path for _, fragment in entries],
            self._stored_columns,
            partitions=[bucket for bucket, _ in entries],
            rows=[fragment.rows for _, fragment in entries],
            buckets=num_buckets,
        )
        build.register(self.spec.name, layout)

    @property
    def _stored_columns(self) -> dict[str, str]:
        return {**self.spec.columns, "_release": "bigint"}

    def _buckets_for(self, row_count: int) -> int:
        return min(max(1, -(-row_count // self.bucket_rows)), MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> str:
        key_sql = ", ".join(
            f"CAST({name} AS {self.spec.columns[name]})" for name in self.spec.key
        )
        return f"pmod(xxhash64({key_sql}), {num_buckets})"

    def _compact(
        self, build: Build, buckets: dict[int, list[_BucketFragment]], num_buckets: int
    ) -> dict[int, list[_BucketFragment]]:
        """Compact eligible buckets and return their new fragments. No backlog remains, so only the batch's buckets qualify."""
        retained, to_compact = {}, []
        for bucket, (base, *deltas) in buckets.items():
            if sum(fragment.rows for fragment in deltas) > base.rows:
                retained[bucket] = []
                to_compact.append([base, *deltas])
            elif len(deltas) > self.max_changes:
                retained[bucket] = [base]
                to_compact.append(deltas)
        compacted = (
            self._write(
                build, "compacted", self._current(build.store, to_compact), num_buckets
            )
            if to_compact
            else {}
        )
        return {
            bucket: [*retained[bucket], fragment]
            for bucket, fragment in compacted.items()
        }

    def _current(
        self,
        store: Store,
        buckets: Iterable[Sequence[_BucketFragment]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        key_columns, buckets = list(self.spec.key), list(buckets)
        if not buckets:
            return constant_table(store.spark, self._stored_columns, [])

        def load_fragments(fragments: Sequence[_BucketFragment]) -> DataFrame:
            df = store.load(
                StoredTable(
                    [fragment.path for fragment in fragments], self._stored_columns
                )
            )
            return (
                df
                if keys is None
                else df.join(
                    keys.select(*key_columns).distinct(), key_columns, "left_semi"
                )
            )

        base_df = load_fragments([fragments[0] for fragments in buckets])
        deltas = [fragment for fragments in buckets for fragment in fragments[1:]]
        if not deltas:
            return base_df
        delta_df = load_fragments(deltas)
        latest_df = (
            first_per_key(delta_df, key_columns, ["-_release"])
            if max(map(len, buckets)) > 2
            else delta_df
        )
        return base_df.join(
            delta_df.select(*key_columns), key_columns, "left_anti"
        ).unionByName(latest_df)

    def _write(
        self, build: Build, subdirectory: str, df: DataFrame, num_buckets: int
    ) -> dict[int, _BucketFragment]:
        # The sketch's capacity exceeds the number of buckets, so its counts are exact.
        sizes_expr = (
            f"approx_top_k({PARTITION_COLUMN}, {num_buckets}, {2 * num_buckets})"
        )
        directory = f"{self.spec.name}/{subdirectory}"
        write_result = build.write_split(
            directory, df, self._bucket(num_buckets), self.spec.key, sizes=sizes_expr
        )
        return {
            bucket: _BucketFragment(write_result.path_of(bucket), row_count)
            for bucket, row_count in write_result.figures.get("sizes", ())
        }


def _fragments_by_bucket(table: StoredTable | None) -> dict[int, list[_BucketFragment]]:
    buckets = defaultdict(list)
    for bucket, path, row_count in (
        zip(table.partitions, table.paths, table.rows, strict=True) if table else ()
    ):
        buckets[bucket].append(_BucketFragment(path, row_count))
    return buckets
