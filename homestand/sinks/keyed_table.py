"""Merge-on-read upserts on plain Parquet, for tables that need row-level updates rather than partition overwrites."""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, pmod, rank, xxhash64

from homestand import filesystem
from homestand.operators.sieve import split_by_bloom_filter
from homestand.sinks.datasets import gathered_by
from homestand.sinks.versions import get_latest_version, new_version, get_version_name
from homestand.sources.datasets import read_parquet_folders

# Number of buckets per partition column in a new table. Increase it until each bucket is a few gigabytes.
BUCKETS_SETTING = "spark.homestand.tableBuckets"
DEFAULT_BUCKETS = 8
FILE_ROWS = 2_000_000

_VERSION = "_version"
_BUCKET_COLUMN = "bucket_"
_LAYOUT_FILE = "_layout.json"
# Maximum number of lookup values pushed down to the scan, which can then skip row groups without them.
_MAX_PUSHDOWN_VALUES = 500


@dataclass(frozen=True)
class _Layout:
    """Table metadata. ``live`` maps each version that readers must scan to its size in bytes, oldest first."""

    schema: str
    buckets: int
    live: dict[str, int]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table. For each key, reads return the rows from the latest version that contains it.

    Upserts write only the input rows and are atomic and idempotent. Column types must not change, and keys must
    not be null. Rows are hash-bucketed by ``partition_by`` (a subset of the keys, by default the first) and sorted
    by key, with at most ``file_rows`` rows per file. The most recent versions are compacted into one whenever
    there are more than ``compact_after`` live versions.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_after: int = 16
    file_rows: int = FILE_ROWS

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_latest_version(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later upserts don't affect the result."""
        layout = self._layout()
        return self._merged(layout, list(layout.live))

    def rows_for(self, lookup_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on the join keys ``on``, by default all table keys.

        ``on`` must include the partition columns. ``lookup_df`` is evaluated more than once. Small lookups use bucket
        pruning and predicate pushdown. Large lookups would touch every bucket, so they first scan only the first
        join key to find the matching files, then read those in full. If no values match, no files are read in full.
        A Bloom filter drops most non-matching rows from those files before the shuffle.
        """
        layout, on = self._layout(), list(on or self.keys)
        bucket_keys = lookup_df.select(self._bucket(layout), on[0]).distinct()
        sample = bucket_keys.take(_MAX_PUSHDOWN_VALUES + 1)
        can_push_down = len(sample) <= _MAX_PUSHDOWN_VALUES
        buckets = {row[0] for row in sample}
        if not can_push_down and len(buckets) < layout.buckets ** len(
            self._partition_columns
        ):
            buckets = {
                bucket
                for (bucket,) in bucket_keys.select(_BUCKET_COLUMN).distinct().collect()
            }
        stored_df = self._scan(layout, list(layout.live), buckets)
        if can_push_down:
            stored_df = stored_df.where(col(on[0]).isin([row[1] for row in sample]))
        elif stored_df.inputFiles():
            lookup_values = lookup_df.select(on[0]).distinct()
            stored_df, _ = split_by_bloom_filter(
                self._files_holding(stored_df, lookup_values), lookup_values
            )
        return self._newest(
            stored_df.join(lookup_df.select(*on).distinct(), on, "semi").select(
                *stored_df.columns
            )
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        """Range-partition and group rows by bucket and keys, matching the table's storage order.

        Aggregates that retain the bucket column can be upserted without another shuffle or sort.
        """
        bucketed_df = df.select("*", self._bucket(self._layout_for(df)))
        return bucketed_df.repartitionByRange(_BUCKET_COLUMN, *self.keys).groupBy(
            _BUCKET_COLUMN, *self.keys
        )

    def upsert(self, df: DataFrame) -> None:
        """Write ``df``, replacing all existing rows with the same keys."""
        self._fold_if_due(self._publish(df, self._layout_for(df)))

    @contextmanager
    def upserting(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage an upsert and yield the written rows. Commit only if the block exits without an error."""
        base_layout = self._layout_for(df)
        with new_version(self.spark, self.folder) as path:
            layout = self._write(df, base_layout, path)
            yield self._scan(layout, [get_version_name(path)]).drop(_VERSION)
        self._fold_if_due(layout)

    def compact(self) -> None:
        """Rewrite the table as a single version, so that readers no longer scan earlier ones."""
        layout = self._layout()
        self._fold(layout, len(layout.live))

    def _fold_if_due(self, layout: _Layout) -> None:
        if len(layout.live) > self.compact_after:
            # To limit write amplification, add an older version only if it is no larger than the newer ones combined.
            sizes = list(layout.live.values())
            num_versions = max(2, len(layout.live) // 2)
            while num_versions < len(sizes) and sizes[-num_versions - 1] <= sum(
                sizes[-num_versions:]
            ):
                num_versions += 1
            self._fold(layout, num_versions)

    def _fold(self, layout: _Layout, num_versions: int) -> None:
        older_versions = dict(list(layout.live.items())[:-num_versions])
        self._publish(
            self._merged(layout, list(layout.live)[-num_versions:]),
            replace(layout, live=older_versions),
        )

    def _publish(self, df: DataFrame, base_layout: _Layout) -> _Layout:
        with new_version(self.spark, self.folder) as path:
            return self._write(df, base_layout, path)

    def _write(self, df: DataFrame, base: _Layout, path: str) -> _Layout:
        versioned_df = df.withColumn(_VERSION, lit(get_version_name(path)))
        with self._in_buckets(versioned_df, base) as bucketed_df:
            sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
            sorted_df.write.option("maxRecordsPerFile", self.file_rows).partitionBy(
                _BUCKET_COLUMN
            ).parquet(path)
        layout = replace(
            base,
            live=base.live
            | {get_version_name(path): filesystem.total_bytes(self.spark, path)},
        )
        filesystem.write_text(
            self.spark, f"{path}/{_LAYOUT_FILE}", json.dumps(asdict(layout))
        )
        return layout

    def _in_buckets(
        self, df: DataFrame, layout: _Layout
    ) -> AbstractContextManager[DataFrame]:
        if _BUCKET_COLUMN in df.columns:
            return nullcontext(df)
        return gathered_by(df.select("*", self._bucket(layout)), _BUCKET_COLUMN)

    def _layout_for(self, df: DataFrame) -> _Layout:
        if self.exists():
            return self._layout()
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.drop(_BUCKET_COLUMN).dtypes
        )
        return _Layout(
            schema, int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))), {}
        )

    def _layout(self) -> _Layout:
        path = get_latest_version(self.spark, self.folder)
        if path is None:
            raise FileNotFoundError(f"No table has been stored in {self.folder}.")
        return _Layout(
            **json.loads(filesystem.read_text(self.spark, f"{path}/{_LAYOUT_FILE}"))
        )

    @property
    def _partition_columns(self) -> Sequence[str]:
        return self.partition_by or self.keys[:1]

    def _bucket(self, layout: _Layout) -> Column:
        digits = (
            pmod(xxhash64(name), lit(layout.buckets))
            for name in self._partition_columns
        )
        return sum(
            digit * layout.buckets**position for position, digit in enumerate(digits)
        ).alias(_BUCKET_COLUMN)

    def _scan(
        self,
        layout: _Layout,
        versions: Sequence[str],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{version}/{name}"
            for version in versions
            for name in filesystem.list_names(self.spark, f"{self.folder}/{version}")
            if name.startswith(_BUCKET_COLUMN)
            and (buckets is None or int(name.partition("=")[2]) in buckets)
        ]
        return read_parquet_folders(
            self.spark, paths, f"{layout.schema}, {_VERSION} string"
        )

    def _files_holding(self, stored_df: DataFrame, values_df: DataFrame) -> DataFrame:
        """Prune a scan to the files containing any of the values. Collects at most one path per input file."""
        file_values = stored_df.select(
            *values_df.columns, col("_metadata.file_path").alias("_file")
        ).distinct()
        files = (
            file_values.join(values_df, values_df.columns, "semi")
            .select("_file")
            .distinct()
            .collect()
        )
        return read_parquet_folders(
            self.spark, sorted(unquote(uri) for (uri,) in files), stored_df.schema
        )

    def _merged(self, layout: _Layout, versions: Sequence[str]) -> DataFrame:
        """Merge versions, keeping the latest rows for each key.

        The oldest version usually holds most of the data, so it is only filtered and never ranked. Rows whose
        partition values occur in only one version cannot conflict, so they can skip the shuffle.
        """
        base_df = self._scan(layout, versions[:1]).drop(_VERSION)
        if len(versions) == 1:
            return base_df
        partition_versions = (
            self._scan(layout, versions)
            .select(*self._partition_columns, _VERSION)
            .distinct()
        )
        version_counts = partition_versions.groupBy(*self._partition_columns).agg(
            count("*").alias("_versions")
        )
        overlapping_values = version_counts.where(col("_versions") > 1).drop(
            "_versions"
        )
        base_overlap, base_only = split_by_bloom_filter(base_df, overlapping_values)
        updates, inserts = split_by_bloom_filter(
            self._scan(layout, versions[1:]), overlapping_values
        )
        unchanged = base_overlap.join(
            updates.select(*self.keys), list(self.keys), "anti"
        )
        return reduce(
            DataFrame.unionByName,
            [base_only, inserts.drop(_VERSION), unchanged, self._newest(updates)],
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
        )
        return (
            df.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age", _VERSION)
        )
