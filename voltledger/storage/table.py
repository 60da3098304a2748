"""A versioned table with atomic full overwrites.

Spark's plain overwrite deletes the old data before it writes the new. Here each full write goes
to its own version directory (``v000001``, ``v000002`` and so on), and readers use the latest
committed one. Each version is an ordinary partitioned dataset. Older versions remain until a
retention job removes them. Concurrent writers are not supported.
"""

import copy
import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from voltledger.limits import MAX_NAMED_PARTITIONS
from voltledger.operators.lookup import join_lookup
from voltledger.schema import PARTITION_KEY
from voltledger.session import create_empty_df
from voltledger.storage.folders import Folder, batched_listing, escape_glob_path
from voltledger.storage.partitions import (
    DIGEST_MARKER,
    build_partition_glob,
    encode_partition_label,
    exceeds_label_limit,
    decode_partition_label,
    coalesce_small_files,
    partition_digest,
    write_partitioned,
)

# Optional boolean column that marks tombstone rows, which are visible only to merges.
WITHDRAWN = "withdrawn"
# Built-in Spark formats that store every value losslessly.
FACT_FORMATS = ("parquet", "orc")

_VERSION_PATTERN = re.compile(r"v[0-9]+")
_SCHEMAS_DIR = "_schemas"
_COMPLETE = "_COMPLETE"
_APPLIED = "_APPLIED"
_PENDING = "_pending"
# Prefix of the hidden column that stores partition values too long for a directory name.
_FULL_LOAD_PREFIX = "_full_"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class TableNotFound(FileNotFoundError):
    """Raised when no committed table version exists at the path."""


class Table:
    """A table at ``path``, partitioned by the given columns and stored in a Spark file format.

    Disable ``rebalance`` to avoid a shuffle when the rows are already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._format = file_format
        self._options = dict(options or {})
        self._rebalance = rebalance
        self._packed = False
        self._root = Folder(spark, path)

    def packed(self) -> "Table":
        """Return a view of this table that coalesces small files into fewer read tasks.

        Suited to jobs that pass rows unchanged to a shuffle or to another write.
        """
        table = copy.copy(self)
        table._packed = True
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_complete() is not None

    def location(self) -> str:
        """Return the path of the current version, for tools that read the files directly."""
        return self._current().path

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, which new readers never open."""
        paths = [f"{self._root.path}/{name}" for name in self._version_names()]
        return paths[: paths.index(self.location())]

    def retire_superseded(self, dest: Folder) -> None:
        """Move older versions out of the table directory, for tools that read it recursively."""
        for path in self.superseded():
            Folder(self.spark, path).move_to(
                dest / f"{path.rsplit('/')[-1]}-{uuid.uuid4().hex}"
            )

    def files(self) -> DataFrame:
        """Return the ``path``, ``n_bytes`` and partition labels of each current data file."""
        partition_ddl = "".join(f", {name} string" for name in self.partition_by)
        reader = self.spark.read.schema(_BINARY_FILE_SCHEMA + partition_ddl)
        with batched_listing(self.spark):
            files_df = reader.load(escape_glob_path(self.location()), "binaryFile")
        if self.partition_by and not self._current().count_matches("*=*"):
            files_df = create_empty_df(self.spark, files_df.schema)
        return files_df.select(
            "path", col("length").alias("n_bytes"), *self.partition_by
        )

    def read(self, **partition_filters: object) -> DataFrame:
        """Read the current rows with the schema they were written with.

        ``read(distributor="ALFA")`` is equivalent to filtering on that partition column, but
        avoids listing the files of all other partitions.
        """
        df = self._all_rows(
            {name: [value] for name, value in partition_filters.items()}
        )
        for name, value in partition_filters.items():
            df = df.filter(col(name) == lit(value))
        if WITHDRAWN not in df.columns:
            return df
        return df.filter(~col(WITHDRAWN).eqNullSafe(True)).drop(WITHDRAWN)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows, including tombstones, from the partitions present in ``keys_df``.

        A partition column missing from ``keys_df`` matches any value.
        """
        key_cols = [name for name in self.partition_by if name in keys_df.columns]
        partitions_df = keys_df.select(*key_cols).distinct()
        labels = [
            encode_partition_label(col(name)) if dtype == "string" else col(name)
            for name, dtype in partitions_df.dtypes
        ]
        partitions_df = partitions_df.withColumn("_partition", partition_digest(labels))
        limit = MAX_NAMED_PARTITIONS.of(self.spark)
        key_rows = partitions_df.take(limit + 1)
        values = {
            name: {row[name] for row in key_rows}
            for name in key_cols
            if len(key_rows) <= limit
        }
        version = self._current()
        stored_df = self._scan(version, build_partition_glob(self.partition_by, values))
        stored_df = stored_df.withColumn(
            "_partition", partition_digest(map(col, key_cols))
        )
        if len(key_rows) > limit:
            stored_df = join_lookup(
                stored_df,
                partitions_df.select("_partition"),
                ["_partition"],
                "left_semi",
            )
        else:
            in_list = ", ".join(f"'{row['_partition']}'" for row in key_rows)
            stored_df = stored_df.filter(
                f"_partition IN ({in_list})" if key_rows else "false"
            )
        return self._with_names(stored_df.drop("_partition"), version)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``. Readers see the old data until commit."""
        self.publish(self.stage(rows))

    def stage(self, rows: DataFrame) -> Folder:
        """Write ``rows`` as a new, uncommitted version that is not yet visible to readers."""
        version_number = (
            max((int(name[1:]) for name in self._version_names()), default=0) + 1
        )
        version = self._root / f"v{version_number:06d}"
        self._write(self._labelled(rows), version, self.partition_by)
        _save_schema(version, rows.schema)
        return version

    def publish(self, version: Folder) -> None:
        """Atomically commit a staged version, making it the current one."""
        version.create(_COMPLETE)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        The overwrite is not atomic across partitions, so the new rows are staged first. If the job
        is interrupted, the next change to the table first completes this one from the staged copy.
        Columns missing from either ``rows`` or the table are filled with nulls.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        if not self.exists():
            self.replace(rows)
            return
        self.recover()
        version = self._current()
        stored_schema = _read_latest_schema(version)
        new_fields = [
            field for field in rows.schema if field.name not in stored_schema.names
        ]
        if new_fields:
            _save_schema(version, StructType([*stored_schema, *new_fields]))
        with (version / _PENDING).transient_subfolder(_COMPLETE) as staging_dir:
            self._write(self._labelled(rows), staging_dir, ())
            _save_schema(staging_dir, rows.schema)
            staging_dir.create(_COMPLETE)
            self._apply(staging_dir, version)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions in ``updates_df`` with ``merge_fn(stored_df, updates_df)``."""
        self.recover()
        stored_df = (
            self.read_partitions(updates_df) if self.exists() else updates_df.limit(0)
        )
        self.replace_partitions(merge_fn(stored_df, updates_df))

    def upsert(self, updates_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing any stored rows that match on ``key_cols``."""

        def merge_by_key(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            unmatched_df = stored_df.join(new_df, list(key_cols), "left_anti")
            return unmatched_df.unionByName(new_df, allowMissingColumns=True)

        self.merge(updates_df, merge_by_key)

    def recover(self) -> None:
        """Complete any partition overwrite that was interrupted in an earlier run."""
        version = self._newest_complete()
        for name in (version / _PENDING).names() if version else []:
            staging_dir = version / _PENDING / name
            if staging_dir.has(_COMPLETE) and not staging_dir.has(_APPLIED):
                self._apply(staging_dir, version)
                staging_dir.create(_APPLIED)

    def _apply(self, staging_dir: Folder, version: Folder) -> None:
        overwrite_options = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
        self._write(
            self._scan(staging_dir), version, self.partition_by, **overwrite_options
        )

    def _write(
        self,
        rows: DataFrame,
        folder: Folder,
        partition_by: Sequence[str],
        **options: str,
    ) -> None:
        options = self._options | options
        write_partitioned(
            rows,
            folder.path,
            partition_by,
            self._format,
            rebalance=self._rebalance,
            **options,
        )

    def _all_rows(self, partition_filters: Mapping[str, Collection]) -> DataFrame:
        version = self._current()
        df = self._scan(
            version, build_partition_glob(self.partition_by, partition_filters)
        )
        return self._with_names(df, version)

    def _with_names(self, rows: DataFrame, version: Folder) -> DataFrame:
        for name in self._text_partitions(rows.schema):
            decoded_df = rows.withColumn(name, decode_partition_label(col(name)))
            digest_glob = (
                "*=*/" * self.partition_by.index(name) + f"{name}=*{DIGEST_MARKER}"
            )
            if _FULL_LOAD_PREFIX + name in rows.columns and version.count_matches(
                digest_glob
            ):
                # Use two scans so that filters on this column still prune the unhashed partitions.
                is_digest = col(name).endswith(DIGEST_MARKER)
                decoded_df = rows.filter(~is_digest).withColumn(
                    name, decode_partition_label(col(name))
                )
                decoded_df = decoded_df.union(
                    rows.filter(is_digest).withColumn(
                        name, col(_FULL_LOAD_PREFIX + name)
                    )
                )
            rows = decoded_df.drop(_FULL_LOAD_PREFIX + name)
        return rows

    def _scan(self, folder: Folder, glob: str = "") -> DataFrame:
        schema = _read_latest_schema(folder)
        hidden_fields = [
            StructField(_FULL_LOAD_PREFIX + name, StringType())
            for name in self._kept_in_full(schema)
        ]
        schema = StructType([*schema, *hidden_fields])
        if glob and not folder.count_matches(glob):
            return create_empty_df(self.spark, schema)
        root = escape_glob_path(folder.path)
        # Spark logs a stack trace if the only path is a glob, so add the marker, which it ignores.
        paths = [f"{root}/{glob}", f"{root}/{_COMPLETE}"] if glob else [root]
        reader = self.spark.read.options(basePath=folder.path, **self._options)
        with batched_listing(self.spark):
            df = reader.load(paths, self._format, schema)
        return (coalesce_small_files(df) if self._packed else df).select(*schema.names)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        labels = {
            name: encode_partition_label(col(name))
            for name in self._text_partitions(rows.schema)
        }
        for name in self._kept_in_full(rows.schema):
            labels[_FULL_LOAD_PREFIX + name] = when(
                exceeds_label_limit(col(name)), col(name)
            )
        return rows.withColumns(labels)

    def _text_partitions(self, schema: StructType) -> list[str]:
        return [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]

    def _kept_in_full(self, schema: StructType) -> list[str]:
        """Return the partition columns that get a hidden full-value column.

        CSV tables get none, because external tools read their files.
        """
        return [] if self._format == "csv" else self._text_partitions(schema)

    def _version_names(self) -> list[str]:
        names = filter(_VERSION_PATTERN.fullmatch, self._root.names())
        return sorted(names, key=lambda name: int(name[1:]))

    def _newest_complete(self) -> Folder | None:
        versions = (self._root / name for name in reversed(self._version_names()))
        return next((version for version in versions if version.has(_COMPLETE)), None)

    def _current(self) -> Folder:
        version = self._newest_complete()
        if version is None:
            raise TableNotFound(
                f"no complete table at {self.path}; run the job that writes it"
            )
        return version


def fact_table(spark: SparkSession, path: str, file_format: str = "parquet") -> Table:
    """Return the fact table, partitioned by year and then distributor."""
    return Table(spark, path, PARTITION_KEY, file_format)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, partition_by)
    table.replace(rows)
    return table.read()


def _save_schema(folder: Folder, schema: StructType) -> None:
    """Save the schema, named by column count. Columns are only added, so the latest sorts last."""
    (folder / _SCHEMAS_DIR).create(f"{len(schema):06d}.json", schema.json())


def _read_latest_schema(folder: Folder) -> StructType:
    schemas_dir = folder / _SCHEMAS_DIR
    latest_file = max(name for name in schemas_dir.names() if name.endswith(".json"))
    return StructType.fromJson(json.loads(schemas_dir.read_text(latest_file)))
