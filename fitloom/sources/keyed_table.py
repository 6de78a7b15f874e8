"""A Parquet table with one row per key that supports upserts."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from fitloom.cluster import checkpoint, resolve_hadoop_path
from fitloom.functions.expressions import quote
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace


class KeyedTable:
    """A table hash-partitioned by key into ``n_buckets`` directories. An upsert rewrites only the affected buckets.

    New buckets are staged next to the table and then moved into place, so retrying an interrupted upsert completes it.
    A replaced bucket is deleted only if this instance wrote it; older ones are archived in ``<name>_replaced``.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        key: str,
        n_buckets: int = 16,
    ):
        self._workspace = workspace
        self._name = name
        self._schema = schema
        self._key = key
        self._n_buckets = n_buckets
        self._files, self._root = resolve_hadoop_path(
            workspace.spark, workspace.path(name)
        )
        self._own_buckets = set()

    def read(self) -> DataFrame:
        return self._bucketed().drop("bucket")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by key. Retrying the latest ``batch_id`` with the same rows is idempotent."""
        df = checkpoint(
            df.withColumn(
                "bucket", pmod(xxhash64(quote(self._key)), self._n_buckets).cast("int")
            )
        )
        staging_prefix = self._workspace.path(f"{self._name}_changes/{batch_id}")
        pending_dirs = [
            marker.getParent()
            for marker in self._matching(f"{staging_prefix}-*/_SUCCESS")
        ]
        if pending_dirs:
            self._own_buckets -= self._move_in(pending_dirs[0])
            return
        affected_buckets = [
            row.bucket for row in df.select("bucket").distinct().collect()
        ]
        if affected_buckets:
            existing_df = self._bucketed().filter(col("bucket").isin(affected_buckets))
            _, staging_dir = resolve_hadoop_path(
                self._workspace.spark, f"{staging_prefix}-{uuid.uuid4().hex}"
            )
            merged_df = df.unionByName(
                existing_df.join(df, self._key, "left_anti")
            ).repartition("bucket")
            merged_df.write.partitionBy("bucket").parquet(staging_dir.toString())
            self._own_buckets |= self._move_in(staging_dir)
            self._files.delete(staging_dir, True)

    def _bucketed(self) -> DataFrame:
        spark = self._workspace.spark
        schema = f"{self._schema}, bucket INT"
        if not self._workspace.exists(self._name):
            return small_table(spark, [], schema)
        return spark.read.schema(schema).parquet(self._workspace.path(self._name))

    def _matching(self, pattern: str) -> Iterator:
        return (
            status.getPath()
            for status in self._files.globStatus(
                resolve_hadoop_path(self._workspace.spark, pattern)[1]
            )
        )

    def _move(self, source, target) -> None:
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(source, target)
        ):
            raise OSError(f"Could not move {source} to {target}")

    def _move_in(self, staging_dir) -> set[str]:
        buckets = {
            bucket.getName(): bucket
            for bucket in self._matching(f"{staging_dir}/bucket=*")
        }
        for name, bucket in buckets.items():
            target = self._root.suffix(f"/{name}")
            if name in self._own_buckets:
                self._files.delete(target, True)
            elif self._files.exists(target):
                self._move(
                    target, self._root.suffix(f"_replaced/{uuid.uuid4().hex}/{name}")
                )
            self._move(bucket, target)
        return set(buckets)
