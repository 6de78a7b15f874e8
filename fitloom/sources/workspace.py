"""A directory that stores a job's tables and models by name."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.cluster import map_concurrently, resolve_hadoop_path, get_shared_dir
from fitloom.errors import InputError
from fitloom.sources.tables import small_table
from fitloom.stages import Fitted

OUTPUT_SETTING = "spark.fitloom.output.dir"


@dataclass(frozen=True)
class Workspace:
    """Stores tables as Parquet directories at ``<root>/<name>``. Never overwrites or deletes existing data."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Workspace":
        """Create a workspace for one run of ``job`` under the configured output directory, or else the shared one."""
        output_dir = (
            spark.conf.get(OUTPUT_SETTING, None) or f"{get_shared_dir(spark)}/output"
        )
        return cls(spark, f"{output_dir}/{job}/run-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.exists(hadoop_path)

    def count_parts(self, name: str) -> int:
        """Count the subdirectories of ``name`` that have a ``_SUCCESS`` marker."""
        fs, marker_glob = resolve_hadoop_path(
            self.spark, self.path(f"{name}/*/_SUCCESS")
        )
        return len(fs.globStatus(marker_glob) or [])

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def save(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        append: bool = False,
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps do not recompute it."""
        path = self.path(name)
        df.write.parquet(
            path,
            mode="append" if append else "errorifexists",
            partitionBy=list(partition_by) or None,
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        return map_concurrently(
            self.spark, lambda name: self.save(tables[name], name), tables
        )

    def save_model(self, model: Fitted, name: str = "model") -> str:
        model.write().session(self.spark).save(self.path(name))
        return self.path(name)

    def load_model(self, name: str = "model") -> Fitted:
        return Fitted.read().session(self.spark).load(self.path(name))

    def claim(self, name: str, config: Mapping) -> None:
        """Record the config used to build ``name``, raising ``InputError`` if a previous run used a different one."""
        current = {
            key: json.dumps(value, default=repr, sort_keys=True)
            for key, value in config.items()
        }
        build_table = partial(
            small_table, self.spark, current.items(), "setting STRING, value STRING"
        )
        stored = dict(self.table_once(f"requests/{name}", build_table).collect())
        changed_keys = sorted(
            key for key in current | stored if current.get(key) != stored.get(key)
        )
        if changed_keys:
            raise InputError(
                f"{self.path(name)} was made with other {', '.join(changed_keys)}; use a new workspace"
            )

    def table_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the table if a previous run committed it; otherwise build and save it."""
        return self.load(name) if self.is_complete(name) else self.save(build(), name)

    def model_once(self, name: str, fit: Callable[[], Fitted]) -> Fitted:
        """Load the model if a previous run committed it; otherwise fit and save it."""
        if self.is_complete(name, "metadata/_SUCCESS"):
            return self.load_model(name)
        model = fit()
        self.save_model(model, name)
        return model

    def is_complete(self, name: str, marker: str = "_SUCCESS") -> bool:
        """Check for Spark's commit marker. Partial output from an interrupted write is moved to a hidden directory."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path(name))
        if fs.exists(hadoop_path.suffix(f"/{marker}")):
            return True
        if fs.exists(hadoop_path):
            fs.rename(
                hadoop_path,
                hadoop_path.getParent().suffix(
                    f"/.interrupted-{uuid.uuid4().hex[:12]}"
                ),
            )
        return False
