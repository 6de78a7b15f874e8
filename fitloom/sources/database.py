"""Parallel JDBC reads and writes for relational database tables."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fitloom.cluster import checkpoint_and_count, resolve_hadoop_path, parallelism
from fitloom.errors import InputError, require_choice
from fitloom.functions.arrays import map_batches
from fitloom.functions.expressions import quote_all
from fitloom.operators.imputation import missing_as_null
from fitloom.operators.validation import parse_names, require_columns

SETTINGS_PREFIX = "spark.fitloom.jdbc."
ROWS_PER_ROUND_TRIP = 10_000
SAVE_MODES = ("append", "replace", "create")

_ATTEMPT = "_attempt"


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC ``url`` and connection ``properties`` such as ``user``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create a client from ``spark.fitloom.jdbc.url``, or return None if it is not set.

        Other settings under ``spark.fitloom.jdbc.`` become connection properties.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Use Spark's bundled Derby database in ``folder``. It opens no port, so only this process can access it."""
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        if (
            spark.sparkContext.master.partition("[")[0] != "local"
            or fs.getScheme() != "file"
        ):
            raise InputError(
                f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        fs.mkdirs(hadoop_path)
        path = fs.makeQualified(hadoop_path).toUri().getPath()
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{path}/tables;create=true", max_connections=4)

    @property
    def _n_connections(self) -> int:
        return min(self.max_connections, parallelism(self.spark))

    def save(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write ``df`` in ``create``, ``append`` or ``replace`` mode. All modes create the table if it is absent.

        Non-finite numbers are written as null. Tasks write to a staging table, where a task retried after committing
        leaves duplicate rows. A single transaction then copies one attempt per task into the target table, so the
        rows become visible atomically and exactly once.
        """
        require_choice("save mode", mode, SAVE_MODES)
        cleaned_df = missing_as_null(df, df.columns, marks=())
        staging = re.sub(r"[^.]+$", f"staging_{uuid.uuid4().hex}", table)
        self._write(
            cleaned_df.limit(0),
            table,
            "errorifexists" if mode == "create" else "ignore",
        )
        schema_differs = self.read(table).dtypes != cleaned_df.dtypes
        self._write(
            cleaned_df.limit(0).withColumn(_ATTEMPT, lit(0).cast("long")),
            staging,
            "errorifexists",
        )
        try:
            attempt_ids = self._stage(cleaned_df, staging)
            if mode == "replace" and schema_differs:
                self._write(cleaned_df.limit(0), table, "overwrite")
            columns = ", ".join(map(self._quoted, cleaned_df.columns))
            ids_sql = ", ".join(map(str, [-1, *attempt_ids]))
            insert = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {self._quoted(_ATTEMPT)}"
            self._in_one_transaction(
                *[f"DELETE FROM {table}"] * (mode == "replace"),
                f"{insert} IN ({ids_sql})",
            )
        finally:
            self._in_one_transaction(f"DROP TABLE {staging}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(
            self.url,
            table,
            mode,
            {"batchsize": str(ROWS_PER_ROUND_TRIP), **self.properties},
        )

    def _stage(self, df: DataFrame, staging: str) -> list[int]:
        """Stage the rows tagged with a task attempt ID, and return the ID of one complete attempt per partition."""
        n_partitions = self._n_connections
        source_df, n_rows = checkpoint_and_count(df.repartition(n_partitions))

        def tag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task_context = TaskContext.get()
            attempt_id = (
                task_context.taskAttemptId() * n_partitions + task_context.partitionId()
            )
            return (
                batch.append_column(_ATTEMPT, pa.repeat(attempt_id, len(batch)))
                for batch in batches
            )

        self._write(
            map_batches(
                source_df, tag_rows, StructType(list(df.schema)).add(_ATTEMPT, "long")
            ),
            staging,
            "append",
        )
        id_col = self._quoted(_ATTEMPT)
        row_counts = self._ask(
            f"SELECT {id_col} AS attempt_no, COUNT(*) AS n_rows FROM {staging} GROUP BY {id_col}"
        )
        sorted_attempts = sorted(
            (count, int(attempt_id)) for attempt_id, count in row_counts
        )
        largest_attempts = {
            attempt_id % n_partitions: (attempt_id, count)
            for count, attempt_id in sorted_attempts
        }
        if sum(count for _, count in largest_attempts.values()) != n_rows:
            raise OSError(f"The database did not keep all {n_rows} rows")
        return [attempt_id for attempt_id, _ in largest_attempts.values()]

    def _in_one_transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def read(
        self,
        table: str,
        columns: str | Sequence[str] | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read ``columns`` (default: all), optionally range-partitioning the read on integer column ``split_by``."""
        properties = {"fetchsize": str(ROWS_PER_ROUND_TRIP), **self.properties}
        df = self.spark.read.jdbc(self.url, table, properties=properties)
        column_names = df.columns if columns is None else parse_names(columns)
        require_columns(df, [*column_names, *([split_by] if split_by else [])])
        min_key, max_key = self._range_of(table, split_by) if split_by else (None, None)
        if min_key is not None:
            partition_args = split_by, min_key, max_key + 1, self._n_connections
            df = self.spark.read.jdbc(
                self.url, table, *partition_args, properties=properties
            )
        return df.select(quote_all(column_names))

    def _range_of(self, table: str, column: str) -> tuple[int | None, int | None]:
        """Return the column's min and max. The query is pushed down because Spark would fetch the whole column."""
        quoted_col = self._quoted(column)
        return tuple(
            self._ask(
                f"SELECT MIN({quoted_col}) AS low_key, MAX({quoted_col}) AS high_key FROM {table}"
            )[0]
        )

    def _ask(self, query: str) -> list[Row]:
        """Run a query in the database and collect the result to the driver. Intended for small results."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        ).collect()

    def _quoted(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char
