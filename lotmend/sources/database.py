"""JDBC access to the marketplace database, with parallel reads and single-statement writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from lotmend.schemas import TABLE_SCHEMAS
from lotmend.sources.tables import ColumnMap, Tables

# Reads are range-partitioned on the first column; override it if not an evenly distributed id.
_PARTITION_COLUMNS = {"contracts": "lot_id", "contract_documents": "lot_id"}


class DatabaseTables(Tables):
    """Table source backed by a JDBC database.

    Args:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as the user and password.
        relations: Mapping from declared table names to qualified database names, where they differ.
        columns: Per-table mapping from declared to database column names, where they differ.
        partitions: Maximum number of parallel connections used to read or write a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        columns: ColumnMap | None = None,
        partitions: int = 16,
    ):
        super().__init__(spark, columns)
        self._url = url
        self._options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }
        self._relations = {
            **dict(zip(TABLE_SCHEMAS, TABLE_SCHEMAS)),
            **(relations or {}),
        }
        self._partitions = partitions

    def stored(self, name: str) -> DataFrame:
        relation = self._relations[name]
        partition_col = self.stored_name(
            name, _PARTITION_COLUMNS.get(name, TABLE_SCHEMAS[name].names[0])
        )
        unpartitioned_df = self._load(dbtable=relation)
        column_types = {
            field.name.lower(): field.dataType for field in unpartitioned_df.schema
        }
        if not isinstance(column_types.get(partition_col.lower()), NumericType):
            return unpartitioned_df
        lower_bound, upper_bound = self._load(
            query=f"SELECT MIN({partition_col}) AS low_id, MAX({partition_col}) AS high_id FROM {relation}"
        ).first()
        if lower_bound == upper_bound or max(-lower_bound, upper_bound) >= 2**63:
            return unpartitioned_df
        return self._load(
            dbtable=relation,
            partitionColumn=partition_col,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=self._partitions,
        )

    def update(self, name: str, df: DataFrame, key: str, columns: Sequence[str]) -> int:
        """Update ``columns`` from ``df`` (one row per key) and return the matched row count."""
        relation = self._relations[name]
        df = self.as_stored(name, df.select(key, *columns))
        key, *columns = df.columns
        with self._staged(relation, df) as (staging, execute):
            match_clause = f"FROM {staging} s WHERE s.{key} = t.{key}"
            assignments = ", ".join(
                f"{c} = (SELECT DISTINCT s.{c} {match_clause})" for c in columns
            )
            execute(f"CREATE INDEX {staging}_key ON {staging} ({key})")
            return execute(
                f"UPDATE {relation} t SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
            )

    def insert_missing(self, name: str, df: DataFrame, key: str) -> int:
        """Insert rows whose key is not already in the table and return the inserted row count."""
        df = self.as_stored(name, df)
        key = self.stored_name(name, key)
        relation = self._relations[name]
        columns = ", ".join(df.columns)
        with self._staged(relation, df) as (staging, execute):
            return execute(
                f"INSERT INTO {relation} ({columns}) SELECT DISTINCT {columns} FROM {staging} s"
                f" WHERE NOT EXISTS (SELECT 1 FROM {relation} t WHERE t.{key} = s.{key})"
            )

    def _load(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(url=self._url, **self._options)
        return reader.options(**options).load()

    @contextmanager
    def _staged(
        self, relation: str, df: DataFrame
    ) -> Iterator[tuple[str, Callable[[str], int]]]:
        """Load ``df`` into a staging table in parallel; yield its name and a function to run SQL.

        Tasks never write to the target table, so an interrupted run leaves it unchanged. A retried
        task may stage duplicate rows, so statements must use ``SELECT DISTINCT``.
        """
        jvm = self.spark._jvm
        staging = f"lotmend_{uuid.uuid4().hex[:16]}"
        properties = jvm.java.util.Properties()
        properties.putAll(self._options)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            execute = connection.createStatement().executeUpdate
            columns = ", ".join(df.columns)
            execute(
                f"CREATE TABLE {staging} AS SELECT {columns} FROM {relation} WITH NO DATA"
            )
            try:
                writer = df.write.option("numPartitions", self._partitions)
                writer.jdbc(self._url, staging, "append", self._options)
                yield staging, execute
            finally:
                execute(f"DROP TABLE {staging}")
