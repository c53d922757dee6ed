"""Table sources that read the input tables with their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from lotmend.functions import log
from lotmend.schemas import TABLE_SCHEMAS

_INTEGER_TYPES_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]

# Per-table mapping from declared to source column names, where they differ.
ColumnMap = Mapping[str, Mapping[str, str]]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or cannot be cast losslessly."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    name: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns in ``schema``, resolving source names through ``columns``.

    Only lossless casts are allowed. Ids may also be stored as decimals; those columns are scanned
    once here, and the table is rejected if any value is fractional or overflows a 64-bit integer.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, select_exprs, decimal_id_cols = [], [], []
    for field in schema:
        source_col = (columns or {}).get(field.name, field.name)
        actual_type = source_types.get(source_col.lower())
        cast_expr = col(source_col).cast(field.dataType)
        if actual_type is None:
            errors.append(f"{source_col} is missing")
        elif isinstance(actual_type, DecimalType) and field.dataType == LongType():
            decimal_id_cols.append(source_col)
            error_expr = raise_error(f"{name}: {source_col} is no 64-bit integer")
            cast_expr = when(_is_lossy_long_cast(source_col), error_expr).otherwise(
                cast_expr
            )
        elif not _is_safe_upcast(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{source_col} is {actual_type.simpleString()}, not {expected_type}"
            )
        select_exprs.append(cast_expr.alias(field.name))
    if decimal_id_cols and not errors:
        invalid_values = df.agg(
            *(F.min(when(_is_lossy_long_cast(c), col(c))) for c in decimal_id_cols)
        ).first()
        errors = [
            f"{source_col} holds {invalid_value}, which is no 64-bit integer"
            for source_col, invalid_value in zip(decimal_id_cols, invalid_values)
            if invalid_value is not None
        ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return df.select(*select_exprs)


def _is_lossy_long_cast(decimal_col: str) -> Column:
    return ~col(decimal_col).eqNullSafe(col(decimal_col).try_cast("long"))


def _is_safe_upcast(actual: DataType, declared: DataType) -> bool:
    if actual in _INTEGER_TYPES_BY_WIDTH and declared in _INTEGER_TYPES_BY_WIDTH:
        return _INTEGER_TYPES_BY_WIDTH.index(actual) <= _INTEGER_TYPES_BY_WIDTH.index(
            declared
        )
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return _is_safe_upcast(actual.elementType, declared.elementType)
    return actual == declared


class Tables(ABC):
    """Base class for input table sources. Read a table by name, as in ``tables["lots"]``.

    Args:
        columns: Per-table mapping from declared to source column names, where they differ.
    """

    def __init__(self, spark: SparkSession, columns: ColumnMap | None = None):
        self.spark = spark
        self.columns = columns or {}

    @abstractmethod
    def stored(self, name: str) -> DataFrame:
        """Read the raw table, with all columns in their source names and types."""

    def checked(self, name: str) -> DataFrame:
        """Read a table, raising :class:`SchemaMismatch` if it fails schema validation."""
        return conform_to_schema(
            self.stored(name), TABLE_SCHEMAS[name], name, self.columns.get(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.checked(name)

    def result_requests(self) -> DataFrame:
        """Return results with ``history_id`` and ``request``, including each logged lot's latest."""
        return self["lot_history"].filter(log.is_result())

    def stored_name(self, name: str, column: str) -> str:
        """Return the source name of a declared column."""
        return self.columns.get(name, {}).get(column, column)

    def as_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Convert ``df``, which has some of a table's declared columns, to source names and types."""
        source_schema = (
            self.stored(name)
            .select(*(self.stored_name(name, c) for c in df.columns))
            .schema
        )
        pairs = zip(df.columns, source_schema)
        return df.select(
            *(col(c).cast(field.dataType).alias(field.name) for c, field in pairs)
        )


class DataFrameTables(Tables):
    """Table source backed by caller-supplied DataFrames from any Spark data source."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        columns: ColumnMap | None = None,
    ):
        super().__init__(spark, columns)
        self._tables = dict(tables)

    def stored(self, name: str) -> DataFrame:
        return self._tables[name]


class FolderTables(Tables):
    """Table source backed by one ``NAME.parquet`` file or directory per table.

    Each table's file listing is cached, so jobs that share this object see the same rows even as
    new files arrive. With ``verify`` or a column map, the stored schema is first validated against
    the declared one; otherwise, columns missing from the files are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        verify: bool = False,
        columns: ColumnMap | None = None,
    ):
        super().__init__(spark, columns)
        self.verify = verify or columns is not None
        self.folder = str(data_dir).rstrip("/")
        self._listed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._listed:
            reader = self.spark.read.schema(TABLE_SCHEMAS[name])
            df = self.checked(name) if self.verify else reader.parquet(self.path(name))
            self._listed.setdefault(name, df)
        return self._listed[name]
