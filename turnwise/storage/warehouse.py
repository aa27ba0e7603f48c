"""A database of Parquet tables in the Spark catalog."""

import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnwise.operators.writers import CONCURRENT_WRITERS_CONF, repartition_by_date
from turnwise.session import cached, overriding
from turnwise.storage.scratch import scratch_folder

Partition = Mapping[str, object]

_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_STATIC_OVERWRITE = re.compile("'partitionOverwriteMode' = 'static'", re.IGNORECASE)
_WRITE_COMPLETE_PROPERTY = "turnwise.whole"


class Warehouse:
    """The catalog database that the jobs write to. It is created if it does not exist.

    Every write can be repeated with the same outcome. A table has one writer at a time. Partitioned
    tables that were made elsewhere are written like any other and keep their own settings.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._writable: set[str] = set()
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        name = f"turnwise_scratch_{uuid.uuid4().hex}"
        return cls(spark, name, scratch_folder(spark, "warehouse"))

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, or its staging table if ``replace_table`` was interrupted mid-swap."""
        try:
            return self.spark.table(self.full_name(table))
        except AnalysisException:
            if not self._has_whole_successor(table):
                raise
            return self.spark.table(self.full_name(_staging_table_name(table)))

    def schema(self, table: str) -> StructType:
        """The columns of a table; none if it does not exist."""
        is_readable = self.exists(table) or self._has_whole_successor(table)
        return self.read(table).schema if is_readable else StructType()

    def attach(self, table: str, path: str) -> None:
        """Create a view over existing Parquet files without copying or managing them."""
        source = f"parquet.{_quote_identifier(path)}"
        self.spark.sql(f"CREATE VIEW {self.full_name(table)} AS SELECT * FROM {source}")

    def replace_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace a table's data and schema. A complete copy stays readable if interrupted."""
        self.finish_replacement(table)
        staging_table = _staging_table_name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(staging_table)}")
        self._write(staging_table, df, partition_by)
        self.set_properties(staging_table, {_WRITE_COMPLETE_PROPERTY: "true"})
        self._swap(table)

    def finish_replacement(self, table: str) -> None:
        """Swap in any fully written staging table left by an interrupted ``replace_table``."""
        if self._has_whole_successor(table):
            self._swap(table)

    def _has_whole_successor(self, table: str) -> bool:
        return _WRITE_COMPLETE_PROPERTY in self.properties(_staging_table_name(table))

    def _swap(self, table: str) -> None:
        name = self.full_name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"ALTER TABLE {self.full_name(_staging_table_name(table))} RENAME TO {name}"
        )

    def prepare(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> StructType:
        """Create the table or add any missing columns, then return its schema."""
        name = self.full_name(table)
        if not self.exists(table):
            columns = ", ".join(map(_quote_identifier, partition_by))
            partitioning = (
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({columns})"
            )
            definition = f"({_schema_ddl(schema)}) USING parquet {partitioning if columns else ''}"
            self.spark.sql(f"CREATE TABLE {name} {definition}")
        elif table not in self._writable:
            if _STATIC_OVERWRITE.search(
                self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            ):
                raise ValueError(
                    f"{name} demands static overwrites, which would replace all of it"
                )
        self._writable.add(table)
        table_schema = self.read(table).schema
        existing_columns = {column.lower() for column in table_schema.names}
        new_fields = [
            field for field in schema if field.name.lower() not in existing_columns
        ]
        if not new_fields:
            return table_schema
        self.spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({_schema_ddl(StructType(new_fields))})"
        )
        return self.read(table).schema

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        New columns are added to the table schema, and columns missing from ``df`` are set to null.
        """
        self._write(table, df, partition_by)

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        table_schema = self.prepare(table, df.schema, partition_by)
        input_columns = {column.lower() for column in df.columns}
        aligned = df.selectExpr(
            *[
                _quote_identifier(column) if column.lower() in input_columns else "NULL"
                for column in table_schema.names
            ]
        )
        with overriding(df.sparkSession, _DYNAMIC_OVERWRITE | CONCURRENT_WRITERS_CONF):
            aligned.write.insertInto(self.full_name(table), overwrite=True)
        self.spark.catalog.refreshTable(self.full_name(table))

    def replace_date_range(
        self, table: str, df: DataFrame, date_column: str, dates: Collection[date]
    ) -> None:
        """Overwrite all partitions from the earliest to the latest of the ``dates`` in ``df``.

        Partitions in that range with no new rows are dropped. If ``dates`` is empty, no data
        changes.
        """
        if not dates:
            if not self.exists(table):
                self.prepare(table, df.schema, [date_column])
            return
        partitions = self.partitions(table)
        new_dates = {day.isoformat() for day in dates}
        if any(list(partition) != [date_column] for partition in partitions):
            raise ValueError(
                f"{self.full_name(table)} is not partitioned by {date_column} alone"
            )
        unmatched_dates = {
            partition[date_column] for partition in partitions
        } - new_dates
        stale_dates = [
            day for day in unmatched_dates if min(new_dates) <= day <= max(new_dates)
        ]
        self.replace_partitions(table, df, [date_column])
        self.drop_partitions(table, [{date_column: day} for day in stale_dates])

    def store_report(
        self, table: str, report: DataFrame, date_column: str = "record_date"
    ) -> None:
        """Compute ``report`` once and overwrite its date range. Null dates are rejected."""
        with cached(report):
            row_counts = dict(report.groupBy(date_column).count().collect())
            if None in row_counts:
                raise ValueError(
                    f"{row_counts[None]} rows for {table} have no {date_column}"
                )
            repartitioned = repartition_by_date(
                report, date_column, row_counts, date_column
            )
            self.replace_date_range(table, repartitioned, date_column, row_counts)

    def read_report(self, table: str, date_column: str = "record_date") -> DataFrame:
        """Read a report for display, with the date column first and sorted by ascending date."""
        report = self.read(table)
        value_columns = [
            column for column in report.columns if column.lower() != date_column
        ]
        return report.select(date_column, *value_columns).orderBy(date_column)

    def partitions(self, table: str) -> list[dict[str, str]]:
        """List partition specs as lowercase column name to string value, if the table exists."""
        if not self.exists(table):
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}").collect()
        specs = [
            [segment.split("=", 1) for segment in path.split("/")] for (path,) in rows
        ]
        return [
            {column.lower(): unquote(value) for column, value in spec} for spec in specs
        ]

    def add_partition(self, table: str, partition: Partition) -> None:
        """Register an empty partition."""
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} ADD {_partition_clause(partition)}"
        )

    def drop_partitions(self, table: str, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions if they exist."""
        clauses = ", ".join(map(_partition_clause, partitions))
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} DROP IF EXISTS {clauses}"
            )

    def properties(self, table: str) -> dict[str, str]:
        """The properties of a table; none if it does not exist."""
        if not self.exists(table):
            return {}
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        )

    def set_properties(self, table: str, properties: Mapping[str, object]) -> None:
        """Set multiple table properties in a single catalog operation."""
        pairs = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} SET TBLPROPERTIES ({pairs})"
        )


def _staging_table_name(table: str) -> str:
    return f"{table}__incoming"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _partition_clause(partition: Partition) -> str:
    values = [
        f"{_quote_identifier(column)} = {_quote_literal(value)}"
        for column, value in partition.items()
    ]
    return f"PARTITION ({', '.join(values)})"
