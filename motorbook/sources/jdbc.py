"""Serving tables in MySQL or another SQL database.

Spark commits JDBC writes per partition, so a failed write would leave a partial load. Rows are
therefore written to a staging table in parallel, then copied to the target table in one transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motorbook.errors import require_settings
from motorbook.schemas import TableSchema
from motorbook.scratch import materialize, create_empty_df
from motorbook.sources.serving import InsertPlan, LoadReport, MergeReport, plan_merge


class JdbcServing:
    """Serving tables accessed over JDBC. The JDBC driver must be on the application's classpath.

    ``properties`` contains the user and password. Missing tables are created with their primary keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        batch_size: int = 10_000,
    ):
        require_settings(url=url)
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._options = {
            **self._properties,
            "url": url,
            "numPartitions": connections,
            "batchsize": batch_size,
            "fetchsize": batch_size,
        }

    def read(self, table_schema: TableSchema) -> DataFrame:
        self._create_if_missing(table_schema)
        with self._transaction() as statement:
            bounds = statement.executeQuery(
                f"SELECT MIN({table_schema.key}), MAX({table_schema.key}) FROM {table_schema.name}"
            )
            bounds.next()
            lower_bound = bounds.getObject(1)
            upper_bound = bounds.getObject(2)
        if lower_bound is None:
            return create_empty_df(self.spark, table_schema.schema)
        partition_options = {
            "partitionColumn": table_schema.key,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        df = self.spark.read.load(
            format="jdbc",
            dbtable=table_schema.name,
            **partition_options,
            **self._options,
        )
        return df.select(
            *[
                col(field.name).cast(field.type).alias(field.name)
                for field in table_schema.fields
            ]
        )

    def insert_absent(
        self, table_schema: TableSchema, incoming_df: DataFrame
    ) -> LoadReport:
        insert_plan = InsertPlan(incoming_df, self.read(table_schema), table_schema)
        # Spark's JDBC writer doesn't report observed metrics, so materialize the rows first to get the counts.
        with self._staged(materialize(insert_plan.rows), table_schema) as staging_table:
            self._execute(_insert_absent_sql(table_schema, staging_table))
        return insert_plan.report()

    def upsert(self, table_schema: TableSchema, incoming_df: DataFrame) -> MergeReport:
        report = plan_merge(self.read(table_schema), incoming_df, table_schema)
        changed_df = report.rows.filter(col("outcome").isin("inserted", "updated"))
        with self._staged(changed_df, table_schema) as staging_table:
            self._execute(
                f"DELETE FROM {table_schema.name} WHERE {table_schema.key} IN (SELECT {table_schema.key} FROM {staging_table})",
                _insert_absent_sql(table_schema, staging_table),
            )
        return report

    @contextmanager
    def _staged(self, df: DataFrame, table_schema: TableSchema) -> Iterator[str]:
        staging_table = f"{table_schema.name}_staging_{uuid.uuid4().hex[:12]}"
        self._execute(
            f"CREATE TABLE {staging_table} ({_column_definitions(table_schema)})"
        )
        try:
            writer = df.select(*table_schema.names).write.mode("append")
            writer.save(format="jdbc", dbtable=staging_table, **self._options)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _create_if_missing(self, table_schema: TableSchema) -> None:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            stored_name = (
                table_schema.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_schema.name
            )
            if not metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next():
                statement.executeUpdate(
                    f"CREATE TABLE {table_schema.name} ({_column_definitions(table_schema)}, PRIMARY KEY ({table_schema.key}))"
                )

    def _execute(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.executeUpdate(command)

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _column_definitions(table_schema: TableSchema) -> str:
    sql_types = [
        field.type.replace("string", "varchar(20)").upper()
        for field in table_schema.fields
    ]
    sql_types[0] += " NOT NULL"
    return ", ".join(
        f"{header} {sql_type}"
        for header, sql_type in zip(table_schema.headers, sql_types)
    )


def _insert_absent_sql(table_schema: TableSchema, staging_table: str) -> str:
    """Build the INSERT for new keys. DISTINCT removes duplicates staged by tasks retried after committing."""
    columns = ", ".join(table_schema.headers)
    return (
        f"INSERT INTO {table_schema.name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table_schema.name} t WHERE t.{table_schema.key} = s.{table_schema.key})"
    )
