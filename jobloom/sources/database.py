"""JDBC storage for the relational model."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.distribute import run_concurrently
from jobloom.errors import ConfigurationError, LoadError
from jobloom.model import Model
from jobloom.sources.database_schema import DIALECTS, TABLES, VIEWS, Dialect
from jobloom.storage import new_shared_dir, is_local_mode

SETTINGS_PREFIX = "spark.jobloom.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds the credentials, and `connections` caps parallelism per read or write."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a database from `spark.jobloom.jdbc.url`, `.user` and `.password`. Return None if no URL is set."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        url = settings.pop("url")
        return (
            cls(spark, url, {name: value for name, value in settings.items() if value})
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a temporary embedded Derby database. It is only visible to the driver JVM, so it needs local mode."""
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        db_uri = urlsplit(new_shared_dir(spark, "database"))
        if db_uri.scheme not in ("", "file"):
            raise ConfigurationError(
                f"An embedded database needs a local shared folder; set {SETTINGS_PREFIX}url"
            )
        return cls(spark, f"jdbc:derby:directory:{db_uri.path};create=true")

    @property
    def dialect(self) -> Dialect:
        for name, dialect in DIALECTS.items():
            if self.url.startswith(f"jdbc:{name}:"):
                return dialect
        raise ConfigurationError(
            f"The JDBC URL must name one of: {', '.join(DIALECTS)}"
        )

    def ensure_schema(self) -> None:
        """Create missing tables, add missing columns to an existing jobs table, and recreate the views."""
        definitions = self.dialect.definitions()
        migrations = []
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            existing = {
                result_set.getString("TABLE_NAME").lower()
                for _ in iter(result_set.next, False)
            }
            if "jobs" in existing:
                metadata = (
                    connection.createStatement()
                    .executeQuery("SELECT * FROM jobs WHERE 1 = 0")
                    .getMetaData()
                )
                existing_columns = {
                    metadata.getColumnName(i + 1).lower()
                    for i in range(metadata.getColumnCount())
                }
                missing_columns = (
                    column
                    for column in TABLES["jobs"]
                    if column.name not in existing_columns
                )
                migrations = [
                    f"ALTER TABLE jobs ADD COLUMN {self.dialect.column(column)}"
                    for column in missing_columns
                ]
        drop_statements = [
            f"DROP VIEW {name}" for name in reversed(VIEWS) if name in existing
        ]
        create_statements = [
            ddl
            for name, ddl in definitions.items()
            if name in VIEWS or name not in existing
        ]
        self.execute([*drop_statements, *migrations, *create_statements])

    def replace_model(self, model: Model) -> None:
        """Replace all jobs and job-skill pairs, and insert skills with new IDs.

        Executors write to staging tables in parallel. A single transaction then loads the target tables, so a
        failed or interrupted load leaves them unchanged.
        """
        suffix = uuid.uuid4().hex[:12]
        staging = {name: f"staged_{name}_{suffix}" for name in TABLES}
        dfs = dict(zip(TABLES, (model.jobs, model.skills, model.pairs), strict=True))
        load_statements = ["DELETE FROM job_skills", "DELETE FROM jobs"]
        for name, schema in TABLES.items():
            columns = ", ".join(schema.names)
            where_clause = (
                "WHERE skill_id NOT IN (SELECT skill_id FROM skills)"
                if name == "skills"
                else ""
            )
            select_sql = f"SELECT {columns} FROM {staging[name]} {where_clause}"
            load_statements.append(
                f"INSERT INTO {name} ({columns}) {select_sql} {self.dialect.on_repeated_key}"
            )

        self.execute(
            [
                f"CREATE TABLE {staging[name]} ({self.dialect.columns(TABLES[name])})"
                for name in TABLES
            ]
        )
        try:
            run_concurrently(
                self.spark,
                **{
                    name: partial(self._append, dfs[name], staging[name])
                    for name in TABLES
                },
            )
            self.execute(load_statements)
        finally:
            self.execute([f"DROP TABLE {table}" for table in staging.values()])

    def read(self, relation: str) -> DataFrame:
        """Read a table or view with its declared schema. Large ones are partitioned by indexed `job_id` ranges."""
        schema = (TABLES | VIEWS)[relation]
        predicates = self._job_id_ranges() if "job_id" in schema.names else None
        properties = {**self.properties, "fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
        return df.select(
            *(
                col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            )
        )

    def row_count(self, table: str) -> int:
        return int(self._values(f"SELECT COUNT(*) FROM {table}")[0])

    def execute(self, statements: Sequence[str]) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def _append(self, df: DataFrame, table: str) -> None:
        properties = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        with _translate_jdbc_errors():
            df.write.jdbc(self.url, table, mode="append", properties=properties)

    def _job_id_ranges(self) -> list[str] | None:
        """Return predicates that partition job IDs evenly across connections, using the database's collation."""
        stride = self.row_count("jobs") // self.connections + 1
        bounds = self._values(
            "SELECT job_id FROM (SELECT job_id, ROW_NUMBER() OVER () AS place"
            " FROM (SELECT job_id FROM jobs ORDER BY job_id) sorted) placed"
            f" WHERE MOD(place, {stride}) = 0 ORDER BY job_id"
        )
        if not bounds:
            return None
        quoted_bounds = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
        range_predicates = [
            f"job_id >= {low} AND job_id < {high}"
            for low, high in pairwise(quoted_bounds)
        ]
        return [
            f"job_id < {quoted_bounds[0]}",
            *range_predicates,
            f"job_id >= {quoted_bounds[-1]}",
        ]

    def _values(self, query: str) -> list[str]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection and roll back uncommitted changes on exit."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for name, value in self.properties.items():
            props.setProperty(name, value)
        with _translate_jdbc_errors(), closing(
            jvm.java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


@contextmanager
def _translate_jdbc_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise LoadError(
            f"The database refused: {error.java_exception.getMessage()}"
        ) from error
    except PySparkException as error:
        raise LoadError(f"Writing to the database failed: {error}") from error
