"""Registration of the warehouse as persistent tables and views in the Spark catalog.

The catalog holds external tables that point at published versions. A reload writes a new version
and then updates the table location, so clients never see a missing or partially written table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.frames import union_by_name
from careatlas.plans.warehouse.fact import (
    FACT_TABLE,
    build_fact,
    require_no_data_loss,
    write_fact,
)
from careatlas.plans.warehouse.staging import build_staging_sql
from careatlas.session import map_concurrently, setting
from careatlas.sources.files import absolute_path
from careatlas.sources.tables import RAW_PREFIX, publish_table, table_path
from careatlas.sources.versions import PublishedTable
from careatlas.vocabulary import COUNTY, KEY, RELEASE

LOOKUP = "fips_codes_all"
STAGING = "staging"
FACT = "fact"


@dataclass(frozen=True)
class Warehouse:
    """A catalog ``schema`` of raw tables, lookup, staging view and fact, stored in ``location``."""

    spark: SparkSession
    schema: str
    location: str

    def register(self, raw_tables: Mapping[str, DataFrame], lookup: DataFrame) -> None:
        """Create or update the schema and all its objects."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} {self._located(self.location)}"
        )
        tables = {**raw_tables, LOOKUP: lookup}
        map_concurrently(self.spark, lambda entry: self._store(*entry), tables.items())
        self._define_staging()
        self.rebuild_fact()

    def reload(self, name: str, df: DataFrame) -> None:
        """Replace a raw table or the lookup.

        The staging view reflects the change immediately; the fact table does so once rebuilt. The
        view is redefined only if the table is new or its schema has changed.
        """
        if self._store(name, df):
            self._define_staging()

    def rebuild_fact(self) -> None:
        """Rebuild the fact table from the current staging view and lookup."""
        raw_tables = [self.spark.table(self._name(name)) for name in self._raw_names()]
        require_no_data_loss(self.spark, raw_tables, self.location)
        staged, lookup = (
            self.spark.table(self._name(name)) for name in (STAGING, LOOKUP)
        )
        published_df = write_fact(build_fact(staged, lookup), self.location)
        # Catalog-managed partitions would each need their location updated separately.
        with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            self._point(FACT, FACT_TABLE, published_df, [RELEASE])

    def inventory(self) -> DataFrame:
        """Return each object's type and row, column and distinct key counts, using a new session."""
        client_session = self.spark.newSession()

        def describe_object(name: str) -> DataFrame:
            df = client_session.table(self._name(name))
            is_view = (
                client_session.catalog.getTable(self._name(name)).tableType == "VIEW"
            )
            return df.agg(
                F.lit(name).alias("object_name"),
                F.lit("view" if is_view else "table").alias("object_kind"),
                F.count("*").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count_distinct(COUNTY if name == LOOKUP else KEY).alias(
                    "distinct_keys"
                ),
            )

        return union_by_name(
            map(describe_object, [*self._raw_names(), LOOKUP, STAGING, FACT])
        )

    def _store(self, name: str, df: DataFrame) -> bool:
        return self._point(name, name, publish_table(df, self.location, name))

    def _point(
        self,
        name: str,
        published_name: str,
        published_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Point a catalog table at the published version; return True if it was (re)created."""
        (folder,) = PublishedTable(
            self.spark, table_path(self.location, published_name)
        ).folders()
        qualified_name = self._name(name)
        columns = sorted(
            published_df.dtypes, key=lambda column: column[0] in partition_by
        )
        if self.spark.catalog.tableExists(qualified_name):
            # Dropping an external table preserves its files. The warehouse owns no other table type.
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is no table of this warehouse"
                )
            if [
                (c.name, c.dataType)
                for c in self.spark.catalog.listColumns(qualified_name)
            ] == columns:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET {self._located(folder)}"
                )
                return False
            self.spark.sql(f"DROP TABLE {qualified_name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({published_df.schema.toDDL()}) USING parquet {partition_clause} "
            + self._located(folder)
        )
        return True

    def _define_staging(self) -> None:
        qualified_names = map(self._name, self._raw_names())
        query = build_staging_sql(
            {name: self.spark.table(name).columns for name in qualified_names}
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(STAGING)} AS {query}")

    def _raw_names(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.schema)} LIKE '{RAW_PREFIX}*'"
        )
        return sorted(
            table.tableName for table in tables.collect() if not table.isTemporary
        )

    def _name(self, name: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"

    def _located(self, folder: str) -> str:
        escaped_path = (
            absolute_path(self.spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
