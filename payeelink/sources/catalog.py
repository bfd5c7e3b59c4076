"""Catalog tables with comments that the question-answering assistant uses to find its data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from payeelink.sources.tables import CatalogTableStore

# Enables the change data feed. Formats without one store the property but otherwise ignore it.
CHANGE_DATA_FEED_PROPERTY = "delta.enableChangeDataFeed"


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table definition: qualified name, column types and comments."""

    schema: str
    name: str
    columns: Mapping[str, str]
    column_comments: Mapping[str, str] = field(default_factory=dict)
    comment: str | None = None
    catalog: str = "spark_catalog"

    @property
    def full_name(self) -> str:
        """The table's three-part name."""
        return f"{self.catalog}.{self.schema}.{self.name}"

    def create(
        self, spark: SparkSession, base_path: str, track_changes: bool = False
    ) -> None:
        """Create the schema, located under ``base_path``, and the table if they don't exist."""
        location = _quote_sql_string(f"{base_path}/{self.schema}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.catalog}.{self.schema} LOCATION {location}"
        )
        comments = {
            c: f" COMMENT {_quote_sql_string(text)}"
            for c, text in self.column_comments.items()
        }
        columns_ddl = ", ".join(
            f"{c} {dtype}{comments.get(c, '')}" for c, dtype in self.columns.items()
        )
        provider = spark.conf.get("spark.sql.sources.default")
        properties = (
            f" TBLPROPERTIES ('{CHANGE_DATA_FEED_PROPERTY}' = 'true')"
            if track_changes
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({columns_ddl}) USING {provider}{properties}"
        )
        if self.comment:
            spark.sql(
                f"COMMENT ON TABLE {self.full_name} IS {_quote_sql_string(self.comment)}"
            )

    def track_changes(self, spark: SparkSession) -> None:
        """Enable the change data feed on the existing table."""
        spark.sql(
            f"ALTER TABLE {self.full_name} SET TBLPROPERTIES ('{CHANGE_DATA_FEED_PROPERTY}' = 'true')"
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the table's data, preserving its definition."""
        df.select(*self.columns).write.insertInto(self.full_name, overwrite=True)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row of catalog metadata per column, along with the table's row count."""
        properties = CatalogTableStore(spark, self.schema).properties(self.full_name)
        comment = spark.catalog.getTable(self.full_name).description
        column_structs = [
            struct(
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(column.metadata.get("comment"))
                .cast("string")
                .alias("column_comment"),
            )
            for position, column in enumerate(
                spark.table(self.full_name).schema, start=1
            )
        ]
        row_count_df = spark.table(self.full_name).agg(count("*").alias("row_count"))
        return row_count_df.select(
            lit(self.schema).alias("schema_name"),
            lit(self.name).alias("table_name"),
            inline(array(*column_structs)),
            lit(comment).cast("string").alias("table_comment"),
            lit(properties.get(CHANGE_DATA_FEED_PROPERTY) == "true").alias(
                "change_tracking"
            ),
            "row_count",
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Definitions of the two tables used by the assistant.
CUSTOMER_METRICS = CatalogTable(
    schema="data_layer",
    name="customer_metrics",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "location": "string",
        "status_code": "int",
        "total_spend": "double",
        "last_login_date": "date",
    },
    column_comments={
        "status_code": "Business Logic: 0 = Churned, 1 = Active, 2 = Prospect"
    },
    comment="Contains core customer profiles, spending habits, and status for churn analysis.",
)
TABLE_DESCRIPTIONS = CatalogTable(
    schema="ai_metadata",
    name="table_descriptions",
    columns={
        "table_name": "string",
        "table_purpose": "string",
        "business_rules": "string",
    },
)
