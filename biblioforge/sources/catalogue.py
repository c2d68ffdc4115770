"""Works tables and models in the session's catalogue, chosen by schema and name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORK_COLUMNS = {
    "id": "bigint", "doi": "string", "title": "string", "authors": "array<string>", "published_date": "date",
    "journal": "string", "publisher": "string", "is_referenced_by_count": "int", "reference_count": "int",
}


def quoted(*names: str) -> str:
    """A catalogue name whose parts may hold any characters."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def works_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """The works in a catalogue table, its columns found by name whatever their order.

    Values stay as they are and further columns are left out. A table or a
    column that is missing is an error that names it.
    """
    name = quoted(schema, table)
    if not spark.catalog.tableExists(name):
        raise LookupError(f"there is no table {schema}.{table}")
    rows = spark.table(name)
    missing = [c for c in WORK_COLUMNS if c not in rows.columns]
    if missing:
        raise LookupError(f"table {schema}.{table} has no column {', '.join(missing)}")
    return rows.select(*[rows[quoted(c)].cast(kind).alias(c) for c, kind in WORK_COLUMNS.items()])


@dataclass(frozen=True)
class CatalogueWorks:
    """Stands for a folder of tables in every report on works, which then reads this catalogue table."""

    schema: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return works_table(spark, self.schema, self.table)


def publish_models(spark: SparkSession, schema: str, folders: dict[str, str]) -> None:
    """Let each model's name in the catalogue lead to the folder of its new version.

    Call it once all folders are complete: until then, and if a rebuild fails,
    readers find the versions from before. Each name changes at once, and
    queries that already run go on with the folder they started on.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    for model, folder in folders.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema, model)} AS SELECT * FROM parquet.{quoted(folder)}")
