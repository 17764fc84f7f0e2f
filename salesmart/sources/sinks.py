"""Writers for derived tables and extracts.

Tables are published as versions: every load writes a new folder below the
table's root and then points the catalog table at it with
``ALTER TABLE ... SET LOCATION``, a metadata-only switch. Readers see the old
or the new version, never a half-written one; a load that stops part-way
leaves an unreferenced folder behind, and running it again publishes a
complete version. Writing the same load twice gives the same table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order and types. A missing
    column fails; extra columns are dropped."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_version_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    version: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of catalog table ``name`` (Parquet below
    ``root/name``) and make it the table's current version. Returns its path."""
    path = version_path(root, name, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    switch_table(spark, name, path, partitioned=bool(partition_by))
    return path


def version_path(root: str, name: str, version: str | None = None) -> str:
    """The folder of a new version of table ``name``."""
    return f"{root.rstrip('/')}/{name}/version={version or new_version_id()}"


def switch_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Make the Parquet files below ``path`` the current version of catalog table ``name``.

    View ``<name>_current`` follows the table. A session that has read a table
    keeps its location, but looks up the text of a view each time, so lasting
    views read this one and show a reload in every session."""
    known = spark.catalog.listColumns(name) if spark.catalog.tableExists(name) else []
    if known and not partitioned and not any(c.isPartition for c in known):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        # The catalog keeps a folder for every partition, which a new location of the table would not change.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        if partitioned:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {current_view(name)} AS SELECT * FROM parquet.`{path}`")


def current_view(name: str) -> str:
    """The lasting view of the current version of table ``name``."""
    return f"{name}_current"


def current_location(spark: SparkSession, name: str) -> str | None:
    """Where catalog table ``name`` currently points, or None if it is absent."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with one header line, replacing the folder.

    Fields holding a comma, quote or line break are quoted, with quotes
    doubled; NULL is an empty field; dates are yyyy-MM-dd. Blanks around
    values are kept, since product names carry them."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back an extract written by ``write_csv_extract``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` below ``path``; other
    partitions are kept (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
