"""Comma-separated text output for features, partitioned by host scope (inner or outer)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, explode, get, lit, reverse, size, split

from flowgauge import schemas, storage
from flowgauge.functions.filenames import batch_tag
from flowgauge.operators.features import format_feature_lines
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sinks import OnStored, ignore
from flowgauge.sinks.partitions import replace_partitions

SCOPES = ("inner", "outer")

_PARTITION_COLUMNS = {"batch": "string", "filename": "string", "scope": "string"}


@dataclass(frozen=True)
class SplitTextFolder:
    """A text sink partitioned by ``batch``, ``filename`` and ``scope``.

    Each line has 34 fields. Files have no header or quoting.
    """

    spark: SparkSession
    path: str
    site: Site = DEFAULT_SITE

    def replace(
        self, df: DataFrame, filenames: Sequence[str], on_stored: OnStored = ignore
    ) -> None:
        """Overwrite the lines for ``filenames`` with ``df`` in both scopes."""
        lines_df = format_feature_lines(df, self.site).withColumn("batch", batch_tag())
        partitions_df = storage.create_filename_df(self.spark, filenames).select(
            batch_tag().alias("batch"),
            "filename",
            explode(lit(list(SCOPES))).alias("scope"),
        )
        replace_partitions(
            lines_df.select(*_PARTITION_COLUMNS, "line"),
            self.path,
            "text",
            partitions_df,
        )
        on_stored(filenames)

    def filenames(self) -> DataFrame:
        """Return the distinct source filenames with at least one line."""
        return self._lines().select("filename").distinct()

    def read(self) -> DataFrame:
        """Parse the lines into typed feature rows with leading ``batch`` and ``scope`` columns.

        Fields are indexed from the right because a malformed address may contain commas.
        """
        trailing_schema = {
            name: dtype
            for name, dtype in schemas.FEATURE_LINE.items()
            if name != "keyIp"
        }
        columns = {
            name: get("backwards", index).try_cast(trailing_schema[name])
            for index, name in enumerate(reversed(trailing_schema))
        }
        columns["keyIp"] = array_join(
            F.slice("fields", 1, size("fields") - len(trailing_schema)), ","
        )
        return (
            self._lines()
            .withColumn("fields", split("value", ","))
            .withColumn("backwards", reverse("fields"))
            .withColumns(columns)
            .select(batch_tag().alias("batch"), "scope", *schemas.FEATURE_TABLE)
        )

    def _lines(self) -> DataFrame:
        schema = {"value": "string", **_PARTITION_COLUMNS}
        if not storage.exists(self.spark, self.path):
            return storage.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).text(
            storage.literal_path(self.path)
        )


def export_lines(lines_df: DataFrame, path: str) -> None:
    """Write formatted feature lines to new ``scope=inner`` and ``scope=outer`` partitions."""
    lines_df.select("line", "scope").write.partitionBy("scope").text(path)
