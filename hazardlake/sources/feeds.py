"""Feed files: GeoJSON quake documents and headered fire detection CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.schemas import FIRE_FEED_ROW, QUAKE_FEED_DOCUMENT


def read_quake_feed(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per GeoJSON feature (`source`, `position`, `f`) of feed documents.

    Each file is one document (multi-line JSON) read with the fixed feature
    schema; a document without `features` gives no rows. `position` is the
    1-based index in the document's feature list.
    """
    reader = spark.readStream if stream else spark.read
    docs = reader.schema(QUAKE_FEED_DOCUMENT).option("multiLine", "true").json(path)
    return (docs.where(F.col("features").isNotNull())
            .select(F.col("_metadata.file_path").alias("source"), F.posexplode("features").alias("_pos", "f"))
            .select("source", (F.col("_pos") + 1).cast("int").alias("position"), "f"))



def read_fire_feed(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows (`source`, `row_no`, feed columns) of headered detection CSV files.

    Each file is one fetch. Fields are matched by the names in the file's own
    header, so products with different column sets (VIIRS `bright_ti4`,
    MODIS `brightness` and `type`) read into one schema; a column a file
    lacks is null. `row_no` is the 1-based data row of the file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source"),
        F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n").alias("_lines"))
    rows = files.select("source", F.split(F.element_at("_lines", 1), ",").alias("_header"),
                        F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("_pos", "_line"))
    width = files.agg(F.max(F.size(F.split(F.element_at("_lines", 1), ",")))).first()[0] or 1
    wide = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(F.col("_line"), wide, {"mode": "PERMISSIVE"})
    rows = rows.select("source", "_header", "_pos", parsed.alias("_f")).select(
        "source", "_header", "_pos", F.array(*[F.col(f"_f.c{i}") for i in range(width)]).alias("_v"))

    def field(name):
        at = F.array_position("_header", name)
        return F.when(at > 0, F.element_at("_v", at.cast("int")))

    typed = [field(f.name).try_cast(f.dataType).alias(f.name) for f in FIRE_FEED_ROW.fields]
    return rows.select("source", (F.col("_pos") + 1).cast("int").alias("row_no"), *typed)
