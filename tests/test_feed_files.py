"""Feed and archive files round-trip into the same rows as the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from hazardlake.operators.quakes import explode_features
from hazardlake.session import work_dir
from hazardlake.sources.archive import read_archive_files, scan_archive
from hazardlake.sources.feeds import read_fire_feed, read_quake_feed
from hazardlake.sources.tables import read_table
from hazardlake.streaming.archive import QUAKE_ARCHIVE_ROW
from hazardlake.streaming.sinks import CSV_WRITE_OPTIONS
from hazardlake.plans import streams
from tests.compare import assert_same_rows


def test_quake_documents_round_trip(spark, sf001):
    polls = read_table(spark, sf001, "quake_polls").where("features IS NOT NULL")
    folder = work_dir(spark, "test_geojson")
    # One GeoJSON document per poll, written as a text file per poll.
    docs = polls.select("poll_id", F.to_json(F.struct("features")).alias("value"))
    docs.repartition("poll_id").write.partitionBy("poll_id").text(folder)
    got = read_quake_feed(spark, f"{folder}/*/*.txt").select(
        F.regexp_extract("source", r"poll_id=(\d+)", 1).cast("long").alias("poll_id"), "position",
        F.to_json("f").alias("f"))
    want = explode_features(polls).select("poll_id", "position", F.to_json("f").alias("f"))
    assert_same_rows(got, want, "geojson")


def test_document_without_features_gives_no_rows(spark):
    folder = work_dir(spark, "test_geojson_empty")
    spark.createDataFrame([('{"type": "FeatureCollection"}',), ('{"features": []}',)], "value string") \
        .coalesce(1).write.text(folder)
    assert read_quake_feed(spark, folder).count() == 0


def test_fire_csv_files_round_trip(spark, sf001):
    det = read_table(spark, sf001, "fire_detections")
    fetches = read_table(spark, sf001, "fire_fetches")
    viirs = det.join(fetches.where("product LIKE 'VIIRS%'").select("fetch_id"), "fetch_id", "left_semi")
    modis = det.join(fetches.where("product = 'MODIS_NRT'").select("fetch_id"), "fetch_id", "left_semi")
    folder = work_dir(spark, "test_fire_csv")
    # Each product's file has that product's own columns, in its own order.
    v_cols = ["latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time", "satellite",
              "instrument", "confidence", "version", "bright_ti5", "frp", "daynight"]
    m_cols = ["latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time", "satellite",
              "instrument", "confidence", "version", "bright_t31", "frp", "daynight", "type"]
    viirs.select(*v_cols).coalesce(1).write.option("header", "true").csv(f"{folder}/viirs")
    modis.select(*m_cols).coalesce(1).write.option("header", "true").csv(f"{folder}/modis")
    got = read_fire_feed(spark, f"{folder}/*/*.csv").drop("source", "row_no")
    assert_same_rows(got, det.drop("fetch_id", "row_no"), "fire csv")


def test_archive_files_round_trip(spark, sf01):
    archive = streams.quake_topic_archive(spark, sf01)
    folder = archive.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    lines = read_archive_files(spark, f"{folder}/part-*", root=folder)
    fields = [(f.name, f.dataType) for f in QUAKE_ARCHIVE_ROW.fields]
    got = scan_archive(lines, "part-", fields, CSV_WRITE_OPTIONS["timestampFormat"]).drop("path", "line_no")
    assert_same_rows(got, archive, "archive files")
    per_file = lines.groupBy("path").agg(F.count("*").alias("n"), F.min("line_no").alias("lo"),
                                         F.max("line_no").alias("hi"), F.countDistinct("line_no").alias("d"))
    assert per_file.where("lo <> 1 OR hi <> n OR d <> n").count() == 0
    assert lines.where("path LIKE '%/%'").count() == 0


def test_quake_documents_stream_equals_batch(spark, sf001):
    from hazardlake.streaming.sinks import start_parquet
    polls = read_table(spark, sf001, "quake_polls").where("features IS NOT NULL")
    folder = work_dir(spark, "test_geojson_stream")
    polls.select("poll_id", F.to_json(F.struct("features")).alias("value")) \
        .repartition("poll_id").write.partitionBy("poll_id").text(f"{folder}/feed")
    flat = read_quake_feed(spark, f"{folder}/feed/*/*.txt", stream=True).select(
        "source", "position", F.col("f.id").alias("id"), F.col("f.properties.mag").alias("mag"))
    start_parquet(flat, f"{folder}/landed", f"{folder}/checkpoint").awaitTermination()
    batch = read_quake_feed(spark, f"{folder}/feed/*/*.txt").select(
        "source", "position", F.col("f.id").alias("id"), F.col("f.properties.mag").alias("mag"))
    assert_same_rows(spark.read.parquet(f"{folder}/landed"), batch, "stream landing")
