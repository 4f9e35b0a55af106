"""Messages in unusual JSON forms, and first records over several batches and a restart. All records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from hazardlake.session import work_dir
from hazardlake.sources.topics import QUAKE_TOPIC, decode_fires, decode_quakes, stream_topic
from hazardlake.streaming.dedup import FIRST_RECORD, first_record_per_key
from hazardlake.streaming.sinks import read_change_log, start_change_log

RECORD = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _records(spark, rows):
    """Topic records from (offset, key, value)."""
    made = spark.createDataFrame([(key, value, QUAKE_TOPIC, 0, offset, None, 0) for offset, key, value in rows], RECORD)
    return made.withColumns({"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary")})


def test_only_complete_objects_are_decoded(spark):
    bad = ['{"id":"c"} trailing', '{"id":"c"}{"id":"d"}', '{"id":"c"},{"id":"d"}', '{"id":"c"', '[{"id":"c"}]', '"c"', "5", "null", "", " ", None]
    good = ['{"id":"c"}', ' {"id" : "c"}\n', '{"other":{"id":"x"},"id":"c"}']
    rows = _records(spark, [(n, "k", value) for n, value in enumerate(bad + good)])
    got = {r.offset: r for r in decode_quakes(rows).collect()}
    assert len(got) == len(bad + good)
    for n in range(len(bad)):
        assert set(got[n][2:]) == {None}
    assert all(got[n].id == "c" for n in range(len(bad), len(got)))


def test_numbers_in_text_fields_keep_their_text(spark):
    values = ['{"version":7.10,"confidence":1e2,"latitude":1.50}', '{"version":"7.10","confidence":-0.0}', '{ "a":{"version":7.1}, "version" : 7.100}',
              '{"location":"x, \\"version\\":5","version":"5.0","confidence":100}']
    got = [(r.version, r.confidence, r.latitude) for r in decode_fires(_records(spark, [(n, "k", v) for n, v in enumerate(values)])).orderBy("offset").collect()]
    assert got[0] == ("7.10", "1e2", 1.5) and got[1] == ("7.10", "-0.0", None) and got[3] == ("5.0", "100", None)


def test_a_key_is_logged_once(spark):
    """Keys recur in every batch, before and after a restart from the checkpoint."""
    folder = work_dir(spark, "first-records")

    def run():
        records = stream_topic(spark, f"{folder}/topic", QUAKE_TOPIC, max_files_per_trigger=1)
        start_change_log(first_record_per_key(records), f"{folder}/log", f"{folder}/checkpoint").awaitTermination()
        return spark.read.option("basePath", f"{folder}/log").parquet(f"{folder}/log/batch=*/attempt=*")
    for part in range(5):
        rows = [(10 * part + k, f"key{k % (part + 3)}", f"{part}-{k}") for k in range(10)]
        _records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        if part in (2, 4):
            log = run()
            assert log.count() == log.select("key").distinct().count() == part + 3
    first = {r.key: (r.offset, r.value) for r in read_change_log(spark, f"{folder}/log", ["key"], FIRST_RECORD).collect()}
    assert first == {"key0": (0, "0-0"), "key1": (1, "0-1"), "key2": (2, "0-2"), "key3": (13, "1-3"), "key4": (24, "2-4"), "key5": (35, "3-5"), "key6": (46, "4-6")}
