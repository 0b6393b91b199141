"""Silent stores: alarms while a store is silent, corrected by late events, across restarts of the stream."""

from pyspark.sql import functions as F

from rowcheck.streaming import silences


def test_alarms_are_raised_and_corrected(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "spells", "checkpoint"))
    schema = "store_id int, event_ts timestamp, ingest_ts timestamp"

    def after(*events):
        """Land made-up events (store, hour of the event, hour of arrival), run the stream, and read the silences in hours."""
        hour = lambda h: None if h is None else f"2025-03-0{1 + h // 24} {h % 24:02d}:00:00"
        rows = spark.createDataFrame([(s, hour(e), hour(i)) for s, e, i in events], "store_id int, e string, i string")
        rows.select("store_id", F.col("e").cast("timestamp").alias("event_ts"), F.col("i").cast("timestamp").alias("ingest_ts")).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        silences.start_silence_stream(stream, table, checkpoint).awaitTermination()
        hours = [((t - F.lit("2025-03-01").cast("timestamp")).cast("long") / 3600).cast("int") for t in (F.col("silent_from"), F.col("silent_until"))]
        return sorted(map(tuple, silences.read_silences(spark, table).select("store_id", *hours).collect()))

    assert after((1, 10, 10), (2, 3, 10), (2, 16, 10), (None, 10, 10)) == []
    assert after((1, 17, 18), (1, 17, 18), (2, None, 12)) == [(1, 10, 17)]
    assert after((3, 30, 30)) == [(1, 10, 17), (1, 17, None), (2, 12, None)]
    assert after((1, 13, 31), (2, 20, 31)) == [(1, 17, None), (2, 12, 20), (2, 20, None)]
    assert after((1, 22, 32), (1, 28, 32), (2, 24, 32)) == [(2, 12, 20), (2, 24, None)]
