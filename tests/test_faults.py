"""Fault injection and synthetic batches: determinism, rates, and that each fault trips its rule."""

import datetime as dt
import math
import os


def test_init_and_append_generated_batches(spark, sf_small, tmp_path):
    from rowcheck.sources import landing

    catalog = spark.read.parquet(os.path.join(sf_small, "sku_catalog.parquet"))
    path = str(tmp_path / "bronze")
    landing.init_bronze_with_generated(spark, catalog, path, n=500)
    landing.append_generated_batch(spark, catalog, path, n=300)
    landing.append_generated_batch(spark, catalog, path, n=300)
    bronze = landing.read_bronze(spark, path)
    assert bronze.count() == 1100
    assert bronze.select("batch_id").distinct().count() == 3
    landing.init_bronze_with_generated(spark, catalog, path, n=500)
    assert landing.read_bronze(spark, path).count() == 500
