from pyspark.sql import functions as F

from tessera.persist import cut_lineage


def test_kept_partitioning_is_recorded_and_setting_restored(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    df = spark.range(500).select((F.col("id") % 7).alias("k"), F.col("id"))
    kept = cut_lineage(df.repartition(5, "k"), "test", keep_partitioning=True)
    partitioning = kept._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    assert partitioning.startswith("hashpartitioning(k")
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    assert kept.count() == 500
