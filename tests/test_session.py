"""Session settings that jobs of many joins rely on."""

from __future__ import annotations

from shopspark.session import BROADCAST_LIMIT, configure, materialize, with_small_broadcasts


def test_tables_small_only_on_disk_are_not_sent_to_the_driver(spark):
    configure(spark)
    left, right = (materialize(spark.range(20_000).repartition(1), name) for name in ("left", "right"))
    on_disk = right._jdf.inputFiles()
    assert len(on_disk) == 1
    size = int(spark.read.format("binaryFile").load(on_disk[0]).select("length").first()[0])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2 * size))
    try:
        plan = left.join(right, "id")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" not in plan


def test_long_jobs_broadcast_only_small_tables(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    seen = []

    @with_small_broadcasts
    def job(spark, rows):
        joined = spark.range(rows).join(spark.range(rows), "id")
        seen.append("BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString())
        return joined

    try:
        for limit in ("10MB", "1k", "-1"):
            spark.conf.set(name, limit)
            job(spark, BROADCAST_LIMIT // 4)  # 2 MB of ids
            job(spark, 1000)
            assert spark.conf.get(name) == limit
    finally:
        spark.conf.set(name, before)
    assert seen == [False, True, False, False, False, False]
