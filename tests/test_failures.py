"""Jobs that must fail instead of returning a wrong answer."""

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import profiling
from sitepulse.plans import ingest
from sitepulse.plans.standard import standard_bronze
from sitepulse.session import new_workspace
from sitepulse.sources.tables import SchemaMismatch, read_check_log


def test_declared_schema_refuses_other_types(spark, sf0001):
    wrong = spark.read.parquet(f"{sf0001}/check_log.parquet").withColumn("status_code", F.col("status_code").cast("string"))
    path = new_workspace(spark, "test_schema") + "/log"
    wrong.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_check_log(spark, path)
    missing = spark.read.parquet(f"{sf0001}/check_log.parquet").drop("fix")
    path2 = new_workspace(spark, "test_schema") + "/log2"
    missing.write.parquet(path2)
    with pytest.raises(SchemaMismatch):
        read_check_log(spark, path2)


def test_extra_source_columns_pass_through(spark, sf0001):
    out = ingest.bronze_full_load_job(spark, sf0001)
    assert "probe_region" in out.columns


def test_unknown_table_fails(spark, sf0001):
    with pytest.raises(Exception):
        ingest.scan_sql_tables_job(spark, sf0001, ["check_log", "no_such_table"]).collect()


def test_profiles_of_empty_bronze_fail(spark, sf0001):
    empty = standard_bronze(spark, sf0001).limit(0)
    with pytest.raises(Exception):
        profiling.profile_row_count(empty).collect()
    with pytest.raises(Exception):
        profiling.profile_report(empty).collect()


def test_full_load_twice_into_one_target_appends_twice(spark, sf0001):
    from sitepulse.operators.bronze import bronze_checks
    from sitepulse.plans.standard import STANDARD_LOAD_TIME, check_log

    bronze = bronze_checks(check_log(spark, sf0001), STANDARD_LOAD_TIME)
    table = ingest.bronze_table(spark, new_workspace(spark, "test_twice") + "/bronze")
    table.append(bronze)
    once = ingest.read_bronze(spark, table.root, bronze.columns).count()
    table.append(bronze)
    assert ingest.read_bronze(spark, table.root, bronze.columns).count() == 2 * once


def test_replace_keeps_old_version_whole_until_switch(spark):
    from sitepulse.sinks.tables import VersionedTable, read_table

    table = VersionedTable(spark, new_workspace(spark, "test_versions") + "/t")
    old = table.publish(spark.createDataFrame([(1,), (2,)], "x long"))
    new = table.publish(spark.createDataFrame([(3,)], "x long"))
    assert old != new
    assert sorted(r.x for r in table.read().collect()) == [3]
    assert sorted(r.x for r in read_table(spark, f"{table.root}/{old}").collect()) == [1, 2]


def test_a_stopped_switch_leaves_the_old_version_current(spark):
    from sitepulse.sinks.tables import POINTER, VersionedTable, write_bytes

    table = VersionedTable(spark, new_workspace(spark, "test_switch") + "/t")
    old = table.publish(spark.createDataFrame([(1,)], "x long"))
    # What a switch leaves behind that stops before the rename.
    write_bytes(spark, f"{table.root}/{POINTER}.0a.tmp", b"v-unfinished")
    assert table.current_version() == old
    table.publish(spark.createDataFrame([(2,)], "x long"))
    assert [r.x for r in table.read().collect()] == [2]


def test_upserting_the_same_points_twice_changes_nothing(spark):
    from sitepulse.operators import vector_index

    coll = spark.createDataFrame([("a", "t1", 1), ("b", "t2", 2)], "point_id string, source_table string, v int")
    pts = spark.createDataFrame([("b", "t2", 3), ("c", "t1", 4)], "point_id string, source_table string, v int")
    once = vector_index.upsert(coll, pts)
    twice = vector_index.upsert(once, pts)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("a", "t1", 1), ("b", "t2", 3), ("c", "t1", 4)]
