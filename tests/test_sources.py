import os

from rarewatch.session import shuffle_partitions_for
from rarewatch.sources.tables import overwrite_table, query_tables, recreate_table, scan_table


def test_tables_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    overwrite_table(df, "round_trip_test", path=os.path.join(scratch_dir, "rt"))
    assert scan_table(spark, "round_trip_test").count() == 2
    got = query_tables(spark, "SELECT v FROM round_trip_test WHERE k = :k", k=2).first()[0]
    assert got == "b"
    recreate_table(df.where("k = 1"), "round_trip_test", path=os.path.join(scratch_dir, "rt2"))
    assert scan_table(spark, "round_trip_test").count() == 1


def test_partition_sizing():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200
