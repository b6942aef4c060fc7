from stationcast.sources.tables import repartition_for_parallelism


def test_repartitions_single_row_group_but_not_multiple_files(spark, folder, setting):
    setting("spark.sql.files.minPartitionNum", "4")
    source_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "xxhash64(id) AS noise"
    )
    single_file_df = (folder / "single").write(source_df.coalesce(1))
    multi_file_df = (folder / "several").write(source_df)

    def count_nonempty_partitions(df) -> int:
        return df.selectExpr("spark_partition_id()").distinct().count()

    assert (
        single_file_df.rdd.getNumPartitions()
        > 1
        == count_nonempty_partitions(single_file_df)
    )
    assert (
        count_nonempty_partitions(repartition_for_parallelism(single_file_df, "id"))
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_for_parallelism(multi_file_df, "id") is multi_file_df
