from searchtrends.session import job_dir, shuffle_partitions, work_root


def test_shuffle_partitions_is_scoped(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_job_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a.startswith(root + "/x-") and a != b
