from emolens.session import dataset_key, fresh_path, shared_dir, table_path, work_path


def test_shared_folder_and_paths(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = work_path(spark, "/data/x", "models", "m"), work_path(spark, "/data/x/", "models", "m")
    assert a.startswith(root) and dataset_key("/data/x") != dataset_key("/data/y")
    assert fresh_path(spark, "runs") != fresh_path(spark, "runs")
    assert table_path("/t/", "posts") == "/t/posts.parquet" and b.endswith("models/m")
