from tessera.session import checkpoint_root, work_path


def test_work_paths_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root + "/tessera/job-") and b.startswith(root + "/tessera/job-")
