"""Run folders live under the session's checkpoint folder."""

from strata.session import run_folder, shared_dir


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(base + "/job-") and b.startswith(base + "/job-")
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
