"""The shared working folder comes from the session, and each job run gets its own."""

from __future__ import annotations

from rentlake.session import new_work_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_work_dirs_are_fresh_per_run(spark):
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/rentlake/job/")
