"""Scratch folders of jobs."""

import os

from cadence.session import discard, scratch_dir


def test_scratch_folders_are_new_and_can_be_emptied(spark):
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    for part in ("one", "two"):
        spark.range(3).write.parquet(os.path.join(first, part))
    discard(spark, first, "one")
    assert os.listdir(first.removeprefix("file://")) == ["two"] and os.path.isdir(second.removeprefix("file://"))
