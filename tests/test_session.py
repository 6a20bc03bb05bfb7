"""Scratch folders come from the session's checkpoint setting and are new for every run."""

from __future__ import annotations

from tallyframe.session import CHECKPOINT_CONF, checkpoint_root, fresh_dir


def test_fresh_dirs_live_under_the_configured_checkpoint_folder(spark):
    root = spark.conf.get(CHECKPOINT_CONF)
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first.startswith(f"{root.rstrip('/')}/tallyframe/job/") and first != second
