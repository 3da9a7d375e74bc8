"""What steps leave on disk."""

import os
import tempfile
from datetime import datetime

from wharfline.operators.ordinal import checkpoint_dir, shuffles_dropped


def test_shuffle_files_go_with_their_step(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with shuffles_dropped(spark):
        with shuffles_dropped(spark):
            pass
        assert spark.conf.get(setting) == "true"
    assert spark.conf.get(setting) == before


def scratch_tables(spark):
    return {name for name in os.listdir(checkpoint_dir(spark).replace("file:", "")) if name.startswith("numbers-")}
