"""A local session without any checkpoint setting runs the jobs that need one."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

PROGRAM = """
import sys
from pyspark.sql import SparkSession
from graphmat.plans import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
for query in (queries.bfs_step, queries.mean_per_key_job, queries.streaming_mean_per_key):
    assert query(spark, sys.argv[1]).count() > 0
"""


def test_plain_local_session(tmp_path):
    # Environment defaults of the machine must not supply the setting.
    env = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    env |= {"PYTHONPATH": os.getcwd(), "TMPDIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", PROGRAM, data_dir("sf0.001")], env=env, cwd=os.getcwd(), check=True, timeout=300)
