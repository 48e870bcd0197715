"""Executor-side Python works without an installed copy of the package on the executors."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = f"""
import sys
sys.path.insert(0, {str(REPO)!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from pyspark.sql import functions as F
from leadloom.functions.literals import decode_post_items
df = spark.createDataFrame([("[{{'post': {{'url': 'u'}}, 'media': nan}}]",)], "t STRING")
rows = df.select(decode_post_items(F.col("t")).alias("d")).collect()
print("ROWS", len(rows), rows[0]["d"]["ok"])
spark.stop()
"""


def test_decoder_runs_from_an_unrelated_working_folder():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT], cwd=cwd, env=env, capture_output=True, text=True, timeout=300
        )
    assert "ROWS 1 True" in out.stdout, out.stderr[-2000:]
