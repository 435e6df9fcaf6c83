"""Jobs in a local session that names no checkpoint folder."""

import os
import subprocess
import sys

import small_shop

JOBS = """
import sys
from pyspark.sql import SparkSession
from tillroll.plans import analytics, marts
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
job = {"nearest_store": analytics.nearest_store, "buyer_scores": marts.buyer_scores}[sys.argv[2]]
print("rows", job(spark, sys.argv[1]).count())
"""


def test_private_checkpoint_folder(spark, tmp_path):
    shop = small_shop.write(spark, tmp_path / "shop")
    (tmp_path / "conf").mkdir()  # without the machine's own Spark settings
    for job, rows in (("nearest_store", 3), ("buyer_scores", 1)):
        done = subprocess.run([sys.executable, "-c", JOBS, shop, job], capture_output=True, text=True, timeout=300,
                              env={**os.environ, "SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join(sys.path)})
        assert f"rows {rows}" in done.stdout, done.stderr[-2000:]
