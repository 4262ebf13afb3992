import os
import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
from offercast.runtime import checkpoint, shared_folder, stage
from offercast.session import build_session

spark = build_session("local[1]")
print(checkpoint(stage(spark.range(3), "rows")).count(), shared_folder(spark))
"""


def test_local_application_removes_scratch_folder_on_exit(tmp_path):
    """Run without the host's Spark defaults, which may configure a shared folder."""
    stdout = subprocess.check_output(
        [sys.executable, "-c", APPLICATION_SCRIPT],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)},
        text=True,
        timeout=300,
    )
    n_rows, folder = stdout.split()[-2:]
    assert n_rows == "3" and f"{tmp_path}/offercast-" in folder
    assert not list(tmp_path.glob("offercast-*"))
