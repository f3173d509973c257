import subprocess
import sys


def test_jobs_import_before_a_session_exists():
    subprocess.run([sys.executable, "-c", "import atlaspark.llm.queries"], check=True)
