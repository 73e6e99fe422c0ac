import subprocess
import sys
from pathlib import Path

_JOB_SCRIPT = """
from pathlib import Path
from nimbostar.sources.scratch import _local_folder

Path(_local_folder(), "table").write_text("rows")
print(_local_folder())
"""


def test_local_scratch_dir_is_removed_on_process_exit():
    stdout = subprocess.check_output(
        [sys.executable, "-c", _JOB_SCRIPT], cwd=Path(__file__).parents[1], text=True
    )
    scratch_dir = Path(stdout.strip())
    assert scratch_dir.name.startswith("nimbostar-") and not scratch_dir.exists()
