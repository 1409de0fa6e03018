"""Stored intermediates last as long as the application."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from lendspark.llm.storage import stored
from lendspark.session import build_session
spark = build_session("local[1]", 1, checkpoint_dir=sys.argv[1])
table = stored(spark.range(5), "numbers")
print(table.count(), len(table.inputFiles()))
"""


def test_intermediates_are_deleted_when_the_application_ends():
    shared = tempfile.mkdtemp(prefix="storage-")
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", SCRIPT, shared], cwd=root, capture_output=True, text=True, timeout=200)
    assert done.stdout.split() == ["5", "1"], done.stderr[-2000:]
    assert glob.glob(f"{shared}/lendspark/*") == []
