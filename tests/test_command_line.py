"""The command line, started in a process of its own as its help describes."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import graphmat

PACKAGE = Path(graphmat.__file__).parent
#: The programs take their session's settings from outside; a test needs no web page.
ENVIRONMENT = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}


@pytest.mark.parametrize("start, folder", [([str(PACKAGE / "__main__.py")], None), (["-m", "graphmat"], PACKAGE.parent)])
def test_program_runs_and_keeps_its_output(tmp_path, start, folder):
    (tmp_path / "edges.txt").write_text("1,2\n1,3\n2,3\n")
    command = [sys.executable, *start, "degrees", str(tmp_path / "edges.txt"), str(tmp_path / "out")]
    subprocess.run(command, cwd=folder or tmp_path, env=ENVIRONMENT, check=True, capture_output=True)
    lines = sorted(line for part in (tmp_path / "out").glob("part-*") for line in part.read_text().splitlines())
    assert [line.split() for line in lines] == [["1", "1"], ["2", "1"]]
    again = subprocess.run(command, cwd=folder or tmp_path, env=ENVIRONMENT, capture_output=True, text=True)
    assert again.returncode != 0 and "already exists" in (again.stderr + again.stdout).lower()
