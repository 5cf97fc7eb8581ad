"""The command line builds a model from a Parquet table of record lines."""

from __future__ import annotations

import os

from nextword.__main__ import main
from nextword.session import work_dir


def test_build_command(spark, small_dir, capsys):
    out = work_dir(spark, "cli")
    assert main(["build", "--input", os.path.join(small_dir, "trigram_lines.parquet"), "--format", "parquet",
                 "--output", out]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) == 373
    assert os.path.exists(os.path.join(out.removeprefix("file:"), "model", "_SUCCESS"))
