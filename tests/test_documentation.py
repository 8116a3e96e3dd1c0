"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path
from tests import practice
from tests.tables import write_tables

ROOT = Path(__file__).parent.parent


def test_readme_examples_run(spark, tmp_path, capsys):
    write_tables(tmp_path / "practice", **practice.TABLES)
    examples = "".join(
        re.findall(
            r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.DOTALL
        )
    )
    # Remove the trigger interval so the stream stops after processing the available data.
    exec(
        re.sub(r', every="[^"]*"', "", examples).replace('"/data/', f'"{tmp_path}/'), {}
    )
    assert "compared_to_previous_month" in capsys.readouterr().out
