"""Tests for the command-line interface."""

import pytest

from lotlens import cli
from tests.datasets import read_output_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in cli.find_jobs())
        and "read_table" not in help_text
    )


def test_report_accepts_options_and_writes_output(spark, tiny, output, capsys):
    cli.main(["top_sales", tiny, "--output", output, "--k", "1"])
    assert (
        read_output_table(spark, output, "top_sales").count() == 6
        and "supplier" in capsys.readouterr().out
    )
