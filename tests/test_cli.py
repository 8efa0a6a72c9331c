"""Tests for the CLI and the README example."""

from pathlib import Path

import pytest

from lintel import cli
from lintel.plans.catalog import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(discover_jobs())


def test_path_prints_current_output_directory(spark, store, capsys):
    for n_rows in (1, 2):
        store.write("numbers", spark.range(n_rows))
    assert cli.main(["path", "numbers", "--output", store.root]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2
    assert cli.main(["path", "letters", "--output", store.root]) == 1


def test_live_flag_requires_api_key(monkeypatch, capsys):
    monkeypatch.delenv("LLM_API_KEY", raising=False)
    with pytest.raises(SystemExit):
        cli.main(["stages", "--input", "in", "--output", "out", "--live"])
    assert "LLM_API_KEY" in capsys.readouterr().err


def test_readme_example_runs(spark, sample_dir, store):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = readme.partition("```python")[2].partition("```")[0]
    exec(example, {"spark": spark, "data_dir": sample_dir, "output_dir": store.root})
    assert store.read("explained").filter("status = 'pass'").count() == 300
