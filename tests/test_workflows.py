"""Test the workflow with CSV input, including reruns after the source data changes."""

import math

import pytest

from lintel import cli
from tests import odd_tables
from tests.support import rows


def count_runs(store, *stages):
    return [len(store.versions(f"receipts/{stage}")) for stage in stages]


def test_cleans_csv_records_across_files_and_reloads_on_change(store, tmp_path):
    def csv_row(home_id, quality, condition, price):
        return f"{home_id},Ash,Row,Flat,{quality},{condition},1990,0,1200,1,2,1,0,0,5000,Regular,NA,{price}"

    def load_and_clean(**files):
        for filename, lines in files.items():
            (csv_dir / filename).write_text("\n".join([odd_tables.HEADER, *lines]))
        for stage in ("load", "clean"):
            assert (
                cli.main(
                    [
                        "stages",
                        "--csv",
                        "--input",
                        str(csv_dir),
                        "--output",
                        store.root,
                        "--only",
                        stage,
                    ]
                )
                == 0
            )
        return rows(
            store.read("cleaned_homes").select(
                "home_id", "overall_qual", "overall_cond", "sale_price"
            )
        )

    (csv_dir := tmp_path / "files").mkdir()
    lines_a = [
        csv_row(1, 4, 6, 100),
        csv_row(1, 5, "?", 100),
        csv_row("", "NA", 2, ""),
        "too,short",
    ]
    lines_b = [csv_row(1, 4, 6, 100), csv_row(2, 9, 7, "")]
    # Columns with 20% nulls are imputed, except for the ID; columns with 40% nulls are not.
    assert set(load_and_clean(a=lines_a, b=lines_b)) == {
        (1, 4, 6, 100),
        (1, 5, 6, 100),
        (None, 4.5, 2, None),
        (2, 9, 7, None),
    }
    assert store.read("rejected_lines").first().line_text == "too,short"
    assert len(load_and_clean(c=[csv_row(3, 1, 1, 1)])) == 5
    (csv_dir / "a").unlink()
    assert len(load_and_clean()) == len(load_and_clean()) == 3 and count_runs(
        store, "load", "clean"
    ) == [3, 3]
