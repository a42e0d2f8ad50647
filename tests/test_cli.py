"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import pyarrow.parquet as pq

from cairn.__main__ import jobs, main


def test_list_and_run(spark, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_sales" in listed and listed == sorted(jobs())
    out = tmp_path / "counts"
    assert main(["category_counts", f"{data_dir}/sf0.001", "--out", str(out)]) == 0
    assert pq.read_table(str(out)).column_names == ["products_count", "category"]
