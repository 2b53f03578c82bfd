"""The command line runs a named batch job and writes its result."""

from __future__ import annotations

from postpulse.__main__ import main


def test_cli_writes_result(spark, data_root, scratch):
    main(["top_community", f"{data_root}/sf0.01", "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 1
