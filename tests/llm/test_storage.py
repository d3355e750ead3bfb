from __future__ import annotations

import time

from hourcast.llm.storage import written


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    names = set()
    while files.hasNext():
        names.add(files.next().getName())
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    table = written(rows, "counts")
    until = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert {tuple(r) for r in table.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
