import glob
import os

import pyarrow.parquet as pq

from salesgrid.llm.tables import LARGE_ROWS, written


def test_large_rows_are_not_held_by_the_hundred(spark):
    rows = [(i, os.urandom(1 << 20)) for i in range(40)]
    table = written(spark.createDataFrame(rows, "id long, block binary").coalesce(1), "blocks", **LARGE_ROWS)
    assert sorted((r.id, r.block) for r in table.collect()) == sorted(rows)
    [file] = (path for path in glob.glob(f"{table.inputFiles()[0].removeprefix('file://').rsplit('/', 1)[0]}/*.parquet"))
    parts = pq.ParquetFile(file).metadata
    assert max(parts.row_group(i).num_rows for i in range(parts.num_row_groups)) <= 20
