"""Loading many small vendor text files."""

from __future__ import annotations

import datetime as dt
import gzip

from barworks import jobs
from barworks.schemas import TABLE_SCHEMAS

# Made up for the tests, the damaged ones included.
TEXTS = [
    "Close,Date,Close\r\n1.5,2024-01-02T05:00:00Z,9\r\n,2024-01-03T05:00:00Z,9\r\n",
    "Date,Close,Volume\n2024-01-02T05:00:00Z,2.5,7,more\n2024-01-03T05:00:00Z\n",
    "Date,Close\n",
    "<html>503</html>\n",
]


def write_tables(spark, folder, count):
    tables = {
        "symbols": [{"symbol": "AAA", "tz": "America/New_York"}],
        "deliveries": [{"delivery_id": i, "symbol": "AAA"} for i in range(count)],
        "feed_bars": [],
        "load_runs": [],
    }
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_bars_table_shares_the_files_of_the_lines(spark, tmp_path):
    write_tables(spark, tmp_path, 4)
    # Intact files only, then damaged ones besides, the second load switching the tables of the first.
    for texts in ([TEXTS[0]], TEXTS):
        landed = tmp_path / f"files-{len(texts)}"
        for i, text in enumerate(texts):
            (landed / f"delivery_id={i}").mkdir(parents=True)
            (landed / f"delivery_id={i}/part-0.txt").write_bytes(text.encode())
        lines = jobs.load_vendor_files(spark, str(tmp_path), str(landed), "shared.bars", "shared.damaged", root=f"{tmp_path}/tables")
        table = spark.table("shared.bars")
        assert lines.columns == ["delivery_id", "date", "symbol", "open", "high", "low", "close", "adj_close", "volume", "damaged"]
        assert table.schema == lines.drop("damaged").schema
        assert set(table.inputFiles()) <= set(lines.inputFiles())
        assert sorted(map(str, table.collect())) == sorted(map(str, lines.where("NOT damaged").drop("damaged").collect()))
        assert spark.table("shared.damaged").count() == lines.where("damaged").count() == (len(texts) > 1) * 2
        assert spark.table("shared.damaged").columns == ["delivery_id", "symbol", "text"]


def test_many_small_files_load_in_few_tasks(spark, tmp_path):
    count = 200
    for i in range(count):
        folder = tmp_path / f"files/delivery_id={i}"
        folder.mkdir(parents=True)
        text = TEXTS[i % 4].encode()
        if i % 8 == 0:
            (folder / "part-0.txt.gz").write_bytes(gzip.compress(text))
        else:
            (folder / "part-0.txt").write_bytes(text)
    write_tables(spark, tmp_path, count)

    context = spark.sparkContext
    context.setJobGroup("small-files", "load small files")
    try:
        lines = jobs.load_vendor_files(spark, str(tmp_path), f"{tmp_path}/files", "small.bars", "small.damaged", root=f"{tmp_path}/tables")
        found = {tuple(row) for row in lines.where("delivery_id < 4").select("delivery_id", "date", "symbol", "close", "volume", "damaged").collect()}
        assert lines.count() == count // 4 * 5
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    second, third = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert found == {
        (0, second, "AAA", 1.5, None, False),
        (0, third, "AAA", None, None, False),
        (1, second, "AAA", 2.5, 7, False),
        (1, None, "AAA", None, None, True),
        (3, None, "AAA", None, None, True),
    }
    assert {row.text for row in spark.table("small.damaged").collect()} == {"2024-01-03T05:00:00Z", "<html>503</html>"}
    # Neither listing nor reading takes a task per file.
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("small-files") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 16 * context.defaultParallelism
