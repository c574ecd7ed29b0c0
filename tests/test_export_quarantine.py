"""Line numbers of text files, and the quarantine of malformed lines as files arrive."""

from tabforge.sources.text_lines import numbered_lines
from tabforge.streaming.export_streams import quarantine_export_lines


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    lines = {name: [f"{name} {i} " + "x" * (i % 50) for i in range(n)] + [""] * 2
             for name, n in (("a", 900), ("b", 3), ("c", 400))}
    for name, rows in lines.items():
        (tmp_path / name).write_text("".join(f"{row}\n" for row in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        texts = spark.read.option("lineSep", "\n").text(str(tmp_path)).select("value", "_metadata")
        assert texts.rdd.getNumPartitions() > 5
        got = {(r.file[-1], r.line_no, r.line) for r in numbered_lines(texts).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i, row) for name, rows in lines.items() for i, row in enumerate(rows, 1)}


def test_malformed_lines_are_kept_once_each(spark, tmp_path):
    landing, base = tmp_path / "landing", str(tmp_path / "base")
    (landing / "2020").mkdir(parents=True)
    # Made-up export files with short, long, repeated and quoted lines.
    (landing / "2020" / "one.csv").write_bytes(b'a,b\r\n1,2\r\n\r\n3\r\n"x,y",4\r\n3\r\n')
    want = [("2020/one.csv", 4, "3\r", 1, 2), ("2020/one.csv", 6, "3\r", 1, 2)]
    for _ in range(2):  # a run without new files adds nothing
        got = quarantine_export_lines(spark, str(landing), base)
        assert sorted(map(tuple, got.collect())) == want
    (landing / "two.csv").write_bytes(b"a\n1,2,3\n4")
    (landing / "three.csv").write_bytes(b"a,b,c\n1,2,3\n4,5")
    want += [("three.csv", 3, "4,5", 2, 3), ("two.csv", 2, "1,2,3", 3, 1)]
    got = quarantine_export_lines(spark, str(landing), base, 1)
    assert sorted(map(tuple, got.collect())) == want


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    landing, tracker = tmp_path / "landing", spark.sparkContext.statusTracker()
    for i in range(40):  # made-up export files, one to a folder
        (landing / str(i)).mkdir(parents=True)
        (landing / str(i) / "one.csv").write_text("a,b\n1,2\n3\n")
    before = set(tracker.getJobIdsForGroup(None))
    assert quarantine_export_lines(spark, str(landing), str(tmp_path / "base")).count() == 40
    stages = [stage for job in set(tracker.getJobIdsForGroup(None)) - before
              for stage in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= max(32, spark.sparkContext.defaultParallelism)
