"""Raw feed files read as numbered lines."""

from __future__ import annotations

from tickflow.sources.feeds import read_feed_files, read_feed_lines


def test_feed_files_become_numbered_lines(spark, tmp_path):
    # Feed lines made up for the test, with a blank line and a trailing newline.
    day = tmp_path / "csv" / "2020-08-05"
    day.mkdir(parents=True)
    (day / "a.csv").write_text("first,T\n\nthird,Q\n")
    (day / "b.csv").write_text("only line without newline")
    rows = read_feed_files(spark, str(tmp_path / "csv" / "*" / "*")).collect()
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value) for r in rows)
    assert got == [("a.csv", 1, "first,T"), ("a.csv", 2, ""), ("a.csv", 3, "third,Q"),
                   ("b.csv", 1, "only line without newline")]


def test_line_ends_and_splits_of_large_files(spark, tmp_path):
    # Lines made up for the test, with each kind of line end and some that are blank.
    lines = ["", "x,T", "ü" * 40, *[f"line {k}" for k in range(3000)], "", "end"]
    ends = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
    for name, end in ends.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "feed.csv").write_bytes("".join(line + end for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = read_feed_files(spark, str(tmp_path / "in" / "*" / "*"))
        assert read_feed_lines(spark, str(tmp_path / "in" / "*" / "*")).rdd.getNumPartitions() > 30
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in ends:
        got = sorted((r.line_no, r.value) for r in rows if f"/{name}/" in r.file_name)
        assert got == list(enumerate(lines, 1)), name


def test_text_folders_are_loaded_into_the_staged_table(spark, tmp_path):
    from pyspark.sql.types import DecimalType

    from tickflow.jobs.feeds import ingest_text_folders

    # Feed lines made up for the test.
    trade = "2025-06-02,2025-06-02 10:00:00.0,T,ABC,2025-06-02 09:30:00.5,7,NYX,10.49"
    quote = '{"trade_dt":"2025-06-02","file_tm":"2025-06-02 10:00:00.0","event_type":"Q","symbol":"ABC","event_tm":"2025-06-02 09:30:00.5","event_seq_nb":8,"exchange":"NYX","bid_pr":1.5,"bid_size":1,"ask_pr":2,"ask_size":3}'
    for path, text in {"csv/a/1.csv": f"{trade}\r\n\r\n{trade}\r\n", "csv/b/2.csv": "EOF", "json/a/1.jsonl": f"{quote}\r\n"}.items():
        file = tmp_path / "data" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    rows = ingest_text_folders(spark, str(tmp_path)).collect()
    assert sorted(r.partition for r in rows) == ["B", "B", "Q", "T", "T"]
    assert {str(r.trade_pr) for r in rows if r.rec_type == "T"} == {"10.4900"}
    whole = ingest_text_folders(spark, str(tmp_path), DecimalType(10, 0))
    assert {int(r.trade_pr) for r in whole.where("rec_type = 'T'").collect()} == {10}


def test_streamed_feed_text_keeps_every_line(spark, tmp_path):
    from tickflow.streaming.sources import stream_feed_text

    # Feed lines made up for the test.
    day = tmp_path / "feed" / "2020-08-05"
    day.mkdir(parents=True)
    (day / "a.jsonl").write_text('{"event_type":"X"}\n{"event_type":"T"}\n')
    out, ckpt = tmp_path / "out", tmp_path / "ckpt"
    q = (stream_feed_text(spark, str(tmp_path / "feed")).writeStream.format("parquet")
         .option("checkpointLocation", str(ckpt)).trigger(availableNow=True).start(str(out)))
    q.awaitTermination()
    rows = spark.read.parquet(str(out)).collect()
    assert sorted(r.value for r in rows) == ['{"event_type":"T"}', '{"event_type":"X"}']
    assert all(r.file_name.endswith("a.jsonl") and r.line_no is None for r in rows)
