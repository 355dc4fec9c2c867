import os

from furrow.operators.predictions import parse_lines
from furrow.sources.prediction_files import read_prediction_files


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("".join(lines))
    return path


def _expected(path):
    with open(path, newline="") as f:
        text = f.read()
    rows = text.split("\n")
    if rows and rows[-1] == "":
        rows = rows[:-1]
    out = []
    for no, line in enumerate(rows):
        line = line[:-1] if line.endswith("\r") else line
        out.append((no, [c if c != "" else None for c in line.split(",")]))
    return out


def test_lines_match_a_plain_read_across_many_splits(spark, tmp_path):
    folder = str(tmp_path)
    big = ["id,Irrigation_Need\n"] + [f"{i},{('Low', 'Medium', 'High')[i % 3]}\n" for i in range(3000)]
    # odd lines: an empty label, an empty line, CRLF endings and a final line without a newline
    big[10] = "9,\n"
    big[20] = "\n"
    crlf = ["Irrigation_Need,id\r\n", "High,5\r\n", "Low,6"]
    header_only = ["id,Irrigation_Need\n"]
    paths = [_write(folder, "big.csv", big), _write(folder, "crlf.csv", crlf), _write(folder, "empty.csv", header_only)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_prediction_files(spark, os.path.join(folder, "*.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), []).append((r.line_no, list(r.cells)))
    for path in paths:
        assert sorted(by_file[os.path.basename(path)]) == _expected(path)


def test_read_lines_feed_the_parser(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "p.csv", ["Irrigation_Need,id\n", "High,5\n", ",6\n", "Low,x\n"])
    parsed = parse_lines(read_prediction_files(spark, os.path.join(folder, "p.csv"))).orderBy("line_no").collect()
    assert [(r.line_no, r.id, r.label, r.header_ok) for r in parsed] == [
        (1, 5, "High", False), (2, 6, None, False), (3, None, "Low", False)]
