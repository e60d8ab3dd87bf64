"""Original file formats with broken content: what can't be read is set aside, the rest keeps its values."""

import hashlib
import os

from skein.plans import source_jobs
from skein.sources import formats
from tests.conftest import data_folder

HEAD = ",data,#1 GFlop/s,#500 GFlop/s,Sum GFlop/s"


def parsed(spark, files):
    rows = [(n, file, line) for n, (file, line) in enumerate((f, x) for f, lines in files.items() for x in lines)]
    found = formats.parse_series_lines(spark.createDataFrame(rows, "line_no long, file string, line string")).collect()
    return {r.row_id: tuple(r)[1:6] if r.status == "row" else r.status for r in found}


def test_series_lines(spark):
    # invented lists and figures
    assert parsed(spark, {
        "north/a.csv": [HEAD, '0,"01/2001, rev",1.5,"2",3e2\r', "1,07/2001,,,", "", " \t", "2,01/2002,1,2", "3,07/2002,x,1,1", '4,"a"b",1,1,1'],
        "b.csv": ["Sum GFlop/s,#1 GFlop/s,data,,#500 GFlop/s", '7,5,"1,2",0,6'],
        "c": ["0,01/2001,1,1,1", "1,07/2001,1,1,1"],
        "d.csv": [HEAD + ",data", "0,01/2001,1,1,1,2"]}) == {
        1: ("north/a", "01/2001, rev", 1.5, 2.0, 300.0), 2: ("north/a", "07/2001", None, None, None), 5: "malformed", 6: "malformed",
        7: "malformed", 9: ("b", "1,2", 5.0, 6.0, 7.0), 10: "no header", 11: "no header", 12: "no header", 13: "no header"}


def test_series_files(spark, scratch):
    for name, lines in (("Lake.csv", [HEAD, "0,03/2011,81.5,0.25,977.0", "1,09/2011,96.0,0.5,1021.25"]), ("Hill.csv", ["no header"])):
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    rows = formats.series_csv_scan(spark, scratch).orderBy("row_id").collect()
    assert [(r.list_name, r.data, r.sum_gflops) for r in rows if r.status == "row"] == [("Lake", "03/2011", 977.0), ("Lake", "09/2011", 1021.25)]
    assert [r.line for r in rows if r.status == "no header"] == ["no header"]


def test_annotation_files(spark):
    # invented plates; several files are broken on purpose
    whole = ['[]', '[{"nums": [{"text": "\\u0410 1", "box": [[1, 2]]}], "file": "a", "x": {}}, {"file": "b"}]\n', ' [null] ']
    broken = ['[{"file": "c"}, {"fi', '[{"file": "c"}] more', '[{"file": "c"}][]', '{"file": "c"}', 'null', '', None]
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(whole + broken)], "path string, content string")
    bad, records = formats.parse_annotation_files(files)
    assert sorted(int(r.path) for r in bad.collect()) == list(range(len(whole), len(whole + broken)))
    assert sorted(((r.file, r.nums and [(p.box, p.text) for p in r.nums]) for r in records.collect()), key=str) == sorted(
        [("a", [([[1, 2]], "А 1")]), ("b", None), (None, None)], key=str)


def test_annotation_quarantine(spark, scratch):
    result = source_jobs.annotation_json_scan(spark, data_folder("sf0.1"), scratch)
    sizes = {n: spark.read.parquet(f"{scratch}/{n}").count() for n in ("quarantine_files", "quarantine_records", "quarantine_plates")}
    assert result.count() and sizes["quarantine_files"] and sizes["quarantine_plates"]


def test_image_files(spark, scratch):
    # made-up pictures whose paths differ in case only or hold odd characters
    paths = ["file:/a/B.jpg", "file:/a/b.JPG", "file:/a/b.jpg", "_x/é ?%/#.jpeg", "x" * 400]
    rows = [(p, bytes([i]) * i) for i, p in enumerate(paths)]
    formats.image_file_sink(spark.createDataFrame(rows, "path string, data binary"), f"file:{scratch}/files")
    files = formats.stored_image_scan(spark, f"{scratch}/files").collect()
    assert sorted(map(tuple, files)) == sorted(
        (hashlib.sha256(p.encode()).hexdigest(), len(data), hashlib.sha256(data).hexdigest()) for p, data in rows)
