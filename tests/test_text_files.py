"""CSV and JSON Lines files: values as written, columns by name, malformed records apart."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest

from promiselens.sources import MissingColumnsError, read_table, read_text_files

SCHEMA = "id long, text string, at timestamp"
# made up: texts that a careless reader would alter
TEXTS = [None, "", " a ", 'say "hi"', "a,b", "back\\slash", "two\nlines\r\nmore", "007", "ÄÖ 日本", "#", "null", '"']
AT = dt.datetime(2026, 1, 2, 3, 4, 5, 6)


@pytest.fixture()
def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def csv_line(*values):
    return ",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in values) + "\n"


def write_csv(path, names, rows, more=""):
    lines = [csv_line(*(row[name] for name in names)) for row in rows]
    path.write_text(",".join(names) + "\n" + "".join(lines) + more, newline="")


def test_csv_values_survive_in_any_column_order(spark, schema, tmp_path):
    rows = [{"id": i, "text": text, "at": "2026-01-02T03:04:05.000006Z"} for i, text in enumerate(TEXTS)]
    write_csv(tmp_path / "a.csv", ["id", "text", "at"], rows[:6], '"x","bad id",""\n"7"\n')
    write_csv(tmp_path / "b.csv", ["at", "extra", "text", "id"], [{**row, "extra": "?"} for row in rows[6:]])
    good, malformed = read_text_files(spark, str(tmp_path), schema, "csv")
    assert {r.id: r.text for r in good.collect()} == dict(enumerate(TEXTS))
    assert {r.at for r in good.collect()} == {AT}
    assert sorted(r.record.strip() for r in malformed.collect()) == ['"7"', '"x","bad id",""']


def test_csv_columns_are_found_without_a_pass_over_the_text(spark, schema, tmp_path):
    write_csv(tmp_path / "a.csv", ["id", "text", "at"], [{"id": i, "text": "a", "at": None} for i in range(3)])
    context = spark.sparkContext
    context.setJobGroup(str(tmp_path), "reads a CSV file")
    try:
        read_text_files(spark, str(tmp_path), schema, "csv")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(context.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1  # the pass that stores the records


def test_csv_files_may_be_packed_marked_or_empty(spark, schema, tmp_path):
    (tmp_path / "a b.csv").write_bytes(b"\xef\xbb\xbfid,text,at\r\n1,a,\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"text,at,id\nb,,2\n"))
    (tmp_path / "c.csv").write_bytes(b"")
    good, malformed = read_text_files(spark, str(tmp_path), schema, "csv")
    assert sorted(good.collect()) == [(1, "a", None), (2, "b", None)] and malformed.count() == 0


def test_json_lines_keep_malformed_records_apart(spark, schema, tmp_path):
    lines = [json.dumps({"at": "2026-01-02T03:04:05.000006Z", "text": text, "id": i}) for i, text in enumerate(TEXTS)]
    (tmp_path / "a.json").write_text("\n".join([*lines, '{"id": 1, "te', '{"id": "x", "text": "", "at": null}']))
    good, malformed = read_text_files(spark, str(tmp_path), schema, "json")
    assert {r.id: r.text for r in good.collect()} == dict(enumerate(TEXTS))
    assert {r.record for r in malformed.collect()} == {'{"id": 1, "te', '{"id": "x", "text": "", "at": null}'}


def test_a_missing_column_is_named(spark, schema, tmp_path):
    write_csv(tmp_path / "a.csv", ["id", "text"], [{"id": 1, "text": "a"}])
    (tmp_path / "b.json").write_text('{"id": 1, "at": null}')
    with pytest.raises(MissingColumnsError, match=r"a\.csv is missing required columns: at$"):
        read_table(spark, str(tmp_path / "a.csv"), schema, fmt="csv")
    with pytest.raises(MissingColumnsError, match=r"b\.json is missing required columns: text$"):
        read_table(spark, str(tmp_path / "b.json"), schema, fmt="json")
