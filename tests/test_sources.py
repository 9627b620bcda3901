import os

from revmine.sources import ingest
from revmine.sources.tables import read_csv_export, read_json_lines, read_table
from tests.helpers import spark_rows


def test_json_lines_round_trip(spark, sf001, tmp_path):
    for name in ("reviews", "businesses"):
        table = read_table(spark, sf001, name)
        out = str(tmp_path / name)
        table.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
        back = read_json_lines(spark, out, name)
        assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(table), key=repr)


def test_csv_export_round_trip(spark, sf001, tmp_path):
    for name in ("interactions", "train_ratings"):
        table = read_table(spark, sf001, name)
        out = str(tmp_path / name)
        (table.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(out))
        back = read_csv_export(spark, out, name)

        # CSV cannot tell an empty value from a missing one; the cleaners treat both alike.
        def blank(rows):
            return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

        assert blank(spark_rows(back)) == blank(spark_rows(table))


def test_concatenated_csv_headers_are_dropped(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("user_id,business_id\nu1,b1\nuser_id,business_id\nu1,b1\nu2,b1\n", encoding="utf-8")
    clean = ingest.clean_interactions(read_csv_export(spark, str(path), "interactions"))
    assert sorted(tuple(r) for r in clean.collect()) == [("u1", "b1"), ("u2", "b1")]
