import math

import pytest
from pyspark.sql.functions import col, spark_partition_id
from tallyloom.sources.files import (
    export_table,
    read_csv,
    read_json,
    read_parquet,
    write_json,
    write_parquet,
)
from tallyloom.sources.filesystem import Location
from tallyloom.sources.local import collect_bounded
from tests.support import rows, session_settings


def test_csv_round_trip_preserves_special_characters_and_numeric_precision(
    spark, frame, tmp_path
):
    texts = [
        'a "quoted", text',
        "two\nlines",
        "lone\rreturn",
        "both\r\nends",
        " padded ",
        "back\\slash\\",
        "#1",
        None,
    ]
    df = frame(
        "id long, text string, x double",
        [(2**62 + n, text, math.pi**n) for n, text in enumerate(texts)],
    )
    export_table(df.repartition(2), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema, multiline=True)) == rows(df)


def test_read_csv_splits_only_files_without_multiline_values(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "id,text\n" + "".join(f'{n},"a ""b"""\n' for n in range(2_000))
    )
    (tmp_path / "with breaks 100%.csv").write_text(
        "id,text\n" + "".join(f'{n},"a\nb"\n' for n in range(2_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4_096}):
        actual = rows(
            read_csv(spark, str(tmp_path), "id int, text string").withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:2] for row in actual] == [
        (n, text) for n in range(2_000) for text in ("a\nb", 'a "b"')
    ]
    assert (
        len({partition_id for _, text, partition_id in actual if text == 'a "b"'}) > 5
    )


def test_read_csv_combines_and_filters_multiple_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,kind\n1,x\n2,y\n")
    (tmp_path / "b.csv").write_text("id,kind\r\n3,x\r\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    assert rows(
        read_csv(spark, paths, "id int, kind string", ["id"], col("kind") == "x")
    ) == [(1,), (3,)]


def test_empty_dataframe_overwrites_table_and_preserves_schema(spark, frame, tmp_path):
    write_parquet(frame("id int, tags array<long>", [(1, [2])]), str(tmp_path))
    write_parquet(frame("id int, tags array<long>", []), str(tmp_path))
    stored_df = read_parquet(spark, str(tmp_path), columns=["tags"])
    assert (stored_df.dtypes, stored_df.count()) == ([("tags", "array<bigint>")], 0)


def test_write_parquet_overwrites_only_table_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), str(path))
    (tmp_path / "half-written" / "_temporary").mkdir(parents=True)
    assert write_parquet(spark.range(1), str(tmp_path / "half-written")).count() == 1
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_json_tables_and_documents_round_trip(spark, frame, tmp_path):
    export_table(
        frame("id long, x string", [(1, None)]), str(tmp_path / "table"), "json"
    )
    assert rows(spark.read.json(str(tmp_path / "table"))) == [(1, None)]
    write_json(spark, str(tmp_path / "new" / "doc.json"), {"étage": [1.5]})
    assert read_json(spark, str(tmp_path / "new" / "doc.json")) == {"étage": [1.5]}
    with pytest.raises(ValueError):
        export_table(frame("id int", []), str(tmp_path / "other"), "xml")


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path / "commit"))
    file.publish_text("first")
    with pytest.raises(FileExistsError):
        file.publish_text("second")
    assert file.read_text() == "first"


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
