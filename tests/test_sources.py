"""Read/write round-trip tests for CSV and vector files. All edge-case strings are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.datasets import EDGE_CASE_STRINGS, write_raw_tables
from tests.support import assert_same_table, column, rows
from touchline.operators.columns import MissingColumnError
from touchline.plans import (
    careers,
    citizenship,
    model_tables,
    teammates,
    vector_clustering,
)
from touchline.runtime import create_local_df
from touchline.sources import catalog, csv_tables, storage, vector_files
from touchline.sources.catalog import MissingTableError, load_catalog, write_catalog
from touchline.sources.csv_tables import MISSING_TOKENS, read_csv_table, write_csv_table
from touchline.streaming import arrivals

MALFORMED_RECORDS = {
    "unclosed quote": '5,"open,x',
    "unclosed quote in the last field": '5,x,"open',
    "two unclosed quotes": '5,x,"open\n6,x,y\n7,x,"again',
    "extra field": "5,x,y,z",
    "missing field": "5,x",
}
READ_ERRORS = (csv_tables.MalformedCsvError, PySparkException, Py4JJavaError)


def test_csv_round_trip_preserves_strings_except_missing_tokens(spark, tmp_path):
    special_chars = "\"',\\#\r\n\t\0 a"
    combos = [
        "".join(chars) for n in (1, 2, 3) for chars in product(special_chars, repeat=n)
    ]
    values = [*EDGE_CASE_STRINGS, *MISSING_TOKENS, *combos, None]
    df = create_local_df(spark, [(x, x) for x in values], "a string, b string")
    write_csv_table(df.repartition(3), str(tmp_path / "t"))
    expected = [(None, None) if x in MISSING_TOKENS else (x, x) for x in values]
    loaded_df = read_csv_table(spark, str(tmp_path / "t"), df.schema)
    assert_same_table(loaded_df, create_local_df(spark, expected, "a string, b string"))


def test_csv_round_trip_preserves_typed_values(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    values = [(2**63 - 1, 0.1 + 0.2, True, date(1500, 3, 1), timestamp), (None,) * 5]
    df = create_local_df(
        spark, values, "a bigint, b double, c boolean, d date, e timestamp_ntz"
    )
    write_csv_table(df, str(tmp_path / "t"))
    assert rows(read_csv_table(spark, str(tmp_path / "t"), df.schema)) == rows(df)


def test_schema_is_applied_by_column_name(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"note,id\r\nx,12.0\r\nNA,\r\n")
    loaded_df = read_csv_table(
        spark, str(tmp_path / "t.csv"), "id bigint, absent double"
    )
    assert loaded_df.dtypes == [("note", "string"), ("id", "bigint")]
    assert rows(loaded_df) == [("x", 12), (None, None)]


def test_invalid_cast_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\n12.5\n")
    with pytest.raises(PySparkException, match="'12.5' .* cannot be cast to .BIGINT"):
        read_csv_table(spark, str(tmp_path / "t.csv"), "id bigint").collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_part_files_with_mismatched_headers_raise(spark, tmp_path, multiline):
    (tmp_path / "1.csv").write_text('a,b\n"1\n",2\n' if multiline else "a,b\n1,2\n")
    assert rows(read_csv_table(spark, str(tmp_path)).select("b")) == [(2,)]
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv_table(spark, str(tmp_path), "a int, b int").collect()


def read_csv_stream(spark, base_dir, schema: str, *columns: str) -> list:
    records = []
    stream_df = arrivals.read_file_stream(
        spark, f"{base_dir}/in", schema, file_format="csv"
    )
    arrivals.run_available_now(
        stream_df.select(*columns),
        lambda df, _: records.extend(df.collect()),
        f"{base_dir}/out",
    )
    return records


@pytest.mark.parametrize("fault", MALFORMED_RECORDS)
def test_malformed_record_raises_regardless_of_column_pruning(spark, tmp_path, fault):
    valid_lines = [f"{i},x,y" for i in range(500)]
    schema = "id bigint, a string, b string"
    (tmp_path / "in").mkdir()
    lines = ["id,a,b", *valid_lines, MALFORMED_RECORDS[fault], *valid_lines, ""]
    (tmp_path / "in" / "t.csv").write_text("\n".join(lines))
    for read in (
        lambda: read_csv_table(spark, f"{tmp_path}/in", schema).select("id").collect(),
        lambda: read_csv_table(spark, f"{tmp_path}/in", schema).count(),
        lambda: read_csv_stream(spark, tmp_path, schema, "id"),
    ):
        with pytest.raises(READ_ERRORS, match="never closed|FAILED_READ_FILE"):
            read()


def test_parses_embedded_quotes_and_quoted_newlines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.csv").write_text(
        'a,b\n6\'1",plain\n"x, ""y""","two\nlines"\n'
    )
    expected = [("6'1\"", "plain"), ('x, "y"', "two\nlines")]
    assert read_csv_table(spark, f"{tmp_path}/in").collect() == expected
    assert read_csv_stream(spark, tmp_path, "a string, b string", "a", "b") == expected


def test_large_multiline_csv_is_parsed_once_and_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "MAX_UNSPLIT_BYTES", 1000)
    (tmp_path / "t.csv").write_text(
        "id,note\n" + "".join(f'{i},"a\nb"\n' for i in range(500))
    )
    loaded_df = read_csv_table(spark, str(tmp_path), "id bigint")
    assert loaded_df.rdd.getNumPartitions() > 1 and not loaded_df.inputFiles()
    assert sorted(loaded_df.collect()) == [(i, "a\nb") for i in range(500)]


def test_csv_without_quoted_newlines_is_splittable(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    loaded_df = read_csv_table(session, str(tmp_path), "id bigint")
    assert loaded_df.rdd.getNumPartitions() > 1
    assert_same_table(loaded_df, spark.range(2000))


def test_schema_inference_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d,e\n1,1,True,1,\nN/A,2.5e3,false,x,nan\n")
    loaded_df = read_csv_table(spark, str(tmp_path / "t.csv"))
    assert [
        dtype for _, dtype in loaded_df.dtypes
    ] == "bigint double boolean string string".split()
    assert rows(loaded_df) == [
        (1, 1.0, True, "1", None),
        (None, 2500.0, False, "x", None),
    ]


def test_missing_table_warns_when_lenient_and_raises_when_strict(
    spark, tmp_path, caplog
):
    root = write_raw_tables(spark, tmp_path, player_profiles=[{"player_id": 1}])
    assert list(load_catalog(spark, root, strict=False)) == ["player_profiles"]
    assert "team_children" in caplog.text
    assert column(model_tables.prepare_model_tables(spark, root), "rows_written") == [
        1,
        1,
    ]
    with pytest.raises(MissingTableError):
        load_catalog(spark, root)


def test_model_table_missing_required_column_raises(spark, tmp_path):
    spark.range(1).toDF("player_id").write.parquet(
        f"{tmp_path}/player_profiles.parquet"
    )
    with pytest.raises(MissingColumnError, match="player_slug"):
        model_tables.prepare_model_tables(spark, str(tmp_path))


def test_prepared_tables_match_reported_row_counts(spark, messy, tmp_path):
    for row in model_tables.prepare_model_tables(
        spark, messy, output=str(tmp_path)
    ).collect():
        written_df = read_csv_table(
            spark, f"{tmp_path}/{row.model}/{row.table_name}", "x int"
        )
        assert written_df.count() == row.rows_written


@pytest.mark.parametrize("output", ["data/raw", "data/raw/", "data", "data/other/.."])
def test_rejects_output_path_containing_input(spark, tmp_path, output):
    with pytest.raises(ValueError, match="must not hold the input"):
        storage.resolve_output_folder(
            spark, f"{tmp_path}/data/raw", f"file:{tmp_path}/{output}"
        )


def test_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_table_overwrite_archives_previous_versions(spark, tmp_path):
    for n_rows in (1, 2, 3):
        write_csv_table(spark.range(n_rows), f"{tmp_path}/a table")
    folders = [
        *sorted((tmp_path / storage.ARCHIVE_FOLDER / "a table").iterdir()),
        tmp_path / "a table",
    ]
    assert [
        read_csv_table(spark, str(path), "id bigint").count() for path in folders
    ] == [1, 2, 3]


def test_catalog_overwrite_archives_previous_tables(spark, tmp_path):
    for n_rows in (1, 2):
        write_catalog(
            spark, {"ids": spark.range(n_rows)}, f"{tmp_path}/tables", f"{tmp_path}/old"
        )
    folders = [*(tmp_path / "old" / "ids").iterdir(), *(tmp_path / "tables").iterdir()]
    assert [
        read_csv_table(spark, str(path), "id bigint").count() for path in folders
    ] == [1, 2]


def test_failed_overwrite_causes_no_data_loss(spark, tmp_path):
    storage.write_parquet(spark.range(3), f"{tmp_path}/table")
    with pytest.raises((PySparkException, Py4JJavaError), match="on purpose"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('on purpose')) AS id"
        )
        storage.write_parquet(failing_df, f"{tmp_path}/table")
    storage.write_parquet(spark.range(1), f"{tmp_path}/table")
    oldest_archive = min((tmp_path / storage.ARCHIVE_FOLDER / "table").iterdir())
    assert [
        spark.read.parquet(str(p)).count() for p in (oldest_archive, tmp_path / "table")
    ] == [3, 1]


def test_json_overwrite_archives_previous_value(spark, tmp_path):
    for k in (3, 5):
        storage.write_json(spark, f"{tmp_path}/k.json", k)
    (archived_path,) = (tmp_path / storage.ARCHIVE_FOLDER / "k.json").glob("[0-9]*")
    assert [
        storage.read_json(spark, str(p)) for p in (archived_path, tmp_path / "k.json")
    ] == [3, 5]


def test_table_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    for name, n_files in (("one", 1), ("four", 4)):
        spark.range(100, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def count_partitions(name: str) -> int:
        loaded_df = catalog.load_table_repartitioned(spark, str(tmp_path), name)
        ids, partition_ids = zip(
            *loaded_df.selectExpr("id", "spark_partition_id()").collect()
        )
        assert sorted(ids) == list(range(100))
        return len(set(partition_ids))

    assert (count_partitions("one"), count_partitions("four")) == (8, 4)
    monkeypatch.setattr(catalog, "ROW_GROUP_BYTES", 1)
    assert count_partitions("one") == 1


def test_jobs_return_same_result_for_csv_input(spark, small, tmp_path):
    write_catalog(
        spark, load_catalog(spark, small, model_tables.TIERS.tables), str(tmp_path)
    )
    for job in (careers.career_features, citizenship.dual_citizenship_pairs):
        assert_same_table(job(spark, str(tmp_path)), job(spark, small))


def test_teammate_columns_are_resolved_by_alias(spark, tmp_path, caplog):
    files = {
        "player_profiles": "id,country_of_birth\n1,B\n2, A\n3,\n",
        "player_teammates_played_with": "playerId,player_id_2\n1,2\n2,1.0\n2,2\n1,3\n1,\n",
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text(content)
    with caplog.at_level("INFO", "touchline"):
        pairs_df = teammates.teammate_nationality_pairs(spark, str(tmp_path))
    assert rows(pairs_df) == [("A", "A", "A | A", 1, 2), ("A", "B", "A | B", 2, 1)]
    assert "A | B (2)" in caplog.text
    deduplicated_df = teammates.teammate_nationality_pairs(
        spark, str(tmp_path), dedupe=True
    )
    assert column(deduplicated_df, "n") == [1, 1]
    (tmp_path / name / f"{name}.csv").write_text("playerId,mate\n1,2\n")
    with pytest.raises(MissingColumnError, match="no column for teammate"):
        teammates.teammate_nationality_pairs(spark, str(tmp_path))


def test_vector_lines_are_numbered_validated_and_quarantined(spark, tmp_path):
    input_dir = tmp_path / "lines"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.tsv").write_bytes(b"1\t2\r\n\n \t\n\t-1.e1 \t +.5\t\n1\n")
    (input_dir / "b.tsv").write_bytes(
        b"1\t\t2\nnan\t1\n1,5\t1\n1e999\t1\n1d\t0x1\n1\t2"
    )
    parsed_df = vector_clustering.read_vector_file(
        spark, str(input_dir), output=str(output_dir), width=2
    )
    assert sorted(map(tuple, parsed_df.collect())) == [
        (1, "ok", 2, [1.0, 2.0]),
        (4, "ok", 2, [-10.0, 0.5]),
        (5, "wrong_width", 1, None),
        (6, "wrong_width", 3, None),
        *((line_no, "bad_number", 2, None) for line_no in (7, 8, 9, 10)),
        (11, "ok", 2, [1.0, 2.0]),
    ]
    quarantined = (
        spark.read.parquet(f"{output_dir}/quarantine").orderBy("line_no").collect()
    )
    assert [row.line_no for row in quarantined] == [5, 6, 7, 8, 9, 10]
    assert quarantined[1].line_text == "1\t\t2"
    with pytest.raises(vector_files.BadLineError, match="line 5"):
        vector_clustering.read_vector_file(spark, str(input_dir), width=2, strict=True)


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.tsv").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = vector_files.read_lines(session, str(tmp_path / "long.tsv")).collect()
    assert len(lines) == 5000 and all(
        line.line_no == int(line.line_text) for line in lines
    )


def test_vector_round_trip_preserves_player_ids(spark, tiny, tmp_path):
    scaled_df = careers.scaled_career_vectors(spark, tiny, output=str(tmp_path))
    lines_df = vector_files.read_keyed_lines(spark, f"{tmp_path}/career_vectors")
    points_df = vector_files.select_valid_points(
        vector_files.parse_lines(lines_df, len(careers.CAREER_VECTOR))
    )
    assert dict(points_df.collect()) == {
        row[0]: list(row[1:]) for row in scaled_df.collect()
    }
