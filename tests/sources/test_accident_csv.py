from pyspark.sql.functions import col

from roadpulse.schemas import CSV_HEADER
from roadpulse.sources.accident_csv import read_csv_lines, well_formed, write_csv_lines
from roadpulse.sources.tsv import round_to_four_decimals, read_tsv, write_tsv
from tests.builders import make_csv_line, make_delivery, make_df, write_csv
from tests.compare import collect_sorted_rows


def test_parsing_preserves_quotes_commas_spaces_and_backslashes(spark):
    texts = [
        'Said "stop", twice',
        "ends in \\",
        'a\\",b',
        " padded ",
        "x" * 100_000,
        "🚧",
    ]
    texts.append('"a", ' * 30_000)
    records = make_delivery(
        spark, *[make_csv_line(description=text) for text in texts]
    ).records
    assert collect_sorted_rows(well_formed(records), "line_id", "description") == list(
        enumerate(texts, 1)
    )


def test_parses_quotes_at_any_position_and_line_length(spark):
    raw_to_parsed = {
        'ab"c,d"e': "abc,de",
        ' "a,b" ': " a,b ",
        '"Exit 5" closed': "Exit 5 closed",
        'a""b': "ab",
        '""""': '"',
        '"a"",""b"': 'a","b',
        '""': None,
    }
    lines = [
        make_csv_line(description="?", county="x" * padding).replace("?", raw_field)
        for padding in (1, 30_000)
        for raw_field in raw_to_parsed
    ]
    lines += [
        "," * 30_000,
        make_csv_line(description="?").replace("?", '"never closed'),
    ]
    valid_df = well_formed(make_delivery(spark, *lines).records)
    assert collect_sorted_rows(valid_df, "line_id", "description") == list(
        enumerate([*raw_to_parsed.values()] * 2, 1)
    )


def test_line_classification_is_unaffected_by_column_pruning(spark):
    line = make_csv_line()
    records = make_delivery(
        spark, CSV_HEADER, line, line + ",", line[:-1], "", "a,b"
    ).records
    shapes = [shape for _, shape in collect_sorted_rows(records, "line_id", "shape")]
    assert shapes == ["header", "well_formed", *["malformed"] * 4]
    assert (
        well_formed(records).count()
        == well_formed(records).select("state").count()
        == 1
    )


def test_line_ids_follow_read_order_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        name: [make_csv_line(id=f"{name}{n}") for n in range(50)]
        for name in ("a b", "b", "c")
    }
    for name, lines in files.items():
        write_csv(tmp_path / f"{name}.csv", lines)
    actual = collect_sorted_rows(
        read_csv_lines(spark, str(tmp_path)), "line_id", "line"
    )
    assert len(dict(actual)) == len(actual)
    assert [line for _, line in actual] == [
        line for lines in files.values() for line in (CSV_HEADER, *lines)
    ]


def test_each_output_file_starts_with_one_header(spark, tmp_path):
    data_lines = [make_csv_line(id=str(number)) for number in range(20)]
    lines_df = make_delivery(spark, CSV_HEADER, *data_lines, CSV_HEADER).lines
    write_csv_lines(lines_df.repartition(3), str(tmp_path / "out"))
    files = [path.read_text().splitlines() for path in tmp_path.glob("out/part-*")]
    assert [file[0] for file in files] == [CSV_HEADER] * 3
    assert sorted(line for file in files for line in file[1:]) == sorted(data_lines)


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "plain",
        "with\ttab",
        '"opens with a quote',
        'in "quotes"',
        " padded ",
        "back\\slash",
    ]
    input_df = make_df(spark, "number int, name string", enumerate(names))
    write_tsv(input_df, str(tmp_path / "out"))
    reloaded_df = read_tsv(spark, str(tmp_path / "out"), "number int, name string")
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(input_df)


def test_read_tsv_skips_empty_lines_and_reads_missing_fields_as_null(spark, tmp_path):
    (tmp_path / "part").write_text("FL\t07\n\nTX\n")
    assert collect_sorted_rows(read_tsv(spark, str(tmp_path), "a string, b int")) == [
        ("FL", 7),
        ("TX", None),
    ]


def test_ratios_are_rounded_half_up(spark):
    ratios_df = make_df(spark, "ratio double", [(65 / 32,), (2.0,), (3 / 20_000,)])
    formatted_df = ratios_df.select(round_to_four_decimals("ratio")).select(
        col("ratio").cast("string")
    )
    assert collect_sorted_rows(formatted_df) == [("0.0002",), ("2.0000",), ("2.0313",)]
