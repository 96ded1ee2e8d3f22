"""Parsing CSV records across block boundaries. All files are synthetic, and some are corrupted."""

import csv
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from marketstar.jobs.snapshots import import_csv
from marketstar.operators import scan
from marketstar.operators.scan import prefix_scan
from marketstar.schema import BRAND, PRODUCT, SHOP
from marketstar.scratch import materialize
from marketstar.sources import csv_files, line_breaks
from marketstar.sources.csv_files import read_records
from marketstar.sources.snapshots import parse_stored_lines, with_parsed_records
from tests.support import get_query_plan, rows, settings, table


@pytest.fixture(autouse=True)
def deep_scans(monkeypatch):
    monkeypatch.setattr(scan, "FAN_OUT", 5)


@pytest.fixture
def blocks_of(spark, monkeypatch):
    """Return a setter for the text file block size. Intermediate tables are unaffected."""

    def set_block_size(block_bytes: int) -> None:
        def materialize_with_block_size(df):
            conf = {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
            with settings(spark, conf if "Scan text" in get_query_plan(df) else {}):
                return materialize(df)

        monkeypatch.setattr(csv_files, "materialize", materialize_with_block_size)

    return set_block_size


def parse_records_sequentially(content: str) -> list[tuple[int, str]]:
    """Parse the whole file sequentially and return (starting line number, record) pairs."""
    lines = content.removesuffix("\n").split("\n")
    end_by_start = {}
    start = None
    patterns = (csv_files._ENDS_INSIDE_QUOTES_PATTERN, csv_files._CLOSES_QUOTES_PATTERN)
    opens_quote, closes_quote = (
        re.compile(p.replace(r"\z", r"\Z")).match for p in patterns
    )
    for index, line in enumerate(lines):
        if line.count('"') % 2 and start is not None and closes_quote(line):
            end_by_start[start], start = index, None
        elif line.count('"') % 2:
            start = index if opens_quote(line) else None
    continuations = {
        n for first, last in end_by_start.items() for n in range(first + 1, last + 1)
    }
    record_starts = (n for n in range(len(lines)) if n not in continuations)
    return [
        (n + 1, "\n".join(lines[n : end_by_start.get(n, n) + 1])) for n in record_starts
    ]


def test_prefix_scan_matches_sequential_fold(spark, as_if_large):
    rng = random.Random(0)
    input_rows = []
    expected = []
    for series, count in (("long", 200), ("short", 3), ("single", 1)):
        positions = sorted(rng.sample(range(700), count))
        letters = rng.choices("abc", k=count)
        input_rows += [(series, *item) for item in zip(positions, letters)]
        expected += [
            (series, *item) for item in zip(positions, accumulate(letters, initial=""))
        ]
    df = table(
        spark, "series STRING, place BIGINT, value STRING", input_rows
    ).repartition(4)
    result_df = prefix_scan(
        df, "series", "place", lambda a, b: F.concat(a, b), F.lit(""), 699
    )
    assert rows(result_df, "series", "place", "before") == expected


def test_multiline_records_are_read_without_a_whole_file_window(
    spark, tmp_path, written_plans, blocks_of
):
    rng = random.Random(1)
    names = [rng.choices('\n\n,"a', k=rng.randint(1, 20)) for _ in range(400)]
    brands = list(enumerate(map("".join, names)))
    with (tmp_path / "brands.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("brandID", "brand_name"), *brands])
    blocks_of(200)
    result = import_csv(spark, {BRAND: [f"{tmp_path}/brands.csv"]}, f"{tmp_path}/out")
    assert rows(result.star.brands, *BRAND.columns) == brands
    window_spec_pattern = r"windowspecdefinition\(path#\d+, (\w+)#\d+L?( ASC)?"
    windows = set(re.findall(window_spec_pattern, "".join(written_plans)))
    assert windows == {("block", ""), ("_group", "")}


@pytest.mark.parametrize("block_bytes", [23, 1 << 20])
def test_unbalanced_quotes_match_sequential_parser(
    spark, tmp_path, blocks_of, block_bytes
):
    rng = random.Random(2)
    contents = {
        f"file{n}": "brandID,brand_name\n" + "".join(rng.choices('""\n\n,a', k=500))
        for n in range(2)
    }
    contents["long"] = 'brandID,brand_name\n1,"' + "no quote\n" * 40 + '"\n2,b'
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    blocks_of(block_bytes)
    records_df = read_records(spark, {BRAND: [str(tmp_path)]}).records
    actual = [
        record[1:] for record in rows(records_df, "line_id", "line_no", "line_text")
    ]
    assert actual == [
        record
        for content in contents.values()
        for record in parse_records_sequentially(content)
    ]
    assert "Window" not in get_query_plan(records_df)


def test_import_maps_headers_and_rejects_invalid_input(
    spark, tmp_path, as_if_large, blocks_of
):
    files = {
        "reordered": b'\xef\xbb\xbfnote,"brand_name",brandID\r\nx,"a\r\n",1\r\n,"\n",2\r\n\r\n'
        b',",\n,",3\r\nshort,4\r\n',
        "cut": b'brandID,brand_name\n5,"cut\n6,5" screen\n7,"b\nc"\nx,y\n8,"end',
        "wrong": b"brandID,brandID,name\n9,9,z\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = {BRAND: [f"{tmp_path}/{name}" for name in files]}
    blocks_of(16)
    result = import_csv(spark, paths, f"{tmp_path}/out")
    assert rows(result.star.brands, *BRAND.columns) == [
        (1, "a\r\n"),
        (2, "\n"),
        (3, ",\n,"),
        (6, '5" screen'),
        (7, "b\nc"),
    ]
    assert rows(result.refused_files, "missing", "repeated") == [
        (["brand_name"], ["brandID"])
    ]
    assert rows(result.rejects, "line_no", "line_text", "reason") == [
        (2, '5,"cut', "malformed"),
        (6, "x,y", "bad_type"),
        (7, '8,"end', "malformed"),
        (9, "short,4\r", "malformed"),
    ]


def test_empty_file_is_reported(spark, tmp_path):
    input_dir = tmp_path / "in put é"
    input_dir.mkdir()
    for name, content in {"empty": "", "fine": "brandID,brand_name\n1,Acme\n"}.items():
        (input_dir / name).write_text(content)
    paths = {BRAND: [str(input_dir)], SHOP: [f"{input_dir}/empty"]}
    result = import_csv(spark, paths, f"{tmp_path}/out")
    rejected_df = result.refused_files.selectExpr(
        "topic", "right(path, 5)", "size(missing)"
    )
    assert rows(rejected_df) == [("Brand", "empty", 2), ("Shop", "empty", 6)]
    assert rows(result.star.brands, *BRAND.columns) == [(1, "Acme")]


def write_brand_file(path, brands) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("brandID", "brand_name"), *brands])
    return str(path)


def test_only_records_at_block_boundaries_are_shuffled(spark, tmp_path, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    brands = [(n, f"a\nb\n{n}") for n in range(500)]
    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        paths = {BRAND: [write_brand_file(tmp_path / "brands.csv", brands)]}
        records_df = read_records(spark, paths).records.where("line_no > 1")
        expected = [(2 + 3 * n, f'{n},"{name}"\r') for n, name in brands]
        assert rows(records_df, "line_no", "line_text") == expected
    (fragments_df,) = (
        df for df in materialized_dfs if df.columns == ["start", "line_id"]
    )
    assert fragments_df.count() == 3


@pytest.mark.parametrize("most_waiting", [0, 1 << 20])
def test_records_are_independent_of_batch_boundaries(
    spark, tmp_path, blocks_of, monkeypatch, most_waiting
):
    content = "brandID,brand_name\n" + "".join(
        random.Random(3).choices('""\n\n\n,a', k=4000)
    )
    (tmp_path / "brands.csv").write_text(content)
    monkeypatch.setattr(line_breaks, "MOST_WAITING_BYTES", most_waiting)
    blocks_of(700)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        records_df = read_records(spark, {BRAND: [str(tmp_path)]}).records
        assert rows(records_df, "line_no", "line_text") == parse_records_sequentially(
            content
        )


@pytest.mark.parametrize("kind", [PRODUCT, SHOP], ids=lambda kind: kind.topic)
def test_stored_line_parser_matches_general_parser(spark, kind):
    cases = [
        "",
        '""',
        "-0",
        "007",
        "+7",
        " 7",
        "7.",
        "7.0",
        "-0.0",
        "0.1",
        "1e2",
        "NaN",
        '"7"',
        "x",
    ]
    cases += [
        "9999.99995",
        "4.12345",
        "2147483648",
        "9" * 18,
        "9" * 19,
        "9" * 400,
        '"a,\n""b"',
        'a"',
    ]
    width = len(kind.fields)
    lines = [
        ",".join(["1"] * n + [v] + ["1"] * (width - n - 1))
        for n in range(width)
        for v in cases
    ]
    lines += [None, "1", ",".join("1" * (width + 1))]
    input_rows = [(kind.topic, n, line, line) for n, line in enumerate(lines)]
    lines_df = table(
        spark, "topic STRING, n INT, line_text STRING, line STRING", input_rows
    )
    columns = ("n", *kind.columns, "reason")
    expected = rows(with_parsed_records(lines_df, [kind], "line"), *columns)
    assert repr(rows(parse_stored_lines(lines_df, kind, "line"), *columns)) == repr(
        expected
    )
