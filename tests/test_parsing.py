"""Tests for parsing dates, numbers and CSV lines. All malformed inputs are synthetic."""

import csv
import io
import itertools
from collections import Counter

from pyspark.sql.functions import col

from creditmart.functions.csv_text import split_fields
from creditmart.functions.parsing import (
    format_date_variants,
    parse_date,
    parse_income,
    parse_integer,
    parse_number,
)
from creditmart.schemas import INT, TEXT, build_schema
from creditmart.session import create_literal_df
from creditmart.sources.exports import infer_file_schemas, parse_lines
from tests.tables import collect_multiset, column, day


def read(spark, parser, texts):
    """Apply `parser` to `texts` and return a dict mapping each input to its parsed value."""
    df = create_literal_df(spark, zip(texts), "text string")
    return dict(zip(texts, column(df, parser(col("text")))))


def export_lines(spark, **files):
    rows = [
        (file_name, line_no, "demo", text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    schema = "file_name string, line_no bigint, source_name string, line_text string"
    return create_literal_df(spark, rows, schema)


def test_parse_date_accepts_only_valid_iso_and_us_dates(spark, any_ansi_mode):
    valid = ["2023-02-01", "2/1/2023", "02/01/2023", "2/01/2023", "02/1/2023"]
    invalid = [
        "2/30/2023",
        "31/12/2023",
        "2023-2-1",
        "2023-02",
        "2023-02-01 ",
        "2023-02-01\n",
    ]
    invalid += ["2023-02-29", "0000-01-01", "2/1/23", "２/1/2023", "n/a", "", None]
    expected = dict.fromkeys(valid, day("2023-02-01")) | dict.fromkeys(invalid)
    assert read(spark, parse_date, valid + invalid) == expected
    assert sorted(format_date_variants(day("2023-02-01"))) == sorted(valid)


def test_parse_number_accepts_only_decimal_strings(spark, any_ansi_mode):
    expected = {
        " 5 ": 5.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "25e-1": 2.5,
    }
    expected |= dict.fromkeys(
        ["23_", "1,250", "NaN", "inf", "1d", "0x1p3", "\t5", "５", ".", ""]
    )
    assert read(spark, parse_number, expected) == expected


def test_parse_integer_truncates_toward_zero_within_int32_range(spark, any_ansi_mode):
    expected = {"23.7": 23, "-23.7": -23, "2147483647.9": 2**31 - 1, "2147483648": None}
    expected |= {"-2147483648.9": -(2**31), "-2147483649": None, "1e999": None}
    assert read(spark, parse_integer, expected) == expected


def test_parse_income_strips_one_underscore_or_any_suffix_when_lenient(spark):
    strict_cases = {
        "100.5_": 100.5,
        "100__": None,
        "-5": -5.0,
        " 5": 5.0,
        "9 p.a.": None,
        "1.2.3": None,
    }
    lenient_cases = strict_cases | {
        "100__": 100.0,
        "-5": None,
        " 5": None,
        "9 p.a.": 9.0,
    }
    assert read(spark, parse_income, strict_cases) == strict_cases
    assert (
        read(spark, lambda text: parse_income(text, lenient=True), lenient_cases)
        == lenient_cases
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    fields = [
        "".join(chars)
        for n in range(3)
        for chars in itertools.product('a," ', repeat=n)
    ]
    expected = {}
    for record in itertools.product(fields, repeat=2):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
            expected[buffer.getvalue()] = list(record)
    assert read(spark, split_fields, expected) == expected


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_lines = ['a,"b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"a""', '"']
    assert read(spark, split_fields, malformed_lines) == dict.fromkeys(malformed_lines)


def test_long_quoted_field_is_parsed_without_truncation(spark):
    line = 'id,"' + 'Auto ""Loan"", ' * 20_000 + '"'
    assert read(spark, split_fields, [line]) == {line: ["id", 'Auto "Loan", ' * 20_000]}


def test_malformed_line_does_not_affect_adjacent_lines(spark):
    lines = ["id,n", "a,1", '"b,2', "c,x", "", None, "id,n", "d,1,2", '"",', " e ,2.9"]
    parsed = parse_lines(
        export_lines(spark, f=lines), "demo", build_schema(id=TEXT, n=INT)
    )
    assert sorted(parsed.rows.drop("file_name").collect()) == [
        (2, "ok", "a", 1),
        (4, "bad_value", "c", None),
        (9, "ok", None, None),
        (10, "ok", " e ", 2),
    ]
    assert collect_multiset(parsed.malformed) == Counter(
        [("f", 3, '"b,2'), ("f", 8, "d,1,2")]
    )


def test_single_nonconforming_value_widens_inferred_type(spark):
    lines_df = export_lines(
        spark,
        clean=["n,d", " 1,2023-01-01", "-2,1/2/2023", "n,d", "x"],
        dirty=["n,d", "1,2023-01-01", "2.5,2/30/2023"],
        header_only=["n,d"],
        no_header=['"n,d', "1,2"],
    )
    assert set(infer_file_schemas(lines_df).drop("column_no").collect()) == {
        ("clean", "n", 2, "integer"),
        ("clean", "d", 2, "date"),
        ("dirty", "n", 2, "decimal"),
        ("dirty", "d", 2, "text"),
        ("header_only", "n", 0, "text"),
        ("header_only", "d", 0, "text"),
    }
