"""Tests for parsing cell values, codes, CSV text and chart fields."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from graftline.errors import LayoutError
from graftline.functions import cells, codes
from graftline.functions.chart_fields import LENIENT_RULES, STRICT_RULES
from graftline.functions.csv_text import split_cells, split_records
from graftline.operators.frames import create_local_dataframe
from graftline.plans.donors import parse_charts
from tests import brute_force
from tests.compare import collect_dicts

bulk_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)

EXAMPLES = {
    cells.to_integer: {
        **dict.fromkeys(
            ["007", "7.0", "7e0", "+7.", "70e-1", ".7E+1", "\xa07\t", "0" * 60 + "7"], 7
        ),
        **dict.fromkeys(
            ["", ".", "e1", "7.5", "D7", "0x7", "7 7", "\u0667", "7." + "0" * 50 + "1"]
        ),
        **dict.fromkeys(["0.1", "0.5", "9.99", "1e19", "1e9999999999", "1e-999999999"]),
        "-0.0e9999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    },
    cells.to_number: {
        "1.0": 1.0,
        " 5. ": 5.0,
        "yes": None,
        "1d": None,
        "NaN": None,
        "0x1p3": None,
        "1e999": None,
    },
    cells.to_result: {
        **{
            "33 h": 33.0,
            "<0.4": 0.4,
            "-3.5": -3.5,
            "1,250": 1.0,
            "10-20": 10.0,
            ".5": 0.5,
            "<.5": 5.0,
            "1e-3": 0.001,
        },
        **{"1e999": 1.0, "pending": None, "inf": None, "9" * 400: None},
    },
    cells.to_time: {
        "2025-01-02 5:07": datetime(2025, 1, 2, 5, 7),
        "2025-03-09T02:30:15.987": datetime(2025, 3, 9, 2, 30, 15),
        " march 9, 2025 2:30\r": datetime(2025, 3, 9, 2, 30),
        "1969-12-31 23:59:59.9": datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            f"2025-01-02{time_suffix}"
            for time_suffix in (" 24:00", " 5:7", "t5:07", " 5:07Z", " 5:07:60")
        ),
    },
    cells.to_date: {
        **dict.fromkeys(
            ["2020-03-04", "20200304", "03/04/2020", "3/4/2020 23:59", "4 MAR 2020"],
            date(2020, 3, 4),
        ),
        **dict.fromkeys(
            [
                "",
                "2020-02-30",
                "2020-3-4",
                "2020",
                "3/4/20",
                "0000-01-01",
                "1/1/0000",
                "today",
                "epoch",
            ]
        ),
        "1582-10-10": date(1582, 10, 10),
    },
    cells.missing_to_null: {
        "": None,
        "NA": None,
        "n/a": None,
        "None": None,
        "na": "na",
        " NA": " NA",
        " ": " ",
    },
    cells.blank_to_null: {" \xa0\r": None, "\u3000a b\t": "a b"},
    codes.normalize_sex: {
        **{"m": "Male", " FEMALE": "Female", "": None},
        **{"non-binary": "Non-Binary", "\xe9T\xc9 x1y": "\xc9t\xe9 X1Y"},
    },
    codes.normalize_rh: {"POS": "+", "Negative ": "-", "-": "-", "weak": None},
    codes.abo_group: {"ab -": "AB", " o": "O", "U": None, "A+-": None},
    codes.id_digits: {"DN-0042": 42, "D12-99": 12, "none": None, "D" + "9" * 20: None},
    codes.canonical_id: {
        " 123.0\t": "123",
        "00123": "00123",
        "123.00": "123.00",
        "1.0.0": "1.0",
    },
}

# (synthetic chart text, field, expected value with lenient rules, expected value with strict rules)
CHART_EXAMPLES = [
    ("ID: X1\nDonor ID: D2", "donor_id", 2, 2),
    ("Donor Identifier: D9\nRecipient ID: 500", "donor_id", 500, 9),
    ("Valid: 3", "donor_id", None, None),
    ("Cause of Death:\nRecipient ID: 500", "donor_cod", "Recipient ID: 500", None),
    ("Cause of Death:\r\n\r\nStroke \r\n", "donor_cod", "Stroke", "Stroke"),
    ("COD: Stroke\nCause of Death:", "donor_cod", None, None),
    ("Blood Type: Unknown", "donor_bloodtype", "U", None),
    ("Blood Type: x+", "donor_bloodtype", "X+", "X+"),
    ("Blood Type: O Positive", "donor_blood_rh", None, None),
    ("Blood Type: A+\nRh: neg", "donor_blood_rh", "-", "-"),
    ("Blood Type: A-\nRh: possibly", "donor_blood_rh", "+", "-"),
    ("Sex: missing\nSex: F", "donor_sex", "Male", "Female"),
]


def parse_texts(spark, parser, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text STRING")
    return df.select(parser(F.col("text"))).toArrow()[0].to_pylist()


def text_batch_strategy(*tokens, length):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=length).map("".join),
        min_size=150,
        max_size=150,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", EXAMPLES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(spark, configured, read, ansi):
    expected = {**EXAMPLES[read], None: None}
    with configured({"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(expected, parse_texts(spark, read, expected))) == expected


def test_to_date_supports_custom_formats(spark):
    texts = [
        "2020/03/04",
        " 4.3.2020 5:07",
        "4/3/2020",
        "04-MAR-2020",
        "3/14/2020",
        "2020-03-14",
        "4x3x2020",
    ]
    date_formats = ["yyyy/M/d", "d.M.yyyy", "d/M/yyyy", "dd-MMM-yyyy"]
    parsed = parse_texts(spark, lambda col: cells.to_date(col, date_formats), texts)
    assert parsed == [date(2020, 3, 4)] * 4 + [date(2020, 3, 14)] * 2 + [None]
    with pytest.raises(LayoutError):
        cells.to_date(F.col("text"), ["d.M.yy"])


@bulk_settings
@given(
    text_batch_strategy(
        "0",
        "00",
        "1",
        "25",
        "922337203",
        ".",
        "e",
        "E-",
        "-",
        "+",
        " ",
        "<",
        ",",
        length=5,
    )
)
def test_numeric_parsing_matches_reference_implementation(spark, texts):
    texts = [text for text in texts if len(text.lower().partition("e")[2]) < 15]
    assert parse_texts(spark, cells.to_integer, texts) == [
        brute_force.parse_integer(text) for text in texts
    ]
    assert parse_texts(spark, cells.to_result, texts) == [
        brute_force.result(text) for text in texts
    ]


@bulk_settings
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=40, max_size=40))
def test_timestamps_round_trip_in_every_format(spark, timestamps):
    formats = [
        "%Y-%m-%d %H:%M:%S.%f",
        "%Y%m%dT%H:%M:%S",
        "%m/%d/%Y %H:%M:%S",
        "%B %d, %Y %H:%M:%S",
        "%d %b %Y %H:%M:%S",
    ]
    texts = [ts.strftime(fmt) for ts in timestamps for fmt in formats]
    assert parse_texts(spark, cells.to_time, texts) == [
        ts.replace(microsecond=0) for ts in timestamps for _ in formats
    ]


@bulk_settings
@given(
    st.lists(
        st.lists(st.text('a,"\r\n \\', max_size=6), min_size=1, max_size=4),
        min_size=60,
        max_size=60,
    )
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert parse_texts(
        spark,
        lambda col: transform(split_records(col), split_cells),
        [buffer.getvalue()],
    ) == [records]


def test_split_cells_handles_many_escaped_quotes(spark):
    assert parse_texts(spark, split_cells, ['"' + 'a""' * 100_000 + '",b']) == [
        ['a"' * 100_000, "b"]
    ]


def test_parse_charts_with_lenient_and_strict_rules(frame):
    charts = frame("chart_text STRING", *((text,) for text, *_ in CHART_EXAMPLES))
    parsed = zip(
        collect_dicts(parse_charts(charts, LENIENT_RULES)),
        collect_dicts(parse_charts(charts, STRICT_RULES)),
    )
    for (text, field, *expected), records in zip(CHART_EXAMPLES, parsed):
        assert [record[field] for record in records] == expected, text


@bulk_settings
@given(
    text_batch_strategy(
        *(
            "Donor ID:",
            "id:",
            "Donor Identifier:",
            "Recipient ID:",
            "Sex:",
            "Rh:",
            "Blood Type:",
            "Cause of Death:",
        ),
        *(
            "COD:",
            "DOB:",
            "Date of Birth:",
            "\n",
            "\n",
            "\r\n",
            " ",
            "\xa0",
            "D7",
            "m",
            "AB",
            "+",
            "pos",
            "20200304",
        ),
        length=10,
    )
)
def test_parse_charts_matches_reference_on_random_text(spark, texts):
    charts = create_local_dataframe(
        spark, [(text,) for text in texts], "chart_text STRING"
    )
    assert collect_dicts(parse_charts(charts, LENIENT_RULES)) == [
        brute_force.chart(text) for text in texts
    ]
    assert collect_dicts(parse_charts(charts, STRICT_RULES)) == [
        brute_force.chart(text, strict=True) for text in texts
    ]
