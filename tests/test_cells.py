import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from fedstar.config import DEFAULT_SETTINGS
from fedstar.functions import cells, dates
from fedstar.functions.literals import literal, create_literal_df
from fedstar.plans import staging
from tests.support import (
    index_by_key,
    make_df,
    get_max_codegen_method_size,
    get_physical_plan,
)

# The corrupted cells below are synthetic test data.
CASES = {
    cells.clean: {
        " x ": "x",
        " ": None,
        "": None,
        None: None,
        "\ta  b\t": "\ta  b\t",
        " é": " é",
    },
    cells.match_key: {" Sél ": "SÉL", "  ": None},
    cells.to_count: {
        "12.5": 13,
        "-12.5": -13,
        "1,200": None,
        "9" * 18: 10**18 - 1,
        "9" * 18 + ".5": None,
    },
    cells.to_year: {
        "2024.0": 2024,
        " 2024 ": 2024,
        "20245": None,
        "FY24": None,
        "2.024e3": 2024,
        "9999.5": None,
    },
    cells.to_amount: {
        ".5": Decimal("0.50"),
        "+250.": Decimal("250.00"),
        "1.5E3": Decimal("1500.00"),
        "-0.005": Decimal("-0.01"),
        "0." + "9" * 60: Decimal("1.00"),
        "0" * 60 + "1": Decimal("1.00"),
        "0e99": Decimal("0.00"),
        "1e-99999999999": Decimal("0.00"),
        **dict.fromkeys(
            [
                "1e99999999999",
                "1e16",
                "NaN",
                "Infinity",
                "5\t",
                "5\n",
                "５",
                "1_000",
                "0x10",
                "1d",
                ".",
            ]
        ),
    },
    cells.to_date: {
        **dict.fromkeys(
            [" 2024-03-05", "2024-03-05 23:59:59", "03/05/2024 "], date(2024, 3, 5)
        ),
        **dict.fromkeys(
            [
                "2024",
                "2024-3-5",
                "2023-02-29",
                "13/01/2024",
                "2024-03-05 24:00:00",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2024-03-05T00:00:00", "2024-03-05\n", "03/05/2024 00:00:00", "mid March"]
        ),
    },
    cells.entity_number: {
        "abc (303)": "303",
        "Y2Y (412)": "412",
        "A 007": "007",
        "B2 (x1) (9)": "9",
        "A ()": None,
    },
    cells.entity_acronym: {
        " abc (303)": "ABC",
        "Y2Y(412)": "Y2Y",
        "abc 303": "ABC 303",
        " (5)": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cells_are_parsed_as_documented(spark, function):
    expected = CASES[function]
    assert (
        index_by_key(make_df(spark, cell=list(expected)), "cell", function("cell"))
        == expected
    )


def test_to_amount_matches_decimal_reference_for_all_short_inputs(spark):
    def reference_to_amount(cell):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cell.strip(" ")):
            return None
        amount = Decimal(cell).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=2000)
        )
        return amount if abs(amount) < 10**16 else None

    texts = ["".join(characters) for characters in product("05.e- ", repeat=5)]
    assert index_by_key(
        make_df(spark, cell=texts), "cell", cells.to_amount("cell")
    ) == {text: reference_to_amount(text) for text in texts}


@pytest.mark.parametrize("sheet", staging.SHEETS, ids=lambda sheet: sheet.model_name)
def test_staging_codegen_methods_stay_under_jit_limit(small_load, sheet):
    assert get_max_codegen_method_size(sheet.staged(small_load.extracts)) < 8000


def test_date_keys_round_trip_within_calendar_range(spark):
    dates_df = make_df(
        spark, day=[date(2019, 12, 31), date(2020, 1, 1), date(2030, 12, 31), None]
    )
    date_key = dates.to_date_key("day", DEFAULT_SETTINGS)
    assert index_by_key(
        dates_df,
        "day",
        date_key,
        dates.date_key_to_date(date_key),
        dates.to_year_end_key("year(day)", DEFAULT_SETTINGS),
    ) == {
        date(2019, 12, 31): (-1, None, -1),
        date(2020, 1, 1): (20200101, date(2020, 1, 1), 20201231),
        date(2030, 12, 31): (20301231, date(2030, 12, 31), 20301231),
        None: (-1, None, -1),
    }


def test_elapsed_time_counts_unit_boundaries_regardless_of_time_zone(spark, configured):
    configured({"spark.sql.session.timeZone": "America/New_York"})
    start = literal(datetime(2026, 3, 8, 1, 59, 59, 900_000))
    end = literal(datetime(2026, 3, 8, 2, 0, 0, 100_000))
    elapsed_exprs = [
        dates.hours_between(start, end),
        dates.hours_between(end, start),
        dates.seconds_between(start, end),
    ]
    assert tuple(spark.range(1).selectExpr(*elapsed_exprs).first()) == (1, -1, 1)


def test_string_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${system:user.name}",
        "100%_\\%",
        'line\nbreak "é𝄞"',
        "\\u0041",
        "",
        None,
    ]
    assert [
        row.text
        for row in create_literal_df(
            spark, [[text] for text in texts], text="STRING"
        ).collect()
    ] == texts


@pytest.mark.parametrize(
    ("function", "digits"), [(cells.to_count, 18), (cells.to_year, 4)]
)
def test_digit_only_cells_use_integer_cast_and_match_decimal_parsing(
    spark, function, digits
):
    expected = {
        "0": 0,
        "007": 7,
        "9" * digits: 10**digits - 1,
        "9" * (digits + 1): None,
        "0" * digits + "5": 5,
    }
    expected |= {
        f"{cell}.0": value for cell, value in expected.items()
    } | dict.fromkeys(["", "5\n", "\t5", "５", None])
    assert (
        index_by_key(make_df(spark, cell=list(expected)), "cell", function("cell"))
        == expected
    )
    plan = get_physical_plan(
        spark.range(1).selectExpr("string(rand()) AS cell").selectExpr(function("cell"))
    )
    assert re.search(r"try_cast\(cell#\d+ as (big)?int\)", plan)
