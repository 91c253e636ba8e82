import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, text
from tests.builders import make_df


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, ({"value": value} for value in values))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def check(spark, function, expected, data_type="string"):
    assert apply_to_values(spark, function, expected, data_type) == list(
        expected.values()
    )


def test_parse_date_accepts_only_supported_formats(spark):
    valid = ("2026-04-01", "2026-4-1", "01/04/2026", "1/4/2026")
    invalid = (
        *(
            None,
            "",
            "tbc",
            "2026-02-29",
            "31/4/2026",
            "04-01-2026",
            "26-4-1",
            "0000-01-01",
        ),
        *(
            " 2026-04-01",
            "2026-04-01\n",
            "2026-04-01 09:30:00",
            "+2026-04-01",
            "٢٠٢٦-04-01",
        ),
    )
    expected = dict.fromkeys(valid, date(2026, 4, 1)) | dict.fromkeys(invalid)
    check(spark, dates.parse_date, expected)


def test_parse_time_is_strict_and_timezone_naive(spark):
    invalid = (
        "2026-09-27 24:00:00",
        "2026-09-27T02:30:00",
        "2026-9-27 02:30:00",
        "2026-09-27",
    )
    dst_gap_case = {"2026-09-27 02:30:00": datetime(2026, 9, 27, 2, 30)}
    check(spark, dates.parse_time, dst_gap_case | dict.fromkeys(invalid))


def test_sku_normalisation_trims_unicode_whitespace(spark):
    expected = {
        "\t cfé-1\xa0\u3000": "CFÉ-1",
        "a b": "A B",
        "\u2003\n": None,
        "": None,
        None: None,
    }
    check(spark, text.normalised_sku, expected)


def test_text_flag_is_true_only_for_recognised_values(spark):
    expected = {
        "True": True,
        "1": True,
        "YES": True,
        " yes": False,
        "y": False,
        None: False,
    }
    check(spark, text.text_flag, expected)


def test_prices_are_rounded_from_decimal_not_binary_representation(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99999999.995: None,
        float("inf"): None,
        float("nan"): None,
    }
    check(spark, numbers.cents, expected, "double")


def test_ratio_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [(Decimal("1234.4951"), Decimal(10_000)), (Decimal(-3), Decimal(160))]
    for _ in range(500):
        margin, revenue = rng.randint(-(10**15), 10**15), rng.randint(1, 10**6)
        pairs.append((Decimal(margin) / 10**4, Decimal(revenue) / 100))
    records = [
        {"margin": margin, "revenue": revenue} for margin, revenue in [*pairs, (1, 0)]
    ]
    df = make_df(
        spark, {"margin": numbers.COST_TYPE, "revenue": numbers.REVENUE_TYPE}, records
    )

    actual = df.select(numbers.ratio(col("margin"), col("revenue"))).collect()

    with localcontext(prec=60):
        expected = [
            (num / denom).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for num, denom in pairs
        ]
    assert [row[0] for row in actual] == [*expected, None]
    assert expected[:2] == [Decimal("0.1234"), Decimal("-0.0188")]
