import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_date, format_year_month
from tallyhouse.functions.formats import parse_csv_record, json_kind
from tallyhouse.functions.money import exact_mean, increase_by_percent, rounded_ratio
from tallyhouse.functions.text import normalize_choice, fold_text
from tests import row_by_row
from tests.awkward import BOOK_PAYLOADS, JSON_TEXTS, STUDENT_PAYLOADS
from tests.support import assert_rows, create_df, rows_of


def evaluate(spark, column_fn, texts) -> list:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [
        value
        for (value,) in rows_of(df.select(column_fn(F.col("text")).alias("value")))
    ]


def generate_corrupted_texts(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Generate fuzz inputs by randomly inserting, deleting or replacing one character."""
    rng, corrupted = random.Random(1), []
    for text in rng.choices(texts, k=count):
        position = rng.randint(0, len(text))
        inserted = rng.choice(("", *alphabet))
        num_deleted = rng.randrange(2)
        corrupted.append(text[:position] + inserted + text[position + num_deleted :])
    return corrupted


def test_json_kind_matches_strict_parser(spark):
    corrupted = generate_corrupted_texts(
        JSON_TEXTS + BOOK_PAYLOADS, '{}[]",:\\ \t0-.eu\x02', 6000
    )
    texts = [None, *JSON_TEXTS, *corrupted]
    assert evaluate(spark, json_kind, texts) == [
        row_by_row.json_kind(text) for text in texts
    ]


def test_json_kind_handles_long_and_deeply_nested_input(spark):
    long_text = '"' + "a\\n" * 200_000 + '"'
    wide_array = str([[1]] * 20_000)
    nested_array = "[" * 2000 + "]" * 2000
    texts = [
        long_text,
        wide_array,
        nested_array,
        long_text[:-1],
        wide_array[:-1],
        nested_array[:-1],
    ]
    assert evaluate(spark, json_kind, texts) == [
        "scalar",
        "array",
        "array",
        None,
        None,
        None,
    ]


def test_parse_csv_record_matches_strict_reader(spark):
    texts = [
        None,
        *STUDENT_PAYLOADS,
        *generate_corrupted_texts(STUDENT_PAYLOADS, '",\n a\\', 3000),
    ]
    expected = [
        (
            {name: field or None for name, field in zip("abc", fields)}
            if len(fields) == 3
            else None
        )
        for fields in (row_by_row.csv_fields(text) or [] for text in texts)
    ]
    assert (
        evaluate(spark, lambda text: parse_csv_record(text, "abc"), texts) == expected
    )


def test_fold_text_ignores_only_case_and_accents(spark):
    equivalent_texts = [
        "Émile",
        "emile",
        "e\N{COMBINING ACUTE ACCENT}mile",
        "ÉMİLE",
        "èmîlë",
    ]
    assert set(evaluate(spark, fold_text, equivalent_texts)) == {"emile"}
    assert len(set(evaluate(spark, fold_text, ["ΟΔΌΣ", "οδος", "οδοσ"]))) == 1
    distinct_texts = [
        "a b",
        "a\N{NO-BREAK SPACE}b",
        "ab",
        "a.b",
        "ab ",
        "क",
        "कु",
        "",
        None,
    ]
    assert len(set(evaluate(spark, fold_text, distinct_texts))) == len(distinct_texts)


def test_normalize_choice_is_case_insensitive_and_does_not_trim(spark):
    texts = ["upi", "UPI", " UPI", "ÚPI", "", None]
    normalized = evaluate(
        spark, lambda text: normalize_choice(text, ("Card", "UPI")), texts
    )
    assert normalized == ["UPI", "UPI", None, None, None, None]


def test_iso_date_parses_only_valid_yyyy_mm_dd_dates(spark):
    texts = [
        "2000-02-29",
        "1900-02-29",
        "2000-2-9",
        "2000-02-29\n",
        "0000-01-01",
        "2000-02-29T10",
    ]
    assert evaluate(spark, iso_date, texts) == [date(2000, 2, 29), *[None] * 5]


def test_format_year_month_ignores_session_time_zone(spark):
    timestamps = [(datetime(2025, 3, 1),), (datetime(2025, 3, 31, 23, 59),), (None,)]
    months_df = create_df(spark, "at timestamp_ntz", timestamps).select(
        format_year_month("at")
    )
    assert_rows(months_df, [("2025-03",), ("2025-03",), (None,)])


def test_exact_mean_rounds_half_away_from_zero(spark):
    amounts = [
        (1, "1.00"),
        (1, "1.01"),
        (2, "-1.00"),
        (2, "-1.01"),
        (2, None),
        (3, None),
    ]
    decimal_rows = [(key, amount and Decimal(amount)) for key, amount in amounts]
    df = create_df(spark, "key int, amount decimal(12,2)", decimal_rows)
    means_df = df.groupBy("key").agg(exact_mean("amount"))
    assert_rows(means_df, [(1, Decimal("1.01")), (2, Decimal("-1.01")), (3, None)])


def test_rounded_ratio_avoids_double_rounding(spark):
    df = create_df(
        spark, "total decimal(38,2), weight bigint", [(Decimal("4999999.99"), 10**9)]
    )
    assert_rows(
        df.select(rounded_ratio(F.col("total"), F.col("weight"))), [(Decimal(0),)]
    )


def test_increase_by_percent_rounds_to_cents_each_time(spark):
    percent = F.lit(Decimal("10.00"))
    increased_once = increase_by_percent(F.lit(Decimal("100.05")), percent)
    result_df = spark.range(1).select(
        increased_once.alias("once"),
        increase_by_percent(increased_once, percent).alias("twice"),
    )
    assert_rows(result_df, [(Decimal("110.06"), Decimal("121.07"))])
