from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from sitewarden.functions import dates, text
from sitewarden.functions.draws import SeededSampler
from sitewarden.functions.ratios import rounded_ratio
from sitewarden.functions.risk import risk_sort_keys
from tests.support import collect_sorted_rows


def evaluate(spark, column_fn, values):
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_rounded_ratio_rounds_exact_halves_away_from_zero(spark):
    grid_df = spark.range(201 * 80).selectExpr(
        "id % 201 - 100 AS top", "id DIV 201 AS bottom"
    )
    ratios_df = grid_df.withColumn(
        "ratio", rounded_ratio(grid_df.top, grid_df.bottom, 12, 2)
    )
    for numerator, denominator, ratio in collect_sorted_rows(ratios_df):
        expected = (
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if denominator
            else None
        )
        assert ratio == expected


def test_rounded_ratio_is_exact_at_rounding_boundary_for_large_operands(spark):
    numerators = [625 * 10**10, 625 * 10**10 - 1]
    ratios = evaluate(
        spark,
        lambda col_name: rounded_ratio(F.col(col_name), F.lit(10**12), 5, 1),
        numerators,
    )
    assert ratios == [Decimal("6.3"), Decimal("6.2")]


def test_risk_sort_keys_order_by_exact_score_descending(spark):
    counts_df = spark.range(20_000).selectExpr(
        "id",
        "id % 50 AS overdue",
        "id DIV 50 % 50 AS items",
        "id DIV 2500 * 5 AS incidents",
    )
    sort_keys = risk_sort_keys("overdue", "items", "incidents")
    ranked_rows = (
        counts_df.where("overdue <= items").orderBy(*sort_keys, "id").collect()
    )

    def exact_sort_key(row):
        return (
            -Fraction(60 * row.overdue, row["items"] or 1) - 2 * row.incidents,
            row.id,
        )

    assert ranked_rows == sorted(ranked_rows, key=exact_sort_key)


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    values = [None, "", "  ", "\t", " a"]
    assert evaluate(spark, text.is_blank, values) == [True, True, True, False, False]


def test_text_normalization_preserves_accents(spark):
    assert evaluate(spark, text.folded_name, ["É-cole #2, Ltée ½"]) == ["école2ltée"]
    assert evaluate(spark, text.folded_code, [" RIVIÈRE  Nord "]) == ["rivière  nord"]
    assert evaluate(spark, text.folded_note, ["\tUSÉ,\r\n bay 2 "]) == ["usé, bay 2"]
    assert evaluate(spark, text.words, ["USÉ, bay 2", None]) == [["usé", "bay"], []]


def test_month_numbers_agree_between_spark_and_python(spark):
    days = [date(2025, 12, 31), date(2026, 1, 1)]
    month_numbers = evaluate(spark, dates.month_number, days)
    assert month_numbers == [dates.date_to_month_number(day) for day in days]
    month_starts = evaluate(
        spark, lambda col_name: dates.month_start(F.col(col_name)), month_numbers
    )
    assert (
        month_starts
        == [dates.month_number_to_date(n) for n in month_numbers]
        == [d.replace(day=1) for d in days]
    )


def test_sampled_integers_cover_range_and_are_independent(spark):
    sampler = SeededSampler(1, ["id"])
    pairs = spark.range(90_000).groupBy(
        sampler.integer("a", 1, 3), sampler.integer("b", 1, 3)
    )
    counts = collect_sorted_rows(pairs.count())
    assert [row[:2] for row in counts] == [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
    assert all(abs(row[2] - 10_000) < 500 for row in counts)
