from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ciranda.functions.dates import age_on, age_band_label, in_month, month_label
from ciranda.functions.identifiers import cpf_error, malformed_contact_sql, student_code
from ciranda.functions.numbers import percentage, safe_divide
from tests.support.extracts import make_valid_cpf


def assert_expression_results(
    spark, schema: str, expression: Column, cases: dict
) -> None:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_age_counts_complete_years(spark):
    cases = {
        (date(2011, 8, 1), date(2025, 8, 1)): 14,
        (date(2011, 8, 2), date(2025, 8, 1)): 13,
        (date(2012, 2, 29), date(2021, 2, 28)): 8,
        (date(2012, 2, 29), date(2021, 3, 1)): 9,
        (date(2012, 2, 29), date(2024, 2, 29)): 12,
        (date(2026, 7, 31), date(2025, 8, 1)): 0,
        (date(2026, 8, 1), date(2025, 8, 1)): -1,
    }
    assert_expression_results(
        spark, "birth date, day date", age_on("birth", "day"), cases
    )


def test_only_oldest_age_band_includes_upper_bound(spark):
    cases = {
        7: None,
        8: "8-10",
        9: "8-10",
        10: "10-12",
        11: "10-12",
        12: "12-14",
        14: "12-14",
        15: None,
    }
    assert_expression_results(spark, "age int", age_band_label("age"), cases)


def test_month_filter_and_label(spark):
    cases = {
        date(2024, 11, 30): False,
        date(2024, 12, 1): True,
        date(2024, 12, 31): True,
        date(2025, 1, 1): False,
    }
    assert_expression_results(spark, "day date", in_month("day", "2024-12"), cases)
    assert_expression_results(
        spark,
        "day date",
        month_label("day"),
        {date(2025, 3, 31): "2025-03", date(925, 11, 1): "0925-11"},
    )


def test_percentage_equals_exact_half_up_rounding(spark):
    pairs = [(part, whole) for whole in range(1, 81) for part in range(whole + 1)] + [
        (1499, 2000),
        (299, 399),
    ]
    cases = {
        pair: (Decimal(100 * pair[0]) / pair[1]).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for pair in pairs
    }
    assert (cases[1499, 2000], cases[299, 399]) == (Decimal("75.0"), Decimal("74.9"))
    assert_expression_results(
        spark,
        "part long, whole long",
        percentage("part", "whole"),
        cases | {(0, 0): None},
    )


def test_safe_divide_rounds_half_away_from_zero(spark):
    cases = {
        (Decimal("0.05"), 2): Decimal("0.03"),
        (Decimal("-0.05"), 2): Decimal("-0.03"),
        (Decimal(1), 0): None,
    }
    assert_expression_results(
        spark,
        "amount decimal(12,2), parts int",
        safe_divide("amount", "parts", 12, 2),
        cases,
    )


def test_student_code_pads_without_truncating(spark):
    assert_expression_results(
        spark,
        "key long",
        student_code("key"),
        {7: "CA000007", 1234567: "CA1234567", 2**40: f"CA{2**40}"},
    )


def test_cpf_validation_errors(spark):
    # All IDs are synthetic test data.
    valid_cpf = make_valid_cpf(123)
    cases = dict.fromkeys(make_valid_cpf(number) for number in range(1, 300))
    cases |= dict.fromkeys(
        [
            None,
            "",
            valid_cpf[1:],
            f"{valid_cpf}0",
            f"{valid_cpf}\n",
            f"x{valid_cpf[1:]}",
            "１" * 11,
        ],
        "formato",
    )
    cases |= dict.fromkeys(["00000000000", "77777777777", "12345678909"], "sequencia")
    cases |= {
        invalid_cpf: "digito"
        for check_digits in range(100)
        if (invalid_cpf := f"{valid_cpf[:9]}{check_digits:02d}") != valid_cpf
    }
    assert_expression_results(spark, "cpf string", cpf_error("cpf"), cases)


def test_contact_format_validation(spark):
    # All contacts are synthetic test data.
    valid = [
        ("email", "A.b+c@mail.example.ORG"),
        ("telefone", "(11) 3000-0001"),
        ("telefone", "(11) 90000-0001"),
    ]
    unvalidated = [("EMAIL", "no address"), (None, None)]
    malformed = [
        ("email", text)
        for text in (
            "a@example.o",
            "é@example.org",
            "a@example.org\n",
            "@example.org",
            None,
        )
    ]
    malformed += [
        ("telefone", text)
        for text in ("(11)3000-0001", "(11) 300-0001", " (11) 3000-0001", None)
    ]
    cases = dict.fromkeys(valid + unvalidated, False) | dict.fromkeys(malformed, True)
    assert_expression_results(
        spark,
        "kind string, value string",
        expr(malformed_contact_sql("kind", "value")),
        cases,
    )
