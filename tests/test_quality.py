"""The quality report on hand-built rows: the documented verdicts and metric edge cases."""

from __future__ import annotations

from curate.operators.quality import quality_report

SCHEMA = "order_id string, customer_id string, order_ts string, amount double"
A = ("1", "A", "2025-01-01 01:00:00", 10.0)
B = ("2", "B", "2025-01-01 02:00:00", 20.0)
C = ("1", "A", "2025-01-01 01:00:00", -10.0)


def _report(spark, rows, schema=SCHEMA, **kw):
    return quality_report(spark.createDataFrame(rows, schema), **kw).first().asDict()


def test_two_valid_rows_pass(spark):
    assert _report(spark, [A, B]) == {
        "total_rows": 2, "missing_required_columns": 0, "duplicate_key_groups": 0,
        "invalid_amount_rows": 0, "below_min_rows": 0, "passed": True,
    }


def test_doubled_rows_count_key_groups_not_surplus(spark):
    report = _report(spark, [A, B, A, B])
    assert (report["total_rows"], report["duplicate_key_groups"], report["passed"]) == (4, 2, False)


def test_negative_amount_fails(spark):
    report = _report(spark, [C])
    assert (report["invalid_amount_rows"], report["passed"]) == (1, False)


def test_empty_input_is_one_failing_row(spark):
    report = _report(spark, [])
    assert report == {
        "total_rows": 0, "missing_required_columns": 0, "duplicate_key_groups": 0,
        "invalid_amount_rows": 0, "below_min_rows": 1, "passed": False,
    }


def test_missing_columns_are_case_sensitive(spark):
    rows = [("1", 10.0), ("2", 20.0)]
    report = _report(spark, rows, schema="order_id string, Amount double", amount_column="Amount")
    assert (report["missing_required_columns"], report["passed"]) == (1, False)


def test_null_keys_form_one_group_and_nan_zero_null_pass(spark):
    rows = [(None, "A", "t", 0.0), (None, "B", "t", float("nan")), ("", "C", "t", None), ("x", "D", "t", 1.0)]
    report = _report(spark, rows)
    assert (report["duplicate_key_groups"], report["invalid_amount_rows"]) == (1, 0)


def test_missing_key_column_reports_instead_of_raising(spark):
    report = _report(spark, [("A", 1.0)], schema="customer_id string, amount double")
    assert report["duplicate_key_groups"] is None and report["passed"] is False
