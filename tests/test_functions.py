"""Column expressions on small rows built here, odd values included. All rows are made up for
the tests."""

import datetime as dt
import decimal
import hashlib


from tallyloom.functions.dates import calendar_columns, date_key, key_to_date, strict_date
from tallyloom.functions.hashing import source_hash
from tallyloom.functions.numbers import is_decimal_text, is_whole_number_text, to_bigint, to_double, to_money
from tallyloom.functions.text import canonical_name, clean_code, clean_text, is_placeholder, title_words


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_text_trims_spaces_only(spark):
    df = one_col(spark, ["  AbC ", "\tX\t", " Y ", None, ""])
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["abc", "\tx\t", " y ", None, ""]


def test_clean_code_and_canonical(spark):
    df = one_col(spark, [" nsw ", "  Mary   Jane  ", None])
    rows = df.select(clean_code("s"), canonical_name("s")).collect()
    assert [tuple(r) for r in rows] == [("NSW", "nsw"), ("MARY   JANE", "mary jane"), (None, None)]


def test_number_conversions(spark):
    values = [" 12 ", "007", "7.0", "1,234.50", "$5", "abc", "", "1.2e3", None, "-250.00", "1234.565"]
    rows = one_col(spark, values).select(to_bigint("s"), to_double("s"), to_money("s")).collect()
    big = [r[0] for r in rows]
    assert big == [12, 7, None, None, None, None, None, None, None, None, None]
    money = [r[2] for r in rows]
    assert money[7] == decimal.Decimal("1200.00")
    assert money[10] == decimal.Decimal("1234.57")
    assert money[3] is None and money[4] is None and money[6] is None
    assert rows[2][1] == 7.0


def test_numeric_text_checks(spark):
    values = ["1.0", " 3 ", "2.5", "abc", "-1", "0", "", "1,234.50", "$5", "-250.00", "1.2e3", None, "NaN"]
    rows = one_col(spark, values).select(is_decimal_text("s"), is_whole_number_text("s")).collect()
    decimal_ok = [r[0] for r in rows]
    whole = [r[1] for r in rows]
    assert decimal_ok == [True, True, True, False, True, True, False, False, False, True, True, None, False]
    assert whole == [True, True, False, False, True, True, False, False, False, True, True, None, False]


def test_strict_date_and_keys(spark):
    values = ["2024-3-7", "2023-02-30", "9999-12-31", "1900-01-01", "2024-10-01 12:00:00", "05/03/2023", " 2024-01-01", "2024-01-05"]
    rows = one_col(spark, values).select(strict_date("s").alias("d")).select("d", date_key("d"), key_to_date(date_key("d"))).collect()
    dates = [r[0] for r in rows]
    assert dates == [None, None, dt.date(9999, 12, 31), dt.date(1900, 1, 1), None, None, None, dt.date(2024, 1, 5)]
    assert rows[2][1] == 99991231 and rows[7][1] == 20240105
    assert all(r[0] == r[2] for r in rows)


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 10, 20),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    first, sunday, missing = rows
    assert first["week_of_year"] == 53 and first["year"] == 2021 and first["day_name"] == "Friday"
    assert sunday["day_of_week"] == 1 and sunday["is_weekend"] is True and sunday["month_name"] == "October"
    assert missing["is_weekend"] is False and missing["date_key"] is None


def test_source_hash_matches_definition(spark):
    rows = [("7", None, "P1", ""), ("a", "bc", None, "é")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = [r[0] for r in df.select(source_hash(["a", "b", "c", "d"])).collect()]

    def expected(values):
        text = "".join("N" if v is None else f"V{len(v.encode('utf-8'))}:{v}" for v in values)
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    assert got == [expected(r) for r in rows]


def test_title_words_and_placeholders(spark):
    df = one_col(spark, ["mary-jane o'brien", "CLOSED WON", " n/a ", "tbd", "", None])
    rows = df.select(title_words("s"), is_placeholder("s", ["N/A", "TBD"])).collect()
    assert [r[0] for r in rows[:2]] == ["Mary-jane O'brien", "Closed Won"]
    assert [r[1] for r in rows] == [False, False, True, True, True, True]


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["x"]).select(clean_text("s"), to_money("s"), strict_date("s"), title_words("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
