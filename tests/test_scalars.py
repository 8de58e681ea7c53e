import datetime as dt

from pyspark.sql import functions as F

from reelframe.functions.dates import date_parts, parse_mixed_date, parse_short_date
from reelframe.functions.text import text_length, word_count
from reelframe.operators.clean import fit_modes, impute_mean
from reelframe.operators.encode import min_max_scale


def test_short_dates_use_the_century_pivot(spark):
    df = spark.createDataFrame([(t,) for t in ["1/2/19", "1/2/20", "2/29/00", "2/30/15", "00/00/00",
                                                "2015/2/20", " 1/2/19", None, "01/02/03"]], "t string")
    got = [r[0] for r in df.select(parse_short_date(F.col("t"))).collect()]
    assert got == [dt.date(2019, 1, 2), dt.date(1920, 1, 2), dt.date(2000, 2, 29), None, None,
                   None, None, None, dt.date(2003, 1, 2)]


def test_mixed_dates_read_year_first_text(spark):
    df = spark.createDataFrame([("2015/2/20",), ("2/20/15",), ("2015/2/30",)], "t string")
    got = [r[0] for r in df.select(parse_mixed_date(F.col("t"))).collect()]
    assert got == [dt.date(2015, 2, 20), dt.date(2015, 2, 20), None]


def test_date_parts_of_new_year_2016(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),)], "d date")
    parts = df.select(*[v.alias(k) for k, v in date_parts(F.col("d")).items()]).first().asDict()
    assert parts == {"year": 2016, "weekday": 4, "month": 1, "weekofyear": 53, "day": 1, "quarter": 1}


def test_lengths_and_words(spark):
    df = spark.createDataFrame([("a b",), (None,), ("",), ("a  b",), ("x\ny\xa0z",)], "t string")
    got = [tuple(r) for r in df.select(text_length(F.col("t")), word_count(F.col("t"))).collect()]
    assert got == [(3, 2), (0, 0), (0, 0), (4, 3), (5, 1)]


def test_mean_fill_and_mode_ties(spark):
    df = spark.createDataFrame([(1.0, "b"), (None, "a"), (3.0, "b"), (None, "a"), (None, None)], "x double, c string")
    assert [r.x for r in impute_mean(df, ["x"]).collect()] == [1.0, 2.0, 3.0, 2.0, 2.0]
    assert fit_modes(df, ["c"]) == {"c": "a"}


def test_min_max_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (None, None)], "a double, b double")
    rows = [tuple(r) for r in min_max_scale(df, ["a", "b"]).collect()]
    assert rows == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (None, None)]
