from pyspark.sql import functions as F

from numbrew.functions.parsing import pair_key_value, pair_line_valid, pair_valid, split_fields, unsigned_value, valid_key_value

NUMBER_CASES = [
    ("7", 7),
    ("007", 7),
    ("0", 0),
    ("0" * 3000 + "7", 7),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("9" * 4000, None),
    ("", None),
    (" 7", None),
    ("7 ", None),
    ("7\t", None),
    ("7\n", None),
    ("+7", None),
    ("-7", None),
    ("7.0", None),
    ("1e3", None),
    ("1_000", None),
    ("1,000", None),
    ("1 2", None),
    ("NaN", None),
    ("null", None),
    ("﻿7", None),
    ("٣", None),  # Arabic-Indic three
    ("７", None),  # full-width seven
    ("²", None),  # superscript two
]

PAIR_CASES = [
    ("1 2", (1, 2)),
    ("01 +2", (1, 2)),
    ("1 2 junk", (1, 2)),
    ("1 2 2", (1, 2)),
    ("1 2 ", (1, 2)),
    ("1 2\t", (1, 2)),
    ("\t1 2", (1, 2)),
    ("1\r 2\x0b", (1, 2)),
    ("-1 -2", (-1, -2)),
    ("3 -0", (3, 0)),
    ("1 1_000", (1, 1000)),
    ("1_2_3 4", (123, 4)),
    ("1 9223372036854775807", (1, 9223372036854775807)),
    ("-9223372036854775808 1", (-9223372036854775808, 1)),
    ("", None),
    ("1", None),
    (" 1 2", None),
    ("1  2", None),
    ("1\t2", None),
    ("1,2", None),
    ("1 2.5", None),
    ("a 2", None),
    ("1 1__0", None),
    ("1 _1", None),
    ("1 1_", None),
    ("1 +-2", None),
    ("1 9223372036854775808", None),
    ("1 ٣", None),
    ("﻿1 2", None),
    ("1 2" + " x" * 3000, (1, 2)),
]


def test_unsigned_value(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBER_CASES], "line string")
    got = [r["n"] for r in df.select(unsigned_value(F.col("line")).alias("n")).collect()]
    assert got == [want for _, want in NUMBER_CASES]


def test_pair_key_value(spark):
    df = spark.createDataFrame([(s,) for s, _ in PAIR_CASES], "line string")
    k, v = pair_key_value(F.col("line"))
    rows = df.select(k.alias("k"), v.alias("v"), pair_valid(k, v).alias("ok")).collect()
    got = [(r["k"], r["v"]) if r["ok"] else None for r in rows]
    assert got == [want for _, want in PAIR_CASES]


def test_valid_pair_lines_are_told_before_parsing(spark):
    df = spark.createDataFrame([(s,) for s, _ in PAIR_CASES], "line string")
    k, v = valid_key_value(F.col("line"))
    rows = df.select(pair_line_valid(F.col("line")).alias("ok"), k.alias("k"), v.alias("v")).collect()
    assert [(r["k"], r["v"]) if r["ok"] else None for r in rows] == [want for _, want in PAIR_CASES]


def test_split_fields_keeps_empty(spark):
    df = spark.createDataFrame([("",), ("1  2",), (" 1 2 ",), ("1\t2",)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [[""], ["1", "", "2"], ["", "1", "2", ""], ["1\t2"]]
