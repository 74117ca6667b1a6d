"""Column functions against plain Python on many generated values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from realgains.config import INCLUSIVE_RULE, STRICT_RULE
from realgains.functions.columns import cents, normalized_symbol, period_label, rate_label, same_amount, utc_day

CUT = dt.date(2024, 7, 23)


def test_marker_removal_matches_str_replace(spark):
    rnd = random.Random(7)
    pieces = ["-BE", "-B", "BE", "-", "A", "b", " ", "&", "9", "E-BE"]
    words = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(400)]
    words += ["A-BEL-BE", "abc-be", "ABC-BE ", "--BEE", None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(normalized_symbol("s")).collect()]
    assert got == [None if w is None else w.replace("-BE", "") for w in words]


def test_cents_round_half_away_from_zero(spark):
    rnd = random.Random(11)
    values = [Decimal(rnd.randint(-10**9, 10**9)) / Decimal(10**rnd.randint(0, 8)) for _ in range(400)]
    values += [Decimal("1.005"), Decimal("-1.005"), Decimal("2.675"), Decimal("0.0050")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(29,8)")
    got = [r[0] for r in df.select(cents("v")).collect()]
    assert got == [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]


def test_periods_and_exact_amounts(spark):
    days = [CUT + dt.timedelta(days=d) for d in range(-3, 4)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    strict = [r[0] for r in df.select(period_label("d", STRICT_RULE)).collect()]
    inclusive = [r[0] for r in df.select(period_label("d", INCLUSIVE_RULE)).collect()]
    assert strict == [STRICT_RULE.before_label if d and d < CUT else STRICT_RULE.after_label for d in days]
    assert inclusive == [INCLUSIVE_RULE.before_label if d and d <= CUT else INCLUSIVE_RULE.after_label for d in days]
    amounts = spark.createDataFrame([(Decimal("100.0039"), Decimal("100.00")), (Decimal("100.0000"), Decimal("100.00"))],
                                    "a decimal(18,4), b decimal(38,2)")
    assert [r[0] for r in amounts.select(same_amount("a", "b")).collect()] == [False, True]
    rates = spark.createDataFrame([(Decimal(x),) for x in ("0.15", "0.20", "0.10", "0.125")], "r decimal(5,4)")
    assert [r[0] for r in rates.select(rate_label("r")).collect()] == ["15.0%", "20.0%", "10.0%", "12.5%"]


def test_utc_day_ignores_session_time_zone(spark):
    instants = [dt.datetime(2024, 7, 22, 18, 45, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 7, 23, 0, 0, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 7, 23, 23, 59, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i,) for i in instants], "t timestamp")
    want = [i.date() for i in instants]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(utc_day("t")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert df.select(F.count("*")).first()[0] == 3
