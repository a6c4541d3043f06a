"""Amounts of any length, against Python's decimals.  All numbers are made up for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from tradelens.functions.text import fixed_places
from tradelens.operators import trades

ODD = ["0", "-0.004", "-0.005", ".5", "5.", "+1.005", "0.00499999999999", "999.995", "99.99", "-9.999", "0009.10", "9" * 40 + ".995", "123456789012345678901234567890.125"]


def _rounded(text: str, places: int) -> str:
    with localcontext(prec=100):
        value = Decimal(text).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        return str(abs(value) if value == 0 else value)


def test_rounding_keeps_all_digits(spark):
    rng = random.Random(1)
    numbers = ODD + [f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randint(1, 30))}.{rng.choice(['', '9', '04', '995', '49999'])}{rng.randrange(1000)}" for _ in range(200)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", fixed_places("n", 2), fixed_places("n", 4)).collect()
    assert [tuple(r)[1:] for r in rows] == [(_rounded(n, 2), _rounded(n, 4)) for n in numbers]


def test_counter_amounts_are_exact_and_never_stop_the_job(spark):
    rng = random.Random(2)
    cases = [("1.00", "0.00499999999"), ("1.00", "0.005"), ("-3.335", "1"), ("9" * 30, "1.5"), ("9" * 40, "2"), ("1", "0." + "3" * 40), (".5", "5.")]
    cases += [(str(rng.randrange(10 ** 9) / 100), str(rng.randrange(10 ** 8) / 10 ** 6)) for _ in range(100)]
    cases = [(a, r) for a, r in cases if "e" not in a + r]
    rows = [(side, a, "1", r) if side == "buy" else (side, "1", a, r) for a, r in cases for side in ("buy", "sell")]
    found = trades.counter_amount(spark.createDataFrame(rows, "buy_sell string, from_amt string, to_amt string, exchange_rate string")).collect()
    assert len(found) == len(set(rows))
    for row in found:
        amount = row.from_amt if row.buy_sell == "buy" else row.to_amt
        with localcontext(prec=100):
            want = _rounded(str(Decimal(amount) * Decimal(row.exchange_rate)), 2)
        if len(amount) < 30 and len(row.exchange_rate) < 30:
            assert str(row.expected) == want and row.agrees == (want == "1.00"), row
        else:
            assert row.expected is None


def test_a_report_shows_amounts_of_any_length(spark):
    columns = "source_file string, trade_datetime string, buy_sell string, from_ccy string, to_ccy string, from_amt string, to_amt string, exchange_rate string, txn_number string, account string"
    row = ("f", "t", "buy", "EUR", "USD", "9" * 30 + ".995", "n/a", "0.00005", "1", "a")
    cells = [r.cells for r in trades.trade_report(spark.createDataFrame([row], columns)).orderBy("row_no").collect()]
    assert cells[1][4:7] == ["1" + "0" * 30 + ".00", "n/a", "0.0001"]


def test_the_work_on_an_amount_does_not_multiply(spark):
    rows = spark.createDataFrame([("buy", "1.00", "1.00", "1")], "buy_sell string, from_amt string, to_amt string, exchange_rate string")
    plan = trades.counter_amount(rows)._jdf.queryExecution().optimizedPlan().toString()
    # The product is tried with 18 digits once; each use of the result would have a copy of its own.
    assert 0 < plan.count("as decimal(18,0)") <= 2
