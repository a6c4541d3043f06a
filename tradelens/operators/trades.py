"""Trade-table operators: header aliases, trade keys, counter amounts,
validation and report layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import PLAIN_DECIMAL, fixed_places, is_plain_decimal, strip
from tradelens.functions.times import parse_trade_time
from tradelens.sources.snapshots import publish

# The nine trade columns, in statement order.
TRADE_FIELDS = [
    "trade_datetime", "buy_sell", "from_ccy", "to_ccy", "from_amt", "to_amt",
    "exchange_rate", "txn_number", "account",
]

# Header spellings accepted for each trade column after trimming and
# lowercasing; the first one present in a table wins.
COLUMN_ALIASES = {
    "trade_datetime": ["tradedatetime", "trade datetime", "trade_datetime"],
    "buy_sell": ["buy/sell", "buy_sell"],
    "from_ccy": ["from ccy", "from_ccy"],
    "to_ccy": ["to ccy", "to_ccy"],
    "from_amt": ["from amt", "from_amt"],
    "to_amt": ["to amt", "to_amt"],
    "exchange_rate": ["exchange rate", "exchange_rate"],
    "txn_number": ["txn number", "txn_number"],
    "account": ["account"],
}

# Labels of the report header, in column order.
REPORT_HEADER = [
    "TradeDateTime", "Buy/Sell", "From CCY", "To CCY", "From Amt", "To Amt",
    "Exchange Rate", "Txn Number", "Account",
]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, then give known trade columns their
    canonical names (``TradeDateTime`` -> ``trade_datetime``,
    ``Buy/Sell`` -> ``buy_sell``).  Other columns keep their trimmed,
    lowercased name."""
    return df.toDF(*canonical_names(df.columns))


def canonical_names(columns: list[str]) -> list[str]:
    """The canonical name of each column.  Of several columns for one name, the
    first gets it; the others keep their own, numbered if it is taken."""
    known = {alias: canonical for canonical, aliases in COLUMN_ALIASES.items() for alias in (*aliases, canonical)}
    out: list[str] = []
    for own in (c.strip().lower() for c in columns):
        name = known.get(own, own)
        if name in out:
            name = own
        number = 2
        while name in out:
            name, number = f"{own}_{number}", number + 1
        out.append(name)
    return out


def side(col: Column | str = "buy_sell") -> Column:
    """The trade side as compared: stripped and lowercased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(c))


def with_trade_key(trades: DataFrame) -> DataFrame:
    """Add the lookup key of each trade: ``_t`` (parsed time), ``_x`` and
    ``_y`` (currencies uppercased, not trimmed)."""
    return trades.select(
        "*",
        parse_trade_time("trade_datetime").alias("_t"),
        F.upper("from_ccy").alias("_x"),
        F.upper("to_ccy").alias("_y"),
    )


def has_key() -> Column:
    return F.col("_t").isNotNull() & F.col("_x").isNotNull() & F.col("_y").isNotNull()


def trade_keys(keyed: DataFrame) -> DataFrame:
    """Distinct (trade_time, from_ccy, to_ccy) of trades with a full key.

    Prices depend on nothing else, so each key is looked up once however
    many trades share it; the distinct is partially aggregated map-side.
    """
    return (
        keyed.where(has_key())
        .select(F.col("_t").alias("trade_time"), F.col("_x").alias("from_ccy"), F.col("_y").alias("to_ccy"))
        .distinct()
    )


def counter_amount(trades: DataFrame) -> DataFrame:
    """Recompute the counter amount of each distinct (side, amounts, rate).

    Buy: expected = from_amt * rate against to_amt; sell: expected =
    to_amt * rate against from_amt.  Exact decimal arithmetic, half-up to 2
    places; null beyond 18 digits before the point or 37 digits in both factors.
    Rows with another side or non-plain numbers are left out.
    """
    s = side("buy_sell")
    ok = s.isin("buy", "sell") & is_plain_decimal("from_amt") & is_plain_decimal("to_amt") & is_plain_decimal("exchange_rate")
    rows = trades.where(ok).select("buy_sell", "from_amt", "to_amt", "exchange_rate").distinct()
    is_buy = side("buy_sell") == "buy"
    amount, stated = (F.when(is_buy, F.col(a)).otherwise(F.col(b)) for a, b in (("from_amt", "to_amt"), ("to_amt", "from_amt")))
    # Each step is a column of its own: as one expression, the product would be worked out once for each place that uses it.
    rows = _with_product(rows.withColumns({"_amount": amount, "_stated": stated}), "_amount", "exchange_rate", "_product")
    rows = rows.withColumn("_expected", fixed_places("_product", 2).try_cast("decimal(20,2)"))
    # A stated amount with more than two places can't agree, unless these are zeros.
    exact = ~F.col("_stated").rlike(r"\.[0-9]{2}[0-9]*[1-9]")
    return rows.select(
        "buy_sell", "from_amt", "to_amt", "exchange_rate",
        F.col("_expected").alias("expected"),
        (exact & (F.col("_expected").cast("string") == fixed_places("_stated", 2))).alias("agrees"),
    )


def _with_product(rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the exact product of two plain decimal numbers, as text; null if they have more than 37 digits together."""
    def decimals(c: str) -> Column:
        return F.length(F.regexp_extract(c, r"\.([0-9]*)", 1))

    # Whole numbers keep all digits; the point is put back afterwards.
    x, y = (F.replace(F.col(c), F.lit("."), F.lit("")) for c in (a, b))
    product = F.coalesce(*[x.try_cast(f"decimal({n},0)") * y.try_cast(f"decimal({37 - n},0)") for n in (18, 24, 30, 12)])
    steps = rows.withColumns({"_whole": product, "_places": decimals(a) + decimals(b)})
    steps = steps.withColumn("_digits", F.abs("_whole").cast("string"))
    steps = steps.withColumn("_digits", F.lpad("_digits", F.greatest(F.col("_places") + 1, F.length("_digits")), F.lit("0")))
    point = F.length("_digits") - F.col("_places")
    sign = F.when(F.col("_whole") < 0, "-").otherwise("")
    text = F.concat(sign, F.substring("_digits", F.lit(1), point), F.lit("."), F.substring("_digits", point + 1, F.col("_places")))
    return steps.withColumn(name, text).drop("_whole", "_places", "_digits")


_CCY = r"^[A-Z]{3}\z"


def trade_problems(trades: DataFrame) -> DataFrame:
    """Rows with at least one problem and the ordered list of problems:
    bad_time, bad_side, bad_currency, bad_amount.  Clean rows are absent."""
    amounts_ok = is_plain_decimal("from_amt") & is_plain_decimal("to_amt") & is_plain_decimal("exchange_rate")
    ccy_ok = F.coalesce(F.upper("from_ccy").rlike(_CCY) & F.upper("to_ccy").rlike(_CCY), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(parse_trade_time("trade_datetime").isNull(), F.lit("bad_time")),
        F.when(~F.coalesce(side("buy_sell").isin("buy", "sell"), F.lit(False)), F.lit("bad_side")),
        F.when(~ccy_ok, F.lit("bad_currency")),
        F.when(~amounts_ok, F.lit("bad_amount")),
    ))
    return trades.select("*", problems.alias("problems")).where(F.size("problems") > 0)


def quarantine_trades(trades: DataFrame, path: str) -> DataFrame:
    """Set the rows of ``trade_problems`` aside as the newest version below ``path``, and return them as stored.
    Readers see the version before until this one is complete."""
    return trades.sparkSession.read.parquet(publish(trade_problems(trades), path))


def clean_trades(trades: DataFrame) -> DataFrame:
    """Rows without any problem of ``trade_problems``, unchanged."""
    amounts_ok = is_plain_decimal("from_amt") & is_plain_decimal("to_amt") & is_plain_decimal("exchange_rate")
    ccy_ok = F.coalesce(F.upper("from_ccy").rlike(_CCY) & F.upper("to_ccy").rlike(_CCY), F.lit(False))
    ok = (
        parse_trade_time("trade_datetime").isNotNull()
        & F.coalesce(side("buy_sell").isin("buy", "sell"), F.lit(False))
        & ccy_ok & amounts_ok
    )
    return trades.where(ok)


def _fixed(col: str, places: int) -> Column:
    """Plain decimals with exactly ``places`` decimals, half-up; others unchanged; null as ''."""
    c = F.col(col)
    return F.coalesce(F.when(c.rlike(PLAIN_DECIMAL), fixed_places(c, places)).otherwise(c), F.lit(""))


def trade_report(trades: DataFrame, rows_per_page: int = 30) -> DataFrame:
    """Lay each statement file out as report lines: the header, then its
    trades by txn_number, paged ``rows_per_page`` lines to a page.

    Line numbers are counted per source_file over range partitions, so even
    a very large report is numbered by many tasks.
    """
    from tradelens.operators.ordering import global_index

    cells = F.array(
        F.coalesce(F.col("trade_datetime"), F.lit("")),
        F.coalesce(F.col("buy_sell"), F.lit("")),
        F.coalesce(F.col("from_ccy"), F.lit("")),
        F.coalesce(F.col("to_ccy"), F.lit("")),
        _fixed("from_amt", 2),
        _fixed("to_amt", 2),
        _fixed("exchange_rate", 4),
        F.coalesce(F.col("txn_number"), F.lit("")),
        F.coalesce(F.col("account"), F.lit("")),
    )
    body = trades.select(F.col("source_file").alias("doc_id"), "txn_number", cells.alias("cells"))
    lines = global_index(body, [F.asc_nulls_first("txn_number"), "cells"], "k", start=1,
                         partition_by=["doc_id"]).select("doc_id", "cells", "k")
    header = (
        trades.select(F.col("source_file").alias("doc_id")).distinct()
        .select("doc_id", F.array(*[F.lit(h) for h in REPORT_HEADER]).alias("cells"), F.lit(0).alias("k"))
    )
    allk = lines.unionByName(header)
    return allk.select(
        "doc_id",
        (F.floor(F.col("k") / rows_per_page) + 1).cast("int").alias("page"),
        F.lit(1).alias("table_no"),
        (F.pmod(F.col("k"), F.lit(rows_per_page)) + 1).cast("int").alias("row_no"),
        "cells",
    )


# Amount columns read as numbers; the other trade columns stay text.
NUMERIC_FIELDS = ["from_amt", "to_amt", "exchange_rate"]

# CSV dialect of trade files: '"' quotes and escapes (doubled quotes),
# values kept exactly, including surrounding white space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_trades_csv(spark, path: str) -> DataFrame:
    """Load trade CSV files with a header into typed rows.

    Every field is read as text (no type inference); header names are
    trimmed and lowercased and known aliases renamed; the amounts become
    doubles when they are plain decimal numbers, else null; empty fields
    are null; unknown columns pass through as text.  Columns are matched by
    name between files; a column that a file lacks is null in its rows.
    """
    from tradelens.functions.text import plain_decimal_to_double

    # Files may order their columns differently, so those with the same header are read together.
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    first = lines.groupBy("file").agg(F.min_by("value", F.struct("block", "at")).alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():  # one short row for each file, like Spark's own listing
        files.setdefault(row["header"], []).append(row["file"])
    named = None
    for same in files.values():
        own = normalize_columns(spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(same))
        named = own if named is None else named.unionByName(own, allowMissingColumns=True)
    if named is None:
        named = spark.createDataFrame([], ", ".join(f"{c} string" for c in TRADE_FIELDS))
    return named.select(*[
        plain_decimal_to_double(c).alias(c) if c in NUMERIC_FIELDS else F.col(c).cast("string").alias(c)
        for c in named.columns
    ])


def write_trades_csv(trades: DataFrame, path: str) -> None:
    """Write trades as CSV under ``path`` with one header line and no index,
    replacing earlier output.  Values are written exactly (quoted when they
    hold a comma, quote or line break); null is an empty field."""
    (
        trades.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def read_written_csv(spark, path: str) -> DataFrame:
    """Read back a trade CSV exactly as text: every column a string, and an
    empty field as '' rather than null."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])
