"""Feed normalisation: raw CSV and JSON lines to the common event schema.

Each line becomes exactly one event row.  A line is a trade ``T`` or quote
``Q`` only when its type is exactly ``T`` or ``Q`` and every field that type
needs is present and parses; anything else becomes a bad row ``B`` with all
columns null except ``rec_type`` and ``partition``.  Parsing is a single
projection of built-in expressions (split and index for CSV, the variant
JSON reader for JSON), so it stays inside whole-stage code generation and
never leaves the JVM.

Every line also gets a ``reject_reason`` (null for good lines) naming the
first problem found, and a ``malformed`` flag that separates lines that
cannot be read as any type, or claim ``T``/``Q`` but fail a field, from
lines that simply carry another record type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickflow.functions.parse import parse_date, parse_decimal, parse_int, parse_timestamp
from tickflow.schema import BAD, EVENT_COLUMNS, PRICE_TYPE, QUOTE, TRADE

# Session option under which the variant JSON reader keeps the last value of
# a repeated key instead of rejecting the line.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Positions of the CSV fields.
CSV_TRADE_DT, CSV_ARRIVAL_TM, CSV_REC_TYPE, CSV_SYMBOL, CSV_EVENT_TM = 0, 1, 2, 3, 4
CSV_EVENT_SEQ_NB, CSV_EXCHANGE, CSV_PRICE, CSV_BID_SIZE, CSV_ASK_PR, CSV_ASK_SIZE = 5, 6, 7, 8, 9, 10
CSV_TRADE_FIELDS = 8
CSV_QUOTE_FIELDS = 11

def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or null when all pass."""
    out = None
    for failed, label in checks:
        out = F.when(failed, F.lit(label)) if out is None else out.when(failed, F.lit(label))
    return out


def conform_events(rows: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Cast any frame with event columns to the common schema.

    Missing columns become typed nulls, the columns of the other record
    type are nulled (trade price on quotes, bid and ask on trades), and
    ``partition`` is set to ``rec_type``.
    """
    from tickflow.schema import event_schema

    types = {f.name: f.dataType for f in event_schema(price_type).fields}
    present = set(rows.columns)

    def col(c: str) -> Column:
        value = F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])
        if c == "trade_pr":
            return F.when(F.col("rec_type") == TRADE, value)
        if c in ("bid_pr", "bid_size", "ask_pr", "ask_size"):
            return F.when(F.col("rec_type") == QUOTE, value)
        return value

    cols = [col(c).alias(c) for c in EVENT_COLUMNS if c != "partition"]
    return rows.select(*cols, F.col("rec_type").cast("string").alias("partition"))


def _finish(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Turn parsed fields plus a reason into event columns (B rows all null)."""
    good = F.col("reject_reason").isNull()
    rec_type = F.when(good, F.col("__type")).otherwise(F.lit(BAD))
    cols = []
    for c in EVENT_COLUMNS:
        if c in ("rec_type", "partition"):
            cols.append(rec_type.alias(c))
            continue
        value = F.col(f"__{c}")
        if c == "trade_pr":
            value = F.when(F.col("__type") == TRADE, value)
        elif c in ("bid_pr", "bid_size", "ask_pr", "ask_size"):
            value = F.when(F.col("__type") == QUOTE, value)
        cols.append(F.when(good, value).alias(c))
    return parsed.select(*keep, *cols, "reject_reason", "malformed")


def parse_csv_lines(lines: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Parse headerless, unquoted CSV lines; keeps the other input columns.

    Fields are split on every comma with no quoting or trimming.  Field 2 is
    the type; a trade needs 8 fields and a quote 11, later ones are ignored.
    Returns the input columns, the 13 event columns, ``reject_reason`` and
    ``malformed``.
    """
    keep = [c for c in lines.columns]
    split = lines.select("*", F.split(F.col("value"), ",", -1).alias("__f"))

    def field(i: int) -> Column:
        return F.get(F.col("__f"), i)

    n = F.size(F.col("__f"))
    typ = field(CSV_REC_TYPE)
    parsed = split.select(
        *keep,
        F.col("__f"),
        typ.alias("__type"),
        n.alias("__n"),
        parse_date(field(CSV_TRADE_DT)).alias("__trade_dt"),
        parse_timestamp(field(CSV_ARRIVAL_TM)).alias("__arrival_tm"),
        field(CSV_SYMBOL).alias("__symbol"),
        parse_timestamp(field(CSV_EVENT_TM)).alias("__event_tm"),
        parse_int(field(CSV_EVENT_SEQ_NB)).alias("__event_seq_nb"),
        field(CSV_EXCHANGE).alias("__exchange"),
        parse_decimal(field(CSV_PRICE), price_type).alias("__trade_pr"),
        parse_decimal(field(CSV_PRICE), price_type).alias("__bid_pr"),
        parse_int(field(CSV_BID_SIZE)).alias("__bid_size"),
        parse_decimal(field(CSV_ASK_PR), price_type).alias("__ask_pr"),
        parse_int(field(CSV_ASK_SIZE)).alias("__ask_size"),
    )
    short = F.col("__n") < CSV_REC_TYPE + 1
    unknown = ~(F.col("__type").isin(TRADE, QUOTE))
    needed = F.when(F.col("__type") == TRADE, CSV_TRADE_FIELDS).otherwise(CSV_QUOTE_FIELDS)
    t = F.col("__type") == TRADE
    q = F.col("__type") == QUOTE
    reason = _first_problem([
        (F.col("value").isNull() | short, "too few fields"),
        (unknown, "unknown record type"),
        (F.col("__n") < needed, "missing fields for record type"),
        (F.col("__trade_dt").isNull(), "bad trade_dt"),
        (F.col("__arrival_tm").isNull(), "bad arrival_tm"),
        (F.col("__event_tm").isNull(), "bad event_tm"),
        (F.col("__event_seq_nb").isNull(), "bad event_seq_nb"),
        (t & F.col("__trade_pr").isNull(), "bad trade_pr"),
        (q & F.col("__bid_pr").isNull(), "bad bid_pr"),
        (q & F.col("__bid_size").isNull(), "bad bid_size"),
        (q & F.col("__ask_pr").isNull(), "bad ask_pr"),
        (q & F.col("__ask_size").isNull(), "bad ask_size"),
    ])
    malformed = F.col("reject_reason").isNotNull() & (
        F.col("value").isNull() | short | F.col("__type").isin(TRADE, QUOTE)
    )
    parsed = parsed.withColumn("reject_reason", reason).withColumn("malformed", malformed)
    return _finish(parsed, keep)


# Keys read from a JSON feed line.
JSON_KEYS = [
    "trade_dt", "file_tm", "event_type", "symbol", "event_tm", "event_seq_nb", "exchange",
    "price", "bid_pr", "bid_size", "ask_pr", "ask_size",
]

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _json_value(key: str) -> Column:
    return F.col(f"__j_{key}")


def _json_kind(key: str) -> Column:
    return F.col(f"__t_{key}")


def _json_text(key: str) -> Column:
    return F.when(_json_kind(key) == "STRING", F.try_variant_get(_json_value(key), "$", "string"))


def _json_int(key: str) -> Column:
    """Quoted: a 32-bit integer literal.  Bare number: truncated toward zero."""
    kind = _json_kind(key)
    return (F.when(kind == "STRING", parse_int(F.try_variant_get(_json_value(key), "$", "string")))
            .when(kind.rlike(_NUMERIC), F.try_variant_get(_json_value(key), "$", "int")))


def _json_decimal(key: str, price_type: DecimalType) -> Column:
    kind = _json_kind(key)
    t = price_type.simpleString()
    return (F.when(kind == "STRING", parse_decimal(F.try_variant_get(_json_value(key), "$", "string"), price_type))
            .when(kind.rlike(_NUMERIC), F.try_variant_get(_json_value(key), "$", t)))


def parse_json_lines(spark: SparkSession, lines: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """Parse JSON feed lines; keeps the other input columns.

    A line must be one JSON object.  Escapes are decoded, a repeated key
    takes its last value, other keys and nested values are ignored.
    ``event_type``, ``file_tm`` and ``price`` become ``rec_type``,
    ``arrival_tm`` and ``trade_pr``.  Dates and times must be strings in the
    feed formats; numbers may be bare or quoted.

    The line is parsed once and cast to a struct of the needed keys (each a
    variant), and each key's JSON type is computed once in its own
    projection, so the field parsers below never repeat a lookup.
    """
    keep = [c for c in lines.columns]
    # The JSON reader keeps the last of repeated keys only with this session
    # option.  Parts of a plan may read it again when they run, so it is set
    # on the session and left set: the whole job must see the same rule.
    spark.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    wanted = "struct<" + ",".join(f"{k}:variant" for k in JSON_KEYS) + ">"
    # The parser ignores what follows a complete value. Inside an array with an
    # end mark, anything behind the line's object moves or breaks the mark.
    array = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"end"]')))
    document = F.when(F.try_variant_get(array, "$[1]", "string") == "end", array)
    doc = lines.select("*", F.try_variant_get(document, "$[0]", wanted).alias("__s"))
    typed = doc.select(
        *keep,
        F.col("__s").isNotNull().alias("__is_object"),
        *[F.col(f"__s.{k}").alias(f"__j_{k}") for k in JSON_KEYS],
        *[F.schema_of_variant(F.col(f"__s.{k}")).alias(f"__t_{k}") for k in JSON_KEYS],
    )
    parsed = typed.select(
        *keep,
        "__is_object",
        _json_kind("event_type").alias("__type_kind"),
        _json_text("event_type").alias("__type"),
        parse_date(_json_text("trade_dt")).alias("__trade_dt"),
        parse_timestamp(_json_text("file_tm")).alias("__arrival_tm"),
        _json_text("symbol").alias("__symbol"),
        parse_timestamp(_json_text("event_tm")).alias("__event_tm"),
        _json_int("event_seq_nb").alias("__event_seq_nb"),
        _json_text("exchange").alias("__exchange"),
        _json_decimal("price", price_type).alias("__trade_pr"),
        _json_decimal("bid_pr", price_type).alias("__bid_pr"),
        _json_int("bid_size").alias("__bid_size"),
        _json_decimal("ask_pr", price_type).alias("__ask_pr"),
        _json_int("ask_size").alias("__ask_size"),
    )
    t = F.col("__type") == TRADE
    q = F.col("__type") == QUOTE
    not_object = F.col("__is_object").isNull() | ~F.col("__is_object")
    no_type = F.col("__type_kind").isNull()
    reason = _first_problem([
        (not_object, "invalid json"),
        (no_type, "missing event_type"),
        (~F.coalesce(F.col("__type").isin(TRADE, QUOTE), F.lit(False)), "unknown record type"),
        (F.col("__trade_dt").isNull(), "bad trade_dt"),
        (F.col("__arrival_tm").isNull(), "bad file_tm"),
        (F.col("__symbol").isNull(), "bad symbol"),
        (F.col("__event_tm").isNull(), "bad event_tm"),
        (F.col("__event_seq_nb").isNull(), "bad event_seq_nb"),
        (F.col("__exchange").isNull(), "bad exchange"),
        (t & F.col("__trade_pr").isNull(), "bad price"),
        (q & F.col("__bid_pr").isNull(), "bad bid_pr"),
        (q & F.col("__bid_size").isNull(), "bad bid_size"),
        (q & F.col("__ask_pr").isNull(), "bad ask_pr"),
        (q & F.col("__ask_size").isNull(), "bad ask_size"),
    ])
    malformed = F.col("reject_reason").isNotNull() & (
        not_object | no_type | F.coalesce(F.col("__type").isin(TRADE, QUOTE), F.lit(False))
    )
    parsed = parsed.withColumn("reject_reason", reason).withColumn("malformed", malformed)
    return _finish(parsed, keep)


def normalize_csv_feed(lines: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """CSV feed lines as common events, one row per line."""
    return parse_csv_lines(lines, price_type).select(*EVENT_COLUMNS)


def normalize_json_feed(spark: SparkSession, lines: DataFrame, price_type: DecimalType = PRICE_TYPE) -> DataFrame:
    """JSON feed lines as common events, one row per line."""
    return parse_json_lines(spark, lines, price_type).select(*EVENT_COLUMNS)


def parse_feeds(
    spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, price_type: DecimalType = PRICE_TYPE
) -> DataFrame:
    """Both feeds parsed and tagged with ``feed`` ('csv' or 'json').

    Returns ``feed, file_name, line_no``, the 13 event columns,
    ``raw_line``, ``reject_reason`` and ``malformed``.
    """
    origin = ["file_name", "line_no", "value"]
    c = parse_csv_lines(csv_lines.select(*origin), price_type).withColumn("feed", F.lit("csv"))
    j = parse_json_lines(spark, json_lines.select(*origin), price_type).withColumn("feed", F.lit("json"))
    both = c.unionByName(j)
    return both.select(
        "feed", "file_name", "line_no", *EVENT_COLUMNS,
        F.col("value").alias("raw_line"), "reject_reason", "malformed",
    )


def classify_records(parsed: DataFrame) -> DataFrame:
    """``feed, file_name, line_no, rec_type`` of every parsed line."""
    return parsed.select("feed", "file_name", "line_no", "rec_type")


def quarantine_bad_lines(parsed: DataFrame) -> DataFrame:
    """Every line that became a B row, with its origin, raw text and reason."""
    return parsed.where(F.col("rec_type") == BAD).select(
        "feed", "file_name", "line_no", "raw_line", "reject_reason"
    )


def feed_line_counts(parsed: DataFrame) -> DataFrame:
    """Per feed file: lines, and how many became trades, quotes and bad rows."""
    def count_of(kind: str) -> Column:
        return F.count(F.when(F.col("rec_type") == kind, 1)).alias(
            {TRADE: "trades", QUOTE: "quotes", BAD: "bad"}[kind]
        )

    return parsed.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), count_of(TRADE), count_of(QUOTE), count_of(BAD)
    )
