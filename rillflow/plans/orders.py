"""Jobs over marketplace purchases (``shop_orders``).

Arrival order is ``order_no``. Running jobs per buyer scan in slices of consecutive order
numbers sized from the data (about ``SLICE_ROWS`` orders each), so the busy test account is
spread over many tasks whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.numeric import java_mod, truncating_div
from rillflow.operators import aggregates, ranking, rolling, windows
from rillflow.operators.scan import running, sized_slices
from rillflow.operators.transforms import countdown, side_output, union_all
from rillflow.sources.tables import read_table

TABLE = "shop_orders"
# Orders per slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, list(columns) if columns else None)


def _slices(df):
    return sized_slices(df, "order_no", SLICE_ROWS, kind="int")


def buyer_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of amount per buyer, one row per order."""
    df = _orders(spark, data_dir, "order_no", "user_id", "product", "amount")
    res = rolling.rolling_sum(df, ["user_id"], "amount", ["order_no"], "run_sum", _slices(df))
    return res.select("order_no", "user_id", "product", "run_sum")


def buyer_rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum amount per buyer with the product of the buyer's first order."""
    df = _orders(spark, data_dir, "order_no", "user_id", "product", "amount")
    res = rolling.rolling_min(df, ["user_id"], "amount", ["order_no"], "run_min",
                              ["product"], _slices(df))
    return res.select("order_no", "user_id", "first_product", "run_min")


def buyer_rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum amount per buyer with the product of the buyer's first order."""
    df = _orders(spark, data_dir, "order_no", "user_id", "product", "amount")
    res = rolling.rolling_max(df, ["user_id"], "amount", ["order_no"], "run_max",
                              ["product"], _slices(df))
    return res.select("order_no", "user_id", "first_product", "run_max")


def buyer_rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the buyer's earlier-or-current order with the smallest amount."""
    df = _orders(spark, data_dir, "order_no", "user_id", "product", "amount")
    res = rolling.rolling_min_by(df, ["user_id"], "amount", ["order_no"],
                                 ["order_no", "product", "amount"], "picked", _slices(df))
    return res.select("order_no", "user_id",
                      F.col("picked.order_no").alias("picked_order_no"),
                      F.col("picked.product").alias("picked_product"),
                      F.col("picked.amount").alias("picked_amount"))


def buyer_rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the largest amount so far and the first and last orders holding it."""
    df = _orders(spark, data_dir, "order_no", "user_id", "amount")
    amount = F.col("amount")
    res = running(df, ["user_id"], ["order_no"], {
        "_first": ("max", F.when(amount.isNotNull(), F.struct(
            amount.alias("_v"), (-F.col("order_no")).alias("_tie")))),
        "_last": ("max", F.when(amount.isNotNull(), F.struct(
            amount.alias("_v"), F.col("order_no").alias("_tie")))),
    }, _slices(df))
    return res.select("order_no", "user_id", F.col("_first._v").alias("max_amount"),
                      (-F.col("_first._tie")).alias("first_pick"),
                      F.col("_last._tie").alias("last_pick"))


def buyer_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean amount per buyer as a double, one row per order."""
    df = _orders(spark, data_dir, "order_no", "user_id", "amount")
    res = rolling.rolling_avg(df, ["user_id"], "amount", ["order_no"], "run_avg", _slices(df))
    return res.select("order_no", "user_id", "run_avg")


def category_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reduce per category that adds the amounts and keeps the seed row's fields.

    The reduce is a sum, so it runs as a parallel scan; ``rolling.rolling_reduce``
    serves reduce functions that have no built-in form.
    """
    df = _orders(spark, data_dir, "order_no", "category", "amount")
    res = running(df, ["category"], ["order_no"], {
        "first_order_no": ("min", F.col("order_no")),
        "value": ("sum", F.col("amount").cast("bigint")),
    }, _slices(df))
    return res.select("order_no", "category", "first_order_no", "value")


def buyer_unit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that a buyer holds after each order, by a reduce function of its own: returns take
    units away, but never below none. Orders without an amount change nothing.

    The accumulator is the function ``max(units + change, least)`` of what the buyer had before, so
    that the accumulators of slices can be merged."""
    def state(row: dict, change: int, least: int) -> dict:
        return {"order_no": row["order_no"], "user_id": row["user_id"], "balance": max(change, least), "change": change, "least": least}

    def order(acc: dict, row: dict) -> dict:
        amount = row["amount"] or 0
        return state(row, acc["change"] + amount, max(acc["least"] + amount, 0))

    def merged(acc: dict, later: dict) -> dict:
        return state(later, acc["change"] + later["change"], max(acc["least"] + later["change"], later["least"]))

    df = _orders(spark, data_dir, "order_no", "user_id", "amount")
    reduced = rolling.rolling_reduce(
        df, ["user_id"], ["order_no"], order, lambda row: order({"change": 0, "least": 0}, row),
        "order_no long, user_id long, balance long, change long, least long", merge=merged, bucket=_slices(df))
    return reduced.select("order_no", "user_id", "balance")


def shop_integer_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount per category and shop, truncated to an integer."""
    df = _orders(spark, data_dir, "category", "shop_id", "amount")
    return aggregates.group_int_avg(df, ["category", "shop_id"], "amount", "avg_amount")


def _shop_avgs(spark, data_dir):
    return shop_integer_avg(spark, data_dir).where(F.col("avg_amount").isNotNull())


def category_top3_shops_by_avg(spark: SparkSession, data_dir: str, n: int = 3,
                               keep_rank: bool = True) -> DataFrame:
    """Top shops per category by integer average amount, descending."""
    top = ranking.top_n(_shop_avgs(spark, data_dir), ["category"],
                        [F.col("avg_amount").desc(), F.col("shop_id").asc()], n)
    cols = ["category", "shop_id", "avg_amount"] + (["rank_num"] if keep_rank else [])
    return top.select(*cols)


def category_top3_shops_by_avg_unranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same shops as ``category_top3_shops_by_avg`` without the rank column."""
    return category_top3_shops_by_avg(spark, data_dir, keep_rank=False)


def category_shop_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop numbered within its category by ascending integer average."""
    ranked = ranking.rank_all(_shop_avgs(spark, data_dir), ["category"],
                              [F.col("avg_amount").asc(), F.col("shop_id").asc()],
                              bucket=F.col("avg_amount"))
    return ranked.select("category", "shop_id", "avg_amount", "rank_num")


def category_top3_orders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n largest orders per category with their rank."""
    df = _orders(spark, data_dir, "order_no", "category", "shop_id", "amount") \
        .where(F.col("amount").isNotNull())
    top = ranking.top_n(df, ["category"], [F.col("amount").desc(), F.col("order_no").asc()], n)
    return top.select("category", "rank_num", "order_no", "shop_id", "amount")


def category_top3_shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amount per shop over its category's top 3 orders only."""
    return aggregates.group_sum(category_top3_orders(spark, data_dir),
                                ["category", "shop_id"], "amount", "total")


def smallest3_orders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n orders with the smallest amount overall."""
    df = _orders(spark, data_dir, "order_no", "category", "shop_id", "amount") \
        .where(F.col("amount").isNotNull())
    top = ranking.order_limit(df, [F.col("amount").asc(), F.col("order_no").asc()], n)
    return top.select("category", "shop_id", "amount", "order_no", "pos")


def hourly_category_top3_shops(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per hour and category, the shops with the largest total amount."""
    df = _orders(spark, data_dir, "category", "shop_id", "amount", "rowtime")
    totals = windows.window_agg(df, ["category", "shop_id"], "rowtime", 3600,
                                [F.sum(F.col("amount").cast("bigint")).alias("total")])
    totals = totals.where(F.col("total").isNotNull())
    top = ranking.top_n(totals, ["w_start", "category"],
                        [F.col("total").desc(), F.col("shop_id").asc()], n)
    return top.select("w_start", "category", "rank_num", "shop_id", "total")


# SQL job: total amount per buyer and tumbling window of order time.
USER_AMOUNT_WINDOW_QUERY = """
SELECT user_id, window(rowtime, '{size} seconds').start AS w_start,
       CAST(sum(amount) AS BIGINT) AS amounts
FROM shop_orders
GROUP BY user_id, window(rowtime, '{size} seconds')
"""


def user_amount_5s_window_sql(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """SQL job: total amount per buyer and 5 s tumbling window of order time."""
    _orders(spark, data_dir, "user_id", "amount", "rowtime") \
        .createOrReplaceTempView("shop_orders")
    return spark.sql(USER_AMOUNT_WINDOW_QUERY.format(size=size_s))


def user_product_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per (buyer, product): the final state of the update stream."""
    df = _orders(spark, data_dir, "user_id", "product", "amount")
    return aggregates.group_sum(df, ["user_id", "product"], "amount", "amounts")


def amount_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Main output (every order) and side output (even amounts, prefixed)."""
    df = _orders(spark, data_dir, "order_no", "amount")
    amount_text = F.col("amount").cast("string")
    return side_output(df, {
        "main": (None, {"output": F.lit("main"), "order_no": F.col("order_no"),
                        "value": amount_text}),
        "side": (F.col("amount").isNotNull() & (java_mod("amount", F.lit(2)) == 0),
                 {"output": F.lit("side"), "order_no": F.col("order_no"),
                  "value": F.concat(F.lit("sideout-"), amount_text)}),
    })


def even_amount_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of ``amount_outputs`` in one result, told apart by ``output``."""
    outs = amount_outputs(spark, data_dir)
    return union_all(outs["main"], outs["side"])


def amount_iterate_decrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the do-while loop 'subtract 5 while above 25' with every emitted value.

    The loop is an arithmetic countdown, so its rounds are generated in one pass
    (``transforms.countdown``); ``transforms.iterate`` runs general loop bodies.
    """
    df = _orders(spark, data_dir, "order_no", "amount").where(F.col("amount").isNotNull())
    steps = df.select("order_no", F.inline(countdown(F.col("amount"), 5, 25)))
    return steps.select("order_no", F.col("round").cast("int"), "value", "kind")


def amount_numeric_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic on each order's amount and a text round trip of its shop id."""
    df = _orders(spark, data_dir, "order_no", "shop_id", "amount")
    a = F.col("amount")
    return df.select(
        "order_no",
        (a + 1).alias("plus1"),
        (a - 5).alias("minus5"),
        java_mod(a, F.lit(7)).alias("mod7"),
        truncating_div(a, F.lit(7)).cast("int").alias("div7"),
        (a.cast("double") / F.lit(7.0)).alias("frac7"),
        F.when(a.isNotNull(), F.greatest(a, F.lit(0))).alias("floor0"),
        a.cast("string").alias("as_text"),
        F.col("shop_id").cast("string").cast("int").alias("shop_back"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

BUYER_ROLLING_SUM_SQL = """
SELECT order_no, user_id, product,
  CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY order_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_sum
FROM shop_orders"""

_RUN = ("OVER (PARTITION BY user_id ORDER BY order_no "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

BUYER_ROLLING_MIN_SQL = f"""
SELECT order_no, user_id, first_value(product) {_RUN} AS first_product,
       min(amount) {_RUN} AS run_min
FROM shop_orders"""

BUYER_ROLLING_MAX_SQL = f"""
SELECT order_no, user_id, first_value(product) {_RUN} AS first_product,
       max(amount) {_RUN} AS run_max
FROM shop_orders"""

BUYER_ROLLING_MIN_BY_SQL = f"""
WITH r AS (
  SELECT order_no, user_id,
    min(CASE WHEN amount IS NOT NULL THEN {{'a': amount, 'o': order_no, 'p': product}} END)
      {_RUN} AS picked
  FROM shop_orders)
SELECT order_no, user_id, picked.o AS picked_order_no, picked.p AS picked_product,
       picked.a AS picked_amount
FROM r"""

BUYER_ROLLING_MAX_BY_SQL = f"""
WITH r AS (
  SELECT order_no, user_id,
    max(CASE WHEN amount IS NOT NULL THEN {{'a': amount, 't': -order_no}} END) {_RUN} AS f,
    max(CASE WHEN amount IS NOT NULL THEN {{'a': amount, 't': order_no}} END) {_RUN} AS l
  FROM shop_orders)
SELECT order_no, user_id, f.a AS max_amount, -f.t AS first_pick, l.t AS last_pick FROM r"""

BUYER_ROLLING_AVG_SQL = f"""
SELECT order_no, user_id, avg(amount) {_RUN} AS run_avg FROM shop_orders"""

CATEGORY_ROLLING_REDUCE_SQL = """
SELECT order_no, category,
  min(order_no) OVER (PARTITION BY category) AS first_order_no,
  CAST(sum(amount) OVER (PARTITION BY category ORDER BY order_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS value
FROM shop_orders"""

SHOP_INTEGER_AVG_SQL = """
SELECT category, shop_id,
  CASE WHEN count(amount) > 0 THEN CAST(trunc(sum(amount) / count(amount)) AS BIGINT) END
    AS avg_amount
FROM shop_orders GROUP BY category, shop_id"""

_SHOP_AVGS = "WITH a AS (" + SHOP_INTEGER_AVG_SQL + ")"

CATEGORY_TOP3_SHOPS_BY_AVG_SQL = _SHOP_AVGS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_amount DESC, shop_id)
        AS rank_num FROM a WHERE avg_amount IS NOT NULL)
SELECT category, shop_id, avg_amount, CAST(rank_num AS INTEGER) AS rank_num
FROM r WHERE rank_num <= 3"""

CATEGORY_SHOP_RANK_ALL_SQL = _SHOP_AVGS + """
SELECT category, shop_id, avg_amount,
  CAST(row_number() OVER (PARTITION BY category ORDER BY avg_amount, shop_id) AS INTEGER)
    AS rank_num
FROM a WHERE avg_amount IS NOT NULL"""

_TOP3_ORDERS = """
WITH r AS (
  SELECT category, order_no, shop_id, amount,
    row_number() OVER (PARTITION BY category ORDER BY amount DESC, order_no) AS rank_num
  FROM shop_orders WHERE amount IS NOT NULL)"""

CATEGORY_TOP3_ORDERS_SQL = _TOP3_ORDERS + """
SELECT category, CAST(rank_num AS INTEGER) AS rank_num, order_no, shop_id, amount
FROM r WHERE rank_num <= 3"""

CATEGORY_TOP3_SHOP_TOTALS_SQL = _TOP3_ORDERS + """
SELECT category, shop_id, CAST(sum(amount) AS BIGINT) AS total
FROM r WHERE rank_num <= 3 GROUP BY category, shop_id"""

SMALLEST3_ORDERS_SQL = """
SELECT category, shop_id, amount, order_no,
  CAST(row_number() OVER (ORDER BY amount, order_no) AS INTEGER) AS pos
FROM shop_orders WHERE amount IS NOT NULL ORDER BY amount, order_no LIMIT 3"""

HOURLY_CATEGORY_TOP3_SHOPS_SQL = """
WITH t AS (
  SELECT make_timestamp((epoch_us(rowtime) // 3600000000) * 3600000000) AS w_start,
    category, shop_id, CAST(sum(amount) AS BIGINT) AS total
  FROM shop_orders GROUP BY 1, 2, 3 HAVING count(amount) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY w_start, category
        ORDER BY total DESC, shop_id) AS rank_num FROM t)
SELECT w_start, category, CAST(rank_num AS INTEGER) AS rank_num, shop_id, total
FROM r WHERE rank_num <= 3"""

USER_AMOUNT_5S_WINDOW_SQL = """
SELECT user_id, make_timestamp((epoch_us(rowtime) // 5000000) * 5000000) AS w_start,
  CAST(sum(amount) AS BIGINT) AS amounts
FROM shop_orders GROUP BY 1, 2"""

USER_PRODUCT_RUNNING_SUM_SQL = """
SELECT user_id, product, CAST(sum(amount) AS BIGINT) AS amounts
FROM shop_orders GROUP BY 1, 2"""

EVEN_AMOUNT_SIDE_OUTPUT_SQL = """
SELECT 'main' AS output, order_no, CAST(amount AS VARCHAR) AS value FROM shop_orders
UNION ALL
SELECT 'side', order_no, 'sideout-' || CAST(amount AS VARCHAR) FROM shop_orders
WHERE amount % 2 = 0"""

AMOUNT_ITERATE_DECREMENT_SQL = """
WITH RECURSIVE loop(order_no, round, value) AS (
  SELECT order_no, 1, amount - 5 FROM shop_orders WHERE amount IS NOT NULL
  UNION ALL
  SELECT order_no, round + 1, value - 5 FROM loop WHERE value > 25)
SELECT order_no, CAST(round AS INTEGER) AS round, CAST(value AS INTEGER) AS value,
  CASE WHEN value > 25 THEN 'feedback' ELSE 'output' END AS kind
FROM loop"""

AMOUNT_NUMERIC_FUNCTIONS_SQL = """
SELECT order_no, amount + 1 AS plus1, amount - 5 AS minus5,
  CAST(amount % 7 AS INTEGER) AS mod7, CAST(trunc(amount / 7) AS INTEGER) AS div7,
  amount / 7.0 AS frac7, CASE WHEN amount IS NOT NULL THEN greatest(amount, 0) END AS floor0,
  CAST(amount AS VARCHAR) AS as_text, CAST(CAST(shop_id AS VARCHAR) AS INTEGER) AS shop_back
FROM shop_orders"""

BUYER_UNIT_BALANCE_SQL = """
WITH s AS (SELECT order_no, user_id, coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY order_no), 0) AS total
           FROM shop_orders)
SELECT order_no, user_id, CAST(total - least(0, min(total) OVER (PARTITION BY user_id ORDER BY order_no)) AS BIGINT) AS balance
FROM s"""
