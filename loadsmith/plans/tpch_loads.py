"""Load jobs over the order-entry tables (orders, customer, lineitem).

These are the library's main flow: create a target from a DataFrame schema,
stage a load, reconcile its counts, commit it, and query only what was
committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.functions.segment_hash import segment_of
from loadsmith.operators.loads import (
    bulk_load,
    commit_chain,
    commit_load,
    read_committed,
    stage_load,
)
from loadsmith.operators.tables import TargetSpec, create_table
from loadsmith.plans.common import job_warehouse
from loadsmith.plans.duck_sql import duck_segment
from loadsmith.session import read_table

# Order count and total price per status, prices rounded half up to cents
# before summing (DuckDB SQL over the source table).
ORDERS_STATUS_TOTALS_SQL = """
SELECT o_orderstatus,
       count(*) AS orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_price
FROM orders
GROUP BY o_orderstatus
"""



# Rows per segment of six by o_orderkey (DuckDB SQL).
ORDERS_SEGMENT_COUNTS_SQL = f"""
SELECT {duck_segment("o_orderkey", "6")} AS seg_id, count(*) AS rows FROM orders GROUP BY ALL
"""

# Rows per segment of eight by (l_orderkey, l_linenumber) (DuckDB SQL).
LINEITEM_COMPOSITE_SEGMENTS_SQL = f"""
SELECT {duck_segment("coalesce(CAST(l_orderkey AS VARCHAR), '') || coalesce(CAST(l_linenumber AS VARCHAR), '')", "8")}
       AS seg_id, count(*) AS rows
FROM lineitem GROUP BY ALL
"""

# A bulk load returns its source unchanged (DuckDB SQL).
LINEITEM_BULK_LOAD_SQL = "SELECT * FROM lineitem"

# Rows visible per scenario and table after a committed and an aborted chain (DuckDB SQL).
CUSTOMER_ORDERS_CHAIN_SQL = """
SELECT 'commit' AS scenario, 'customer' AS table_name, count(*) AS rows FROM customer
UNION ALL SELECT 'commit', 'orders', count(*) FROM orders
UNION ALL SELECT 'abort', 'customer', 0
UNION ALL SELECT 'abort', 'orders', 0
"""

def orders_minimum_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a target, stage every order, check counts, commit, and total by status."""
    orders = read_table(spark, data_dir, "orders")
    wh = job_warehouse(spark, "orders-slice")
    target = create_table(wh, orders.schema, TargetSpec("orders_main"))
    commit_load(wh, stage_load(wh, orders, target))
    committed = read_committed(wh, target)
    return committed.groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(28,2)").alias("total_price"),
    )


# Rows per segment when orders are hashed on o_orderkey into six segments.
def orders_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every order's key into six warehouse segments and count rows per segment."""
    orders = read_table(spark, data_dir, "orders")
    return segment_row_counts(orders, ["o_orderkey"], 6)


def lineitem_composite_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash lineitem on (l_orderkey, l_linenumber) into eight segments; rows per segment."""
    lineitem = read_table(spark, data_dir, "lineitem")
    return segment_row_counts(lineitem, ["l_orderkey", "l_linenumber"], 8)


def segment_row_counts(df: DataFrame, key: list[str], n_segments: int) -> DataFrame:
    """Rows per non-empty segment.

    Rows are first counted per distinct key (a map-side partial aggregate, so
    a hot key costs one hash, not millions), then the key counts are hashed and
    summed per segment.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.select(segment_of(key, n_segments).alias("seg_id"), "n")
        .groupBy("seg_id")
        .agg(F.sum("n").alias("rows"))
    )


def lineitem_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all lineitem rows in parallel and return the target read back.

    The load report (rows sent, rows loaded) must reconcile, or the load is
    refused and nothing becomes visible.
    """
    lineitem = read_table(spark, data_dir, "lineitem")
    wh = job_warehouse(spark, "lineitem-load")
    target = create_table(wh, lineitem.schema, TargetSpec("lineitem_main"))
    report = bulk_load(wh, lineitem, target)
    if report.rows_sent != report.rows_loaded:
        raise RuntimeError(f"lineitem load sent {report.rows_sent} but loaded {report.rows_loaded}")
    return read_committed(wh, target)


def customer_orders_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer and orders as two loads and commit them as one chain.

    Scenario ``commit`` commits both; scenario ``abort`` declares one more
    customer row than was staged, so the chain is refused and neither target
    shows any row.  Returns the rows visible per scenario and table.
    """
    customer = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    out = []
    for scenario, extra in (("commit", 0), ("abort", 1)):
        wh = job_warehouse(spark, f"chain-{scenario}")
        t_cust = create_table(wh, customer.schema, TargetSpec("customer_main"))
        t_ord = create_table(wh, orders.schema, TargetSpec("orders_main"))
        p_cust = stage_load(wh, customer, t_cust)
        p_cust.declared_rows = p_cust.report.rows_sent + extra
        p_ord = stage_load(wh, orders, t_ord)
        p_ord.declared_rows = p_ord.report.rows_sent
        commit_chain(wh, [p_cust, p_ord])
        for name, t in (("customer", t_cust), ("orders", t_ord)):
            out.append((scenario, name, read_committed(wh, t).count()))
    return spark.createDataFrame(out, "scenario string, table_name string, rows bigint")


# Lines and their total price per order (DuckDB SQL).
ORDERS_LINES_STORED_JOIN_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, count(l_orderkey) AS lines, sum(l_extendedprice) AS lines_price
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""


#: Most lines in a segment, on average: one task sorts and joins a segment.
SEGMENT_LINES = 500_000


def orders_lines_stored_join(spark: SparkSession, data_dir: str, n_segments: int | None = None) -> DataFrame:
    """Store orders and their lines by order key, and total each order's lines where they lie.

    Both targets have the same buckets, so neither the totals nor the join
    moves a row; the merge join also keeps Spark from sending a small side to all tasks.
    Unless ``n_segments`` is given, there are more segments the more lines there are.
    """
    n_segments = n_segments or max(8, -(-read_table(spark, data_dir, "lineitem").count() // SEGMENT_LINES))
    wh = job_warehouse(spark, "stored-join")
    stored = {}
    for name, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey")):
        rows = read_table(spark, data_dir, name)
        target = create_table(wh, rows.schema, TargetSpec(name, distributed_by=[key], n_segments=n_segments, bucketed=True))
        bulk_load(wh, rows, target)
        stored[name] = read_committed(wh, target)
    lines = stored["lineitem"].groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("lines_price"))
    joined = stored["orders"].join(lines.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return joined.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", F.coalesce("lines", F.lit(0)).alias("lines"), "lines_price")
