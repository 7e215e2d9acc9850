"""How customers stay active: rolling counts, second purchases and the
products they began with.

A customer has at most one row for each calendar date after the first
aggregation, so windows over a customer stay small whatever they buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.products import is_product


def purchase_days(tx: DataFrame) -> DataFrame:
    """The distinct dates on which each customer bought."""
    return tx.select("customer_id", F.to_date("invoice_ts").alias("date")).distinct()


def rolling_active_customers(tx: DataFrame, days: int = 30) -> DataFrame:
    """Distinct customers who bought on each date or in the ``days - 1`` dates before it.

    A purchase makes a customer active for ``days`` dates, or until the next
    one does.  So everyone's starts and ends add up by date, and no customer is
    counted again for each date.  Dates without sales are included.
    """
    following = F.lead("date").over(Window.partitionBy("customer_id").orderBy("date"))
    spans = purchase_days(tx).select("date", F.least(following, F.date_add("date", days)).alias("end"))
    changes = spans.select(F.explode(F.array(F.struct("date", F.lit(1).alias("n")), F.struct(F.col("end").alias("date"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.groupBy("c.date").agg(F.sum("c.n").alias("n"))
    ends = tx.agg(F.to_date(F.min("invoice_ts")).alias("first"), F.to_date(F.max("invoice_ts")).alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.orderBy("date")  # one row for each date
    active = F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("long")
    return calendar.join(changes, "date", "left").select("date", active.alias("active_customers"))


def repeat_purchase_survival(tx: DataFrame) -> DataFrame:
    """Share of customers still without a second purchase day, by days since the first.

    The product-limit estimate: customers with a single purchase day may
    still return, so they count as long as they have been observed.
    """
    by_date = Window.partitionBy("customer_id").orderBy("date")
    firsts = purchase_days(tx).select("date", F.lead("date").over(by_date).alias("second"), F.row_number().over(by_date).alias("n"))
    last = tx.agg(F.to_date(F.max("invoice_ts")).alias("last"))
    waited = firsts.where("n = 1").crossJoin(F.broadcast(last))
    waited = waited.select(F.datediff(F.coalesce("second", "last"), "date").cast("long").alias("days"), "second")
    counts = waited.groupBy("days").agg(F.count("second").alias("returned"), F.count_if(F.col("second").isNull()).alias("censored"))
    longer = Window.orderBy(F.col("days").desc())  # one row for each number of days
    at_risk = counts.withColumn("at_risk", F.sum(F.col("returned") + F.col("censored")).over(longer))
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", "censored", staying.alias("survival"))


def gateway_products(tx: DataFrame, window: int = 90) -> DataFrame:
    """How many customers who began with a product bought again within ``window`` days, and for how much.

    Only customers whose first day is at least that long ago count.  A product
    counts once per customer, however much of it was bought on that day.
    """
    code = F.when(is_product(), F.col("stock_code"))
    daily = tx.groupBy("customer_id", F.to_date("invoice_ts").alias("date")).agg(F.sum("revenue").alias("revenue"), F.collect_set(code).alias("codes"))
    first = F.min("date").over(Window.partitionBy("customer_id"))
    last = tx.agg(F.to_date(F.max("invoice_ts")).alias("last"))
    dated = daily.withColumn("first", first).crossJoin(F.broadcast(last)).where(F.datediff("last", "first") >= window)
    later = (F.col("date") > F.col("first")) & (F.datediff("date", "first") <= window)
    customers = dated.groupBy("customer_id").agg(
        F.max(F.when(F.col("date") == F.col("first"), F.col("codes"))).alias("codes"),
        F.max(later.cast("int")).alias("returned"),
        F.coalesce(F.sum(F.when(later, F.col("revenue"))), F.lit(0)).alias("revenue"),
    )
    overall = customers.agg(F.avg("returned").alias("overall_return_rate"))
    products = customers.select(F.explode("codes").alias("stock_code"), "returned", "revenue").groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("returned").alias("returned"), F.sum("revenue").alias("revenue")
    )
    per_customer = lambda c: F.col(c).cast("double") / F.col("customers")
    return products.crossJoin(F.broadcast(overall)).select(
        "stock_code", "customers", "returned",
        per_customer("returned").alias("return_rate"),
        per_customer("revenue").alias("avg_later_revenue"),
        "overall_return_rate",
    )
