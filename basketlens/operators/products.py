"""Products: what is bought together or one after the other, what to recommend,
what comes back and what a price was at any time.

Products are stock codes that start with a digit, compared exactly; service
codes such as postage drop out.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.rules import CANCEL_PREFIX, HOME_COUNTRY
from basketlens.operators.ordering import checkpointed, join_latest
from basketlens.session import work_folder
from basketlens.sources.sinks import write_table

MIN_SUPPORT = 0.001
MIN_SEQUENCE_SUPPORT = 0.05
# Products of an invoice that are paired within one task.
BLOCK = 256


def is_product(code: str = "stock_code") -> Column:
    """Whether a stock code names a product rather than a service."""
    return F.substring(code, 1, 1).between("0", "9")


def product_lines(tx: DataFrame) -> DataFrame:
    return tx.where(is_product())


def frequent_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many baskets hold each pair of products ``a`` < ``b``.

    ``baskets`` has one row for each ``invoice`` and ``product``, an integer.
    A basket of more than ``block`` products is dealt into blocks, and each
    pair of blocks meets under a key of its own.  So the pairs of one huge
    basket are made by many tasks.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("invoice")) / block)
    placed = baskets.select("invoice", "product", blocks.alias("blocks")).withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keyed = dealt.select("invoice", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "product")
    held = lambda side: F.collect_list(F.when(F.col("own") == F.col(side), F.col("product")))
    met = keyed.groupBy("invoice", "i", "j").agg(held("i").alias("first"), held("j").alias("second"))
    met = met.withColumn("same", F.col("i") == F.col("j"))
    pairs = met.select("same", F.explode("first").alias("x"), "second").select("same", "x", F.explode("second").alias("y"))
    pairs = pairs.where(~F.col("same") | (F.col("x") < F.col("y"))).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("invoices_together"))


def product_affinity(tx: DataFrame, min_support: float = MIN_SUPPORT, block: int = BLOCK) -> DataFrame:
    """Pairs of products on at least ``min_support`` of all invoices, with
    support, confidence in both directions and lift.

    A pair is no more frequent than its rarer product, so products below the
    limit are dropped before any pair is made.  At most as many stay as an
    average invoice has products, divided by ``min_support``: a few thousand,
    which are numbered and broadcast.
    """
    baskets = checkpointed(product_lines(tx).select("invoice", "stock_code").distinct())
    total = baskets.agg(F.count_distinct("invoice").alias("baskets"))
    enough = lambda n: F.col(n) / F.col("baskets") >= F.lit(min_support)
    products = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices")).crossJoin(F.broadcast(total))
    number = F.row_number().over(Window.orderBy("stock_code"))
    products = F.broadcast(checkpointed(products.where(enough("invoices")).withColumn("product", number)))
    pairs = frequent_pairs(baskets.join(products, "stock_code").select("invoice", "product"), block)
    a, b = (products.select(F.col("product").alias(x), F.col("stock_code").alias(f"product_{x}"), F.col("invoices").alias(f"invoices_{x}")) for x in "ab")
    counted = pairs.crossJoin(F.broadcast(total)).where(enough("invoices_together")).join(F.broadcast(a), "a").join(F.broadcast(b), "b")
    together = F.col("invoices_together")
    return counted.select(
        "product_a",
        "product_b",
        "invoices_together",
        "invoices_a",
        "invoices_b",
        (together / F.col("baskets")).alias("support"),
        (together / F.col("invoices_a")).alias("confidence_ab"),
        (together / F.col("invoices_b")).alias("confidence_ba"),
        ((together * F.col("baskets")).cast("double") / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift"),
    )


def cross_sell(tx: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products a customer hasn't bought that go best with one they bought.

    ``pairs`` comes from ``product_affinity``.  A candidate scores the highest
    confidence that any bought product gives it.  Each product lists its
    partners, best first.  Those before a recommended one are bought already
    or recommended too, so a customer with p products needs no more than the
    first n + p of each list, whatever its length.
    """
    directed = pairs.select(F.col("product_a").alias("because"), F.col("product_b").alias("stock_code"), F.col("confidence_ab").alias("score")).unionByName(
        pairs.select(F.col("product_b").alias("because"), F.col("product_a").alias("stock_code"), F.col("confidence_ba").alias("score"))
    )
    # The lower its place, the better the offer.  Like the pairs, the offers are few enough to be ordered and broadcast.
    place = F.row_number().over(Window.orderBy(F.col("score").desc(), "because", "stock_code"))
    offers = F.broadcast(checkpointed(directed.withColumn("place", place)))
    lists = offers.groupBy("because").agg(F.array_sort(F.collect_list(F.struct("place", "stock_code"))).alias("partners"))
    lists = F.broadcast(lists.withColumnRenamed("because", "bought"))
    sold = F.broadcast(offers.select("stock_code").distinct())
    bought = checkpointed(product_lines(tx).select("customer_id", "stock_code").distinct().join(sold, "stock_code"))
    held = F.count(F.lit(1)).over(Window.partitionBy("customer_id")).cast("int")
    offered = bought.select("customer_id", F.col("stock_code").alias("bought"), held.alias("held")).join(lists, "bought")
    offered = offered.select("customer_id", F.explode(F.slice("partners", 1, F.col("held") + n)).alias("offer"))
    # Products bought already are marked by place 0 in the same aggregation.
    rows = offered.select("customer_id", "offer.stock_code", "offer.place").unionByName(bought.withColumn("place", F.lit(0)))
    best = rows.groupBy("customer_id", "stock_code").agg(F.min("place").alias("place")).where("place > 0")
    best = best.drop("stock_code").join(offers, "place")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "stock_code"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", "stock_code", "score", "because")


def purchase_sequences(tx: DataFrame, min_support: float = MIN_SEQUENCE_SUPPORT) -> DataFrame:
    """Orders in which at least ``min_support`` of all customers buy products,
    each on a later date than the one before.

    A sequence is as frequent as its rarest part at most, so each round adds
    one product to the sequences that the round before found frequent.  Of the
    ways in which a customer follows a sequence only the one that ends first is
    kept, as every continuation of another one continues it too.  A customer
    has one row for each frequent product, with its dates, however often they
    bought it.

    Frequent products and sequences are few, so they are numbered and
    broadcast.  What a customer might follow is made and counted within the
    tasks that hold the customer; only what turns out frequent is written.
    """
    base = work_folder(tx.sparkSession, "purchase_sequences")
    days = product_lines(tx).select("customer_id", "stock_code", F.to_date("invoice_ts").alias("date"))
    customers = days.agg(F.count_distinct("customer_id")).first()[0]

    def frequent(counted: DataFrame, *order: str) -> DataFrame:
        """The frequent ones of what ``counted`` counts, numbered in ``order``."""
        kept = counted.withColumn("support", F.col("customers") / F.lit(customers)).where(F.col("support") >= F.lit(min_support))
        return F.broadcast(checkpointed(kept.withColumn("number", F.row_number().over(Window.orderBy(*order)))))

    followers = F.count(F.lit(1)).alias("customers")
    products = frequent(days.select("customer_id", "stock_code").distinct().groupBy("stock_code").agg(followers), "stock_code")
    products = products.select("stock_code", F.col("number").alias("product"))
    dates = F.array_sort(F.collect_set("date")).alias("dates")
    bought = write_table(days.join(products, "stock_code").groupBy("customer_id", "product").agg(dates), f"{base}/bought")
    later = bought.withColumn("latest", F.array_max("dates"))

    # Each product is a sequence to begin with, which any product may follow.
    known = products.select(F.col("product").alias("sequence"), F.array("stock_code").alias("products"), F.col("product").alias("last"))
    steps = bought.select("customer_id", F.col("product").alias("sequence"), F.array_min("dates").alias("date"))
    pairs = found = None
    for length in count(2):
        grown = steps.join(later, "customer_id").where(F.col("latest") > F.col("date"))
        if pairs:
            # Any two neighbours in a frequent sequence are a frequent pair.
            grown = grown.join(F.broadcast(known.join(pairs, "last").select("sequence", "product")), ["sequence", "product"])
        kept = frequent(grown.groupBy("sequence", "product").agg(followers), "sequence", "product")
        named = kept.join(known, "sequence").join(products, "product").withColumn("products", F.concat("products", F.array("stock_code")))
        result = named.select("products", "customers", "support")
        found = found.unionByName(result) if found else result
        if kept.isEmpty():
            return found
        pairs = pairs or named.select("last", "product")
        end = F.array_min(F.filter("dates", lambda day: day > F.col("date"))).alias("date")
        followed = grown.join(kept.select("sequence", "product", "number"), ["sequence", "product"])
        steps = write_table(followed.select("customer_id", F.col("number").alias("sequence"), end), f"{base}/length={length}")
        known = F.broadcast(checkpointed(named.select(F.col("number").alias("sequence"), "products", F.col("product").alias("last"))))


def trace_returns(raw: DataFrame, country: str = HOME_COUNTRY, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of that product.

    Returned lines are those of return invoices with a negative quantity, and
    each keeps its own row.  Without a purchase at or before the return the
    three columns on it are NULL.
    """
    lines = raw.where(F.col("customer_id").isNotNull() & (F.col("country") == country))
    returned = lines.where(F.col("invoice").startswith(prefix) & (F.col("quantity") < 0)).select(
        "customer_id", "invoice", "stock_code", "invoice_ts", "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(38,4)").alias("value"),
    )
    sold = lines.where(~F.col("invoice").startswith(prefix) & (F.col("quantity") > 0) & (F.col("price") > 0))
    keys = ["customer_id", "stock_code"]
    # Most products never come back; their sales needn't be put in order.
    sold = sold.select(*keys, "invoice_ts", F.col("invoice").alias("sale_invoice")).join(returned.select(*keys).distinct(), keys, "left_semi")
    found = join_latest(returned, sold, keys, "invoice_ts", "sale")
    return found.select(
        *returned.columns,
        "sale.sale_invoice",
        F.col("sale.invoice_ts").alias("sale_ts"),
        dates.whole_days("sale.invoice_ts", "invoice_ts").cast("long").alias("days_to_return"),
    )


def priced_lines(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Sold lines of products that show a price, of any customer and country."""
    return lines.where(is_product() & ~F.col("invoice").startswith(prefix) & (F.col("quantity") > 0) & (F.col("price") > 0))


def price_periods(lines: DataFrame) -> DataFrame:
    """The periods in which each product kept its price.

    A day's price is the one that most of its priced lines show, the higher of
    equally frequent ones.  A period begins when it changes and lasts to the
    day before the next; the last one is open (``period_to`` NULL).
    """
    shown = priced_lines(lines).groupBy("stock_code", F.to_date("invoice_ts").alias("date"), "price").agg(F.count(F.lit(1)).alias("n"))
    daily = shown.groupBy("stock_code", "date").agg(F.max(F.struct("n", "price"))["price"].alias("price"))
    by_date = Window.partitionBy("stock_code").orderBy("date")  # a row for each date at most
    changes = daily.withColumn("before", F.lag("price").over(by_date)).where("before is null or before != price")
    return changes.select(
        "stock_code",
        F.col("date").alias("period_from"),
        F.date_sub(F.lead("date").over(by_date), 1).alias("period_to"),
        F.col("price").alias("period_price"),
    )


def price_deviations(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Each priced line with the price period that holds its date, and what it departs from it.

    Lines before a product's first period have no deviation.
    """
    columns = ["invoice", "line_no", "stock_code", "invoice_ts", "quantity", "price"]
    dated = priced_lines(lines).select(*columns, F.to_date("invoice_ts").alias("date"))
    # Periods follow each other without gaps, so the latest that has begun holds the date.
    found = join_latest(dated, periods.withColumnRenamed("period_from", "date"), ["stock_code"], "date", "period")
    deviation = (F.col("price") - F.col("period.period_price")).cast("decimal(19,4)")
    return found.select(
        *columns,
        F.col("period.date").alias("period_from"),
        "period.period_to",
        "period.period_price",
        deviation.alias("deviation"),
        (F.col("quantity") * deviation).cast("decimal(38,4)").alias("revenue_effect"),
    )
