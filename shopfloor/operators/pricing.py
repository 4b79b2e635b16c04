"""Priced sales: every sale with the unit price it was charged.

Two rules exist, and the reports use them as the source application did:

* store rule (``price_sales_positive``): the discount row must fall on a day
  of the sale calendar, and its price is charged only when above 0;
* cross-tab rule (``price_sales_coalesce``): any discount row of the product
  and day is matched, and its price is charged whenever it is not null.

A sale matching k discount rows yields k priced rows, one per match, and a
sale with no match yields one row at the retail price. Sales of unknown
products drop out. Nothing is deduplicated: repeated sale rows are genuine.

Plan: the sale is joined to ``product`` on pid and left-joined to the
discounts on (pid, time_stamp). Both are equi-joins that Spark plans as
broadcast or shuffle joins from measured sizes; the (pid, day) key spreads a
hot product over all its days, and adaptive execution splits the hot pid's
partition in the product join when product is too large to broadcast.
With ``by_product`` each product brings its discounts along, a list of prices by
day, so that large sales are shuffled once and not once for each table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.pricing import coalesce_price, positive_discount_price, revenue_cents
from shopfloor.schemas import MONEY, REVENUE


def calendar_discounts(have_discount: DataFrame, sale_date: DataFrame) -> DataFrame:
    """Discount rows whose day is in the sale calendar."""
    return have_discount.join(sale_date.select("time_stamp"), "time_stamp", "left_semi")


def _with_retail(sale: DataFrame, product: DataFrame) -> DataFrame:
    return sale.join(product.select("pid", "retail_price"), "pid", "inner")


def with_discount_days(product: DataFrame, discounts: DataFrame) -> DataFrame:
    """``product`` with ``_days``: for each day with discount rows of the product the prices of all of them."""
    known = discounts.where(F.col("pid").isNotNull() & F.col("time_stamp").isNotNull())
    # Structs, because lists leave out nulls and a row without a price is a match too.
    by_day = known.groupBy("pid", "time_stamp").agg(F.collect_list(F.struct("dis_price")).alias("_prices"))
    days = by_day.groupBy("pid").agg(F.map_from_entries(F.collect_list(F.struct("time_stamp", "_prices"))).alias("_days"))
    return product.join(days, "pid", "left")


def price_sales_positive(
    sale: DataFrame,
    product: DataFrame,
    have_discount: DataFrame,
    sale_date: DataFrame,
    by_product: bool = False,
    keep: Sequence[str] = (),
    products_last: bool = False,
) -> DataFrame:
    """Sales priced by the store rule.

    ``by_product`` gives the same rows with one shuffle of the sales; it pays when
    neither products nor discounts can be broadcast. ``keep`` names further columns
    of ``product`` that follow those below. ``products_last`` matches discounts before
    products, for sales that are dealt by product and day already or are grouped by product next.

    Columns: every column of ``sale``, then ``retail_price``, ``dis_price``
    (of the match, or null), ``unit_price``, ``discounted``, ``revenue`` and
    ``revenue_cents`` (the same revenue as an exact long, for fast sums).
    """
    discounts = calendar_discounts(have_discount, sale_date).select("pid", "time_stamp", "dis_price")
    products = product.select("pid", "retail_price", *keep)
    if by_product:
        matches = F.explode_outer(F.try_element_at("_days", F.col("time_stamp")))
        joined = sale.join(with_discount_days(products, discounts), "pid")
        priced = joined.select(*sale.columns, "retail_price", *keep, matches.alias("_match")).withColumn("dis_price", F.col("_match.dis_price"))
    elif keep or products_last:
        # The products come last, so that the columns kept of them aren't shuffled with every sale.
        priced = sale.join(discounts, ["pid", "time_stamp"], "left").join(products, "pid")
    else:
        priced = sale.join(products, "pid").join(discounts, ["pid", "time_stamp"], "left")
    unit_price = positive_discount_price(F.col("dis_price"), F.col("retail_price")).cast(MONEY)
    return priced.select(
        *sale.columns,
        "retail_price",
        "dis_price",
        unit_price.alias("unit_price"),
        F.coalesce(F.col("dis_price") > 0, F.lit(False)).alias("discounted"),
        (unit_price * F.col("quantity")).cast(REVENUE).alias("revenue"),
        revenue_cents(unit_price, F.col("quantity")).alias("revenue_cents"),
        *keep,
    )


def price_sales_coalesce(sale: DataFrame, product: DataFrame, have_discount: DataFrame) -> DataFrame:
    """Sales priced by the cross-tab rule: ``coalesce(dis_price, retail_price)``.

    Columns: every column of ``sale``, then ``unit_price``, ``revenue`` and ``revenue_cents``.
    """
    discounts = have_discount.select("pid", "time_stamp", "dis_price")
    priced = _with_retail(sale, product).join(discounts, ["pid", "time_stamp"], "left")
    unit_price = coalesce_price(F.col("dis_price"), F.col("retail_price")).cast(MONEY)
    return priced.select(
        *sale.columns,
        unit_price.alias("unit_price"),
        (unit_price * F.col("quantity")).cast(REVENUE).alias("revenue"),
        revenue_cents(unit_price, F.col("quantity")).alias("revenue_cents"),
    )


PRICED_SALES_COLUMNS = ("store_number", "pid", "time_stamp", "quantity", "unit_price", "discounted", "revenue")


def priced_sales(
    sale: DataFrame, product: DataFrame, have_discount: DataFrame, sale_date: DataFrame, by_product: bool = False
) -> DataFrame:
    """Every sale of a known product with its store-rule unit price and revenue (plus ``revenue_cents``)."""
    return price_sales_positive(sale, product, have_discount, sale_date, by_product).select(*PRICED_SALES_COLUMNS, "revenue_cents")


def discounted_sales(sale: DataFrame, product: DataFrame, have_discount: DataFrame) -> DataFrame:
    """Sales of known products that have a discount row for their product and day,
    once per matching row, whatever its price."""
    known = sale.join(product.select("pid"), "pid", "left_semi")
    return known.join(have_discount.select("pid", "time_stamp"), ["pid", "time_stamp"], "inner")
