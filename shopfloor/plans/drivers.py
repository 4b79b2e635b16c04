"""Why a category's revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.pricing import cents_to_revenue
from shopfloor.operators.joins import membership
from shopfloor.operators.pricing import priced_sales
from shopfloor.sources.tables import RetailTables


def revenue_change_drivers(t: RetailTables) -> DataFrame:
    """Each category's change in revenue, split into volume, price and range.

    A product sold in both years adds its change in units at last year's average
    price to the volume effect, and the rest of its change in revenue to the
    price effect. A product without units in one of the two years adds all of
    its change to the range effect. The three add up to the change in revenue.

    Sales are added up by product and year once. Each sum then counts for its own year
    and as the previous one for the next year, so the years are compared without a join.
    """
    priced = priced_sales(t.sale, t.product, t.have_discount, t.sale_date).where(F.col("revenue_cents").isNotNull())
    yearly = priced.groupBy("pid", F.year("time_stamp").alias("year")).agg(F.sum("quantity").alias("units"), F.sum("revenue_cents").alias("cents"))
    nothing = F.lit(None).cast("bigint")

    def as_year(year, units, cents, units_before, cents_before):
        return F.struct(year.alias("year"), units.alias("u1"), cents.alias("r1"), units_before.alias("u0"), cents_before.alias("r0"))

    units, cents = F.col("units"), F.col("cents")
    both = F.array(as_year(F.col("year"), units, cents, nothing, nothing), as_year(F.col("year") + 1, nothing, nothing, units, cents))
    names = ("u1", "r1", "u0", "r0")
    compared = yearly.select("pid", F.explode(both).alias("y")).groupBy("pid", "y.year").agg(*[F.sum(f"y.{name}").alias(name) for name in names])

    u1, r1, u0, r0 = (F.coalesce(F.col(name), F.lit(0)).cast("double") for name in names)
    at_old_price = u1 * r0 / u0
    lasting = (u0 > 0) & (u1 > 0)
    effects = compared.select(
        "pid",
        "year",
        "r0",
        "r1",
        F.when(lasting, at_old_price - r0).alias("volume"),
        F.when(lasting, r1 - at_old_price).alias("price"),
        F.when(~lasting, r1 - r0).alias("range"),
    )
    sums = effects.join(membership(t), "pid").groupBy("category_name", "year").agg(
        *[F.sum(name).alias(name) for name in ("r0", "r1", "volume", "price", "range")]
    )
    # Without sales in one of the two years there is nothing to compare.
    return sums.where(F.col("r0").isNotNull() & F.col("r1").isNotNull()).select(
        "category_name",
        F.col("year").cast("int"),
        cents_to_revenue(F.col("r0")).alias("previous_revenue"),
        cents_to_revenue(F.col("r1")).alias("revenue"),
        *[(F.coalesce(F.col(name), F.lit(0.0)) / 100).alias(f"{name}_effect") for name in ("volume", "price", "range")],
    )
