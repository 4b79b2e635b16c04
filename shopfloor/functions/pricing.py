"""Unit price rules and population bands.

Two price rules exist side by side and differ on zero or negative discount
prices: the store reports charge the discount price only when it is above
zero, the cross-tab reports charge any discount price that is not null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schemas import REVENUE

# Lower edges of city population bands 2, 3 and 4; band 1 lies below the first edge.
POPULATION_BAND_EDGES = (3_700_000, 6_700_000, 9_000_000)


def positive_discount_price(dis_price: Column, retail_price: Column) -> Column:
    """The discount price if above 0, else the retail price."""
    return F.when(dis_price > 0, dis_price).otherwise(retail_price)


def coalesce_price(dis_price: Column, retail_price: Column) -> Column:
    """The discount price whenever it is present (0 stays 0), else the retail price."""
    return F.coalesce(dis_price, retail_price)


def population_band(population: Column, edges: Sequence[int] = POPULATION_BAND_EDGES) -> Column:
    """Band 1..len(edges)+1 of half-open population ranges; a null population has no band."""
    expr = F.when(population < edges[0], F.lit(1))
    for band, edge in enumerate(edges[1:], start=2):
        expr = expr.when(population < edge, F.lit(band))
    return expr.when(population >= edges[-1], F.lit(len(edges) + 1))


def revenue_cents(unit_price: Column, quantity: Column) -> Column:
    """Revenue of a row in whole cents, as a long.

    Prices have two decimals, so price * 100 is an exact integer; summing
    longs keeps the sums exact and on Spark's fast fixed-width path, where a
    sum of wide decimals would build a BigDecimal per row. Under ANSI mode
    (Spark's default) an overflow raises an error instead of wrapping.
    """
    return (unit_price * F.lit(100)).cast("long") * quantity.cast("long")


def cents_to_revenue(cents: Column) -> Column:
    """A sum of cents as the exact DECIMAL(38,2) revenue."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(REVENUE)


def sum_revenue(column: str = "revenue_cents") -> Column:
    """``sum`` of a cents column, returned as DECIMAL(38,2); null when every input is null."""
    return cents_to_revenue(F.sum(column))
