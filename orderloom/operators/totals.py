"""Order totals: exact line amounts summed per order, and their checks.

A line amount is ``quantity * unit_price`` in exact decimal arithmetic
(``int`` x ``decimal(18,2)`` gives ``decimal(29,2)``; the sum is
``decimal(38,2)``).  Lines are aggregated per order before meeting the
headers, so the header join sees one row per order on each side and a hot
order cannot skew it; the partial aggregate combines a hot order's lines on
the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("decimal(10,0)") * p


def per_order_amounts(lines: DataFrame) -> DataFrame:
    """``order_id, amount, line_count, priced_lines`` from distinct lines.

    ``amount`` is null when no line of the order has a price.
    """
    return lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.count("unit_price").alias("priced_lines"),
    )


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers (one row per order) with ``amount``, ``line_count``, ``priced_lines``.

    Orders without lines keep their row with a null amount and zero counts;
    lines without a header drop out.
    """
    amounts = per_order_amounts(lines)
    return (headers.join(amounts, "order_id", "left")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)))
            .withColumn("priced_lines", F.coalesce("priced_lines", F.lit(0))))


def out_of_int_range(amount: Column | str = "amount") -> Column:
    """True when an exact amount, truncated toward zero, does not fit in ``int``.

    2147483647.50 fits (it stores as 2147483647); 2147483648.00 does not.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a >= F.lit(INT_MAX + 1)) | (a <= F.lit(INT_MIN - 1))


def total_problem(missing: str = "error") -> Column:
    """Why a total cannot be stored as ``int``: ``no_priced_line``, ``out_of_range`` or null.

    ``missing='zero'`` stores orders without a priced line as 0 instead.
    """
    no_price = F.col("amount").isNull()
    problem = F.when(out_of_int_range(), F.lit("out_of_range"))
    if missing == "error":
        problem = F.when(no_price, F.lit("no_priced_line")).otherwise(problem)
    elif missing != "zero":
        raise ValueError(f"missing must be 'error' or 'zero', not {missing!r}")
    return problem


def int_total(missing: str = "error") -> Column:
    """The stored total: exact amount truncated toward zero to ``int``.

    Only meaningful where ``total_problem`` is null; elsewhere it is null.
    """
    amount = F.col("amount")
    if missing == "zero":
        amount = F.coalesce(amount, F.lit(0).cast("decimal(38,2)"))
    return F.when(~out_of_int_range(amount), amount.cast("int"))


def changed_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total changed after the end of their order day, by lines that arrived later.

    ``loaded_total`` covers the lines edited up to the end of the day,
    ``current_total`` all of them; null (no priced line) differs from any value.
    Lines are summed per order and arrival day before they meet the headers.
    """
    arrived = F.to_date("last_edited_when").alias("arrived")
    per_day = lines.groupBy("order_id", arrived).agg(F.sum(line_amount()).alias("amount"), F.count(F.lit(1)).alias("n"))
    late = F.col("arrived") > F.col("order_date")
    totals = per_day.join(headers, "order_id").groupBy("order_id", "order_date").agg(
        F.sum(F.when(~late, F.col("amount"))).cast("decimal(38,2)").alias("loaded_total"),
        F.sum("amount").cast("decimal(38,2)").alias("current_total"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_lines"))
    return totals.where(~F.col("loaded_total").eqNullSafe(F.col("current_total")))
