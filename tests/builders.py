"""Small hand-built extracts written as Parquet, for edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

HEADER_SCHEMA = ("order_id bigint, customer_id bigint, salesperson_person_id bigint, order_date date, "
                 "expected_delivery_date date, customer_purchase_order_number string, "
                 "is_undersupply_backordered boolean, comments string, picking_completed_when timestamp_ntz, "
                 "last_edited_when timestamp_ntz")
LINE_SCHEMA = ("order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
               "package_type_id int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
               "picked_quantity int, picking_completed_when timestamp_ntz, last_edited_when timestamp_ntz")


def header(order_id, day, customer=1, edited=None):
    d = dt.date.fromisoformat(day)
    edited = edited or dt.datetime.combine(d, dt.time(9))
    return (order_id, customer, 7, d, d + dt.timedelta(days=3), None, False, None, None, edited)


def line(line_id, order_id, quantity, price, item=1, edited=None):
    p = None if price is None else Decimal(str(price))
    edited = edited or dt.datetime(2016, 1, 1, 10)
    return (line_id, order_id, item, "made-up item", 7, quantity, p, Decimal("15.000"), quantity, None, edited)


def write_orders(spark, folder, headers, lines):
    spark.createDataFrame(headers, HEADER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/order_headers.parquet")
    spark.createDataFrame(lines, LINE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/order_lines.parquet")
    return folder
