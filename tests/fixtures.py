"""A small made-up order-line fixture with hand-worked answers.

Customers: C1 Ada/Consumer, C2 Bo/Corporate, C3 Ada/Consumer (a namesake of C1),
C4 Cy/Home Office. Places: Portland/Oregon/97201/West, Portland/Maine/04101/East,
Austin/Texas/NULL/Central. All names and values are invented for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from starmart.schema import STAGING_SCHEMA

CUSTOMERS = {"C1": ("Ada", "Consumer"), "C2": ("Bo", "Corporate"), "C3": ("Ada", "Consumer"), "C4": ("Cy", "Home Office")}
PLACES = {
    "G1": ("Portland", "Oregon", "97201", "West"),
    "G2": ("Portland", "Maine", "04101", "East"),
    "G3": ("Austin", "Texas", None, "Central"),
}
PRODUCTS = {"K1": ("Furniture", "Chairs"), "K2": ("Technology", "Phones"), "K3": ("Technology", "Phones"),
            "K4": ("Furniture", "Tables")}

# row_id, order, order date, ship date, customer, place, product, name, sales, qty, discount, profit
LINES = [
    (1, "O1", "2016-12-31", "2017-01-02", "C1", "G1", "K1", "Arm Seat", "100.00", 1, "0.0000", "-20.00"),
    (2, "O1", "2016-12-31", "2017-01-02", "C1", "G1", "K2", "Phone", "100.00", 2, "0.1000", "10.00"),
    (3, "O2", "2017-01-01", None, "C2", "G1", "K1", "Desk CHAIR", "50.00", 1, "0.1001", "30.00"),
    (4, "O3", "2017-01-15", "2017-01-14", "C1", "G2", "K3", "Phone", "250.00", 5, "0.2000", "10.00"),
    (5, "O4", "2017-03-10", "2017-03-12", "C3", "G1", "K4", "Table", "0.00", 1, "0.3000", "0.00"),
    (6, "O5", "2017-12-31", "2018-01-03", "C4", "G3", "K4", "Table", "80.00", 2, "0.3001", "4.00"),
    (7, "O6", "2017-12-31", "2018-01-03", "C4", "G3", "K4", "Table", "-10.00", -1, "-0.0500", "1.00"),
    (8, "O7", "2018-01-01", "2018-01-05", "C3", "G2", "K4", "Table", "30.00", 1, None, "5.00"),
]


def _date(s):
    return dt.date.fromisoformat(s) if s else None


def staging_rows(lines=LINES):
    rows = []
    for rid, order, od, sd, cust, place, prod, name, sales, qty, disc, profit in lines:
        cname, seg = CUSTOMERS[cust]
        city, state, postal, region = PLACES[place]
        cat, sub = PRODUCTS[prod]
        rows.append((
            rid, order, _date(od), _date(sd), "Ground", cust, cname, seg, "US", city, state, postal, region,
            prod, cat, sub, name, D(sales), qty, D(disc) if disc else None, D(profit),
        ))
    return rows


def staging(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else staging_rows(), STAGING_SCHEMA)
