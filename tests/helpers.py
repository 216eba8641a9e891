"""Builders of small raw bundles for edge-case tests (all rows made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from starmart.schemas import RAW_SCHEMAS


def bundle(spark, customers=None, products=None, stores=None, calendar=None, lines=None):
    """A raw bundle from row tuples; missing tables are empty."""
    rows = {
        "customer_master": customers or [],
        "product_catalog": products or [],
        "store_master": stores or [],
        "calendar_ref": calendar or [],
        "receipt_lines": lines or [],
    }
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def customer(cid, line, first="Ana", last="Souza", file="customers_000.csv"):
    return (cid, first, last, f"{(cid or 'anon').lower()}@example.test", "Cidade", "SP", "ouro", "2020-01-01", file, line)


def product(pid, line, cost="5.00", file="products_000.csv", category="Bebidas"):
    return (pid, f"Produto {pid}", category, "sub", "marca", None if cost is None else Decimal(cost), file, line)


def store(sid, line, file="stores_000.csv", state="SP"):
    return (sid, f"Loja {sid}", "Cidade", state, "Sudeste", "quiosque", "2010-05-01", file, line)


def sale(line, ts="2024-03-01T10:00:00", sid="S1", pid="P1", cid="C1", qty=1, price="2.00", disc="0.00",
         sale_id=None, channel="Balcao", file="pos_export_20240302_000.csv"):
    import datetime as dt
    return (sale_id or f"SO{line:04d}", ts, sid, pid, cid, qty,
            None if price is None else Decimal(price), None if disc is None else Decimal(disc),
            "Pix", channel, file, line, dt.datetime(2024, 3, 2, 6, 0, 0, tzinfo=dt.timezone.utc))


def calendar_row(day, line, quarter=None, month_name=None, weekend=0):
    import datetime as dt
    d = dt.date.fromisoformat(day)
    return (d.year * 10000 + d.month * 100 + d.day, day, d.day, d.month, month_name or f"M{d.month}",
            quarter if quarter is not None else 9, d.year, weekend, "calendar.csv", line)
