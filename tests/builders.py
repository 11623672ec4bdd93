"""Small invented logs built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline import schemas

T = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T + dt.timedelta(seconds=seconds)


def iso(value: dt.datetime) -> str:
    return value.isoformat(timespec="microseconds")


def log_frame(spark, rows):
    """rows: (partition, offset, timestamp, key, value) tuples."""
    return spark.createDataFrame(rows, schemas.LOG_ENVELOPE)


def purchase(customer="id", department="Coffee", employee="emploeeId", price=1000, quantity=2,
             date=T, item="book", card="card number", **extra):
    payload = {"firstName": "Name", "lastName": "LastName", "customerId": customer, "item": item,
               "zipCode": "zipCode", "date": iso(date) if isinstance(date, dt.datetime) else date,
               "cardNumber": card, "department": department, "employeeId": employee,
               "quantity": quantity, "price": price, "storeId": "storeId"}
    payload.update(extra)
    return payload


def purchase_row(offset, payload, timestamp=None, partition=0, key_customer=None):
    value = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    if isinstance(payload, dict):
        key = json.dumps({"customerId": key_customer or payload["customerId"], "date": payload["date"]})
    else:
        key = None
    return (partition, offset, timestamp or at(offset / 1000), key, value)


def trade(symbol, industry, customer, shares, price=1500, date=T, purchase=False, **extra):
    payload = {"symbol": symbol, "sector": "sector", "industry": industry, "shares": shares,
               "price": price, "customerId": customer, "date": iso(date), "purchase": purchase}
    payload.update(extra)
    return payload


def trade_row(offset, payload, timestamp, partition=0):
    value = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    key = payload["symbol"] if isinstance(payload, dict) else None
    return (partition, offset, timestamp, key, value)
