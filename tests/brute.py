"""Plain-Python statements of the request rules and table changes, row by row."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

# Unicode White_Space characters.
WHITE = "\t\n\x0b\x0c\r \x85\xa0            " \
        "    　"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?", re.S)


def date_rule(s):
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def money_rule(s, minimum=Decimal("0.01")):
    if s is None or not NUMBER.fullmatch(s):
        return None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if v >= minimum and r < Decimal(100000000) else None


def text_rule(s, limit):
    if s is None:
        return None
    t = s.strip(WHITE)
    return t if 1 <= len(t) <= limit else None


def expense_errors(row):
    errs = []
    if date_rule(row["date"]) is None:
        errs.append("date")
    if money_rule(row["amount"]) is None:
        errs.append("amount")
    if text_rule(row["description"], 200) is None:
        errs.append("description")
    if text_rule(row["category"], 100) is None:
        errs.append("category")
    return errs


def apply_changes(expenses: dict, changes: list[dict]) -> dict:
    """Sequential application, one change at a time in seq order."""
    table = {k: dict(v) for k, v in expenses.items()}
    for ch in sorted(changes, key=lambda c: c["seq"]):
        row = table.get(ch["id"])
        found = row is not None and row["account_id"] == ch["account_id"]
        if ch["op"] == "delete":
            if found:
                del table[ch["id"]]
        else:
            if expense_errors(ch) or not found:
                continue
            row.update(date=date_rule(ch["date"]), amount=money_rule(ch["amount"]),
                       description=text_rule(ch["description"], 200), category=text_rule(ch["category"], 100))
    return table


def budget_errors(row):
    errs = []
    if text_rule(row["category"], 100) is None:
        errs.append("category")
    a = row["amount"]
    if not (a is None or a.strip(WHITE) == "" or money_rule(a, Decimal("0")) is not None):
        errs.append("amount")
    return errs


def profile_errors(row):
    errs = []
    if text_rule(row["name"], 255) is None:
        errs.append("name")
    if row["gender"] not in ("Male", "Female", "Other"):
        errs.append("gender")
    if date_rule(row["date_of_birth"]) is None:
        errs.append("date_of_birth")
    return errs


def phone_id(phone):
    if phone is None or not (10 <= len(phone) <= 15) or not re.fullmatch(r"[+-]?[0-9]+", phone):
        return None
    return int(phone)
