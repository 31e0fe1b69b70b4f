"""Password resets judged request by request. The requests of the small test are made up."""

from datetime import date, datetime, timedelta

from spendlens.operators import attempts as AT
from spendlens.operators.ledger import verify_claims
from spendlens.sources import SCHEMAS


def judged(events, flagged, matched, accounts):
    """(event_id, status, verified_at) of every reset that counts, walking through all requests in order."""
    checks, out = {}, []
    for e in sorted({e["event_id"]: e for e in events}.values(), key=lambda e: (e["ts"], e["event_id"])):
        if flagged[e["event_id"]] or e["phone"] is None:
            continue
        if e["route"] == "verify" and e["event_id"] in matched:
            checks.setdefault(e["phone"], []).append((e["client_ip"], e["ts"]))
        if e["route"] == "resetPassword" and 10 <= len(str(e["phone"])) <= 15 and e["phone"] in accounts:
            before = checks.get(e["phone"], [])
            own = [t for c, t in before if c == e["client_ip"]]
            status = "verified" if own else "other_client" if before else "unverified"
            out.append((e["event_id"], status, max(own or [t for _, t in before], default=None)))
    return sorted(out)


def test_who_verified(spark):
    start, born = datetime(2025, 5, 1, 12), "1990-01-01"
    steps = [(1, "a", "verify", 1111111111), (2, "a", "resetPassword", 1111111111), (3, "b", "resetPassword", 1111111111),
             (4, "b", "resetPassword", 2222222222), (5, "c", "resetPassword", 3333333333), (6, "d", "verify", 2222222222)]
    rows = [(n, start + timedelta(minutes=n), ip, route, phone, born if route == "verify" else None) for n, ip, route, phone in steps]
    attempts = spark.createDataFrame(rows[::-1] + rows[:1], SCHEMAS["attempts"])
    accounts = spark.createDataFrame([(1111111111,), (2222222222,)], SCHEMAS["accounts"])
    profiles = spark.createDataFrame([(p, "Ada", "Other", date(1990, 1, 1)) for p in (1111111111, 2222222222)], SCHEMAS["profiles"])
    found = {r["event_id"]: r["status"] for r in AT.password_resets(attempts, accounts, profiles).collect()}
    assert found == {2: "verified", 3: "other_client", 4: "unverified"}
