"""A plain-Python, one-capture-at-a-time replay of the load rules, for comparison.

Captures are visited in fetch_id order, and each history keeps its latest row
per booking in a dict, as a single loader writing row by row would.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from custodia.operators.page_cells import extract_cells_from_html

NO_BOND = "*NO BOND*"
PLACEHOLDER = "Call for Visit Info"


def strip(s):
    return s.strip() if s is not None else None


def pieces(s):
    out = []
    for p in re.split("[\r\n\t\xa0]", s):
        p = p.strip(", ")
        if p and p not in out:
            out.append(p)
    return out


def date(s):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        return None


def height(s):
    if len(s) < 2 or not s[0].isdigit() or not all(c in "0123456789" for c in s[1:3]) or not s[0] in "0123456789":
        return None
    return int(s[0]) * 12 + int(s[1:3])


def bail(s):
    if s == NO_BOND:
        return None, NO_BOND, True
    plain = s.replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", plain):
        return None, None, False
    try:
        value = Decimal(plain).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, None, False
    if abs(value) >= Decimal(10) ** 16:
        return None, None, False
    return value, None, True


def weight(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse(source, html):
    """(observation dict, None) or (None, reason)."""
    cells = extract_cells_from_html(html)
    if cells["missing"] is not None:
        return None, cells["missing"]
    c = {k: strip(v) for k, v in cells.items() if k != "missing"}
    o = {
        "inmate_id": c["id"], "name": c["name"], "race": c["race"], "sex": c["sex"],
        "date_of_birth": date(c["dob"]), "booked_date": date(c["booked_date"]),
        "next_court_date": date(c["next_court_date"]) if c["next_court_date"] else None,
        "height": height(c["height"]), "weight": weight(c["weight"]),
        "housing_location": c["housing_location"],
        "visiting_information": " ".join(pieces(c["visiting_information"])),
        "courthouse_location": " ".join(pieces(c["courthouse_location"])),
        "charges": pieces(c["charges"]),
    }
    o["bail_amount"], o["bail_status"], ok = bail(c["bail_amount"])
    if o["date_of_birth"] is None or o["booked_date"] is None:
        return None, "date"
    if c["next_court_date"] and o["next_court_date"] is None:
        return None, "court"
    if o["height"] is None:
        return None, "height"
    if not ok:
        return None, "bail"
    if source == "intake" and o["weight"] is None:
        return None, "weight"
    return o, None


def load(captures, stored):
    """Rows a load appends. ``captures``: dicts with capture columns and html, one per fetch_id."""
    out = {k: [] for k in ("inmate", "poll", "inmate_bond", "inmate_charges", "court_date", "jail_location", "visitation", "rejects")}
    registered = {r["inmate_id"] for r in stored["inmate"]}
    latest = {}
    for name in ("inmate_bond", "inmate_charges", "jail_location", "visitation"):
        last = {}
        for r in stored[name]:
            if r["inmate_id"] not in last or r["poll_id"] > last[r["inmate_id"]]["poll_id"]:
                last[r["inmate_id"]] = r
        latest[name] = last
    courts = {(r["inmate_id"], r["date"], r["location"]) for r in stored["court_date"]}

    def changed(name, booking, pid, row, cmp):
        prev = latest[name].get(booking)
        if prev is not None and pid <= prev["poll_id"]:
            return
        if prev is None or tuple(prev[k] for k in cmp) != tuple(row[k] for k in cmp):
            full = {"poll_id": pid, "inmate_id": booking, **row}
            out[name].append(full)
            latest[name][booking] = full
        elif prev is not None:
            pass

    for cap in sorted(captures, key=lambda r: r["fetch_id"]):
        pid, src, status = cap["fetch_id"], cap["source"], cap["http_status"]
        o, reason = (None, None)
        if status == 200:
            o, reason = parse(src, cap["html"]) if cap["html"] is not None else (None, "page")
            if reason:
                out["rejects"].append({"fetch_id": pid})
        if src == "intake":
            if o is None:
                continue
            if o["inmate_id"] not in registered:
                registered.add(o["inmate_id"])
                out["inmate"].append({"inmate_id": o["inmate_id"], "poll_id": pid})
            out["poll"].append({"poll_id": pid, "inmate_id": o["inmate_id"], "status": 200})
        elif src == "poll":
            if status in (200, 500):
                out["poll"].append({"poll_id": pid, "inmate_id": cap["requested_id"], "status": status})
            if o is None:
                continue
        else:
            continue
        b = o["inmate_id"]
        if o["charges"]:
            toks = o["charges"]
            changed("inmate_charges", b, pid, {"statute": toks[0], "description": toks[1] if len(toks) > 1 else None}, ("statute",))
        if (o["bail_amount"] is not None and o["bail_amount"] != 0) or o["bail_status"] is not None:
            changed("inmate_bond", b, pid, {"amount": o["bail_amount"], "status": o["bail_status"]}, ("amount", "status"))
        if o["next_court_date"] is not None:
            key = (b, o["next_court_date"], o["courthouse_location"])
            if key not in courts:
                courts.add(key)
                out["court_date"].append({"poll_id": pid, "inmate_id": b})
        if not o["visiting_information"].startswith(PLACEHOLDER):
            changed("visitation", b, pid, {"visitation": o["visiting_information"]}, ("visitation",))
        if o["housing_location"] != "":
            changed("jail_location", b, pid, {"location": o["housing_location"]}, ("location",))
    return out
