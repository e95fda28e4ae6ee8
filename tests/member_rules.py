"""A plain-Python statement of the member message rules, used as a brute-force check.

It handles one message at a time with the standard json module, exactly as
the rules are worded, and is only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

EPOCH = dt.datetime(1970, 1, 1)


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _nan(_):
    raise ValueError("NaN")


def parse(data: str):
    text = data.replace("'", '"')
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_nan)
    except (ValueError, _Dup):
        return None
    return obj if isinstance(obj, dict) else None


def falsy(v) -> bool:
    return v is None or v is False or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0) \
        or v == "" or v == [] or v == {}


def accepted(data: str) -> bool:
    o = parse(data)
    if o is None:
        return False
    for k in ("name", "email"):
        if k in o and not isinstance(o[k], str):
            return False
    if "loyalty_points" in o and not isinstance(o["loyalty_points"], (int, float)):
        return False
    for k in ("inserted_at", "updated_at", "join_date"):
        if k in o and not falsy(o[k]) and not isinstance(o[k], str):
            return False
    return True


def title(s: str) -> str:
    """Each run of letters: first letter in title case, the rest lower case (word-final sigma rules apply)."""
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].title() + m.group(0)[1:].lower(), s)


def _lenient(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _login(text):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text) or \
            re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", text):
        try:
            found = dt.datetime.fromisoformat(text)
            return found.astimezone(dt.UTC).replace(tzinfo=None) if found.tzinfo else found
        except ValueError:
            return None
    return None


def _date(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def member_row(data: str, as_of: dt.datetime, threshold: int = 500):
    o = parse(data)
    num = (int, float)
    points = o.get("loyalty_points", 0)
    points = int(points)
    ins = o.get("inserted_at")
    upd = o.get("updated_at")
    ins_t = _lenient(ins) if isinstance(ins, str) else None
    upd_t = _lenient(upd) if isinstance(upd, str) else None
    if "last_login" not in o:
        login = EPOCH
    elif isinstance(o["last_login"], str):
        login = _login(o["last_login"])
    else:
        login = None
    jd = o.get("join_date")
    join = _date(jd) if isinstance(jd, str) else None
    age_days = (as_of.date() - join).days if join else 0

    def number(key, default):
        if key not in o:
            return default
        v = o[key]
        return v if isinstance(v, num) and not isinstance(v, bool) else None

    age = number("age", 0)
    bal = number("account_balance", 0.0)
    return {
        "row_key": o.get("row_key", "") if o.get("row_key", "") is None or isinstance(o.get("row_key", ""), str)
        else str(o["row_key"]),
        "name": title(o["name"]) if "name" in o else "",
        "age": int(age) if age is not None else None,
        "email": o["email"].upper() if "email" in o else "",
        "join_date": join,
        "last_login": login,
        "loyalty_points": points,
        "account_balance": float(bal) if bal is not None else None,
        "is_active": not falsy(o.get("is_active")),
        "inserted_at": ins_t or as_of,
        "updated_at": upd_t or EPOCH,
        "loyalty_status": "Gold" if points > threshold else "General",
        "account_age_days": age_days,
    }
