"""Plain-Python statements of the document rules, one document at a time.

These are deliberately simple loops over ``json.loads`` results, used as an
independent check of the Spark expressions on small tables.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import re

WRAPPERS = ("data", "dataset", "results", "rows")
DATE_NAMES = ("week_start", "week start", "week start date", "week_start_date", "mmwr_week_start", "week",
              "weekstart")
COUNT_NAMES = ("cases", "weekly cases", "weekly_cases", "count", "value")
PERIOD = (_dt.date(2024, 12, 29), _dt.date(2025, 12, 27))
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def load(payload):
    """(ok, value) of a JSON text; repeated keys keep their first place and last value."""
    try:
        return True, json.loads(payload, object_pairs_hook=_pairs)
    except (ValueError, TypeError):
        return False, None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def kind_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def summary_status(http_status, payload):
    if http_status != 200 or payload is None:
        return "unavailable", None
    ok, doc = load(payload)
    if not ok:
        return "invalid", None
    if not isinstance(doc, dict):
        return "not_object", None
    return "ok", doc


def entries(doc):
    return [(i + 1, k, k.strip().lower(), kind_of(v), text_of(v)) for i, (k, v) in enumerate(doc.items())]


def integer_of(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return math.trunc(v) if math.isfinite(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def percent_of(text):
    m = re.search(r"(\d+)%", text or "")
    return int(m.group(1)) / 100 if m else None


def numerator_of(text):
    m = re.search(r"\((\d+)\s+of", text or "")
    return int(m.group(1)) if m else None


def metrics(doc):
    """metric -> (value, ordinal) by the rule table, later writes overwriting."""
    out, order = {}, []

    def put(name, value, only_if_unset=False):
        if value is None or (only_if_unset and name in out):
            return
        if name not in out:
            order.append(name)
        out[name] = value

    for k, v in doc.items():
        key = k.strip().lower()
        if key in ("total_cases", "total_deaths"):
            put(key, integer_of(v))
        elif key == "us_hospitalizations_in_2024":
            put("hospitalized_pct", percent_of(text_of(v)))
        elif key == "cases_hospitalized":
            put("hospitalized_cases", numerator_of(text_of(v)))
            put("hospitalized_pct", percent_of(text_of(v)), only_if_unset=True)
        elif isinstance(v, str) and "%" in v:
            put(key, percent_of(v))
    return {m: (float(out[m]), order.index(m) + 1) for m in out}


def _record(e):
    return {k: text_of(v) for k, v in e.items()} if isinstance(e, dict) else {}


def curve_shape(doc):
    """(status, shape, records) of a decoded curve document."""
    if isinstance(doc, list):
        return None, "records", [_record(e) for e in doc]
    if isinstance(doc, dict):
        for w in WRAPPERS:
            if isinstance(doc.get(w), list):
                return None, "wrapped", [_record(e) for e in doc[w]]
        if all(isinstance(v, list) for v in doc.values()):
            lengths = {len(v) for v in doc.values()}
            if len(lengths) > 1:
                return "unequal_lengths", "columns", []
            n = lengths.pop() if lengths else 0
            return None, "columns", [{k: text_of(v[i]) for k, v in doc.items()} for i in range(n)]
    return "unknown_shape", None, []


def pick(fields, names):
    for name in names:
        hits = [f for f in fields if f.strip().lower() == name]
        if hits:
            return hits[-1]
    return None


def week_of(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?", text)
    if m:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", text)
        if not m:
            return None
        mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return _dt.date(y, mo, d)
    except ValueError:
        return None


def count_of(text):
    if text is None:
        return 0
    t = text.strip()
    if not DECIMAL.fullmatch(t):
        return 0
    x = float(t)
    return math.trunc(x) if math.isfinite(x) else 0


def curve(http_status, payload):
    """(status, shape, records, date_field, count_field, rows) of one curve document."""
    if http_status != 200 or payload is None:
        return "unavailable", None, [], None, None, []
    ok, doc = load(payload)
    if not ok:
        return "invalid", None, [], None, None, []
    if doc is None:
        return "empty", None, [], None, None, []
    status, shape, records = curve_shape(doc)
    if status:
        return status, shape, [], None, None, []
    fields = []
    for r in records:
        for k in r:
            if k not in fields:
                fields.append(k)
    df, cf = pick(fields, DATE_NAMES), pick(fields, COUNT_NAMES)
    if df is None or cf is None:
        return "no_fields", shape, records, df, cf, []
    rows = []
    for r in records:
        w = week_of(r.get(df))
        if w is not None and PERIOD[0] <= w <= PERIOD[1]:
            rows.append((w, count_of(r.get(cf))))
    return "ok", shape, records, df, cf, rows
