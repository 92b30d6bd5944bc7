"""A one-change-at-a-time model of the type-2 history rules, for tests.

It applies changes in a plain Python loop, the way a single-row API would,
so the window-based batch apply can be checked against it.
"""

FIELDS = ("symbol", "instrument_class", "description", "region_of_origin", "attributes")


def _current(rows):
    open_rows = [r for r in rows if r["valid_to"] is None]
    return max(open_rows, key=lambda r: r["version_no"]) if open_rows else None


def apply_model(versions, changes):
    """Returns (new version rows, rejected (seq, reason) pairs)."""
    table = {}
    for v in versions:
        table.setdefault(v["asset_id"], []).append(dict(v))
    seen = {}
    for c in changes:
        seen.setdefault(c["seq"], c)
    rejected, accepted = [], []
    for c in seen.values():
        if c["op"] not in ("upsert", "delete"):
            rejected.append((c["seq"], "bad_op"))
            continue
        cur = _current(table.get(c["asset_id"], []))
        if cur is not None and c["effective_at"] < cur["valid_from"]:
            rejected.append((c["seq"], "late"))
            continue
        accepted.append(c)
    accepted.sort(key=lambda c: (c["asset_id"], c["effective_at"], c["seq"]))
    for c in accepted:
        rows = table.setdefault(c["asset_id"], [])
        cur = _current(rows)
        t = c["effective_at"]
        top = max((r["version_no"] for r in rows), default=0)
        if c["op"] == "upsert":
            if cur is not None and not cur["is_deleted"] and all(
                _same(cur[f], c[f]) for f in FIELDS
            ):
                continue
            if cur is not None:
                cur["valid_to"] = t
            new = {f: c[f] for f in FIELDS}
            new.update(asset_id=c["asset_id"], version_no=top + 1, source_id=c["source_id"],
                       valid_from=t, valid_to=None, is_deleted=False)
            rows.append(new)
        else:
            if cur is None or cur["is_deleted"]:
                continue
            cur["valid_to"] = t
            new = {f: cur[f] for f in FIELDS}
            new.update(asset_id=c["asset_id"], version_no=top + 1, source_id=cur["source_id"],
                       valid_from=t, valid_to=None, is_deleted=True)
            rows.append(new)
    out = [r for rows in table.values() for r in rows]
    return out, rejected


def _same(a, b):
    if isinstance(a, dict) or isinstance(b, dict):
        if a is None or b is None:
            return a is None and b is None
        return dict(a) == dict(b)
    return a == b
