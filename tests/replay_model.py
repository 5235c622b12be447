"""A plain-Python statement of the Type-2 load, one snapshot after another.

It follows the rules row by row with dictionaries, so it shares no code or
approach with the Spark operators it checks.
"""

from __future__ import annotations

from collections import defaultdict


def load(dim: list[dict], rows: set[tuple], as_of) -> list[dict] | None:
    """The dimension after loading one snapshot, or None if the snapshot is rejected."""
    by_pid = defaultdict(set)
    for r in rows:
        by_pid[r[0]].add(r)
    if None in by_pid or any(len(v) > 1 for v in by_pid.values()):
        return None
    snap = {pid: next(iter(v)) for pid, v in by_pid.items()}
    current = defaultdict(list)
    for d in dim:
        if d["currently_active"] is True:
            current[d["pid"]].append(d)
    out = [dict(d) for d in dim]
    closing = set()
    fresh = []
    for pid, row in snap.items():
        cur = current.get(pid, [])
        if not cur:
            fresh.append(row)
        elif len(cur) > 1 or (cur[0]["name"], cur[0]["address"]) != (row[1], row[2]):
            closing.add(pid)
            fresh.append(row)
    closing |= {pid for pid in current if pid not in snap}
    for d in out:
        if d["currently_active"] is True and d["pid"] in closing:
            d["expired_dt"] = as_of
            d["currently_active"] = False
    top = max((d["people_key"] for d in dim), default=0)
    for i, row in enumerate(sorted(fresh, key=lambda r: r[0]), start=1):
        out.append(dict(people_key=top + i, pid=row[0], name=row[1], address=row[2], effective_dt=as_of,
                        expired_dt=None, currently_active=True))
    return out


def replay(dim: list[dict], snapshots: list[dict]) -> list[dict]:
    """Load every snapshot in as_of order (ties by name); rejected ones are skipped."""
    groups = defaultdict(set)
    times = {}
    for s in snapshots:
        groups[s["snapshot_name"]].add((s["pid"], s["name"], s["address"]))
        times[s["snapshot_name"]] = s["as_of"]
    for name in sorted(groups, key=lambda n: (times[n], n)):
        nxt = load(dim, groups[name], times[name])
        if nxt is not None:
            dim = nxt
    return dim


def version_at(dim: list[dict], pid, at):
    """Key of the version valid at ``at`` (latest start, then largest key), or None."""
    best = None
    for d in dim:
        if d["pid"] == pid and d["effective_dt"] <= at and (d["expired_dt"] is None or at < d["expired_dt"]):
            rank = (d["effective_dt"], d["people_key"])
            if best is None or rank > best[0]:
                best = (rank, d["people_key"])
    return None if best is None else best[1]
