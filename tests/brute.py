"""Plain-Python statements of the listing rules, used as a brute-force check.

Reads the tables with DuckDB into Python objects and applies the rules one
record at a time with ``json.loads`` and ``collections.Counter``; nothing
here shares code with the Spark implementation.
"""

from __future__ import annotations

import json
from collections import Counter

import duckdb

ENVELOPE = {"users": "Resources", "groups": "Resources", "secret_scopes": "scopes"}


def load(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def page_key(r):
    return (r["workspace"], r["captured_at"], r["kind"], r["listed_path"], r["page_no"])


def effective(pages: list[dict]) -> dict:
    """page key -> (page_id, doc) of the latest valid fetch, or None."""
    best: dict = {}
    for r in pages:
        k = page_key(r)
        best.setdefault(k, None)
        doc = parse(r["body"]) if r["status"] == 200 else None
        if doc is None:
            continue
        cur = best[k]
        if cur is None or (r["fetched_at"], r["page_id"]) > cur[0]:
            best[k] = ((r["fetched_at"], r["page_id"]), r["page_id"], doc)
    return {k: (None if v is None else (v[1], v[2])) for k, v in best.items()}


def records(eff: dict, kind: str):
    """(workspace, captured_at, listed_path, page_id, record) of effective pages of a kind."""
    out = []
    for k, v in eff.items():
        if k[2] != kind or v is None:
            continue
        arr = v[1].get(ENVELOPE.get(kind, kind))
        if isinstance(arr, list):
            out.extend((k[0], k[1], k[3], v[0], rec) for rec in arr)
    return out


_MISSING = object()


def get(rec, path):
    cur = rec
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return _MISSING
        cur = cur[part]
    return cur


def jtype(v):
    if v is _MISSING:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


S, I, B = ("string", "null"), ("integer", "null"), ("boolean", "null")


def _akv(r):
    return isinstance(r, dict) and r.get("backend_type") == "AZURE_KEYVAULT"


def _sched(r):
    return isinstance(get(r, "settings.schedule"), dict)


# (path, allowed types, required, condition) in the order the checks list them.
RULES = {
    "users": [("userName", S, True, None), ("active", B, True, None), ("displayName", S, False, None)],
    "groups": [("displayName", S, True, None)],
    "secret_scopes": [
        ("name", S, True, None), ("backend_type", S, True, None),
        ("keyvault_metadata", ("object",), True, _akv),
        ("keyvault_metadata.resource_id", S, True, _akv), ("keyvault_metadata.dns_name", S, True, _akv),
    ],
    "instance_pools": [
        ("instance_pool_name", S, True, None), ("min_idle_instances", I, True, None), ("node_type_id", S, True, None),
        ("idle_instance_autotermination_minutes", I, True, None), ("azure_attributes", ("object",), True, None),
        ("azure_attributes.availability", S, True, None), ("enable_elastic_disk", B, True, None),
    ],
    "clusters": [
        ("cluster_name", S, True, None), ("spark_version", S, True, None), ("azure_attributes", ("object",), True, None),
        ("azure_attributes.first_on_demand", I, True, None), ("azure_attributes.availability", S, True, None),
        ("autotermination_minutes", I, True, None), ("node_type_id", S, True, None),
    ],
    "jobs": [
        ("settings", ("object",), True, None), ("settings.name", S, True, None), ("settings.format", S, True, None),
        ("job_type", S, False, None), ("settings.timeout_seconds", I, False, None),
        ("settings.schedule", ("object", "null"), False, None),
        ("settings.schedule.quartz_cron_expression", S, True, _sched),
        ("settings.schedule.timezone_id", S, True, _sched),
    ],
    "objects": [("path", ("string",), True, None), ("object_type", S, True, None)],
}


def failure(kind: str, rec):
    for path, allowed, required, cond in RULES[kind]:
        if cond is not None and not cond(rec):
            continue
        t = jtype(get(rec, path))
        if t == "absent":
            if required:
                return (path, "missing")
            continue
        if t not in allowed:
            return (path, "type")
    return None


def _v(rec, path):
    v = get(rec, path)
    return None if v is _MISSING else v


def normalized(kind: str, rec) -> tuple:
    def g(p):
        return _v(rec, p)

    if kind == "users":
        return (g("displayName"), g("userName"), g("active"))
    if kind == "groups":
        return (g("displayName"),)
    if kind == "secret_scopes":
        akv = rec.get("backend_type") == "AZURE_KEYVAULT"
        return (
            g("name"), "true" if rec.get("backend_type") == "DATABRICKS" else "false", "true" if akv else "false",
            g("keyvault_metadata.resource_id") if akv else None, g("keyvault_metadata.dns_name") if akv else None,
        )
    if kind == "instance_pools":
        return (g("instance_pool_name"), g("min_idle_instances"), g("node_type_id"),
                g("idle_instance_autotermination_minutes"), g("azure_attributes.availability"),
                g("enable_elastic_disk"))
    if kind == "clusters":
        return (g("cluster_name"), g("spark_version"), g("azure_attributes.first_on_demand"),
                g("azure_attributes.availability"), g("autotermination_minutes"), g("node_type_id"))
    if kind == "jobs":
        return (g("settings.name"), g("job_type"), g("settings.format"),
                g("settings.schedule.quartz_cron_expression"), g("settings.schedule.timezone_id"),
                g("settings.timeout_seconds"))
    if kind == "objects":
        p = g("path")
        return (p.rsplit("/", 1)[-1], p, g("object_type"))
    raise KeyError(kind)


def normalized_rows(eff: dict, kind: str, with_path: bool = False):
    out = []
    for ws, cap, lp, _pid, rec in records(eff, kind):
        if failure(kind, rec) is None:
            out.append(((ws, cap, lp) if with_path else (ws, cap)) + normalized(kind, rec))
    return out


def bag_minus(a, b) -> Counter:
    return Counter(a) - Counter(b)
