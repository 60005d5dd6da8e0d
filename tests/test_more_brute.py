"""More queries against plain Python: coverage, groups, references, inventories, approximations."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

import brute
from compare import bag
from snapshot_audit.plans import catalog, commits, identity, inventory, objects, reconcile, sync
from snapshot_audit.plans.captures import Capture
from snapshot_audit.sources import read_listing_pages
from test_tree_brute import World, _named, _rows, naive


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def world(request):
    return World(request.getfixturevalue(request.param))


def test_home_coverage(spark, world):
    got = {r[0]: r[1:] for r in _rows(identity.run_home_coverage(spark, world.data_dir))}
    src_files = world.home_files(world.src)
    tgt_files = world.home_files(world.tgt)
    tgt_homes = world.homes(world.tgt)
    missing = Counter(r[3:] for r in src_files) - Counter(r[3:] for r in tgt_files)
    listed = {p["listed_path"] for p in world.pages
              if p["kind"] == "objects" and (p["workspace"], p["captured_at"]) == world.tgt}
    expected = {}
    for home in world.homes(world.src):
        expected[home] = (
            sum(1 for r in src_files if r[2] == home),
            sum(1 for r in tgt_files if r[2] == home) if home in tgt_homes else 0,
            sum(n for (name, path, _t), n in missing.items() if path == f"{home}/{name}"),
            home in listed,
        )
    assert got == expected


def test_group_membership_diff(spark, world):
    got = _rows(identity.run_group_membership_diff(spark, world.data_dir))

    def members(cap):
        ids_u, ids_g = defaultdict(set), defaultdict(set)
        for ws, c, _lp, _pid, rec in brute.records(world.eff, "users"):
            if (ws, c) == cap and isinstance(rec, dict) and rec.get("id") is not None \
                    and isinstance(rec.get("userName"), str):
                ids_u[str(rec["id"])].add(rec["userName"])
        groups = [r for r in brute.records(world.eff, "groups") if (r[0], r[1]) == cap
                  and brute.failure("groups", r[4]) is None]
        for *_x, rec in groups:
            if rec.get("id") is not None and isinstance(rec.get("displayName"), str):
                ids_g[str(rec["id"])].add(rec["displayName"])
        out = set()
        for *_x, rec in groups:
            for m in rec.get("members") or []:
                ref = m.get("$ref") if isinstance(m, dict) else None
                if isinstance(ref, str) and "/" in ref:
                    k, i = ref.split("/", 1)
                    for name in (ids_u if k == "Users" else ids_g if k == "Groups" else {}).get(i, ()):
                        out.add((rec.get("displayName"), "user" if k == "Users" else "group", name))
        return out, {rec.get("displayName") for *_x, rec in groups}

    src, _ = members(world.src)
    tgt, tgt_names = members(world.tgt)
    expected = {m for m in src if m[0] in tgt_names and m[0] is not None and m not in tgt}
    assert bag(got) == bag(expected)


def _fold(s):
    return s.strip().casefold()


def test_user_name_case_conflicts(spark, world):
    got = _rows(identity.run_user_name_case_conflicts(spark, world.data_dir))
    users = brute.normalized_rows(world.eff, "users")
    src = {u for ws, c, _d, u, _a in users if (ws, c) == world.src and u is not None}
    tgt = {u for ws, c, _d, u, _a in users if (ws, c) == world.tgt and u is not None}
    expected = {(s, t) for s in src for t in tgt if s != t and _fold(s) == _fold(t)}
    assert bag(got) == bag(expected)


def test_dangling_references(spark, world):
    got = _rows(inventory.run_dangling_references(spark, world.data_dir))
    expected = []
    for cap in world.captures:
        clusters = [r[4] for r in brute.records(world.eff, "clusters") if (r[0], r[1]) == cap]
        pools = [r[4] for r in brute.records(world.eff, "instance_pools") if (r[0], r[1]) == cap]
        jobs = [r[4] for r in brute.records(world.eff, "jobs") if (r[0], r[1]) == cap]
        cids = {c.get("cluster_id") for c in clusters if isinstance(c, dict) and isinstance(c.get("cluster_id"), str)}
        pids = {p.get("instance_pool_id") for p in pools
                if isinstance(p, dict) and isinstance(p.get("instance_pool_id"), str)}
        for j in jobs:
            if brute.failure("jobs", j) is None:
                ref = brute.get(j, "settings.existing_cluster_id")
                if isinstance(ref, str) and ref not in cids:
                    expected.append(cap + ("job", brute.get(j, "settings.name"), ref))
        for c in clusters:
            if brute.failure("clusters", c) is None:
                ref = c.get("instance_pool_id")
                if isinstance(ref, str) and ref not in pids:
                    expected.append(cap + ("cluster", c.get("cluster_name"), ref))
    assert bag(got) == bag(expected)


def test_inventories(spark, world):
    got = _rows(inventory.run_pool_capacity_by_node_type(spark, world.data_dir))
    groups = defaultdict(list)
    for r in brute.normalized_rows(world.eff, "instance_pools"):
        groups[(r[0], r[1], r[4])].append(r)
    expected = []
    for k, rows in groups.items():
        idle = [r[3] for r in rows if r[3] is not None]
        expected.append(k + (len(rows), sum(idle) if idle else None, sum(1 for r in rows if r[7] is True)))
    assert bag(got) == bag(expected)
    got = _rows(inventory.run_cluster_runtime_inventory(spark, world.data_dir))
    groups = defaultdict(list)
    for ws, c, _lp, _pid, rec in brute.records(world.eff, "clusters"):
        if brute.failure("clusters", rec) is None:
            src = rec.get("cluster_source") if isinstance(rec.get("cluster_source"), str) else None
            groups[(ws, c, rec.get("spark_version"), src)].append(rec.get("autotermination_minutes"))
    expected = [k + (len(v), sum(1 for a in v if a is not None and a > 0)) for k, v in groups.items()]
    assert bag(got) == bag(expected)


def test_union_listings_repeats_paths(spark, world):
    cap = Capture(world.src[0], int(world.src[1].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    pages = read_listing_pages(spark, world.data_dir)
    paths = ["/Users", "/FileStore/scripts", "/Users", "/never/listed"]
    got = _rows(reconcile.union_listings(pages, cap, paths))
    rows = world.rows_of(world.src)
    expected = [r[2:] for p in paths for r in rows if r[2] == p]
    assert bag(got) == bag(expected)
    assert reconcile.union_listings(pages, cap, []).count() == 0


def test_snapshot_diff(spark, world):
    got = [(k, json.loads(j), n) for k, j, n in _rows(reconcile.run_snapshot_diff(spark, world.data_dir))]
    from snapshot_audit.plans.kinds import KINDS

    s, t = Counter(), Counter()
    for ws, cap, kind, _name, vals in _named(world):
        key = (kind, json.dumps(dict(zip(KINDS[kind].column_names, vals)), sort_keys=True))
        if (ws, cap) == world.src:
            s[key] += 1
        elif (ws, cap) == world.tgt:
            t[key] += 1
    expected = Counter({k: n for k, n in (s - t).items()})
    assert Counter({(k, json.dumps(j, sort_keys=True)): n for k, j, n in got}) == expected


def test_pool_plans(spark, world):
    plan = _rows(sync.run_plan_pool_sync(spark, world.data_dir))
    src_pools = [r[4] for r in brute.records(world.eff, "instance_pools")
                 if (r[0], r[1]) == world.src and brute.failure("instance_pools", r[4]) is None]
    assert len(plan) == len(src_pools)
    assert all(p[0] == world.tgt[0] for p in plan)
    for _t, name, body in plan:
        doc = json.loads(body)
        assert doc["instance_pool_name"] == name and list(doc["azure_attributes"]) == ["availability"]
    tgt_names = {r[2] for r in brute.normalized_rows(world.eff, "instance_pools") if (r[0], r[1]) == world.tgt}
    only = _rows(sync.run_pool_sync_missing_only(spark, world.data_dir))
    assert bag(only) == bag(p for p in plan if p[1] not in tgt_names)


def test_table_owner_status(spark, world):
    got = {tuple(r[:2]): tuple(r[2:]) for r in _rows(catalog.run_table_owner_status(spark, world.data_dir))}
    desc = brute.load(world.data_dir, "table_descriptions")
    owners = {}
    for d in sorted(desc, key=lambda d: d["pos"]):
        if d["col_name"] == "Owner":
            owners.setdefault((d["db_name"], d["table_name"]), d["data_type"])
    users = [r for r in brute.normalized_rows(world.eff, "users") if (r[0], r[1]) == world.src]
    for key, owner in owners.items():
        rows = [r for r in users if r[3] == owner]
        status = "active" if any(r[4] is True for r in rows) else "inactive" if rows else "unknown"
        assert got[key] == (owner, status)
    assert len(got) == len(owners)


def test_approximate_queries_within_bounds(spark, world):
    est = {(r[0], naive(r[1])): r[2] for r in _rows(objects.run_approx_distinct_paths(spark, world.data_dir))}
    for cap in world.captures:
        exact = len({r[4] for r in world.rows_of(cap) if r[4] is not None})
        if exact:
            assert abs(est[cap] - exact) <= 0.02 * exact
    history = [tuple(r) for r in commits.run_scan_commit_history(spark, world.data_dir).collect()]
    n = len(history)
    counts = Counter(r[5] for r in history if r[5] is not None)
    writers = {r[0]: r[1] for r in _rows(commits.run_approx_top_writers(spark, world.data_dir))}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in writers
    for user, e in writers.items():
        assert counts[user] >= 0.005 * n and abs(e - counts[user]) <= 0.001 * n
    q = {tuple(r[:2]): r[2:] for r in _rows(commits.run_commit_interval_quantiles(spark, world.data_dir))}
    by_table = defaultdict(list)
    for db, t, v, ts, _op, _u in history:
        by_table[(db, t)].append((v, ts))
    for key, rows in by_table.items():
        rows.sort()
        iv = sorted((b[1] - a[1]).total_seconds() for a, b in zip(rows, rows[1:]))
        if not iv:
            assert key not in q
            continue
        n_iv, p50, p95 = q[key]
        assert n_iv == len(iv)
        for value, qq in ((p50, 0.5), (p95, 0.95)):
            target = math.ceil(qq * len(iv))
            ranks = [i + 1 for i, x in enumerate(iv) if abs(x - value) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(iv))
