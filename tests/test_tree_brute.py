"""Object-tree, identity, drift and quality queries against a plain-Python brute force."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import brute
from compare import bag
from snapshot_audit.plans import drift, identity, objects, quality, reconcile

SRC_PREFIX, TGT_PREFIX = "https://src-", "https://tgt-"


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo is not None else ts


class World:
    """The tables of one data folder, reduced by the brute-force rules."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.pages = brute.load(data_dir, "listing_pages")
        for p in self.pages:
            p["captured_at"] = naive(p["captured_at"])
            p["fetched_at"] = naive(p["fetched_at"])
        self.eff = brute.effective(self.pages)
        latest = defaultdict(lambda: None)
        for p in self.pages:
            w = p["workspace"]
            if latest[w] is None or p["captured_at"] > latest[w]:
                latest[w] = p["captured_at"]
        self.src = next((w, c) for w, c in latest.items() if w.startswith(SRC_PREFIX))
        self.tgt = next((w, c) for w, c in latest.items() if w.startswith(TGT_PREFIX))
        self.captures = sorted({(p["workspace"], p["captured_at"]) for p in self.pages})
        self.objects = brute.normalized_rows(self.eff, "objects", with_path=True)

    def rows_of(self, cap):
        return [r for r in self.objects if (r[0], r[1]) == cap]

    def homes(self, cap):
        return {r[4] for r in self.rows_of(cap) if r[2] == "/Users" and r[5] == "DIRECTORY"}

    def home_files(self, cap):
        hs = self.homes(cap)
        return [r for r in self.rows_of(cap) if r[2] in hs and r[5] is not None and r[5] != "DIRECTORY"]

    def reachable_files(self, cap):
        rows = self.rows_of(cap)
        by_listing = defaultdict(list)
        for r in rows:
            by_listing[r[2]].append(r)
        seen, frontier = set(), set(self.homes(cap))
        while frontier:
            seen |= frontier
            nxt = set()
            for lp in frontier:
                for r in by_listing.get(lp, []):
                    if r[5] == "DIRECTORY" and r[4] not in seen:
                        nxt.add(r[4])
            frontier = nxt
        return [r for r in rows if r[2] in seen and r[5] is not None and r[5] != "DIRECTORY"]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def world(request):
    return World(request.getfixturevalue(request.param))


def _rows(df):
    return [tuple(naive(v) if hasattr(v, "tzinfo") else v for v in r) for r in df.collect()]


def test_user_homes(spark, world):
    got = _rows(objects.run_user_homes(spark, world.data_dir))
    expected = [(r[0], r[1], r[4]) for r in world.objects if r[2] == "/Users" and r[5] == "DIRECTORY"]
    assert bag(got) == bag(expected)


def test_user_home_files(spark, world):
    got = _rows(objects.run_user_home_files(spark, world.data_dir))
    expected = [(r[0], r[1], r[3], r[4], r[5]) for cap in world.captures for r in world.home_files(cap)]
    assert bag(got) == bag(expected)


def test_notebook_tree_diff(spark, world):
    got = _rows(objects.run_notebook_tree_diff(spark, world.data_dir))
    src = Counter(r[3:] for r in world.reachable_files(world.src))
    tgt = Counter(r[3:] for r in world.reachable_files(world.tgt))
    assert bag(got) == bag((src - tgt).elements())


def test_unlisted_directories(spark, world):
    got = _rows(objects.run_unlisted_directories(spark, world.data_dir))
    listed = {(p["workspace"], p["captured_at"], p["listed_path"]) for p in world.pages if p["kind"] == "objects"}
    expected = {
        (r[0], r[1], r[4], len([s for s in r[4].split("/") if s]))
        for r in world.objects if r[5] == "DIRECTORY" and (r[0], r[1], r[4]) not in listed
    }
    assert bag(got) == bag(expected)


def test_object_counts_by_root(spark, world):
    got = _rows(objects.run_object_counts_by_root(spark, world.data_dir))
    groups = defaultdict(list)
    for r in world.objects:
        segs = [s for s in r[4].split("/") if s]
        root = "/" + "/".join(segs[:2])
        groups[(r[0], r[1], root, r[5])].append(r[4])
    expected = [k + (len(v), len(set(v))) for k, v in groups.items()]
    assert bag(got) == bag(expected)


def test_orphan_and_inactive_homes(spark, world):
    users = brute.normalized_rows(world.eff, "users")
    names = defaultdict(set)
    flags = defaultdict(list)
    for ws, cap, _d, u, active in users:
        if u is not None:
            names[(ws, cap)].add(u)
            flags[(ws, cap, u)].append(active)
    got = _rows(identity.run_orphan_homes(spark, world.data_dir))
    expected = set()
    for cap in world.captures:
        for h in world.homes(cap):
            if h.rsplit("/", 1)[-1] not in names[cap]:
                expected.add(cap + (h, h.rsplit("/", 1)[-1]))
    assert bag(got) == bag(expected)
    got = _rows(identity.run_inactive_user_homes(spark, world.data_dir))
    expected = []
    for (ws, cap, u), fl in flags.items():
        if all(f is False for f in fl) and f"/Users/{u}" in world.homes((ws, cap)):
            files = [r for r in world.home_files((ws, cap)) if r[2] == f"/Users/{u}"]
            expected.append((ws, cap, u, len(files), sum(1 for r in files if r[5] == "NOTEBOOK")))
    assert bag(got) == bag(expected)


def _named(world, with_listed_path=False):
    """(ws, cap, kind, name, row) for every kind, as drift sees them."""
    out = []
    for kind in brute.RULES:
        for r in brute.normalized_rows(world.eff, kind, with_path=(kind == "objects")):
            ws, cap = r[0], r[1]
            vals = r[2:]
            if kind == "objects":
                lp, vals = vals[0], vals[1:]
                name = vals[1]
                if with_listed_path:
                    vals = (lp,) + vals
            else:
                name = vals[{"users": 1, "groups": 0, "secret_scopes": 0, "instance_pools": 0, "clusters": 0,
                             "jobs": 0}[kind]]
            out.append((ws, cap, kind, name, vals))
    return out


def test_drift_by_name(spark, world):
    got = _rows(drift.run_drift_by_name(spark, world.data_dir))
    rows = _named(world)
    s = defaultdict(Counter)
    t = defaultdict(Counter)
    for ws, cap, kind, name, vals in rows:
        if (ws, cap) == world.src:
            s[(kind, name)][vals] += 1
        elif (ws, cap) == world.tgt:
            t[(kind, name)][vals] += 1
    expected = []
    for key in set(s) | set(t):
        ns, nt = sum(s[key].values()), sum(t[key].values())
        status = "missing" if nt == 0 else "extra" if ns == 0 else "same" if s[key] == t[key] else "changed"
        expected.append(key + (status, ns, nt))
    assert bag(got) == bag(expected)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_field_drift(spark, world):
    from snapshot_audit.plans.kinds import KINDS

    got = _rows(drift.run_field_drift(spark, world.data_dir))
    s, t = defaultdict(list), defaultdict(list)
    for ws, cap, kind, name, vals in _named(world):
        if name is None:
            continue
        if (ws, cap) == world.src:
            s[(kind, name)].append(vals)
        elif (ws, cap) == world.tgt:
            t[(kind, name)].append(vals)
    expected = []
    for key in s:
        if len(s[key]) == 1 and len(t.get(key, [])) == 1:
            for col, a, b in zip(KINDS[key[0]].column_names, s[key][0], t[key][0]):
                if _text(a) != _text(b):
                    expected.append(key + (col, _text(a), _text(b)))
    assert bag(got) == bag(expected)


def test_resource_history(spark, world):
    got = _rows(drift.run_resource_history_merge(spark, world.data_dir))
    versions = defaultdict(list)
    for ws, cap, kind, name, vals in _named(world, with_listed_path=True):
        if name is not None:
            versions[(ws, kind, name, cap)].append(vals)
    from snapshot_audit.plans.kinds import KINDS

    def as_json(kind, vals):
        cols = (["listed_path"] if kind == "objects" else []) + KINDS[kind].column_names
        return json.dumps(dict(zip(cols, vals)), ensure_ascii=False, separators=(",", ":"))

    caps_of = defaultdict(list)
    for ws, cap in world.captures:
        caps_of[ws].append(cap)
    expected = []
    names = {(k[0], k[1], k[2]) for k in versions}
    for ws, kind, name in names:
        caps = sorted(caps_of[ws])
        run_start, run_ver = None, None
        for i, cap in enumerate(caps + [None]):
            vals = versions.get((ws, kind, name, cap)) if cap is not None else None
            ver = None if vals is None else "[" + ",".join(sorted(as_json(kind, v) for v in vals)) + "]"
            if run_ver is not None and ver != run_ver:
                expected.append((ws, kind, name, run_start, cap, run_ver))
                run_ver = None
            if ver is not None and run_ver is None:
                run_start, run_ver = cap, ver
    got_cmp = [(g[0], g[1], g[2], g[3], g[4], json.loads(g[5])) for g in got]
    exp_cmp = [(e[0], e[1], e[2], e[3], e[4], json.loads(e[5])) for e in expected]
    def key(r):
        return json.dumps(r, default=str, sort_keys=True)

    assert sorted(map(key, got_cmp)) == sorted(map(key, exp_cmp))


def test_effective_group_members(spark, world):
    recs_u = brute.records(world.eff, "users")
    recs_g = [r for r in brute.records(world.eff, "groups") if brute.failure("groups", r[4]) is None]
    got = _rows(identity.run_effective_group_members(spark, world.data_dir))
    expected = []
    for cap in world.captures:
        uid = defaultdict(set)
        for ws, c, _lp, _pid, rec in recs_u:
            if (ws, c) == cap and isinstance(rec, dict) and rec.get("id") is not None and isinstance(
                    rec.get("userName"), str):
                uid[str(rec["id"])].add(rec["userName"])
        gid = defaultdict(set)
        for ws, c, _lp, _pid, rec in recs_g:
            if (ws, c) == cap and rec.get("id") is not None and isinstance(rec.get("displayName"), str):
                gid[str(rec["id"])].add(rec["displayName"])
        users_of, groups_of = defaultdict(set), defaultdict(set)
        for ws, c, _lp, _pid, rec in recs_g:
            if (ws, c) != cap or rec.get("displayName") is None:
                continue
            for m in rec.get("members") or []:
                ref = m.get("$ref") if isinstance(m, dict) else None
                if not isinstance(ref, str) or "/" not in ref:
                    continue
                k, i = ref.split("/", 1)
                if k == "Users":
                    users_of[rec["displayName"]] |= uid.get(i, set())
                elif k == "Groups":
                    groups_of[rec["displayName"]] |= gid.get(i, set())
        for g in set(users_of) | set(groups_of):
            depth = {g: 0}
            frontier = [g]
            while frontier:
                nxt = []
                for h in frontier:
                    for k in groups_of.get(h, ()):
                        if k not in depth:
                            depth[k] = depth[h] + 1
                            nxt.append(k)
                frontier = nxt
            best = {}
            for h, d in depth.items():
                for u in users_of.get(h, ()):
                    best[u] = min(best.get(u, 10**9), d + 1)
            expected.extend(cap + (g, u, d) for u, d in best.items())
    assert bag(got) == bag(expected)


def test_duplicate_records(spark, world):
    got = _rows(quality.run_duplicate_records(spark, world.data_dir))
    occ = defaultdict(list)
    for kind in brute.RULES:
        for k, v in world.eff.items():
            if k[2] != kind or v is None:
                continue
            arr = v[1].get(brute.ENVELOPE.get(kind, kind))
            if isinstance(arr, list):
                for rec in arr:
                    occ[(k[0], k[1], kind, k[3], json.dumps(rec, sort_keys=True))].append(k[4])
    expected = [(k, len(v), len(set(v))) for k, v in occ.items() if len(v) > 1]
    got_cmp = [((g[0], g[1], g[2], g[3], json.dumps(json.loads(g[4]), sort_keys=True)), g[5], g[6]) for g in got]
    assert bag(got_cmp) == bag(expected)


def test_migration_progress(spark, world):
    got = {(naive(r["captured_at"]), r["check_name"]): (r["missing_rows"], r["failed_pages"])
           for r in reconcile.run_migration_progress(spark, world.data_dir).collect()}
    targets = [c for c in world.captures if c[0] == world.tgt[0]]
    for tcap in targets:
        for kind in ["secret_scopes", "instance_pools", "clusters", "jobs", "users"]:
            s = [r[2:] for r in brute.normalized_rows(world.eff, kind) if (r[0], r[1]) == world.src]
            t = [r[2:] for r in brute.normalized_rows(world.eff, kind) if (r[0], r[1]) == tcap]
            failed = sum(1 for k, v in world.eff.items() if k[2] == kind and (k[0], k[1]) == tcap and v is None)
            assert got[(tcap[1], kind)] == (sum((Counter(s) - Counter(t)).values()), failed)
        s = [r[3:] for r in world.home_files(world.src)]
        t = [r[3:] for r in world.home_files(tcap)]
        assert got[(tcap[1], "user_notebooks")][0] == sum((Counter(s) - Counter(t)).values())


def test_paging_consistency(spark, world):
    got = {tuple(r[:3]): tuple(r[3:]) for r in _rows(quality.run_paging_consistency(spark, world.data_dir))}
    groups = defaultdict(list)
    for k, v in world.eff.items():
        if k[2] in ("users", "groups", "jobs"):
            groups[(k[0], k[1], k[2])].append((k[4], v))
    for key, pgs in groups.items():
        kind = key[2]
        totals = [v[1].get("totalResults") for _, v in pgs if v is not None]
        ints = [t for t in totals if isinstance(t, int) and not isinstance(t, bool)]
        declared = None if kind == "jobs" or not ints else max(ints)
        recs = [json.dumps(r, sort_keys=True) for _, v in pgs if v is not None
                for r in (v[1].get(brute.ENVELOPE.get(kind, kind)) or [])]
        last = max(pgs, key=lambda p: p[0])[1]
        if last is None:
            ended = False
        elif kind == "jobs":
            ended = last[1].get("has_more") is False
        else:
            d = last[1]
            vals = [d.get("startIndex"), d.get("itemsPerPage"), d.get("totalResults")]
            ended = all(isinstance(x, int) and not isinstance(x, bool) for x in vals) and (
                vals[0] + vals[1] - 1 >= vals[2])
        failed = sum(1 for _, v in pgs if v is None)
        assert got[key] == (declared, len(recs), len(set(recs)), ended, failed), key
