"""Listing queries against a plain-Python brute force over the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from compare import bag
from snapshot_audit.plans import listings, quality, reconcile
from snapshot_audit.plans.captures import resolve_sides
from snapshot_audit.sources import read_listing_pages

KINDS = ["users", "groups", "secret_scopes", "instance_pools", "clusters", "jobs", "objects"]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    pages = brute.load(data_dir, "listing_pages")
    return data_dir, pages, brute.effective(pages)


@pytest.mark.parametrize("kind", KINDS)
def test_scan_listing_record_counts(spark, case, kind):
    data_dir, _, eff = case
    got = listings.run_scan_listing(spark, data_dir, kind).count()
    assert got == len(brute.records(eff, kind))


@pytest.mark.parametrize("kind", KINDS)
def test_normalize_matches_brute_force(spark, case, kind):
    data_dir, _, eff = case
    df = listings.normalize_kind(read_listing_pages(spark, data_dir), kind)
    expected = brute.normalized_rows(eff, kind, with_path=(kind == "objects"))
    assert bag(tuple(r) for r in df.collect()) == bag(expected)


def test_quarantine_matches_brute_force(spark, case):
    data_dir, _, eff = case
    got = Counter(
        (r["kind"], r["page_id"], r["field"], r["reason"])
        for r in quality.run_quarantined_records(spark, data_dir).collect()
    )
    expected = Counter()
    for kind in KINDS:
        for _ws, _cap, _lp, pid, rec in brute.records(eff, kind):
            f = brute.failure(kind, rec)
            if f is not None:
                expected[(kind, pid) + f] += 1
    assert got == expected


def _side_rows(eff, kind, cap):
    return [r[2:] for r in brute.normalized_rows(eff, kind) if (r[0], r[1]) == cap]


def test_bag_checks_match_brute_force(spark, odd_dir):
    pages = brute.load(odd_dir, "listing_pages")
    eff = brute.effective(pages)
    src, tgt = resolve_sides(read_listing_pages(spark, odd_dir))
    s = (src.workspace, src.captured_at.replace(tzinfo=None))
    t = (tgt.workspace, tgt.captured_at.replace(tzinfo=None))
    eff_naive = {(k[0], k[1].replace(tzinfo=None)) + k[2:]: v for k, v in eff.items()}
    verdicts = {r["check_name"]: r for r in reconcile.run_validate_migration(spark, odd_dir).collect()}
    for kind in ["secret_scopes", "instance_pools", "clusters", "jobs", "users"]:
        read = [k for k in eff_naive if k[2] == kind and (k[0], k[1]) in (s, t)]
        failed = any(eff_naive[k] is None for k in read)
        missing = sum(brute.bag_minus(_side_rows(eff_naive, kind, s), _side_rows(eff_naive, kind, t)).values())
        v = verdicts[kind]
        if failed:
            assert v["verdict"] == "error" and v["missing_rows"] is None
        else:
            assert v["missing_rows"] == missing
            assert v["verdict"] == ("match" if missing == 0 else "mismatch")
    groups_src = [r[0] for r in _side_rows(eff_naive, "groups", s)]
    groups_tgt = set(r[0] for r in _side_rows(eff_naive, "groups", t))
    missing_groups = sum(1 for g in groups_src if g not in groups_tgt)
    if verdicts["groups"]["verdict"] != "error":
        assert verdicts["groups"]["missing_rows"] == missing_groups


def test_effective_fetch_counts(spark, case):
    data_dir, pages, eff = case
    rows = quality.run_listing_quality_report(spark, data_dir).collect()
    assert sum(r["pages"] for r in rows) == len(eff)
    assert sum(r["failed_pages"] for r in rows) == sum(1 for v in eff.values() if v is None)
    assert sum(r["fetches"] for r in rows) == len(pages)
