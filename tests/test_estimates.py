"""Approximate and learned jobs meet their stated accuracy."""

from __future__ import annotations

import math
from tableguard.operators import approvals as A
from tableguard.sources.tables import read_table


def test_latency_quantiles_are_ranked_values(spark, sf_dir):
    ap = read_table(spark, sf_dir, "approvals")
    got = {r.approver: r for r in A.approval_latency(ap).collect()}
    lat = {}
    for r in ap.where("decided_at IS NOT NULL AND approver IS NOT NULL").collect():
        lat.setdefault(r.approver.strip(), []).append((r.decided_at - r.requested_at).total_seconds() / 60)
    assert set(got) == set(lat)
    for name, values in lat.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.n_decisions == n and math.isclose(row.max_minutes, values[-1], rel_tol=1e-9)
        for q, v in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            exact_rank = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ok = [values[k - 1] for k in range(max(1, exact_rank - tol), min(n, exact_rank + tol) + 1)]
            assert any(math.isclose(v, x, rel_tol=1e-6) for x in ok), (name, q)
