"""Bins merged until the default rate moves in one direction along each numeric feature.

This works on a fitted WoE table (features x bins), not on rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from binscore import schema as S
from binscore.operators.woe import EPSILON, WoeFit


def pooled_bins(bins: Sequence[dict], rising: bool) -> list[list[dict]]:
    """Neighbouring ``bins`` joined as the least-squares monotone fit to their default rates does.

    Rates count with the bins' ``n``; bins that the fit gives equal rates are one.
    """
    pools: list[tuple[int, int, list[dict]]] = []
    for b in bins:
        n, bad, members = b["n"], b["bad"], [b]
        while pools:
            before_n, before_bad, before = pools[-1]
            # The difference of two rates times both counts: exact in integers.
            step = bad * before_n - before_bad * n
            if step > 0 if rising else step < 0:
                break
            pools.pop()
            n, bad, members = n + before_n, bad + before_bad, before + members
        pools.append((n, bad, members))
    return [members for _, _, members in pools]


def _weighed(feature: str, groups: list[tuple[str, list[dict]]], epsilon: float) -> list[dict]:
    """Bins of one feature with their smoothed WoE and share of the Information Value."""
    sums = [(sum(b["n"] for b in members), sum(b["bad"] for b in members)) for _, members in groups]
    total_bad = sum(bad for _, bad in sums) + epsilon * len(sums)
    total_good = sum(n - bad for n, bad in sums) + epsilon * len(sums)
    rows = []
    for (name, members), (n, bad) in zip(groups, sums):
        good_share, bad_share = (n - bad + epsilon) / total_good, (bad + epsilon) / total_bad
        woe = math.log(good_share / bad_share)
        rows.append(
            {
                "feature": feature, "bin": name, "lower": members[0]["lower"], "upper": members[-1]["upper"],
                "n": n, "bad": bad, "good": n - bad, "woe": woe, "iv_contrib": (good_share - bad_share) * woe,
            }
        )
    return rows


def merge_monotone(fit: WoeFit, epsilon: float = EPSILON) -> WoeFit:
    """``fit`` with the numeric bins merged until default rates only rise or only fall.

    Of both directions, that with the higher Information Value wins, on a tie the rising one.
    'Missing' stays a bin of its own; categorical features stay as they are. A value in a
    starting bin that no fitted row had counts to the merged bin above it.
    """
    cuts, rows = {}, []
    for feature in fit.cuts:
        own = [r for r in fit.rows if r["feature"] == feature]
        missing = [(S.MISSING_LABEL, [r]) for r in own if r["bin"] == S.MISSING_LABEL]
        observed = sorted((r for r in own if r["bin"] != S.MISSING_LABEL), key=lambda r: int(r["bin"]))
        tried = []
        for rising in (True, False):
            named = [(str(i), members) for i, members in enumerate(pooled_bins(observed, rising))]
            tried.append(_weighed(feature, named + missing, epsilon))
        up, down = (math.fsum(r["iv_contrib"] for r in bins) for bins in tried)
        # Sums that differ by rounding only are a tie.
        best = tried[1] if down > up and not math.isclose(up, down, rel_tol=1e-12) else tried[0]
        cuts[feature] = [r["upper"] for r in best if r["bin"] != S.MISSING_LABEL][:-1]
        rows += best
    rows += [r for r in fit.rows if r["feature"] not in fit.cuts]
    return WoeFit(cuts, list(fit.categorical), rows)
