"""Link removal and frequent step sequences against plain Python versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from viewfunnel import schemas
from viewfunnel.operators import paths

from golden import TENANT, ts


def _participants(spark, statuses):
    """Made-up people with ids from 0 and these payment states."""
    rows = [(TENANT, i, ts("2025-01-01"), "N", None, "07", status, *[None] * 7) for i, status in enumerate(statuses)]
    return spark.createDataFrame(rows, schemas.PARTICIPANT)


def _chance_of_paying(walks, without=None):
    """Chance that a walk ends in ``paid``, by following it for many moves."""
    moves = defaultdict(Counter)
    for walk in walks:
        for a, b in zip(walk, walk[1:]):
            moves[a][b] += 1
    at, paid = {"start": 1.0}, 0.0
    for _ in range(3000):
        following = defaultdict(float)
        for state, mass in at.items():
            for target, n in moves[state].items():
                share = mass * n / sum(moves[state].values())
                if target == "paid":
                    paid += share
                elif target != "lost" and target != without:
                    following[target] += share
        at = following
    return paid


def test_removal_effect_matches_followed_walks(spark):
    rng = random.Random(3)
    statuses = [rng.choice(["PAID", "OPEN", "paid", None]) for _ in range(60)]
    rows, walks = [], []
    for person, status in enumerate(statuses):
        links = [rng.choice([None, "", "a", "b", "c"]) for _ in range(rng.randint(1, 6))]
        if status != "PAID":
            links.append("never pays")
        rows += [(len(rows) + i, TENANT, 7, link, person, ts(f"2025-01-0{1 + i // 2}")) for i, link in enumerate(links)]
        walks.append(["start", *[("link", link) for link in links], "paid" if status == "PAID" else "lost"])
    ignored = [(9001, TENANT, 7, "x", 999, ts("2025-01-01")), (9002, TENANT, 7, "x", None, ts("2025-01-01")), (9003, TENANT, None, "x", 1, ts("2025-01-01"))]
    unpaid = [(9004, TENANT, 8, "x", statuses.index("OPEN"), ts("2025-01-01"))]
    views = spark.createDataFrame(rows + rows[:9] + ignored + unpaid, schemas.VIEW)
    found = {r.link: r for r in paths.link_removal_effect(views, _participants(spark, statuses)).collect()}
    whole = _chance_of_paying(walks)
    due = {link: 1 - _chance_of_paying(walks, ("link", link)) / whole for link in (None, "", "a", "b", "c", "never pays")}
    assert {link: r.removal_effect for link, r in found.items()} == pytest.approx(due, abs=1e-9)
    assert found["never pays"].removal_effect == 0 == found["never pays"].credit
    credit = {link: statuses.count("PAID") * effect / sum(due.values()) for link, effect in due.items()}
    assert {link: r.credit for link, r in found.items()} == pytest.approx(credit, abs=1e-6)


def test_removal_effect_of_nothing(spark):
    views = spark.createDataFrame([], schemas.VIEW)
    assert paths.link_removal_effect(views, _participants(spark, ["PAID"])).collect() == []


def test_frequent_paths_match_all_subsequences(spark):
    rng = random.Random(5)
    statuses = ["PAID", "OPEN", None]
    views, steps, contained, payers = [], [], Counter(), Counter()
    for view in range(80):
        person = rng.choice([0, 1, 2, 99, None])
        views.append((view, TENANT, 7, "a", person, ts("2025-01-01")))
        taken = [rng.choice("abc") for _ in range(rng.randint(0, 6))]
        # Steps at the same time follow their ids.
        steps += [(len(steps) + i, TENANT, view, step, ts(f"2025-01-0{1 + i // 3}")) for i, step in enumerate(taken)]
        inside = {c for n in range(2, len(taken) + 1) for c in combinations(taken, n)}
        contained.update(inside)
        payers.update(inside if person == 0 else ())
    odd = [(9001, TENANT, 9999, "a", ts("2025-01-01")), (9002, TENANT, 1, None, ts("2025-01-01")), (9003, TENANT, 1, "a", None)]
    views = spark.createDataFrame(views + views[:20], schemas.VIEW)
    steps = spark.createDataFrame(steps + steps[:20] + odd, schemas.SCHEMAS["view_step"])
    found = paths.frequent_view_paths(views, steps, _participants(spark, statuses)).collect()
    due = {" > ".join(p): (n, payers[p]) for p, n in contained.items() if n >= 10}
    assert {r.path: (r.views, r.paid_views) for r in found} == due
    assert len(found) == len(due) > 10
    assert paths.frequent_view_paths(views, steps.limit(0), _participants(spark, statuses)).collect() == []
