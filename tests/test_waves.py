"""Outbreak waves against a brute-force grouping of made-up outbreaks."""

from __future__ import annotations

import math
import random
from datetime import date

from sentinela.plans import waves as plan
from sentinela.plans.waves import label_groups, waves

OUTBREAKS, PLACES = "id_municipio string, Mes date, y long", "id_municipio string, lat double, lon double"


def km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in place] for place in (a, b)]
    return 2 * 6371.0088 * math.asin(math.sqrt(
        math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_waves_match_brute_force(spark):
    draw = random.Random(4)
    places = {f"{n:03}": (draw.uniform(-9, -3), draw.uniform(-44, -38)) for n in range(60)}
    places["900"] = places["901"] = (None, None)
    nodes = sorted({(draw.choice(sorted(places)), draw.randrange(24)) for _ in range(110)} | {("900", 3), ("900", 4), ("901", 4)})
    cases = {node: draw.choice([5, 5, 8]) for node in nodes}
    near = lambda a, b: a == b or None not in places[a] + places[b] and km(places[a], places[b]) <= 100
    left, want = set(nodes), []
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            place, month = node = edge.pop()
            group.add(node)
            linked = {other for other in left if abs(other[1] - month) <= 1 and near(place, other[0])}
            left -= linked
            edge += linked
        day = lambda k: date(2020 + k // 12, k % 12 + 1, 1)
        first = min(month for _, month in group)
        origin = min((-cases[node], node[0]) for node in group if node[1] == first)[1]
        reach = max([km(places[origin], places[place]) for place, _ in group if place != origin], default=0.0)
        want.append((day(first), origin, day(max(month for _, month in group)), len({place for place, _ in group}),
                     sum(cases[node] for node in group), round(reach, 6)))
    found = waves(spark.createDataFrame([(place, day(month), y) for (place, month), y in cases.items()], OUTBREAKS),
                  spark.createDataFrame([(place, *at) for place, at in places.items()], PLACES))
    assert len(want) < len(nodes)
    assert sorted((r.first_month, r.origin, r.last_month, r.municipalities, r.cases, round(r.reach_km, 6))
                  for r in found.collect()) == sorted(want)
    assert waves(spark.createDataFrame([], OUTBREAKS), spark.createDataFrame([], PLACES)).count() == 0


def test_long_winding_groups_take_few_steps(spark, monkeypatch):
    draw, steps, materialize = random.Random(7), [], plan.materialize
    monkeypatch.setattr(plan, "materialize", lambda df: steps.append(1) or materialize(df))
    names = [f"{n:04}" for n in range(600)]
    draw.shuffle(names)
    chains = [names[:400], names[400:599], names[599:]]
    pairs = [pair for chain in chains for a, b in zip(chain, chain[1:]) for pair in ((a, b), (b, a))]
    found = label_groups(spark.createDataFrame(pairs + [(name, name) for name in names], "node string, other string"))
    assert sorted(map(tuple, found.collect())) == sorted((name, min(chain)) for chain in chains for name in chain)
    assert len(steps) <= 12
