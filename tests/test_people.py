"""Registrations grouped by birth date and nearly equal names, against comparing all pairs."""

from __future__ import annotations

import random

from strata.plans import people

REGISTRATIONS = "registration string, cst_key string, cst_firstname string, cst_lastname string"
BIRTHS = "cid string, bdate date"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(registrations, births) -> dict[str, str]:
    """Smallest registration reachable from each one that has a match."""
    born = {key: {b for k, b in births if key and k == key and b} for _, key, _, _ in registrations}
    usable = [(r, born[key], f"{f} {n}".lower()) for r, key, f, n in registrations if f and n]
    reach = {r: {r} for r, _, _ in usable}
    for r, days, name in usable:
        for s, other_days, other in usable:
            if days & other_days and one_edit_apart(name, other):
                both = reach[r] | reach[s]
                for x in both:
                    reach[x] = both
    return {r: min(near, key=str.encode) for r, near in reach.items() if len(near) > 1}


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up people with short names of few letters, so that edits of every kind occur."""
    rng = random.Random(3)
    def word() -> str:
        return "".join(rng.choice("abAé") for _ in range(rng.randrange(1, 5)))

    days = [f"1980-01-{d:02}" for d in range(1, 9)]
    registrations = [(f"R{i}", f"K{i % 230}", word(), word()) for i in range(260)]
    registrations += [(f"S{i}", f"K{i}", "Ann", "Lee") for i in range(40)]
    registrations += [("N1", "K1", None, "b"), ("N2", "K1", "a", ""), ("N3", None, "a", "b"), ("N4", "none", "a", "b")]
    births = [(f"K{i}", rng.choice(days)) for i in range(230)] + [(f"K{i}", rng.choice([*days, None])) for i in range(60)]
    births += [births[0], (None, days[0])]
    got = people.repeated_registrations(
        spark.createDataFrame(registrations, REGISTRATIONS),
        spark.createDataFrame(births, "cid string, bdate string").selectExpr("cid", "CAST(bdate AS date) AS bdate"),
    ).collect()
    want = groups(registrations, births)
    assert len(got) == len(want) > 100 and len(set(want.values())) > 10
    assert {r.registration: r.person for r in got} == want


def test_no_registrations(spark):
    none = people.repeated_registrations(spark.createDataFrame([], REGISTRATIONS), spark.createDataFrame([], BIRTHS))
    assert none.columns == ["registration", "person"] and none.count() == 0
