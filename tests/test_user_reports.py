"""Level shifts and churn against plain versions over made-up users."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from pulseboard.operators.churn import survival_by_tier
from pulseboard.operators.lifestyle import lifestyle_risk
from pulseboard.operators.shifts import level_shifts
from pulseboard.plans import users

FIRST = dt.date(2026, 1, 1)


def test_level_shifts_equal_every_cut_tried(spark):
    rng = random.Random(4)
    made, expected = [], {}
    for user in range(60):
        n, step = rng.choice([5, 13, 14, 15, 40, 90]), rng.randrange(90)
        level = (10, 10) if user % 6 == 0 else (rng.randrange(100), rng.randrange(1400))
        noise = 0 if user % 6 == 0 else rng.choice([0, 1, 50])
        days = sorted(rng.sample(range(150), n))
        values = [level[k > step] + rng.randint(-noise, noise) for k in range(n)]
        made += [(user, FIRST + dt.timedelta(d), v) for d, v in zip(days, values)] + [(user, FIRST + dt.timedelta(200), None)]
        if n < 14:
            continue
        apart = lambda part: sum((v - Fraction(sum(part), len(part))) ** 2 for v in part)
        cost, cut = min((apart(values[:k]) + apart(values[k:]), k) for k in range(7, n - 6))
        whole = apart(values)
        expected[user] = (FIRST + dt.timedelta(days[cut]), cut, n - cut, sum(values[:cut]) / cut, sum(values[cut:]) / (n - cut), float(1 - cost / whole) if whole else None)
    rng.shuffle(made)
    got = {r.user_id: tuple(r)[1:] for r in level_shifts(spark.createDataFrame(made, "user_id long, activity_date date, daily_active_minutes long")).collect()}
    assert got.keys() == expected.keys()
    for user, row in expected.items():
        assert got[user][:3] == row[:3] and got[user][3:5] == pytest.approx(row[3:5]), user
        assert got[user][5] == (None if row[5] is None else pytest.approx(row[5], abs=1e-12)), user


def test_survival_equals_a_count_week_by_week(spark):
    rng = random.Random(6)
    tiers = {user: [rng.choice(["High", "Medium", "Low"]) for _ in range(rng.randint(1, 3))] for user in range(200)}
    active = {user: sorted(rng.choices(range(rng.choice([1, 30, 170])), k=rng.randint(1, 9))) for user in tiers}
    lines = [(u, FIRST + dt.timedelta(d)) for u, days in active.items() for d in days] + [(None, FIRST + dt.timedelta(180))]
    seg = spark.createDataFrame([(u, t) for u, ts in tiers.items() for t in ts], "user_id long, addiction_risk_level string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in survival_by_tier(spark.createDataFrame(lines, "user_id long, activity_date date"), seg).collect()}
    expected = {}
    for tier in ("High", "Medium", "Low"):
        mine = [u for u, ts in tiers.items() if min(ts, key=["High", "Medium", "Low"].index) == tier]
        life = {u: (active[u][-1] - active[u][0]) // 7 for u in mine}
        share = 1.0
        for week in range(max(life.values()) + 1):
            at_risk = sum(w >= week for w in life.values())
            lost = sum(life[u] == week and active[u][-1] < 180 - 28 for u in mine)
            share *= 1 - lost / at_risk
            expected[tier, week] = (at_risk, lost, pytest.approx(share))
    assert got == expected


def test_lifestyle_risk_equals_a_count_per_value(spark):
    rng = random.Random(9)
    people = [(rng.choice([15, 30, 70, None]), rng.choice(["F", "M", "", None]), rng.random() < 0.3, rng.choice([True, False, None]),
               rng.choice(["City", "", None]), rng.choice([None, 20.0, 20.0, rng.randint(15, 40) / 1.0])) for _ in range(400)]
    table = spark.createDataFrame(people, "age int, gender string, high boolean, smoking boolean, urban_rural string, body_mass_index double")
    got = {(r.factor, r.value): tuple(r)[2:] for r in lifestyle_risk(table, ["smoking", "urban_rural"], ["body_mass_index"]).collect()}
    share = {}
    for p in people:
        peers = [q[2] for q in people if q[:2] == p[:2]]  # each made-up age is a band of its own
        share[p[:2]] = sum(peers) / len(peers)
    known = [p[5] for p in people if p[5] is not None]
    fifth = lambda v: None if v is None else str(1 + 5 * sum(k < v for k in known) // len(known))
    expected = {}
    for factor, value in (("smoking", lambda p: None if p[3] is None else str(p[3]).lower()), ("urban_rural", lambda p: p[4]), ("body_mass_index", lambda p: fifth(p[5]))):
        for v in {value(p) for p in people}:
            mine = [p for p in people if value(p) == v]
            high, due = sum(p[2] for p in mine), sum(share[p[:2]] for p in mine)
            expected[factor, v] = (len(mine), high, pytest.approx(due), pytest.approx(high / due))
    assert got == expected


def test_jobs_on_odd_rows(spark, data_root):
    factors = users.lifestyle_risk_factors(spark, data_root + "/odd").groupBy("factor").agg({"users": "sum", "high_users": "sum", "expected_high": "sum"}).collect()
    assert len(factors) == 13 and len({(r["sum(users)"], r["sum(high_users)"]) for r in factors}) == 1
    assert all(r["sum(expected_high)"] == pytest.approx(r["sum(high_users)"]) for r in factors)
    shifts = users.usage_level_shifts(spark, data_root + "/odd").collect()
    assert len({r.user_id for r in shifts}) == len(shifts) and all(r.clarity is None or 0 <= r.clarity <= 1 for r in shifts)
    churn = users.churn_by_risk_tier(spark, data_root + "/odd").orderBy("addiction_risk_level", "week").collect()
    for a, b in zip(churn, churn[1:]):
        assert a[0] != b[0] or (b.week == a.week + 1 and b.at_risk <= a.at_risk and b.still_active <= a.still_active)
