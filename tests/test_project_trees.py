"""Issue counts over project trees with cycles and missing parents, against walking every parent chain."""

import random

from ledgerline.operators.hierarchy import cycle_members
from ledgerline.plans import tracker_export
from ledgerline.sources import schemas


def _chain(parents, node):
    """The node and all that its parent links lead to."""
    seen = []
    while node in parents and node not in seen:
        seen.append(node)
        node = parents[node]
    return seen


def _made_up_parents():
    chance = random.Random(11)
    parents = {i: chance.choice([None, 999, *range(1, 61)]) for i in range(1, 61)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 102, 104: 103, 105: 105, 106: None}
    return parents | {i: i - 1 for i in range(107, 130)}


def test_cycle_members_are_told_from_what_hangs_below(spark):
    parents = _made_up_parents()
    nodes = spark.createDataFrame(list(parents.items()), "id long, parent long")
    on_cycle = {n: min(c) for n in parents if parents[(c := _chain(parents, n))[-1]] == n}
    assert on_cycle and len(on_cycle) < len(parents)
    assert {r.id: r.cycle_id for r in cycle_members(nodes, "id", "parent").collect()} == on_cycle


def test_project_counts_equal_walking_every_chain(spark):
    parents = _made_up_parents()
    projects = spark.createDataFrame([(n, f"p{n}", (p,) if p is not None else None) for n, p in parents.items()],
                                     "id long, identifier string, parent struct<id:long>")
    chance = random.Random(12)
    issues = [{"id": i, "fetch_seq": 1, "project": {"id": chance.choice([*parents, 5000])},
               "closed_on": chance.choice([None, "2024-01-01T00:00:00Z"])} for i in range(400)]
    want = {n: [0, 0, 0] for n in parents}
    for issue in issues:
        project, is_open = issue["project"]["id"], issue["closed_on"] is None
        if project in parents:
            want[project][0] += 1
        for above in _chain(parents, project):
            want[above][1] += 1
            want[above][2] += is_open
    found = tracker_export.project_rollup_issue_counts(projects, spark.createDataFrame(issues, schemas.TRACKER_ISSUES)).collect()
    assert {r.project_id: [r.own_issues, r.subtree_issues, r.subtree_open] for r in found} == want
    for r in found:
        chain = _chain(parents, r.project_id)
        assert r.level == (len(chain) if parents[chain[-1]] is None else None)
