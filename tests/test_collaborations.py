from collections import defaultdict

import numpy as np
import pytest

from hitparade import jobs
from hitparade.plans import analytics_sql
from tests.rows import assert_same


def test_collaborations_match_expected_sql(spark, duck, small_dir):
    assert_same(jobs.artist_collaborations(spark, small_dir), duck, analytics_sql.ARTIST_COLLABORATIONS)


def test_trios_match_expected_sql(spark, duck, small_dir):
    assert_same(jobs.artist_trios(spark, small_dir), duck, analytics_sql.ARTIST_TRIOS)


def solved_importance(artists, pairs):
    """The importances from the equations themselves, as one dense system."""
    place = {a: k for k, a in enumerate(artists)}
    songs = np.zeros((len(artists), len(artists)))
    for a, b, n in pairs:
        songs[place[a], place[b]] = songs[place[b], place[a]] = n
    total = songs.sum(axis=0)
    passed = np.where(total > 0, songs / np.where(total > 0, total, 1), 1 / len(artists))
    return dict(zip(artists, np.linalg.solve(np.eye(len(artists)) - 0.85 * passed, np.full(len(artists), 0.15 / len(artists)))))


def test_importance_solves_its_equations(spark, duck, small_dir):
    artists = [r[0] for r in duck.execute("SELECT id FROM artists").fetchall()]
    want = solved_importance(artists, duck.execute(analytics_sql.ARTIST_COLLABORATIONS).fetchall())
    got = jobs.artist_importance(spark, small_dir).collect()
    assert {r.artist_id: r.importance for r in got} == pytest.approx(want, rel=1e-4)
    assert [r.position for r in sorted(got, key=lambda r: (-r.importance, r.artist_id))] == list(range(1, len(artists) + 1))


def test_components_match_union_find(spark, duck, small_dir):
    nodes = [r[0] for r in duck.execute("SELECT DISTINCT id FROM artists WHERE id IS NOT NULL").fetchall()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in duck.execute(analytics_sql.ARTIST_COLLABORATIONS).fetchall():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.artist_id: (r.component_id, r.size) for r in jobs.artist_collaboration_components(spark, small_dir).collect()}
    assert got == want
