"""Audiences by taste in genres."""

from __future__ import annotations

import numpy as np

from oracle import duckdb_frame
from tessera.plans import audiences

RATED_SQL = """
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) AS rk FROM ratings)
SELECT user_id, genre_flags FROM l JOIN movies USING (item_id) WHERE rk = 1 AND rating BETWEEN 1 AND 5
"""


def test_raters_are_in_the_nearest_segment(spark, sf001, tmp_path):
    rated = duckdb_frame(sf001, RATED_SQL)
    profiles = {user: np.mean(np.stack(rows["genre_flags"]) == 1, axis=0) for user, rows in rated.groupby("user_id")}
    got = {r.user_id: r.segment for r in audiences.rater_segments(spark, sf001, 8, str(tmp_path / "centres")).collect()}
    assert got.keys() == profiles.keys() and set(got.values()) == set(range(1, 9))
    centres = np.stack([np.mean([profiles[u] for u in got if got[u] == s], axis=0) for s in range(1, 9)])
    saved = sorted(spark.read.parquet(str(tmp_path / "centres")).collect())
    assert np.allclose([row.centre for row in saved], centres) and sum(row.users for row in saved) == len(got)
    away = {u: np.linalg.norm(centres - profiles[u], axis=1) for u in got}
    assert sum(d[got[u] - 1] > d.min() + 1e-6 for u, d in away.items()) <= len(got) / 100


def test_few_different_profiles_are_segments_of_their_own(spark):
    rows = [(user, [float(user % 3), 0.5]) for user in range(30)]
    got = audiences.segments_of(spark.createDataFrame(rows, "user_id BIGINT, profile ARRAY<DOUBLE>"), 8).collect()
    assert len(got) == 30 and {r.segment for r in got} == {1, 2, 3}
    assert len({(r.user_id % 3, r.segment) for r in got}) == 3


def test_every_segment_has_members(spark):
    rows = [(user, [1.0, 0.0]) for user in range(500)] + [(500 + i, [0.0, i / 8]) for i in range(8)]
    got = audiences.segments_of(spark.createDataFrame(rows, "user_id BIGINT, profile ARRAY<DOUBLE>"), 8).collect()
    assert {r.segment for r in got} == set(range(1, 9))
