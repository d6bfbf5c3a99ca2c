"""Similar movies and recommendations."""

import re

import numpy as np
import pytest
from marquee.runs import analytics as runs
from marquee.runs.common import raw_lower
from marquee.session import new_run_dir
from tests.helpers import data_dir, duck

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_recommendations(spark, scale):
    root = data_dir(scale)
    path = new_run_dir(spark, "test-taste")
    rows = runs.run_movie_recommendations(spark, root, path).collect()
    con = duck(root)
    current = {}
    for user, movie, rating, time in con.execute("""
            SELECT userId, movieId, rating, coalesce("timestamp", -1) FROM ratings
            WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating BETWEEN 0.5 AND 5.0""").fetchall():
        mine = current.setdefault(user, {})
        mine[movie] = max(mine.get(movie, (time, rating)), (time, rating))
    held_out = {u: max(mine, key=lambda m: (mine[m][0], m)) for u, mine in current.items() if len(mine) >= 5}
    learned = {m for u, mine in current.items() for m in mine if held_out.get(u) != m}
    assert {r.userid: r.movieid for r in rows if r.kind == "holdout"} == {u: m for u, m in held_out.items() if m in learned}
    error = spark.read.parquet(f"{path}/error").first()
    assert error.model_error <= 1.05 * error.mean_error

    offered = learned & {m for m, in con.execute("SELECT movieId FROM movies").fetchall()}
    seen = {}
    for user, movie in con.execute("SELECT userId, movieId FROM ratings WHERE userId IS NOT NULL").fetchall():
        seen.setdefault(user, set()).add(movie)
    users = {r.userid: r for r in spark.read.parquet(f"{path}/users").collect()}
    movies = {r.movieid: r for r in spark.read.parquet(f"{path}/movies").collect()}
    best = {}
    for r in rows:
        if r.kind == "recommendation":
            best.setdefault(r.userid, {})[r["rank"]] = r
    assert best.keys() == current.keys()
    for user in sorted(best)[::50]:
        mine = users[user]
        predicted = {m: mine.usual + movies[m].usual + sum(a * b for a, b in zip(mine.taste, movies[m].taste))
                     for m in offered - seen[user]}
        found = [best[user][rank] for rank in range(1, len(best[user]) + 1)]
        assert len(found) == min(10, len(predicted))
        assert [r.predicted for r in found] == pytest.approx(sorted(predicted.values(), reverse=True)[:10])
        assert [predicted[r.movieid] for r in found] == pytest.approx([r.predicted for r in found])
