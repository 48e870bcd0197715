"""Posts that share engaged people."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from leadloom.operators import overlap
from leadloom.operators.engagement import engager_overlap


@pytest.mark.parametrize("min_shared", [0, 1, 5])
def test_popular_people_make_no_row_for_each_pair_of_their_posts(spark, monkeypatch, min_shared):
    # Small groups, rows and steps, so that posts are split over all of them.
    for name, value in {"GROUP": 100, "ROW": 4, "STEP": 7}.items():
        monkeypatch.setattr(overlap, name, value)
    draw = random.Random(3)
    # Made-up people: the first ones react to nearly every post.
    people = {p: {i for i in range(60) if draw.random() < 1 / (1 + i / 4)} for p in range(30)}
    people[30], people[31] = set(), {1000}
    rows = [(f"post{p}", f"https://social.test/in/{i}") for p, who in people.items() for i in who]
    engagers = spark.createDataFrame([*rows, *rows[:50], ("post1", None), (None, rows[0][1])], "post_url string, linkedin_url string")
    posts = spark.createDataFrame([*((p, f"post{p}") for p in people), (None, "post2"), (40, None)], "id long, post_url string")
    found = engager_overlap(engagers, posts, min_shared)
    want = []
    for a, b in combinations(people, 2):
        both = len(people[a] & people[b])
        if both >= max(1, min_shared):
            want.append((a, b, both, len(people[a]), len(people[b]), both / len(people[a] | people[b])))
    assert want and sorted(map(tuple, found.collect())) == want
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_engagers_share_nothing(spark):
    engagers = spark.createDataFrame([], "post_url string, linkedin_url string")
    assert engager_overlap(engagers, spark.createDataFrame([(1, "a")], "id long, post_url string")).count() == 0
