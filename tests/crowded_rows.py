"""Random low-cardinality test tables with many ties, duplicates and nulls."""

import random

from kithlens.model import ACCESS_TYPES, MINUTES_PER_DAY, MINUTES_PER_QUARTER
from tests.support import numbered_lines


def generate_dense_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def pick_user_id():
        return pick_or_null(min(rng.randrange(-2, 40), rng.randrange(-2, 40)))

    def make_profile(row_id):
        return (
            row_id,
            pick_or_null("Al", "al"),
            pick_or_null("American", "Welsh", "Welsh "),
            pick_or_null(1, 51),
            pick_or_null("Chess", "Darts"),
        )

    def make_friendship(row_id):
        return (
            row_id,
            pick_user_id(),
            pick_user_id(),
            pick_or_null("230101", "230131", "10229", "991231", "201"),
            pick_or_null("Friend"),
        )

    def make_visit(row_id):
        visitor_id = pick_user_id()
        # Visitors with higher IDs get older visits.
        base_time = rng.choice(
            [
                0,
                7 * MINUTES_PER_DAY,
                MINUTES_PER_QUARTER,
                2 * MINUTES_PER_QUARTER,
                4 * MINUTES_PER_QUARTER,
            ][max(visitor_id or 0, 0) // 8 :]
        )
        return (
            row_id,
            visitor_id,
            pick_user_id(),
            pick_or_null(*ACCESS_TYPES),
            pick_or_null(*[base_time + offset for offset in (-1, 0, 1, 30, 31, 61)]),
        )

    def make_csv_lines(make_row, ids, count):
        rows = [make_row(rng.choice(ids)) for _ in range(count)]
        return numbered_lines(
            pick_or_null(",".join("" if value is None else str(value) for value in row))
            for row in rows
        )

    visits = [make_visit(row_id) for row_id in range(3000)]
    return {
        "profiles": [make_profile(row_id) for row_id in rng.sample(range(-2, 45), 35)],
        "friendships": [make_friendship(row_id) for row_id in range(250)],
        "access_log": visits + rng.choices(visits, k=500),
        "profile_lines": make_csv_lines(make_profile, range(35, 50), 300),
        "friendship_lines": make_csv_lines(make_friendship, range(200, 500), 400),
        "access_lines": make_csv_lines(make_visit, range(2900, 3200), 500),
        "nationality_list": [("Welsh",)],
        "hobby_list": [("Chess", "b"), ("Chess", "B")],
    }
