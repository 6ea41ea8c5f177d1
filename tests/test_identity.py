import datetime
import random
import string

import pytest

from chalkline.identity import queries, sql
from chalkline.sources.tables import read_table
from tests.support import assert_matches_sql, day, parametrize_queries, student


@parametrize_queries(
    {
        queries.near_duplicate_students: sql.NEAR_DUPLICATES,
        queries.student_identity_clusters: sql.RESOLVED_IDENTITIES,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def roster_with_duplicates(n_students, n_duplicates):
    """Generate a synthetic student roster containing near-duplicates.

    About a third of the students have a placeholder birth date, and about a third a placeholder state ID.
    The first ``n_duplicates`` are duplicated with ``+`` appended to ``student_id`` and errors in one or two
    identifying fields.
    """
    rng = random.Random(3)

    def generate_name():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        )

    def add_typo(text):
        index = rng.randrange(len(text))
        return text[:index] + "x" + text[index + 1 :]

    first_names = [generate_name() for _ in range(150)]
    last_names = [generate_name() for _ in range(1500)]
    students = [
        student(
            f"{i:05}",
            first_name=rng.choice(first_names),
            last_name=rng.choice(last_names),
            birth_date=day("2012-01-01")
            + datetime.timedelta(rng.choice([0, 1, 1]) * rng.randrange(3000)),
            state_ref=f"{rng.choice([0, 1, 1]) * rng.randrange(10**9):09}",
        )
        for i in range(n_students)
    ]
    corruptions = [
        lambda row: dict(first_name=add_typo(row["first_name"])),
        lambda row: dict(
            last_name=rng.choice([generate_name(), add_typo(row["last_name"])])
        ),
        lambda row: dict(
            birth_date=rng.choice([None, row["birth_date"] + datetime.timedelta(1)])
        ),
        lambda row: dict(state_ref=rng.choice([None, add_typo(row["state_ref"])])),
    ]
    duplicates = [
        row | dict(student_id=row["student_id"] + "+")
        for row in students[:n_duplicates]
    ]
    for row in duplicates:
        for corrupt in rng.sample(corruptions, rng.choice([1, 1, 2])):
            row |= corrupt(row)
    return students + duplicates
