"""Generate a small assessment dataset with frequent ties, nulls, duplicates and boundary values.

All data, including names and malformed text, is synthetic. The tables satisfy only the constraints guaranteed by the
real feeds: IDs and timestamps are non-null, and rows with the same ID and timestamp are exact duplicates.
"""

import datetime
import random

from chalkline import rules
from tests.support import (
    enrollment_change,
    correction,
    day,
    parse_timestamp,
    result,
    school,
    student,
)

FIRST_NAMES = [
    "ana",
    "ANNA",
    "Hana",
    " ana ",
    "jo ann",
    "d'ORVA-lek ÉMO",
    "e\u0301mo",
    "Юля",
    'Bo "B"',
    "",
    None,
]
LAST_NAMES = [
    "kim",
    "KIMM",
    "Kin",
    "lo, jr",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "},{",
    "x" * 300,
    " ",
    None,
]

SCHOOLS = [
    school("A"),
    school("B", school_name="School A"),
    school("C", district_id="E", school_level="Elementary"),
    school("D", district_id="F", district_name='South, "Old"', school_level="middle"),
    school(
        "E", school_name=None, district_id=None, district_name=None, school_level=None
    ),
    school("unused", district_name=""),
]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.12):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def school_id(self):
        return self.mostly("AAABCDE", ["a", "gone", "", None], 0.06)

    def state(self):
        flags = {
            flag: self.mostly([False, False, True], [None])
            for flag in rules.SUPPORT_FLAGS
        }
        return (
            dict(
                school_id=self.school_id(),
                grade_level=self.mostly([0, 3, 3, 8], [-1, 9, None]),
            )
            | flags
        )

    def moments(self, count):
        """Sample distinct timestamps from a small pool, including day and run boundaries, so that rows often tie."""
        dates = [
            "2024-10-01",
            "2025-01-01",
            "2025-01-25",
            "2025-02-01",
            "2025-05-20",
            "2025-05-27",
            "2025-06-19",
        ]
        boundaries = [
            parse_timestamp(date_str) - datetime.timedelta(microseconds=offset)
            for date_str in dates
            for offset in (0, 1)
        ]
        return self.sample(boundaries, count)

    def outcome(self):
        threshold_gap_scores = [100.2, 130.2, 110.2, 95.2, 95.1, 150.0, 360.0]
        return dict(
            scaled_score=self.mostly(
                threshold_gap_scores, [0.0, 1500.0, -0.1, 1500.1, None]
            ),
            percentile_rank=self.mostly(
                [1, 9, 10, 24, 25, 39, 40, 99], [0, -1, 100, None]
            ),
            benchmark_category=self.mostly(
                rules.CATEGORIES, ["intervention", "On Watch ", "", None]
            ),
        )


def _generate_deliveries(rng, student_ids, school_year):
    rows = []
    for student_id in student_ids:
        default_school_id = rng.school_id()
        subject_windows = [
            (subject, window)
            for subject in rules.CORE_SUBJECTS
            for window in rules.MAIN_WINDOWS
        ]
        for subject_id, window_id in rng.sample(subject_windows, 5) + rng.choices(
            subject_windows, k=2
        ):
            result_id = f"{school_year}/{len(rows)}"
            for loaded_at in rng.moments(rng.mostly([1], [2, 3])):
                load_lag = datetime.timedelta(
                    rng.choice([-0.1, 0, 0.5, 7, 7.1, 8, 120, 900])
                )
                values = dict(
                    result_id=result_id,
                    subject_id=rng.mostly([subject_id], ["rdg", "", None], 0.04),
                    school_year=rng.mostly(
                        [school_year], ["2023-2024", "2024-25", "", None], 0.04
                    ),
                    test_school_id=rng.mostly([default_school_id], [rng.school_id()]),
                    tested_at=rng.mostly([loaded_at - load_lag], [None]),
                    loaded_at=loaded_at,
                )
                raw_window_id = rng.mostly(
                    [window_id], ["W4", "W9", "w3", "W1 ", "", None], 0.06
                )
                rows.append(
                    result(student_id, raw_window_id, **values, **rng.outcome())
                )
    return rows


def generate_edge_case_tables(seed=7):
    rng = _RandomDataGenerator(seed)
    student_ids = [f"S{i}" for i in range(240)] + ["", "s1", "S1 ", "Š", "😀"]
    students = [
        student(
            student_id,
            first_name=rng.choice(FIRST_NAMES),
            last_name=rng.choice(LAST_NAMES),
            gender=rng.mostly("Ff", ["x", "", None]),
            birth_date=rng.mostly(
                [day("2015-01-01"), day("2016-02-29"), day("2017-03-03")], [None]
            ),
            state_ref=rng.mostly([f"Z{rng.randrange(900)}"], ["", None], 0.4),
            updated_at=updated_at,
            **rng.state(),
        )
        for student_id in student_ids
        for updated_at in rng.moments(rng.mostly([1], [2, 3]))
    ]
    tested_ids = [
        *student_ids[5:],
        "S7",
        "S7",
        "S7",
        "UNMATCHED",
        "UNMATCHED",
        None,
        None,
    ]
    results = _generate_deliveries(rng, tested_ids, "2024-2025")
    history = _generate_deliveries(
        rng, tested_ids[:150], "2023-2024"
    ) + _generate_deliveries(rng, tested_ids[:90], "2022-2023")
    results += [row | rng.outcome() for row in rng.sample(history, 60)]

    corrected_ids = [row["result_id"] for row in rng.sample(results, 60)] + [
        "never delivered"
    ]
    corrections = []
    for result_id in rng.choices(corrected_ids, k=150):
        operation = rng.choice(["upsert", "upsert", "void", "Void"])
        values = {} if operation == "void" else rng.choice(results)
        issued_at, received_at = rng.moments(2)
        corrections.append(
            values
            | correction(result_id, str(issued_at), operation, received_at=received_at)
        )

    effective_dates = [
        "2023-08-28",
        "2024-08-31",
        "2024-09-01",
        "2024-09-24",
        "2024-09-25",
        "2025-01-22",
        "2025-06-30",
    ]
    changes = []
    for student_id in student_ids[:-8]:
        states = [rng.state(), rng.state(), dict(school_id=None, grade_level=None)]
        for effective_date in rng.choices(effective_dates, k=rng.randint(1, 7)):
            operation = rng.mostly(["enroll", "update", "Withdraw"], ["withdraw"], 0.2)
            changes.append(
                enrollment_change(
                    student_id,
                    effective_date,
                    operation,
                    **rng.mostly(states[:2], states),
                )
            )
            changes[-1]["received_at"] = rng.moments(1)[0]

    grants = [
        dict(
            grant_id=grant_id,
            staff_id=rng.randrange(15),
            staff_role=rng.choice(
                ["teacher", "principal", "district_admin", "analyst", "Teacher"]
            ),
            district_id=rng.choice(["D", "E", "A", None]),
            school_id=rng.school_id(),
            grade_level=rng.choice([0, 3, None]),
            valid_from=day(rng.choice(["2024-08-01", "2025-06-01", "2025-06-02"])),
            valid_to=rng.choice([None, day("2025-06-01"), day("2025-06-02")]),
        )
        for grant_id in range(90)
    ]
    return dict(
        schools=SCHOOLS,
        students=rng.with_copies(students),
        assessment_results=rng.with_copies(results),
        assessment_history=rng.with_copies(history),
        result_corrections=rng.with_copies(corrections),
        enrollment_changes=rng.with_copies(changes),
        staff_grants=grants,
        extract_files=_generate_uploads(rng),
    )


def _generate_uploads(rng):
    column_names = [
        "Result ID",
        "student_id",
        "SS",
        '"PR, %"',
        "scaled_score",
        " window_id ",
        "Notes",
        "",
        '"open',
    ]
    common_values = [
        "R1",
        " S2 ",
        '"3"',
        "47.5",
        "-47.5",
        "2.4999999999999999999",
        "00000001",
        '" 12 "',
        "0",
    ]
    edge_cases = [
        "",
        " ",
        '""',
        '"a,""b"""',
        'a"b',
        '"a" ',
        '"open',
        "123456789",
        "1.",
        "N/A",
        "٣",
        "\t5",
        "a\rb",
    ]
    bodies = [None, "", "\ufeff", "\n\r\n", " ", "\r", "result_id,student_id\nR,S\r"]
    for _ in range(80):
        columns = rng.sample(column_names[:4], 4) + rng.sample(
            column_names, rng.choice([0, 0, 1, 2])
        )
        header = ",".join(columns[rng.mostly([0], [1]) :])
        lines = [""] * rng.choice([0, 0, 2]) + [header]
        for _ in range(rng.randrange(12)):
            line = ",".join(
                rng.mostly(common_values, edge_cases)
                for _ in columns[rng.mostly([0], [1]) :]
            )
            lines.append(rng.mostly([line], ["", header, line + ","]))
        bodies.append(
            rng.choice(["", "\ufeff"])
            + rng.choice(["\n", "\r\n"]).join(lines)
            + rng.choice(["", "\n"])
        )
    return [
        dict(
            file_id=file_id,
            file_name="results.csv",
            school_id=rng.choice("ABC"),
            declared_rows=rng.choice([None, *range(10)]),
            received_at=rng.moments(1)[0],
            body=body,
        )
        for file_id, body in enumerate(rng.with_copies(bodies))
    ]
