"""Cell suppression solver for a single report. Runs inside Spark tasks on a bounded number of schools.

A report is a grade-by-subgroup table flattened to a vector of length ``N_CELLS``. The first row is the total over
all grades. The first column covers all students, followed by a member and a non-member column for each subgroup.

An attacker's uncertainty is the null space of the published cells (``moves``): perturbations of the true counts that
leave every published value unchanged. A sensitive value is protected if some perturbation changes it. Bounds can make
perturbations infeasible, because a *boundary* cell (0% or 100% proficient) can change in only one direction. There
must therefore also be a feasible direction that moves all boundary cells away from their bounds at once.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

N_ROWS, N_COLUMNS = 11, 7
N_CELLS = N_ROWS * N_COLUMNS
_EPSILON = 1e-7


class School(NamedTuple):
    """A school report. ``inward`` is 1 for cells that are 0% proficient, -1 for 100% proficient and 0 otherwise."""

    sizes: np.ndarray
    inward: np.ndarray
    is_hidden: np.ndarray


class District(NamedTuple):
    """A district report. ``in_small_cells`` holds each cell's count summed over the schools where it is small."""

    sizes: np.ndarray
    inward: np.ndarray
    in_small_cells: np.ndarray


def _build_design_matrix() -> np.ndarray:
    """Build the matrix that maps per-grade totals and subgroup counts to report cells."""
    columns = np.zeros((N_COLUMNS, 1 + N_COLUMNS // 2))
    columns[0::2, 0], columns[1::2, 1:], columns[2::2, 1:] = (
        1,
        np.eye(N_COLUMNS // 2),
        -np.eye(N_COLUMNS // 2),
    )
    return np.kron(np.vstack([np.ones(N_ROWS - 1), np.eye(N_ROWS - 1)]), columns)


def _null_space(rows: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the null space of ``rows``."""
    eigenvalues, eigenvectors = np.linalg.eigh(rows.T @ rows)
    return eigenvectors[:, eigenvalues < _EPSILON]


def _is_fixed(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows, axis=-1) < _EPSILON


def _is_small(sizes: np.ndarray, min_size: int) -> np.ndarray:
    return (sizes > 0) & (sizes < min_size)


def _is_primary_suppressed(report: School | District, min_size: int) -> np.ndarray:
    return _is_small(report.sizes, min_size) | (report.inward != 0)


def _sensitive_sums(sizes: np.ndarray, min_size: int) -> np.ndarray:
    """Return indicator rows for each small cell, and for each column's sum of small grade cells if it is also small."""
    is_small = _is_small(sizes, min_size)
    column_masks = (
        np.tile(np.eye(N_COLUMNS), N_ROWS)
        * is_small
        * (np.arange(N_CELLS) >= N_COLUMNS)
    )
    return np.vstack(
        [
            np.eye(N_CELLS)[is_small],
            column_masks[_is_small(column_masks @ sizes, min_size)],
        ]
    )


def _boundary_constraints(school: School, moves: np.ndarray) -> np.ndarray:
    return (school.inward[:, None] * moves)[school.inward != 0]


def _find_feasible_direction(
    constraints: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Find a direction that satisfies all boundary constraints, or the closest one if none exists.

    Minimizes the squared hinge loss using Newton's method with a backtracking line search.
    """

    def compute_loss(trial: np.ndarray) -> float:
        return (np.maximum(1 - constraints @ trial, 0) ** 2).sum()

    while not (constraints @ direction > 1e-4).all():
        active = constraints[constraints @ direction < 1]
        step = np.linalg.solve(
            active.T @ active + 1e-8 * np.eye(len(direction)),
            active.T @ (1 - active @ direction),
        )
        trials, target_loss = (
            direction + step / 2**halvings for halvings in range(20)
        ), compute_loss(direction) - 1e-10
        if (
            improved := next(
                (trial for trial in trials if compute_loss(trial) < target_loss), None
            )
        ) is None:
            break
        direction = improved
    return direction


def _complementary_suppression(
    report: School | District,
    moves: np.ndarray,
    sensitive: np.ndarray,
    constraints: np.ndarray,
    min_size: int,
) -> np.ndarray:
    """Greedily publish cells, largest first, and return a mask of only those that would cause a disclosure."""
    is_complement, direction = np.zeros(N_CELLS, bool), np.zeros(moves.shape[1])
    order = np.argsort(-report.sizes, kind="stable")
    for cell in order[~_is_primary_suppressed(report, min_size)[order]]:
        if _is_fixed(moves[cell]):
            continue
        normal = moves[cell] / np.linalg.norm(moves[cell])
        projected = [
            rows - np.multiply.outer(rows @ normal, normal)
            for rows in (moves, sensitive, constraints, direction)
        ]
        is_complement[cell] = (
            _is_fixed(projected[1]).any() or _is_fixed(projected[2]).any()
        )
        if not is_complement[cell]:
            projected[3] = _find_feasible_direction(projected[2], projected[3])
            is_complement[cell] = not (projected[2] @ projected[3] > 1e-4).all()
        if not is_complement[cell]:
            moves, sensitive, constraints, direction = projected
    return is_complement


def _school_null_space(school: School) -> np.ndarray:
    design_matrix = _build_design_matrix()
    return design_matrix @ _null_space(design_matrix[~school.is_hidden])


def suppress_school_report(
    sizes: np.ndarray, inward: np.ndarray, min_size: int
) -> np.ndarray:
    """Return the suppression mask that protects a school report in isolation. Empty cells are assumed to be known."""
    school = School(sizes, inward, sizes > 0)
    moves = _school_null_space(school)
    is_complement = _complementary_suppression(
        school,
        moves,
        _sensitive_sums(sizes, min_size) @ moves,
        _boundary_constraints(school, moves),
        min_size,
    )
    return is_complement | _is_primary_suppressed(school, min_size)


def _joint_bases(
    schools: list[School], slack: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the district and per-school perturbation bases, with each school and ``slack`` varying independently."""
    eigenvalues, eigenvectors = np.linalg.eigh(slack)
    blocks = [
        *map(_school_null_space, schools),
        eigenvectors[:, eigenvalues > _EPSILON],
    ]
    district_basis = np.hstack(blocks)
    block_ids = np.repeat(np.arange(len(blocks)), [block.shape[1] for block in blocks])
    return district_basis, [
        district_basis * (block_ids == i) for i in range(len(schools))
    ]


def _shared_sensitive_cells(
    school: School, district: District, min_size: int
) -> np.ndarray:
    """Flag the school's small cells that are still small when summed with other schools' matching small cells."""
    return _is_small(school.sizes, min_size) & _is_small(
        district.in_small_cells, min_size
    )


def reduce_schools(
    schools: list[School], slack: np.ndarray, district: District, min_size: int
) -> tuple[list[School], np.ndarray]:
    """Return a reduced school list and updated ``slack`` that give the same ``suppress_district_report`` result.

    A school is dropped if the others in this batch protect it regardless of what the district publishes. The span of
    its perturbations is added to ``slack``, where it can still protect other schools. At most two schools with the
    same disclosure pattern are needed.
    """
    district_basis, school_bases = _joint_bases(schools, slack)
    null_basis = _null_space(
        district_basis[~_is_primary_suppressed(district, min_size)]
    )
    all_constraints = np.vstack(
        [district_basis[:0], *map(_boundary_constraints, schools, school_bases)]
    )
    while True:
        constraints = all_constraints @ null_basis
        constraints = constraints[~_is_fixed(constraints)]
        margins = constraints @ _find_feasible_direction(
            constraints, np.zeros(null_basis.shape[1])
        )
        if (margins > 1e-4).all():
            break
        null_basis = null_basis @ _null_space(constraints[margins <= 0.5])

    retained, pattern_counts = [], Counter()
    for school, basis in zip(schools, school_bases, strict=True):
        reduced = school._replace(inward=school.inward * _is_fixed(basis @ null_basis))
        if _shared_sensitive_cells(school, district, min_size).any():
            retained.append(reduced)
        elif (
            reduced.inward.any()
            or _is_fixed(
                _sensitive_sums(school.sizes, min_size) @ basis @ null_basis
            ).any()
        ):
            pattern = reduced.inward.tobytes(), reduced.is_hidden.tobytes()
            pattern_counts[pattern] += 1
            retained += [reduced] * (pattern_counts[pattern] <= 2)
        else:
            slack = slack + basis @ basis.T
    eigenvalues, eigenvectors = np.linalg.eigh(slack)
    return retained, eigenvectors * (eigenvalues > _EPSILON) @ eigenvectors.T


def suppress_district_report(
    schools: list[School], slack: np.ndarray, district: District, min_size: int
) -> np.ndarray:
    """Return the district suppression mask that prevents disclosure in combination with the school reports."""
    district_basis, school_bases = _joint_bases(schools, slack)
    shared_sums = np.zeros_like(district_basis)
    for school, basis in zip(schools, school_bases, strict=True):
        shared_sums += (
            _shared_sensitive_cells(school, district, min_size)[:, None] * basis
        )
    sensitive = [
        _sensitive_sums(report.sizes, min_size) @ basis
        for report, basis in zip([district, *schools], [district_basis, *school_bases])
    ]
    sensitive = np.vstack(
        [*sensitive, shared_sums[_is_small(district.in_small_cells, min_size)]]
    )
    constraints = np.vstack(
        [district_basis[:0], *map(_boundary_constraints, schools, school_bases)]
    )
    return _complementary_suppression(
        district, district_basis, sensitive, constraints, min_size
    ) | _is_primary_suppressed(district, min_size)
