"""The twelve gender-and-age classes that the models predict."""

from __future__ import annotations

from typing import NamedTuple


class Cohort(NamedTuple):
    """A target class with its name, score table column, gender and inclusive age range."""

    name: str
    column: str
    gender: str
    min_age: int
    max_age: int | None


# Defines the class order used by every probability array and prediction file.
COHORTS = (
    Cohort("F23-", "f_0_23", "F", 0, 23),
    Cohort("F24-26", "f_24_26", "F", 24, 26),
    Cohort("F27-28", "f_27_28", "F", 27, 28),
    Cohort("F29-32", "f_29_32", "F", 29, 32),
    Cohort("F33-42", "f_33_42", "F", 33, 42),
    Cohort("F43+", "f_43_up", "F", 43, None),
    Cohort("M22-", "m_0_22", "M", 0, 22),
    Cohort("M23-26", "m_23_26", "M", 23, 26),
    Cohort("M27-28", "m_27_28", "M", 27, 28),
    Cohort("M29-31", "m_29_31", "M", 29, 31),
    Cohort("M32-38", "m_32_38", "M", 32, 38),
    Cohort("M39+", "m_39_up", "M", 39, None),
)

CLASS_NAMES = tuple(cohort.name for cohort in COHORTS)
CLASS_COLUMNS = tuple(cohort.column for cohort in COHORTS)
N_CLASSES = len(COHORTS)
