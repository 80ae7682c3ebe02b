"""Reference codes and credit parsing for the curriculum domain."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.values import decode


class State(NamedTuple):
    """An approval state of a work program."""

    id: int
    code: str
    name: str


# Approval states: warehouse id, portal code and report label.
IN_PROGRESS = State(1, "WK", "в работе")
IN_REVIEW = State(2, "EX", "на экспертизе")
IN_REWORK = State(3, "RE", "на доработке")
APPROVED = State(4, "AC", "одобрено")
ARCHIVED = State(5, "AR", "архив")
STATES = (IN_PROGRESS, IN_REVIEW, IN_REWORK, APPROVED, ARCHIVED)
OPEN_STATES = (IN_PROGRESS, IN_REVIEW, IN_REWORK)

# Degree levels: warehouse id and report label.
BACHELOR, MASTER, SPECIALIST = 1, 2, 3
LEVEL_NAMES = {
    BACHELOR: "бакалавриат",
    MASTER: "магистратура",
    SPECIALIST: "специалитет",
}
# Latest graduated intake year per degree level. Specialist cohorts always count as enrolled.
LAST_GRADUATED_INTAKE = {BACHELOR: 2018, MASTER: 2020}

WORK_PROGRAM_URL_PREFIX = "portal.example/work-program/"

# Default key for unknown units in the detail layer.
UNKNOWN_UNIT_ID = -1


def state_id_to_name(state_id: Column) -> Column:
    """Map a warehouse state id to its label, or null if the id is unknown."""
    return decode(state_id, {state.id: state.name for state in STATES})


def state_code_to_name(code: Column) -> Column:
    """Map a portal status code to its label. Unknown and null codes default to ``IN_PROGRESS``."""
    return decode(code, {state.code: state.name for state in STATES}, IN_PROGRESS.name)


def state_name_to_id(name: Column) -> Column:
    """Map a state label to its fixed warehouse id."""
    return decode(name, {state.name: state.id for state in STATES})


def level_name(level_id: Column) -> Column:
    """Map a degree level id to its label, or null if the id is unknown."""
    return decode(level_id, LEVEL_NAMES)


def is_cohort_enrolled(year_offset: int = 0) -> Column:
    """Check whether a study plan's cohort is enrolled ``year_offset`` years after 2022/2023."""
    last_graduated = decode(F.col("level_id"), LAST_GRADUATED_INTAKE) + year_offset
    return (F.col("selection_year") > last_graduated) | (
        F.col("level_id") == SPECIALIST
    )


def build_work_program_url(
    wp_id: Column, prefix: str = WORK_PROGRAM_URL_PREFIX
) -> Column:
    """Return a work program's portal URL, or null if the id is null."""
    return F.concat(F.lit(prefix), wp_id.cast("string"))


def parse_semester_credits(text: Column) -> Column:
    """Parse comma-separated semester credits. Invalid entries become 0 to preserve positions."""

    def parse_entry(entry: Column) -> Column:
        is_number = entry.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z")
        return F.when(is_number, entry.try_cast("double")).otherwise(0.0)

    return F.transform(F.split(text, ","), parse_entry)
