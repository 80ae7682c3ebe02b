"""Data dictionary for the entity tables: column descriptions, nullability and allowed values."""

from typing import NamedTuple

from coursemill.functions.codes import STATES
from coursemill.plans.documents import layout


class ColumnSpec(NamedTuple):
    """A column's description, nullability and, for coded columns, allowed values."""

    description: str
    nullable: bool = False
    allowed: tuple[str, ...] | None = None


# Degree codes used by the portal.
_BACHELOR_AND_MASTER = ("bachelor", "master")
_DEGREES = (*_BACHELOR_AND_MASTER, "specialist")

_ID_SPEC = ColumnSpec("The portal's key of the record.")
_COURSE_ITEM_COLUMNS = {
    "id": _ID_SPEC,
    "discipline_code": ColumnSpec("The code under which the registry knows it."),
    "title": ColumnSpec("Its name as students see it."),
    "authors": ColumnSpec("The people who wrote it, as one text.", True),
    "ze_v_sem": ColumnSpec("Its credits in each semester, separated by commas."),
}
_SUPERVISED_ITEM_COLUMNS = _COURSE_ITEM_COLUMNS | {
    "year": ColumnSpec("The year in which it takes place."),
    "op_leader": ColumnSpec("The head of the degree programme.", True),
}

TABLE_DESCRIPTIONS = {
    layout.PLANS.table: "Curricula, each for one intake.",
    layout.PROGRAMMES.table: "The degree programme of each plan, once per field of study.",
    layout.UNITS.table: "The chairs and institutes that run programmes.",
    layout.FIELDS_OF_STUDY.table: "The official fields of study that programmes belong to.",
    layout.EDITORS.table: "The people who may change a programme's plan.",
    layout.BLOCKS.table: "The top divisions of a plan, such as courses, internships and exams.",
    layout.MODULES.table: "Groups of course slots and of other modules.",
    layout.SLOTS.table: "Places in a module, each filled by one or several alternatives.",
    layout.WORK_PROGRAMS.table: "Course syllabi.",
    layout.FINAL_EXAMS.table: "Final examinations.",
    layout.INTERNSHIPS.table: "Internships.",
}

COLUMNS = {
    layout.PLANS.table: {
        "id": _ID_SPEC,
        "educational_profile": ColumnSpec(
            "The first specialisation that the plan names.", True
        ),
        "approval_date": ColumnSpec("When the plan was approved, in UTC."),
        "year": ColumnSpec("The intake that the plan is for.", True),
        "education_form": ColumnSpec("Whether study is full-time or part-time.", True),
        "qualification": ColumnSpec(
            "The degree that the plan leads to.", True, _BACHELOR_AND_MASTER
        ),
        "author": ColumnSpec("The user who created the plan.", True),
        "ap_isu_id": ColumnSpec("The plan's key in the registry.", True),
        "on_check": ColumnSpec(
            "How far its review is.", False, ("in_work", "on_check", "verified")
        ),
        "laboriousness": ColumnSpec("The credits of the whole plan."),
        "can_edit": ColumnSpec("Whether the crawler's account may change it."),
        "can_validate": ColumnSpec("Whether the crawler's account may approve it."),
        "was_send_to_isu": ColumnSpec("Whether it has been handed to the registry."),
        "rating": ColumnSpec("Whether the crawler's account has bookmarked it."),
        "discipline_blocks_in_academic_plan_id": ColumnSpec(
            "The plan's blocks, in order."
        ),
        "academic_plan_in_field_of_study_id": ColumnSpec("The plan's first programme."),
    },
    layout.PROGRAMMES.table: {
        "id": _ID_SPEC,
        "year": ColumnSpec("The year in which its students enrol."),
        "qualification": ColumnSpec("The degree that it awards.", False, _DEGREES),
        "title": ColumnSpec("Its name as applicants see it."),
        "plan_type": ColumnSpec(
            "The kind of plan that it follows.", False, ("base", "Базовый")
        ),
        "training_period": ColumnSpec(
            "Its length in years; 0 if unset.", False, ("0", "2", "4")
        ),
        "total_intensity": ColumnSpec(
            "Its credits; 0 if unset.", False, ("0", "120", "240")
        ),
        "military_department": ColumnSpec("Whether military training is on offer."),
        "university_partner": ColumnSpec("The universities that teach it jointly."),
        "field_of_study_id": ColumnSpec("The field of study of this row."),
        "editors_id": ColumnSpec("Its editors, in order."),
        "structural_unit_id": ColumnSpec("The unit that runs it."),
    },
    layout.UNITS.table: {
        "id": _ID_SPEC,
        "title": ColumnSpec("The unit's full name."),
        "isu_id": ColumnSpec("The unit's key in the registry."),
        "short_name": ColumnSpec("The unit's abbreviation."),
    },
    layout.FIELDS_OF_STUDY.table: {
        "id": _ID_SPEC,
        "number": ColumnSpec("The field's number in the national classification."),
        "title": ColumnSpec("The field's official name."),
        "qualification": ColumnSpec(
            "The degree that the field is classified under.", True, _DEGREES
        ),
        "faculty": ColumnSpec("The faculty that answers for the field."),
        "educational_profile": ColumnSpec("The specialisation within the field.", True),
    },
    layout.EDITORS.table: {
        "id": _ID_SPEC,
        "username": ColumnSpec("The editor's login."),
        "first_name": ColumnSpec("The editor's given name."),
        "last_name": ColumnSpec("The editor's family name."),
        "email": ColumnSpec("Where to write to the editor.", True),
        "isu_number": ColumnSpec("The editor's staff number in the registry."),
    },
    layout.BLOCKS.table: {
        "id": _ID_SPEC,
        "name": ColumnSpec("The block's heading."),
        "laboriousness": ColumnSpec("The credits of the block."),
        "modules_in_discipline_block_id": ColumnSpec(
            "The block's top modules, in order."
        ),
    },
    layout.MODULES.table: {
        "id": _ID_SPEC,
        "name": ColumnSpec("The module's heading."),
        "type": ColumnSpec("Who provides the module.", False, ("faculty_module",)),
        "selection_rule": ColumnSpec(
            "How students choose among the module's contents.",
            True,
            (
                "faculty_module",
                "all",
                "choose_n_from_m",
                "by_credit_units",
                "any_quantity",
            ),
        ),
        "selection_parametr": ColumnSpec(
            "How many items or credits the rule asks for.", True
        ),
        "laboriousness": ColumnSpec("The credits of the module."),
        "childs_id": ColumnSpec("The modules directly under it, in order.", True),
        "change_blocks_of_work_programs_in_modules_id": ColumnSpec(
            "Its course slots, in order."
        ),
    },
    layout.SLOTS.table: {
        "id": _ID_SPEC,
        "change_type": ColumnSpec(
            "Whether it is compulsory.", True, ("Required", "Optionally")
        ),
        "discipline_block_module": ColumnSpec("The module that holds the slot."),
        "semester_start": ColumnSpec("The semesters in which it may begin."),
        "practice_id": ColumnSpec("The internships that can fill it.", True),
        "gia_id": ColumnSpec("The final examinations that can fill it.", True),
        "work_program_id": ColumnSpec("The work programs that can fill it."),
    },
    layout.WORK_PROGRAMS.table: {
        **_COURSE_ITEM_COLUMNS,
        "wp_in_fs_id": ColumnSpec(
            "The key of its placement in the first slot that holds it."
        ),
        "approval_date": ColumnSpec("When it was approved, in UTC."),
        "qualification": ColumnSpec(
            "The degree that it is for.", True, (*_DEGREES, "All_levels")
        ),
        "number_of_semesters": ColumnSpec("How many semesters it lasts."),
        "wp_status": ColumnSpec(
            "Its approval state.", False, tuple(s.code for s in STATES)
        ),
        "zuns_for_wp_id": ColumnSpec("The skill sets that it teaches."),
    },
    layout.FINAL_EXAMS.table: {
        **_SUPERVISED_ITEM_COLUMNS,
        "type": ColumnSpec("The code of the kind of examination."),
        "gia_base": ColumnSpec("The common regulations that it builds on."),
        "structural_unit": ColumnSpec("The unit that holds it."),
        "relevance_marks": ColumnSpec(
            "The marking scheme for the relevance of a thesis."
        ),
        "editors": ColumnSpec("The users who may change it."),
    },
    layout.INTERNSHIPS.table: {
        **_SUPERVISED_ITEM_COLUMNS,
        "language": ColumnSpec("The language of work.", False, ("ru", "en")),
        "qualification": ColumnSpec(
            "The degree that it is for.", False, _BACHELOR_AND_MASTER
        ),
        "kind_of_practice": ColumnSpec(
            "Its setting.", True, ("educational", "production")
        ),
        "format_practice": ColumnSpec(
            "Whether it has weeks of its own or runs beside classes.",
            True,
            ("dedicated", "dispersed"),
        ),
    },
}
