"""Schema definitions for the 13 entity types in a plan document and their nesting."""

from dataclasses import replace

from coursemill.operators.shredding import Entity

SKILLS = Entity("zuns_in_wp", "zun_in_wp", "id bigint, knowledge string")

SKILL_SETS = Entity(
    "zuns_for_wp",
    "zuns_for_wp",
    "id bigint",
    id_lists=(SKILLS.member,),
    children=(SKILLS,),
)

WORK_PROGRAMS = Entity(
    "work_programs",
    "work_program",
    """id bigint, wp_in_fs_id bigint, approval_date string, authors string,
       discipline_code string, title string, qualification string, ze_v_sem string,
       number_of_semesters int, wp_status string""",
    id_lists=(SKILL_SETS.member,),
    children=(SKILL_SETS,),
)

FINAL_EXAMS = Entity(
    "gia",
    "gia",
    """id bigint, discipline_code string, title string, year int, authors string,
       op_leader string, ze_v_sem string, type int, gia_base bigint, structural_unit bigint,
       relevance_marks int, editors array<bigint>""",
)

INTERNSHIPS = Entity(
    "practice",
    "practice",
    """id bigint, discipline_code string, title string, year int, authors string,
       op_leader string, language string, qualification string, kind_of_practice string,
       format_practice string, ze_v_sem string""",
)

SLOTS = Entity(
    "change_blocks_of_work_programs_in_modules",
    "change_blocks_of_work_programs_in_modules",
    "id bigint, change_type string, discipline_block_module bigint, semester_start array<int>",
    id_lists=(INTERNSHIPS.member, FINAL_EXAMS.member, WORK_PROGRAMS.member),
    children=(WORK_PROGRAMS, FINAL_EXAMS, INTERNSHIPS),
)

MODULES = Entity(
    "modules",
    "modules_in_discipline_block",
    """id bigint, name string, type string, selection_rule string, selection_parametr int,
       laboriousness int""",
    id_lists=("childs", SLOTS.member),
    children=(SLOTS,),
    nested_in="childs",
)

BLOCKS = Entity(
    "blocks",
    "discipline_blocks_in_academic_plan",
    "id bigint, name string, laboriousness int",
    id_lists=(MODULES.member,),
    children=(MODULES,),
)

UNITS = Entity(
    "structural_units",
    "structural_unit",
    "id bigint, title string, isu_id bigint, short_name string",
    held_as="object",
)

FIELDS_OF_STUDY = Entity(
    "fields_of_study",
    "field_of_study",
    """id bigint, number string, title string, qualification string, faculty bigint,
       educational_profile string""",
    keep_blank=True,
)

EDITORS = Entity(
    "editors",
    "editors",
    """id bigint, username string, first_name string, last_name string, email string,
       isu_number string""",
)

PROGRAMMES = Entity(
    "academic_plans_in_field_of_study",
    "academic_plan_in_field_of_study",
    """id bigint, year int, qualification string, title string, plan_type string,
       training_period int, total_intensity int, military_department boolean,
       university_partner array<string>, field_of_study array<struct<id bigint>>,
       editors array<struct<id bigint>>, structural_unit struct<id bigint>""",
    children=(UNITS, FIELDS_OF_STUDY, EDITORS),
    held_as="first",
    first_per_id=False,
    keep_blank=True,
)

PLANS = Entity(
    "academic_plans",
    "",
    """id bigint, educational_profile variant, approval_date string, year int,
       education_form string, qualification string, author bigint, ap_isu_id bigint,
       on_check string, laboriousness int, can_edit boolean, can_validate boolean,
       was_send_to_isu boolean, rating boolean,
       academic_plan_in_field_of_study array<struct<id bigint>>""",
    id_lists=(BLOCKS.member,),
    children=(PROGRAMMES, BLOCKS),
)

TABLES = tuple(entity.table for entity in PLANS.walk())


def root(all_programmes: bool = False, keep_lists: bool = False) -> Entity:
    """Return the root entity of the document schema.

    Programmes and their units, fields of study and editors are read from each plan's first
    programme only, unless ``all_programmes`` is set.
    """
    programmes = replace(PROGRAMMES, held_as="list") if all_programmes else PROGRAMMES
    plans = replace(PLANS, children=(programmes, BLOCKS))
    return _enable_keep_lists(plans) if keep_lists else plans


def _enable_keep_lists(entity: Entity) -> Entity:
    return replace(
        entity,
        keep_lists=True,
        children=tuple(map(_enable_keep_lists, entity.children)),
    )
