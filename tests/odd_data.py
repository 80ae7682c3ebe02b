"""Generate small input tables that cover edge cases and malformed data.

All data is synthetic, and the invalid JSON is intentional. Values are sampled from small pools to
produce duplicate keys, dangling references, conflicting records and cycles in module ids.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import DAY_1, DAY_2, DAY_3, CrawlLogBuilder

DAYS = (DAY_1, DAY_2, DAY_3)
TEXTS = (None, "", "None", "nan", "a", "A", " a ", 'к"у,р\\с\t\r\n', "ë", "😀", "Ａ")
CODES = (None, "7", "07", "8", " 8", "9", "10")
STATUSES = (None, "WK", "EX", "RE", "AC", "AR", "ac", "XX")
CREDITS = (None, "", "3", " 2 ,0, 1.5", "x,4", "3.,-1,2\n,6", ",,5")
TIMESTAMPS = (None, "soon", "2023-03-12T05:30:00Z", "2023-11-05T01:30:00.25-03:30")
HUGE_ID = 2**62


class EdgeCaseTableGenerator:
    """Generates all input tables from one seed. The default gives every job non-empty output."""

    def __init__(self, seed: int = 14):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def key(self, upper_bound: int):
        return self.pick(None, HUGE_ID, *range(1, upper_bound))

    def json_id(self, upper_bound: int):
        """Return a numeric id, a string id or an invalid value."""
        id_value = self.key(upper_bound)
        return self.pick(*[id_value] * 8, str(id_value), "x", True)

    def entity(self, **fields):
        """Return an object with most of the fields, or sometimes a blank object or non-object."""
        if self.random.random() < 0.08:
            return self.pick(None, 5, "text", [], {}, {"id": None}, {"extra": 0})
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.93
        }

    def several(self, factory, max_items: int = 3):
        """Return a list of generated items, or sometimes an empty list, null or non-list value."""
        if max_items == 0 or self.random.random() < 0.15:
            return self.pick([], [], None, 5, "text", {"id": 1})
        return [factory() for _ in range(self.random.randint(1, max_items))]

    def item(self):
        return self.entity(id=self.json_id(14), name=self.pick(*TEXTS))

    def work_program(self):
        def make_skill():
            return self.entity(id=self.json_id(20), knowledge=self.pick(*TEXTS))

        return self.entity(
            id=self.json_id(15),
            wp_in_fs_id=self.key(1000),
            approval_date=self.pick(*TIMESTAMPS),
            discipline_code=self.pick(7, *CODES),
            title=self.pick(*TEXTS),
            description=self.pick(*TEXTS),
            status=self.pick(*STATUSES),
            ze_v_sem=self.pick(4, *CREDITS),
            zuns_for_wp=self.several(
                lambda: self.entity(
                    id=self.json_id(15), zun_in_wp=self.several(make_skill)
                )
            ),
        )

    def slot(self):
        def make_exam():
            editors = self.several(lambda: self.key(4))
            return self.entity(
                id=self.json_id(9), title=self.pick("a", None), editors=editors
            )

        return self.entity(
            id=self.json_id(90),
            change_type=self.pick("Required", "Required", "required", None),
            semester_start=self.several(lambda: self.pick(None, 1, "2", 5)),
            work_program=self.several(self.work_program),
            gia=self.several(make_exam, 1),
            practice=self.several(make_exam, 1),
        )

    def module(self, depth: int = 0):
        return self.entity(
            id=self.json_id(40),
            name=self.pick(*TEXTS),
            laboriousness=self.pick(None, 3, "6", HUGE_ID),
            childs=self.several(
                lambda: self.module(depth + 1), self.pick(0, 2) * (depth < 5)
            ),
            change_blocks_of_work_programs_in_modules=self.several(self.slot, 2),
        )

    def programme(self):
        def make_editor():
            name = self.pick(*TEXTS)
            isu_number = self.pick(None, 17, "017")
            return self.entity(
                id=self.json_id(6), first_name=name, isu_number=isu_number
            )

        def make_titled_entity():
            return self.entity(id=self.json_id(5), title=self.pick(*TEXTS))

        return self.entity(
            id=self.json_id(9),
            ap_isu_id=self.json_id(9),
            title=self.pick(*TEXTS),
            year=self.pick(2021, "2021", None),
            university_partner=self.several(lambda: self.pick(None, "a, b", "c")),
            structural_unit=make_titled_entity(),
            field_of_study=self.several(make_titled_entity),
            editors=self.several(make_editor),
        )

    def plan(self, plan_id: int):
        def make_block():
            modules = self.several(self.module)
            return self.entity(id=self.json_id(25), modules_in_discipline_block=modules)

        return self.entity(
            id=self.pick(plan_id, plan_id, str(plan_id), 1),
            ap_isu_id=self.json_id(20),
            educational_profile=self.pick(None, "a", 5, [], ["b", "c"], [None, "d"]),
            approval_date=self.pick(*TIMESTAMPS),
            on_check=self.pick("in_work", "verified", None),
            can_edit=self.pick(True, False, None, "maybe"),
            academic_plan_in_field_of_study=self.several(self.programme),
            discipline_blocks_in_academic_plan=self.several(make_block),
        )

    def description(self):
        return self.entity(
            id=self.json_id(9),
            training_period=self.pick(2, "4", 4, None),
            selection_year=self.pick(2019, "2021", 2022, None, "9"),
            lang=self.pick(*TEXTS),
            disciplines_blocks=self.several(self.item),
        )

    def answer(self, endpoint: str, request_key):
        """Generate the response body for an endpoint and request key."""

        def make_list_item():
            return self.entity(
                id=self.json_id(9),
                title=self.pick(*TEXTS),
                editors=self.several(lambda: self.key(4)),
                work_programs=self.several(self.work_program),
                wp_in_academic_plan=self.several(self.work_program),
                academic_plan_in_field_of_study=self.several(self.programme),
            )

        match endpoint:
            case "plan_detail":
                return self.plan(request_key)
            case "plan_list" | "practice":
                return self.entity(
                    count=self.pick(3, "20", None),
                    results=self.several(make_list_item, 6),
                )
            case "units":
                return self.several(make_list_item, 8)
            case "wp_by_year":
                return make_list_item()
            case "plan_description":
                result = self.pick(self.description(), self.several(self.description))
                return self.entity(result=result)
        return self.entity(
            id=self.json_id(15),
            title=self.pick(*TEXTS),
            expertise_status=self.pick(*STATUSES),
            structural_unit=self.entity(id=self.json_id(5), title=self.pick(*TEXTS)),
            prerequisites=self.several(self.item),
            outcomes=self.several(self.item),
        )

    def json_text(self, value):
        """Return randomly formatted JSON, sometimes null, empty, truncated or with trailing data."""
        text = json.dumps(
            value, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )
        return self.pick(
            *[text] * 25, None, "", text[:-1], text + "]", text + "," + text
        )

    def crawl_logs(self) -> dict[str, list]:
        log = CrawlLogBuilder()
        keys = {
            **dict.fromkeys(
                ("plan_detail", "plan_description", "wp_by_year"), range(1, 14)
            ),
            **dict.fromkeys(("plan_list", "practice"), (1, 2, 3, 4, 1, 2)),
            "units": ("all",) * 3,
            "wp_detail": range(1, 15),
            "markup": CODES[1:],
        }
        requests = [
            (day, name, key) for day in DAYS for name in keys for key in keys[name]
        ] * 2
        for day, endpoint, key in self.random.sample(requests, len(requests) * 9 // 10):
            body = self.json_text(self.answer(endpoint, key))
            status = self.pick(*[200] * 8, None, 500)
            row = log.add(endpoint, key, body, day, status, portal=self.pick(1, 2, 3))
            offset_seconds = self.pick(0, 0.5, 59.5, 60, 1800, 3600, 3600.5, 7000)
            row["fetched_at"] = datetime(2023, 3, 12, 1, 30) + timedelta(
                seconds=offset_seconds
            )
        return log.tables

    def tool_record(self, record_id: int) -> dict:
        return {
            "record_id": record_id,
            "id": self.random.randrange(25),
            "wp_id": self.key(6),
            "tool_type": self.pick(*TEXTS[:6]),
            "check_point": self.pick(True, False, None),
            "deadline": self.pick(None, 1, 12),
            "semester": self.pick(None, 1, 2),
            "min_score": self.pick(None, Decimal("-1.5"), Decimal(1), Decimal(40)),
            "max_score": self.pick(None, Decimal(0), Decimal("0.0001"), Decimal(32)),
            "fetched_at": datetime(2023, 11, 1)
            + timedelta(self.pick(-20, -2, 0, 1, 4.06, 30)),
        }

    def export_row(self, row_id: int) -> dict:
        snapshot_date = self.pick(*DAYS, DAY_3 + timedelta(days=7))
        record = {
            "id": self.key(18),
            "title": self.pick("a", "a", "a", "None", None),
            "wp_status": self.pick("WK", "AC", None),
            "lang": self.pick("ru", "en", "") if snapshot_date > DAY_1 else None,
        }
        return {
            "row_id": row_id,
            "snapshot_date": snapshot_date,
            **self.pick({}, *[record] * 15),
        }

    def tables(self) -> dict[str, list]:
        """Generate all twelve input tables, adding duplicate rows to those that allow them."""
        pick = self.pick
        key = self.key
        text = lambda: self.pick(*TEXTS)

        def make_items_json():
            return pick(
                "[]", "[ \n]", *[self.json_text(self.several(self.item, 2))] * 6
            )

        tables_allowing_duplicates = {
            **self.crawl_logs(),
            "tool_records": [self.tool_record(record_id) for record_id in range(70)],
            "study_plans": [
                (pick(*range(1, 10)), text(), 1, None, key(3), pick("a", None), key(5))
                + (pick(1, 2, 3, 9, None), text(), None, text(), pick(True, None))
                + (pick(2018, 2021, 2022, 2022, None),)
                for _ in range(25)
            ],
            "disciplines": [
                (
                    pick(*range(1, 18)),
                    pick(*CODES),
                    text(),
                    pick(None, *range(7)),
                    key(5),
                    text(),
                )
                for _ in range(30)
            ],
            "wp_up": [(key(20), key(9)) for _ in range(60)]
            + [
                (wp_id, up_id)
                for up_id in range(20, 25)
                for wp_id in range(up_id // 2 - 6)
            ],
            "wp_editor": [(key(20), key(25)) for _ in range(30)],
            "online_courses": [
                (pick(1, 2), text(), None, pick(*CODES)) for _ in range(10)
            ],
        }
        return {
            **{
                name: rows + rows[::7]
                for name, rows in tables_allowing_duplicates.items()
            },
            "wp_snapshots": [self.export_row(row_id) for row_id in range(-5, 110)],
            "wp_markup": [
                (
                    wp_id,
                    text(),
                    pick(*CODES),
                    make_items_json(),
                    make_items_json(),
                    pick(0, 1),
                    pick(None, 1),
                )
                for wp_id in range(2, 30)
            ],
            "org_units": [(1, "a", 10), (2, "a", None), (3, None, 10)],
            "data_dictionary": [
                ("disciplines", "wp_status", "Enum", False, ["1", "2", None], "State"),
                ("disciplines", "wp_title", "Enum", True, [], "Nothing is allowed"),
                ("disciplines", "WP_ID", "Int", False, None, "Misspelt"),
                ("tool_records", "check_point", "Enum", False, ["true"], "Flag"),
                ("elsewhere", "id", "Int", False, None, "Of an unknown table"),
            ],
        }
