"""Test tables of mostly edge-case values, with frequent timestamp ties and a hot key holding a third of the rows.

All names, URLs and malformed text are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.catalogue import API_URL, make_crawl_run, feed_row, lake_object, person

EDGE_CASE_NAMES = [
    "Aro",
    "aro ",
    "Arro",
    "Ar",
    "Aor",
    "Ara",
    "Bex",
    "Béx",
    "Be🌙",
    "",
    "x",
    'Cé "a"\t\\\n',
    "unknown",
    "🌙" * 255,
]
VALID_MEASURES = [
    "172",
    "172.0",
    "172.0000000001",
    " 96 ",
    "+7.125",
    "-3.005",
    "0",
    "1,358",
    "9999999.9999999999",
    "0.0049",
]
INVALID_MEASURES = [
    None,
    "unknown",
    "Unknown",
    " unknown",
    "un,known",
    "",
    "NaN",
    "1e3",
    "12345678",
    "172\n",
    "１７２",
    ".5",
]
COLORS = [
    None,
    "unknown",
    "Unknown",
    "",
    "blue",
    "blue",
    "Blue ",
    "red, blue",
    "blue,red,RED",
    "teal, ",
    "écru",
    "*",
]
GENDERS = [None, "male", "male", "female", "Female", "", "unknown", "n/a", "*"]
YEARS = [
    None,
    "unknown",
    "0BF",
    "0.5BF",
    "10BF",
    "10.000001BF",
    "9.999999AF",
    "999999AF",
    "3af",
    " 3AF",
    "3AF\n",
    "BF",
]
COUNTS = [
    None,
    "unknown",
    "0",
    "1,000",
    " 12 ",
    "999999999999999999",
    "1000000000000000000",
    "3 million",
    "-4",
]
NON_OBJECT_VALUES = [
    None,
    3,
    True,
    "try later",
    '{"url": "9", "name": "In A String"}',
    [],
    [{"url": "9", "name": "Listed"}],
]
MALFORMED_JSON = [
    "",
    " ",
    "<html>",
    '{"url": "1", "name": "Cut',
    "{'url': '1'}",
    '{"url": "1", "name": "A"} {"b": 1}',
]
CONSTRAINT_VIOLATIONS = [
    {"name": None},
    {"name": "n" * 256},
    {"gender": "g" * 21, "mass": " " * 21},
]
BIG_ID = 999_999_999_999_999_999
# Boundary timestamps: a month end, a DST gap, the as-of query time, and a day after a month with no data.
DAYS = [
    datetime(2026, 1, 31, 23),
    datetime(2026, 3, 8, 2),
    datetime(2026, 4, 1),
    datetime(2026, 6, 30),
]


class EdgeCaseDataGenerator(random.Random):
    """Generate edge-case tables, deterministically for a given seed."""

    def tables(self):
        runs, responses = self.crawls()
        feed = [self.feed_row(row_id) for row_id in range(300)]
        tables = {
            "extract_runs": runs,
            "api_pages": responses + self.sample(responses, 30),
            "lake_objects": {
                row["object_key"]: row
                for row in (self.lake_object() for _ in range(300))
            }.values(),
            "raw_records": self.staged(),
            "people": [self.person(api_id) for api_id in range(1, 110)],
            "planets": [
                {"api_id": api_id, **self.planet(), **self.audit(50 - api_id)}
                for api_id in range(1, 13)
            ],
            "people_feed": feed + self.sample(feed, 20) + [feed[0]] * 150,
        }
        return tables | {
            "lake_objects": [*tables["lake_objects"], *self.stories_and_their_cast()]
        }

    def stories_and_their_cast(self):
        links = [f"{API_URL}/stories/1/"] * 4 + [
            "2",
            "002//",
            "40",
            "",
            "draft",
            3,
            None,
            ["4"],
            {"url": "5"},
            True,
        ]
        for i in range(40):
            story = {
                "url": self.choice(links),
                "title": self.choice([None, *EDGE_CASE_NAMES]),
                "chapters": self.choice(links),
            }
            yield lake_object(
                f"stories/{i}.json", self.choice([story] * 20 + MALFORMED_JSON)
            )
            story_links = self.choice(
                [self.choices(links, k=5)] * 6
                + [None, "", [], "1", '["1"]', {"a": "1"}, 2]
            )
            yield lake_object(
                f"people/cast/{i}",
                {"url": str(self.api_id()), "name": "Aro", "stories": story_links},
            )

    def api_id(self):
        return 1 if self.random() < 0.33 else self.choice([*range(2, 130), BIG_ID])

    def homeworld(self):
        return self.choice([None, 1, 1, 1, 2, 3, 40, BIG_ID])

    def time(self):
        offset = timedelta(
            minutes=self.choice([0, 0, 10, 30, 60, 90]),
            microseconds=self.choice([0, 0, 1]),
        )
        return self.choice(DAYS) + offset

    def measure(self):
        return self.choice(
            [
                self.choice(VALID_MEASURES),
                self.choice(INVALID_MEASURES),
                str(self.randint(150, 190)),
            ]
        )

    def texts(self):
        return {
            "name": self.choice(EDGE_CASE_NAMES),
            "height": self.measure(),
            "mass": self.measure(),
            **{
                name: self.choice(COLORS)
                for name in ("hair_color", "skin_color", "eye_color")
            },
            "birth_year": self.choice(YEARS),
            "gender": self.choice(GENDERS),
        }

    def unchecked_texts(self):
        return self.texts() | self.choice([{}] * 20 + CONSTRAINT_VIOLATIONS)

    def audit(self, surrogate_id):
        created_at = self.choice([None, self.time()])
        updated_at = self.choice([None, DAYS[2]])
        return {"id": surrogate_id, "created_at": created_at, "updated_at": updated_at}

    def person(self, api_id):
        return person(
            api_id,
            homeworld_id=self.homeworld(),
            **self.texts(),
            **self.audit(500 - api_id),
        )

    def planet(self):
        counts = {
            name: self.choice(COUNTS)
            for name in ("diameter", "population", "rotation_period")
        }
        return {
            "name": self.choice(EDGE_CASE_NAMES),
            "climate": self.choice(COLORS),
            "terrain": self.choice(COLORS),
            **counts,
        }

    def feed_row(self, row_id):
        values = {
            "extracted_at": self.time(),
            "homeworld_id": self.homeworld(),
            **self.unchecked_texts(),
        }
        return feed_row(row_id, self.randrange(60), self.api_id(), **values)

    def payload(self, api_id):
        if self.random() < 0.08:
            return self.choice([*NON_OBJECT_VALUES, {}, {"detail": "No such record"}])
        edge_case_urls = [
            None,
            "",
            "/",
            api_id,
            f"{API_URL}/00{api_id}//",
            f"{API_URL}/draft/",
            f"{API_URL}/{BIG_ID}9/",
            f"{api_id}\n",
        ]
        nested = {"origin": {"name": 'a":🌙', "url": "7"}}
        values = {
            **self.planet(),
            **self.unchecked_texts(),
            "url": self.choice([f"{API_URL}/people/{api_id}/"] * 20 + edge_case_urls),
            "homeworld": self.choice(
                [f"{API_URL}/planets/{self.homeworld()}/"] * 8
                + [None, "", "unknown", 2]
            ),
            **self.choice(
                [{}, {}, {"height": 172}, {"mass": 77.0}, {"Name": "x"}, nested]
            ),
            **self.choice(
                [
                    {},
                    {},
                    {"gender": True},
                    {"eye_color": ["red", 1]},
                    {"notes": "\\uD83C {"},
                    {"": "3"},
                ]
            ),
        }
        return {
            key: value
            for key, value in values.items()
            if value is not None or self.random() < 0.5
        }

    def json_text(self, value):
        return json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, None, 2])
        )

    def lake_object(self):
        api_id = self.api_id()
        edge_case_keys = [
            "people/0{}.json",
            "people/{}.json.bak",
            "People/{}.json",
            "people{}",
        ]
        key = self.choice(
            ["people/{}.json"] * 6 + ["planets/{}.json"] * 2 + edge_case_keys
        ).format(api_id)
        body = (
            self.choice(MALFORMED_JSON)
            if self.random() < 0.08
            else self.json_text(self.payload(api_id))
        )
        return lake_object(key, body, self.time())

    def staged(self):
        payloads_by_id = {}
        for row_id in range(1, 1800, 3):
            api_id = self.api_id()
            payloads = payloads_by_id.setdefault(
                api_id, [self.json_text(self.payload(api_id)) for _ in range(4)]
            )
            yield {
                "id": row_id,
                "entity_type": self.choice(
                    ["people"] * 12 + ["planets"] * 4 + ["People", "", "a/b:ç"]
                ),
                "api_id": api_id,
                "raw_json": self.choice(payloads),
                "loaded_at": self.choice([None] + [self.time()] * 9),
            }

    def crawls(self):
        """Generate crawl runs and their API responses.

        Run 1 has a long, unbroken pagination chain. Run 40 has responses but no run record; run 99 has no responses.
        """
        runs, responses = [], []
        for run_id in range(1, 41):
            page_count = 90 if run_id == 1 else self.choice([1, 2, 4])
            urls = [
                f"{API_URL}/?shelf={run_id % 4}&page={page}"
                for page in range(page_count)
            ]
            entity_type = self.choice(["people"] * 4 + ["planets"])
            runs.append(
                make_crawl_run(run_id, urls[0], entity_type)
                | {"started_at": self.time()}
            )
            last_next_url = self.choice(
                [None, None, None, "", "", urls[0], urls[-1], "nowhere"]
            )
            for url, next_url in [
                *zip(urls, [*urls[1:], last_next_url]),
                ("unlinked", urls[0]),
            ]:
                for attempt in range(self.choice([1, 1, 1, 2, 3])):
                    response = self.answer(next_url, may_fail=run_id > 1 or attempt > 0)
                    responses.append({"run_id": run_id, "url": url, **response})
        runs[-1]["run_id"] = 99
        self.shuffle(responses)
        return runs, [
            {"fetch_id": fetch_id, **response}
            for fetch_id, response in enumerate(responses, start=1)
        ]

    def answer(self, next_url, may_fail):
        results = [
            self.payload(self.api_id()) for _ in range(self.choice([0, 1, 3, 5]))
        ]
        body = self.json_text(
            {
                "count": self.choice([7, 7, "7", 7.0, None]),
                "next": next_url,
                "results": results,
            }
        )
        failures = [
            (None, None),
            (500, body),
            (200, None),
            (200, body[:-2]),
            (200, '{"results": "[]"}'),
        ]
        status, body = self.choice([(200, body)] * 16 + (failures if may_fail else []))
        return {"fetched_at": self.time(), "status": status, "body": body}
