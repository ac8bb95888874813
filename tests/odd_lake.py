"""A small data lake of edge-case rows. All data is synthetic, including the corrupted payloads."""

import json
from datetime import timedelta
from random import Random
from xml.sax.saxutils import escape

from tests.samples import at, description, make_feed_xml, epoch, job, question

TRACKED_TECHNOLOGIES = [
    "SQL",
    "Java",
    "",
    "JAVA",
    "C++",
    "Node.js",
    "a%b",
    "r_",
    "Spring Boot",
    "Größe",
    "Go",
]
TECHNOLOGIES = [
    *TRACKED_TECHNOLOGIES,
    *(
        "Java",
        "Java",
        "SQL",
        None,
        " ",
        " Java",
        "java ",
        "NodeJS",
        "node-js",
        "Spring\N{NO-BREAK SPACE}Boot",
    ),
    *("-", "ALL", "Rust", "Kotlin", "Grüße", "数据库系统", "🦀rust", "ｚ", "it's"),
]
TAGS = [
    "java",
    "java",
    "javascript",
    "java-8",
    "sql",
    "mysql",
    "Java",
    " sql",
    "",
    "c++",
    "node.js",
    "nodexjs",
]
TAGS += [
    "a%b",
    "axb",
    "r_",
    "rx",
    "spring-boot",
    "größe",
    "grüße",
    "数据库系",
    "数据库体统",
    "kotlln",
    "🐍rust",
    "go",
    "css",
]
PUB_DATES = [
    "29.03.2022",
    "03.04.2022",
    None,
    "",
    "2022-04-01",
    "31.02.2022",
    "1.4.2022",
    "01.01.2030",
]
PUB_DATES += ["01.04.2022 ", "01.04.2022\n", "01.01.0000", "29.02.2020"]
SALARIES = [
    (80_000, 100_000, 90_000.0),
    (90_000, 100_001, 95_000.5),
    (None, None, None),
    (1, 2, float("nan")),
]
SALARIES += [
    (9, 1, 5.0),
    (60_000, 80_000, 70_000.02),
    (2**62, 2**62, 0.0),
    (None, 5, -5.0),
]


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    return {
        "tech_registry": [
            (name, at(f"04-0{1 + i // 4}"), 9 - i % 2)
            for i, name in enumerate(TRACKED_TECHNOLOGIES)
        ],
        "job_postings": _make_postings(rng),
        "job_feed": _make_job_feed(),
        "questions": _make_post_log(rng, "question_id"),
        "answers": _make_post_log(rng, "answer_id"),
        "question_archive": _make_question_archive(rng),
        "qa_responses": _make_qa_responses(rng),
        "interest_hourly": _make_interest_responses(
            rng,
            [at("06-10") + timedelta(hours=6 * n) for n in range(112)]
            + _BOUNDARY_TIMESTAMPS,
        ),
        "interest_alltime": _make_interest_responses(
            rng, [at(f"0{month}-01") for month in range(1, 8)]
        ),
    }


_BOUNDARY_TIMESTAMPS = [
    at("04-13 23:59:59.999999"),
    at("04-14"),
    at("06-26 05:59:59"),
    at("06-30 23:59:59.999999"),
]
_CREATION_EPOCHS = [
    epoch("04-14") - 1,
    epoch("04-14"),
    epoch("04-14") + 1,
    epoch("07-01") - 1,
    epoch("07-01"),
    -1,
]
_CREATION_EPOCHS += [epoch(f"06-{day}") + 600 for day in range(10, 28)] + [
    epoch("05-20")
] * 6


def _make_postings(rng: Random) -> list[tuple]:
    days = [
        at("04-03 05:08:16.740377") + timedelta(days=n)
        for n in range(89)
        if n % 9 != 8 and n not in (40, 41, 42)
    ]
    snapshots = sorted([*days, *_BOUNDARY_TIMESTAMPS, at("07-01")])
    rows = []
    for i in range(90):
        job_id = rng.choice([f"{i:04d}", f"j{i} ", f'ü"{i},'])
        technologies = rng.sample(TECHNOLOGIES, rng.randint(1, 6))
        salary = rng.choice(SALARIES)
        start = rng.randrange(-3, len(snapshots))
        for snapshot_ts in snapshots[max(start, 0) : start + rng.choice([4, 5, 9, 30])]:
            if rng.random() < 0.15:
                technologies = [*technologies[1:], rng.choice(TECHNOLOGIES)]
                salary = rng.choice(SALARIES)
            for technology in technologies * rng.choice([0, 1, 1, 1, 2]):
                row_salary = salary if rng.random() < 0.95 else rng.choice(SALARIES)
                rows.append(
                    (
                        job_id,
                        PUB_DATES[i % len(PUB_DATES)],
                        "1 - 2",
                        technology,
                        *row_salary,
                        snapshot_ts,
                    )
                )
    for job_id, skill_ids in (
        ("wide", range(90)),
        ("also wide", range(70, 150)),
        ("narrow", (1, 2, 71, 72, 149)),
    ):
        rows += [
            (job_id, None, None, f"skill {n}", None, None, 1.0, snapshots[5])
            for n in skill_ids
        ]
    return rows


def _make_job_feed() -> list[tuple]:
    tech_lists = [
        "- Java<br>- SQL",
        "- Java - SQL",
        "",
        "-",
        "- Go- Go- - ",
        "- R&amp;D<br/>- &amp;lt;<BR>- C&#35;",
    ]
    tech_lists += [
        "- <b>Gr&ouml;&szlig;e</b>\n- &#x1F980;&nbsp;- a < b &unknown; &copy",
        "🦀🦀- x",
    ]
    filler = "<p>a</p>" * 6
    pages = [
        "<P class='a>b'>1<p>2<p\n>3</P><pre>x</pre><p>4</p><param><p>5</p><p>6</p><P>- Open<p>- Next</p>",
        f"<!-- <p>old</p> -->{filler}<script>show('<p>x</p>')</script><p>- A<!-- </p> --><br>- B</p >tail",
        f"{filler}<p>- Runs to the end",
        f"{filler}<!-- <p>- Hidden</p> -->",
        "",
        None,
    ]
    salaries = [
        "1 - 2",
        "007 - 1’0’0 CHF / year",
        "9 - 1 \nx",
        "90’000 CHF",
        "1'000 - 2'000",
        "1 - 2CHF",
        " 1 - 2",
    ]
    salaries += [
        "1 - 2\n",
        "١ - ٢",
        f"{'9' * 15} - {'9' * 15}",
        f"1 - {'9' * 16}",
        "",
        " ",
        None,
    ]
    valid_job = job("g", description("- Rust"), more="<pubdate> 01.07.2022 </pubdate>")
    escaped_job = job(
        "",
        None,
        more=f"<pubdate/><description>{escape(description('- A&amp;B'))}</description>",
    )
    bodies = [
        make_feed_xml(
            *(job(f"00{n}", description(text)) for n, text in enumerate(tech_lists))
        ),
        make_feed_xml(*(job(f" p{n} ", page) for n, page in enumerate(pages))),
        make_feed_xml(
            *(
                job(f"s{n}", description("- Java"), text)
                for n, text in enumerate(salaries)
            )
        ),
        make_feed_xml(
            valid_job,
            valid_job,
            job(None, None, None),
            "<job/>",
            f"<archive>{valid_job}</archive>",
            escaped_job,
        ),
        f'<!-- head --><feed version="2">{valid_job}</feed><!-- foot -->\n',
        *(
            None,
            "",
            "<jobs/>",
            "<jobs></jobs>",
            "busy <retry",
            make_feed_xml(valid_job)[:-30],
            make_feed_xml(valid_job) + "junk",
        ),
        *(
            f"<jobs>{valid_job}</jobs><jobs>{valid_job}</jobs>",
            make_feed_xml(valid_job, "<job><title>a & b</title></job>"),
        ),
    ]
    rows = [
        (n, at(f"07-0{2 + n % 5} 05:17:40.560295"), body)
        for n, body in enumerate(bodies)
    ]
    return rows + rows[::3]


def _random_post_id(rng: Random, count: int) -> int:
    base_id = 1 if rng.random() < 0.2 else rng.randrange(count)
    return base_id if base_id % 4 else (base_id - 20) << 36


def _random_tags(rng: Random) -> list[str] | None:
    return rng.choices(TAGS, k=rng.randint(0, 4)) if rng.random() < 0.9 else None


def _random_post_dates(rng: Random) -> dict:
    return {
        "creation_date": rng.choice(_CREATION_EPOCHS),
        "last_activity_date": epoch("07-01") + rng.randrange(3),
    }


def _make_post_log(rng: Random, id_column: str) -> list[dict]:
    versions = {}
    for _ in range(500):
        tags = _random_tags(rng)
        row = {
            "question_id": _random_post_id(rng, 260),
            id_column: _random_post_id(rng, 200),
            "tags": (
                None
                if tags is None
                else rng.choice(["{%s}"] * 8 + ["%s", "{{%s},x}"]) % ",".join(tags)
            ),
            "title": rng.choice(
                [None, "", "Why Java?", "Can&#39;t join in SQL", "文字化け"]
            ),
            "view_count": rng.choice([None, 0, 7]),
            "score": rng.choice([None, -1, 2]),
            "is_accepted": rng.choice([None, True, False]),
            "owner_user_id": rng.choice([None, *range(14)]),
            "owner_reputation": rng.choice([None, -5, 0, 1, 5000]),
            "fetched_at": at(
                rng.choice(["06-22", "06-23 23:59:59.999999", "06-24", "07-02"])
            ),
            **_random_post_dates(rng),
        }
        versions[row[id_column], row["fetched_at"]] = row
    tag_chains = [f"{{link{n},link{n + 1}}}" for n in range(3)] + [
        "{link0,go}",
        "{island,islet}",
        "{alone}",
    ]
    rows = list(versions.values())
    if id_column == "question_id":
        rows += [question(1001 + n, tags) for n, tags in enumerate(tag_chains)]
    return rows + rows[::7]


def _make_question_archive(rng: Random) -> list[dict]:
    owners = [None, {"user_id": 3, "display_name": "Zoë"}, {}]
    return [
        {
            "question_id": question_id,
            "tags": rng.choice(
                [
                    _random_tags(rng),
                    _random_tags(rng),
                    [None, "sql", "java", "sql"],
                    [None],
                ]
            ),
            "owner": rng.choice(owners),
            "bounty_amount": rng.choice([None, 50]),
            "migrated_from": rng.choice([None, {"question_id": 1}]),
            **_random_post_dates(rng),
        }
        for question_id in range(150, 250)
    ]


def _make_qa_responses(rng: Random) -> list[tuple]:
    extra_fields = [
        {
            "title": 'é "quoted" &amp; 🦀',
            "view_count": 3,
            "is_answered": True,
            "score": -2,
        },
        {
            "owner": {
                "user_id": 7,
                "accept_rate": 80,
                "link": "x",
                "badges": {"gold": {"count": 1}, "none": {}},
            }
        },
        {
            "owner": {},
            "bounty_amount": 50,
            "locked_date": None,
            "is_accepted": False,
            "rating": 0.5,
        },
        {
            "owner": "deleted",
            "migrated_to": {"other_site": "x"},
            "migratedness": 1,
            "odd key.?'": [1, {"a": 2}],
        },
        *(
            {"creation_date": value}
            for value in (None, "1650000000", 1650000000.5, True)
        ),
        {"answer_id": None, "Origin": 1, "keywords": "x"},
        {"question_id": 2**70, "only_in_rejects": 1},
    ]

    def random_item():
        ids = {
            "question_id": _random_post_id(rng, 230),
            "answer_id": _random_post_id(rng, 230),
        }
        return {
            **ids,
            "tags": _random_tags(rng),
            **_random_post_dates(rng),
            **rng.choice(extra_fields + extra_fields[:4] * 3),
        }

    envelopes = [
        {"has_more": True, "quota_remaining": 99},
        {"has_more": "true", "quota_remaining": "5"},
    ]
    envelopes += [
        {"has_more": 1, "quota_remaining": 99.5},
        {"has_more": False, "quota_remaining": 100},
        {},
    ]
    bodies = [
        json.dumps({"items": [random_item() for _ in range(12)], **envelope})
        for envelope in envelopes * 3
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        bodies[0][:-20],
        bodies[0] + "junk",
        bodies[0] * 2,
        f"[{bodies[0]}]",
    ]
    bodies += [
        '{"items":[]}',
        ' {"items":[1,null,"a",[],{}]}\n',
        '{"items":{},"has_more":true}',
        '{"items":null}',
    ]
    bodies += [
        '{"error_id":502,"quota_remaining":-1}',
        "{'items':[]}",
        '{"items":"[]"}',
    ]
    object_types = ["questions", "answers"] * 3 + ["comments"]
    rows = [
        (n, object_types[n % 7], at(f"07-0{2 + n % 3 // 2}"), body)
        for n, body in enumerate(bodies)
    ]
    return rows + rows[::4]


def _make_interest_responses(rng: Random, timestamps: list) -> list[tuple]:
    names = [
        "Java",
        "JAVA",
        "java",
        "SQL",
        "SQL",
        "C++",
        "Go",
        "Node.js",
        "",
        "Rust",
        None,
    ]
    invalid_points = [None, {"ts": None, "scores": [1, 1]}]
    invalid_points += [
        {"ts": timestamps[0], "scores": scores} for scores in (None, [], [None, 0, 0])
    ]
    rows = []
    for i in range(260):
        keywords = (
            rng.choices(names, k=rng.choice([1, 1, 1, 2, 2, 2, 0, 3]))
            if i % 40
            else None
        )
        max_score = 0 if keywords == ["Go"] else 100
        points = [
            {"ts": ts, "scores": [rng.randint(0, max_score) for _ in keywords or []]}
            for ts in rng.choices(timestamps, k=14)
        ]
        points = rng.choice(
            [points] * 4
            + [None, [], invalid_points, [*points, rng.choice(invalid_points)]]
        )
        rows.append((f"r{i}", at(f"07-0{1 + i % 2}"), keywords, points))
    return rows
