"""Small synthetic input tables covering edge cases: ties, duplicates, nulls and malformed text."""

from __future__ import annotations

import random

from candor.schemas import REVIEW_COLUMNS
from tests.pages import (
    MARCH_3,
    PLAIN_DATE,
    RELATIVE_DATE,
    card,
    detail_page,
    list_page,
    profile_page,
)
from tests.support import at

NAN, INF = float("nan"), float("inf")
OVERFLOWING_INTEGER = "9" * 20
REVIEW_IDS = [*range(1, 40), 2**31 + 5, 2**53 + 1, 2**63 - 1]
AUTHORS = ["AB12", "AB12", "AB12", "CD34", "EF56", "GH_78", "NOPAGE"]
WORDS = "room pool staff bed view noise soup tram towel lobby The the it's don't ' CLEAN café l’hôtel <br/> 42".split()
EDGE_CASE_TEXTS = ["", " padded ", "tab\there", '"unpaired', "back\\slash\\", "\x00nul"]
EDGE_CASE_TEXTS += ["Ελληνικά 客房", "cr\rinside", "\u2028x"]
DATES = [
    MARCH_3,
    "",
    PLAIN_DATE.format("May 5, 2015"),
    MARCH_3 + RELATIVE_DATE.format("June 30, 2014"),
    MARCH_3 + RELATIVE_DATE.format(f"July {OVERFLOWING_INTEGER}, 2014"),
    RELATIVE_DATE.format("July 1, 99999999999") + PLAIN_DATE.format("Sept\t31, 0007"),
]
PROFILES = [
    profile_page(),
    profile_page(),
    profile_page(counts=("1,234", 7, 0, 0, 0)),
    profile_page("poor_level9", 2020, None, (0, "9" * 400, 1, 0, 0)),
    profile_page("new", None, None, ()),
    "<p>This profile is private.</p>",
    None,
]
MODEL_TERMS = [
    ("room", 0, 1.5),
    ("pool", 2, 2.0),
    ("bed", 2, 0.5),
    ("the", 3, 1.0),
    ("view", 5, 0.0),
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "trust_requests": _requests(),
        "list_pages": _list_pages(rng),
        "detail_pages": _detail_pages(rng),
        "profile_pages": _profile_pages(rng),
        "review_archive": _archive(rng),
        "training_lines": _training_lines(rng),
        "feature_lines": _feature_lines(rng),
        "score_log": _score_log(rng),
        "stop_words": [{"word": word} for word in ("the", "THE", "It's", "", "café")],
        "model_terms": [
            {"term": term, "slot": slot, "idf": idf} for term, slot, idf in MODEL_TERMS
        ],
        "model_vectors": _model_vectors(),
        "site_pages": _site_pages(),
    }


def _text(rng: random.Random) -> str:
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.2
        else " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))
    )


def _fetch_log(rng: random.Random, fetches: list[dict]) -> list[dict]:
    """Build a fetch log with sequential IDs, tied and out-of-order timestamps, and some duplicate rows."""
    log = [
        {"fetch_id": i, "fetched_at": at(12 * rng.randint(0, 5)), **fetch}
        for i, fetch in enumerate(fetches)
    ]
    return log + rng.sample(log, len(log) // 5)


def _requests() -> list[dict]:
    rows = [
        (1, 7, 1),
        (1, 7, 1),
        (2, 8, 1),
        (3, 7, 2),
        (4, None, 3),
        (5, 7, None),
        (6, 7, 99),
        (7, -7, 4),
        (8, 7, 5),
    ]
    return [
        dict(zip(("request_id", "location_id", "business_id"), row), requested_at=at(0))
        for row in rows
    ]


def _list_pages(rng: random.Random) -> list[dict]:
    def make_card() -> str:
        text = _text(rng) + rng.choice(["", "", "...", "... "])
        fields = {
            "uid": rng.choice(AUTHORS),
            "rating": rng.randint(1, 5),
            "text": text,
            "date": rng.choice(DATES),
        }
        if rng.random() < 0.15:
            fields[rng.choice(["uid", "rating", "text"])] = None
        return card(
            rng.choice(
                [
                    *REVIEW_IDS,
                    *[1] * 10,
                    OVERFLOWING_INTEGER,
                    OVERFLOWING_INTEGER,
                    "007",
                ]
            ),
            **fields,
        )

    def make_fetch(business_id: int, offset: int, html: str | None) -> dict:
        return {
            "location_id": rng.choice([7, 7, 8]),
            "business_id": business_id,
            "page_offset": offset,
            "html": html,
        }

    pagination_offsets = {
        1: (10, 90, 45, OVERFLOWING_INTEGER),
        2: (30, 10),
        3: (),
        4: (20,),
    }
    fetches = [
        make_fetch(5, 0, None),
        make_fetch(5, 10, list_page(card(3))),
        make_fetch(6, 2**31 - 1, ""),
    ]
    for _ in range(70):
        business_id = rng.choice([1, 1, 1, 2, 3, 4])
        html = list_page(
            *(make_card() for _ in range(rng.randint(0, 10))),
            links=pagination_offsets[business_id],
        )
        offset = rng.choice([0, 0, 10, 20, 40, 50, 15, -10])
        fetches.append(
            make_fetch(business_id, offset, html if rng.random() < 0.85 else None)
        )
    return _fetch_log(rng, fetches)


def _detail_pages(rng: random.Random) -> list[dict]:
    def make_fetch(review_id: int) -> dict:
        reviews = [
            (rng.choice([review_id, review_id, f"{review_id}0"]), _text(rng))
            for _ in range(rng.randint(0, 3))
        ]
        html = detail_page(*reviews) if rng.random() < 0.9 else None
        return {
            "location_id": 7,
            "business_id": rng.randint(1, 4),
            "review_id": review_id,
            "html": html,
        }

    return _fetch_log(
        rng, [make_fetch(rng.choice([*REVIEW_IDS, *[1] * 15])) for _ in range(90)]
    )


def _profile_pages(rng: random.Random) -> list[dict]:
    authors = [*AUTHORS[:-1], "nopage", "STRASSE", ""]
    return _fetch_log(
        rng,
        [{"uid": rng.choice(authors), "html": rng.choice(PROFILES)} for _ in range(60)],
    )


def _site_pages() -> list[dict]:
    snapshots = [
        ("/Hotel_Review-g7-d99", list_page(card(500))),
        (
            "/Hotel_Review-g7-d99",
            list_page(
                card(501, "NEW1", text="Cut..."), card(1, text="Cut..."), links=(10, 35)
            ),
        ),
        (
            "/Hotel_Review-g7-d99-or10",
            list_page(card(502, "new1", text="Cut..."), card(501, text="Cut...")),
        ),
        ("/Hotel_Review-g7-d99-or20", list_page(card(503, "LOST"))),
        ("/Hotel_Review-g7-d99-or20", None),
        ("/Hotel_Review-g7-d5", list_page(card(504, "NOPAGE"), links=(10,))),
        ("/Hotel_Review-g7-d1", list_page(card(505))),
        ("/Hotel_Review-g8-d1-or30", list_page(card(506, text="Cut..."))),
        ("/ShowUserReviews-g7-d99-r501", detail_page((501, "In full"))),
        ("/MemberOverlay?uid=NEW1", profile_page()),
        ("/MemberOverlay?uid=nopage", profile_page()),
    ]
    return [
        {"copy_id": i, "url_path": path, "html": html}
        for i, (path, html) in enumerate(snapshots)
    ]


def _archive(rng: random.Random) -> list[dict]:
    def make_number() -> float | None:
        return rng.choice(
            [0.0] * 12 + [1.0] * 4 + [2.0, -0.0, -1.0, 900.0, None, NAN, INF]
        )

    return [
        {
            **{name: make_number() for name in REVIEW_COLUMNS[8:]},
            "row_id": row_id,
            "location_id": rng.choice([7, 7, 8, None]),
            "business_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            "id": rng.choice([*REVIEW_IDS, *range(100, 200), -4, -5]),
            "uid": rng.choice([*AUTHORS, "ab12", "straße", " ab12", "", None]),
            "rating": rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 5.0, None, NAN]),
            "review_month": rng.choice(
                ["march", "MAR", "May", "sept", " june", "", None]
            ),
            "review_day": rng.choice([3, 31, 0, None]),
            "review_year": rng.choice([2016, 2015, 1000, 999, 10_000, None]),
            "review": rng.choice(
                [*(_text(rng) for _ in range(15)), "two\nlines", None]
            ),
            "user_id": rng.choice(["walker", "#first", "", None]),
            "is_training": rng.random() < 0.4,
            "loaded_at": at(rng.choice([-5000, -2208, -1, 0, 24, 24, 100])),
        }
        for row_id in range(300)
    ]


def _training_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        counts = (str(rng.choice([0, 0, 0, 1, 2.5, "1e1", "", "-1"])) for _ in range(7))
        fields = [
            rng.choice(["5", "005", "-5", *map(str, REVIEW_IDS)]),
            "ab12",
            str(rng.randint(1, 5)),
        ]
        fields += ["may", "5", "", _text(rng), "walker", *counts]
        if rng.random() < 0.25:
            malformed_values = [
                "",
                "4,5",
                "NaN",
                "1e999",
                " 4",
                "+4",
                "4.",
                "4d",
                "٤",
                "4\u2028",
                "3000000000",
                OVERFLOWING_INTEGER,
            ]
            fields[rng.choice([0, 2, 4, 14])] = rng.choice(malformed_values)
        return "\t".join(fields)

    header = "\t".join(REVIEW_COLUMNS)
    files = {
        "plain.tsv": (
            1,
            [
                header,
                *(make_line() for _ in range(70)),
                header,
                "",
                None,
                "short\tline",
            ],
        ),
        "_no header/ü 100%.tsv": (
            2,
            [make_line() for _ in range(20)] + [f"{make_line()}\n{make_line()}"],
        ),
        "": (0, [make_line() for _ in range(10)]),
    }
    rows = [
        (name, first_line_no + i, text)
        for name, (first_line_no, texts) in files.items()
        for i, text in enumerate(texts)
    ]
    return [
        dict(zip(("file_name", "line_no", "line_text"), row), line_id=i)
        for i, row in enumerate(rows)
    ]


def _feature_lines(rng: random.Random) -> list[dict]:
    def make_line(num_features: int) -> str:
        values = (
            rng.choice(["0", "0.0", "0.0", "1", "2.5", "3e0", "1.5E-1", "-0.5"])
            for _ in range(num_features)
        )
        return "\t".join([str(rng.choice(REVIEW_IDS)), *values])

    malformed_lines = [None, "", "7", "7\t", "7\tNaN\t1\t1\t1", "7\t1e999\t1\t1\t1"]
    malformed_lines += [f"{OVERFLOWING_INTEGER}\t1\t1\t1\t1", "7.0\t1\t1\t1\t1"]
    lines = [(1, rng.random() < 0.7, make_line(4)) for _ in range(120)]
    lines += [
        (1, True, text)
        for text in [
            *malformed_lines,
            make_line(3),
            make_line(5),
            f"{make_line(4)}\n{make_line(4)}",
            f"{make_line(4)}\r",
        ]
    ]
    lines += [
        (2, is_training, make_line(num_features))
        for is_training in (True, False)
        for num_features in (2, 3)
    ]
    lines += [(3, True, make_line(2)), (4, False, make_line(2)), (5, True, "n/a")]
    lines += [
        (6, is_training, "9\t900\t900")
        for is_training in (True, False)
        for _ in range(12)
    ]
    lines += [(7, True, text) for text in ["1\t0\t0"] * 3 + ["2\t1\t2"] * 7] + [
        (7, False, "3\t0\t1")
    ]
    return [
        dict(zip(("request_id", "is_training", "line_text"), row), line_id=i)
        for i, row in enumerate(lines)
    ]


def _score_log(rng: random.Random) -> list[dict]:
    edge_case_scores = [
        0.0,
        -0.0,
        0.05,
        -0.05,
        0.01,
        -0.01,
        0.3,
        -0.3,
        None,
        NAN,
        INF,
        -INF,
    ]
    log = [
        {
            "score_id": score_id,
            "request_id": rng.choice([1, 1, 1, 2, 3, 4]),
            "business_id": rng.choice([1, 1, 1, 2, 3]),
            "id": rng.choice([*REVIEW_IDS, *range(100, 160), *[1] * 30, 999]),
            "ranking_score": rng.choice(
                [*edge_case_scores, *(rng.uniform(-1, 1) for _ in range(6))]
            ),
            "scored_at": at(12 * rng.randint(0, 5)),
        }
        for score_id in range(300)
    ]
    special_cases = [(5, None), (6, 0.0), (6, -0.0), (7, -0.2)]
    for i, (request_id, score) in enumerate(special_cases):
        log.append(
            {
                **log[0],
                "score_id": 300 + i,
                "request_id": request_id,
                "ranking_score": score,
            }
        )
    return log + rng.sample(log, 40)


def _model_vectors() -> list[dict]:
    vectors = {
        1: (3.0, [(0, 1.0), (0, 2.0), (2, 1.0), (6, 4.0), (8, 1.0)]),
        2: (
            2.5,
            [
                (3, 1.0),
                (None, 5.0),
                (2, None),
                (6, 5.0),
                (12, 2.0),
                (13, 9.0),
                (-1, 9.0),
            ],
        ),
        3: (0.5, []),
        4: (-0.25, [(1, 3.0), (7, -1.0)]),
    }
    return [
        {
            "vector_id": vector_id,
            "alpha": alpha,
            "entries": [{"slot": slot, "weight": weight} for slot, weight in entries],
        }
        for vector_id, (alpha, entries) in vectors.items()
    ]
