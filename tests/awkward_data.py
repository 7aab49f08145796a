"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values come from small pools, so that ties, duplicates, boundary values, cycles and nulls are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from hubbub.sources import schemas
from tests.builders import at, to_epoch, write_rows

COMMUNITIES = [
    "velmarnews",
    "VelmarNews",
    "tech",
    "TECH",
    "café",
    "a/b=c",
    " padded ",
    "",
    "007",
    "unlisted",
]
AUTHORS = [
    "ann",
    "Ann",
    "bob",
    "BOB",
    "cyd",
    "Émile",
    "dee",
    "eve",
    "fay",
    "gus",
    "🚀",
    "～",
    "",
    "None",
    "NONE",
]
PHRASES = [
    *(
        "the zorvath plan",
        "Zorvath",
        "a quenlo b",
        "x BRIMTAX y",
        "plenth accord",
        "it o'drevan is",
        "NÉVRULA",
    ),
    *(
        "glim_9",
        "glim🚀9",
        "100% thrum",
        "an ulvane one",
        "edit: no",
        "line\nbreak",
        "tab\there",
        "back\\slash",
    ),
    *('say "hi", then', "森 雲", "café", " ", "42", "\r\n", "#hash/R/Tech/r/x"),
]
WHOLE_BODIES = [
    *("", "[deleted]", "[removed]"),
    *(
        "Share this  one message\twith everyone ",
        "share this one message with everyone",
    ),
]
FLAIRS = ["", "fan", "Fan", "fan "]
LINKS = [
    *(f"https://a.example/{suffix}" for suffix in ("x", "x/", "x?q#f", "X//#f?q")),
    "",
    "/",
    "?q",
]
WATCH_TERMS = [
    *(
        ("zorvath", "% zorvath %"),
        ("zorvath", "% zorvath %"),
        ("zorvath", "zorvath%"),
        ("quenlo", "%quenlo%"),
    ),
    *(
        ("glim", "%glim_9%"),
        ("glim/build", "%glim\\_9%"),
        ("thrum", "%100\\% thr\\um%"),
        ("shouted", "%BRIMTAX%"),
    ),
    *(
        ("névrula", "%névrula%"),
        ("feud", "%zorvath%quenlo%"),
        ("slash", "%k\\\\s%"),
        ("", "_%"),
        ("blank", ""),
    ),
]
# New Year, both US daylight saving transitions, report range boundaries, and the bounds of the plausible year range.
BASE_TIMESTAMPS = [
    *(
        datetime(2017, 1, 1),
        datetime(2017, 1, 2),
        datetime(2017, 3, 1, 10),
        datetime(2017, 3, 12, 2),
    ),
    *(
        datetime(2017, 4, 1),
        datetime(2017, 10, 1),
        datetime(2017, 11, 5, 1),
        datetime(2017, 11, 5, 6),
    ),
    *(
        datetime(2017, 12, 4),
        datetime(2018, 1, 1),
        datetime(2010, 1, 1),
        datetime(2031, 1, 1),
    ),
]
OFFSETS = [
    -3600,
    -1800,
    -1,
    -0.5,
    0,
    0,
    0.000001,
    600,
    1800,
    1800.000001,
    3599.5,
    3600,
    7 * 3600,
]
EXTREME_TIMESTAMPS = [
    at("0001-01-10"),
    at("1582-10-10"),
    at("1969-12-31 23:59:59.5"),
    at("9999-12-31"),
]
ARRIVAL_STEPS = [0, 0, 0.000001, 1, 60, 60, 60, 120, 300, 300, 600, 900, 3600]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all edge-case tables and write them as Parquet."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        write_rows(
            data_dir / f"{name}.parquet",
            (schemas.STORED_TABLES | schemas.LANDED_TABLES)[name],
            rows,
        )


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        comments = [self.comment(index) for index in range(900)]
        comments += [
            self.comment(self.randrange(900)) for _ in range(250)
        ] + self.sample(comments, 80)
        history = self.sample(comments, 200) + [
            self.comment(self.randrange(800, 1100)) for _ in range(200)
        ]
        submissions = [self.submission(self.randrange(70)) for _ in range(110)]
        return {
            "community_comments": comments,
            "user_comments": [
                row | {"subreddit": self.maybe(row["subreddit"])} for row in history
            ],
            "submissions": submissions + submissions[:5],
            "community_registry": [
                {"subreddit": name}
                for name in [*COMMUNITIES[:-1], "Tech", "silent", None]
            ],
            "watch_terms": [
                {"topic": topic, "pattern": pattern} for topic, pattern in WATCH_TERMS
            ],
            "comment_feed": self.feed(),
            "history_listings": self.landed(
                "listing_id",
                [self.raw_comment(self.randrange(700, 1300)) for _ in range(300)],
            ),
            "submission_results": self.landed(
                "result_id", [self.raw_submission() for _ in range(150)]
            ),
            "thread_docs": self.landed(
                "fetch_id", [{"doc": doc} for doc in self.documents()]
            ),
            "timeline_pages": self.landed("page_id", [self.page() for _ in range(40)]),
            "archive_comments": self.archive(comments),
        }

    def archive(self, comments: list[dict]) -> list[dict]:
        """Generate archive rows for existing and new comments, some with a null community or an invalid string."""
        corruptions = [
            {},
            {},
            {},
            {"subreddit": None},
            {"author": "x" * 21},
            {"body": "a\0b"},
        ]
        rows = self.sample(comments, 80) + [
            self.comment(self.randrange(850, 1000)) for _ in range(200)
        ]
        return self.landed(
            "record_id", [row | self.choice(corruptions) for row in rows]
        )

    def maybe(self, value: object, null_rate: float = 0.07) -> object:
        return None if self.random() < null_rate else value

    def pick(self, pool: list) -> object:
        return self.maybe(self.choice(pool))

    def moment(self) -> datetime | None:
        if self.random() < 0.02:
            return self.choice(EXTREME_TIMESTAMPS)
        return self.maybe(
            self.choice(BASE_TIMESTAMPS) + timedelta(seconds=self.choice(OFFSETS))
        )

    def text(self) -> str | None:
        if self.random() < 0.25:
            return self.choice(WHOLE_BODIES)
        return self.maybe(" ".join(self.choices(PHRASES, k=self.randint(1, 4))))

    def number(self) -> int | None:
        return self.pick([-(2**31), -3, 0, 0, 1, 2, 2, 15, 40, 2**31 - 1])

    def comment(self, index: int) -> dict:
        link_id = f"t3_s{index // 15}"
        nearby_index = index - self.randint(-1, 4)
        random_index = self.randrange(1000)
        return {
            "id": f"c{index}",
            "subreddit": self.choice(COMMUNITIES),
            "parent_id": self.pick(
                [
                    link_id,
                    link_id,
                    f"t1_c{random_index}",
                    "t1_",
                    f"c{nearby_index}",
                    *[f"t1_c{nearby_index}"] * 9,
                ]
            ),
            "link_id": self.maybe(link_id),
            "link_permalink": self.maybe(f"/{link_id}"),
            "author": self.pick(AUTHORS),
            "created": self.moment(),
            "created_utc": self.moment(),
            "author_flair_text": self.pick(FLAIRS),
            "author_flair_css": self.pick(FLAIRS),
            "edited": self.pick([True, False]),
            "body": self.text(),
        }

    def submission(self, index: int) -> dict:
        counts = {
            name: self.number() for name in ("downs", "ups", "score", "num_comments")
        }
        return {
            **self.comment(0),
            **counts,
            "id": f"s{index}",
            "subreddit": self.pick(COMMUNITIES[:5]),
            "domain": self.pick(
                ["a.example", "A.example", "b.example", "self.tech", "Self.tech", ""]
            ),
            "name": self.maybe(f"t3_s{index}"),
            "permalink": self.maybe("/somewhere"),
            "url": self.pick(LINKS),
            "selftext": self.text(),
            "title": self.text(),
        }

    def raw(self, stored_row: dict, limits: dict[str, int]) -> dict:
        """Convert a stored row to raw format. Some strings reach or exceed their length limit, or contain U+0000."""
        row = stored_row | {
            "id": self.maybe(stored_row["id"], 0.03),
            "edited": self.pick(["false", "true", "0", "1.5e9", "x"]),
        }
        for name in ("created", "created_utc"):
            invalid_epoch = self.choice([float("nan"), float("inf"), 1e18, -1e12])
            row[name] = (
                invalid_epoch
                if self.random() < 0.03
                else stored_row[name] and to_epoch(stored_row[name])
            )
        for name in self.sample(sorted(limits), self.choice([0, 0, 0, 1, 2])):
            max_length_text = "🚀" * limits[name]
            row[name] = self.choice(
                [
                    max_length_text,
                    f"{max_length_text} ",
                    f"{max_length_text}\0",
                    f"{row[name]}\0",
                ]
            )
        return row | {"author_flair_css_class": row["author_flair_css"]}

    def raw_comment(self, index: int) -> dict:
        return self.raw(self.comment(index), schemas.COMMENT_LIMITS)

    def raw_submission(self) -> dict:
        return self.raw(
            self.submission(self.randrange(40, 130)), schemas.SUBMISSION_LIMITS
        )

    def landed(self, id_column: str, rows: list[dict]) -> list[dict]:
        ids = self.sample(range(-len(rows), len(rows)), len(rows))
        return [
            row | {id_column: row_id, "fetched_at": datetime(2018, 2, 1)}
            for row, row_id in zip(rows, ids)
        ]

    def feed(self) -> list[dict]:
        """Generate feed deliveries that span the spring daylight saving transition, with IDs in random order."""
        arrived_at, rows = datetime(2018, 3, 10), []
        for step in range(700):
            arrived_at += timedelta(seconds=self.choice(ARRIVAL_STEPS))
            index = (
                self.randrange(800, 1400)
                if self.random() < 0.2
                else 850 + step * 3 // 4 + self.randint(-3, 3)
            )
            row = self.raw_comment(index) | {"arrived_at": arrived_at}
            if self.random() < 0.6:
                row |= {
                    "author": self.pick(AUTHORS[:3]),
                    "created_utc": to_epoch(arrived_at) - self.choice([5, 3600, 3601]),
                }
            rows.append(row)
        return self.landed("delivery_id", self.sample(rows, len(rows)))

    def nodes(self, depth: int) -> list[dict]:
        nodes = []
        for _ in range(self.randint(0, 3) if depth < 4 else 0):
            raw = self.raw_comment(self.randrange(800, 1200)) | {
                "edited": self.choice([False, True, 0, 1.5e9])
            }
            node = {
                name: raw[name]
                for name in schemas.RAW_COMMENT.names
                if self.random() < 0.97
            }
            node_with_replies = node | {"replies": self.nodes(depth + 1)}
            nodes.append(
                self.choice(
                    [{"kind": "more", "id": "stub"}, node, *[node_with_replies] * 4]
                )
            )
        return nodes

    def documents(self) -> list[str | None]:
        threads = [
            self.raw_submission() | {"comments": self.nodes(0)} for _ in range(50)
        ]
        docs = [
            json.dumps(
                thread, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
            )
            for thread in threads
        ]
        return [
            *docs,
            docs[0],
            docs[1][:-9],
            f"{docs[2]} x",
            f"[{docs[3]}]",
            "{}",
            "7",
            "",
            "<html>",
            None,
        ]

    def page(self) -> dict:
        tweets = [self.maybe(self.tweet()) for _ in range(self.randint(0, 8))]
        return {"account": self.choice(AUTHORS), "tweets": self.maybe(tweets)}

    def tweet(self) -> dict:
        def make_entities(field: str, pool: list) -> list | None:
            return self.maybe(
                [
                    self.maybe({field: self.pick(pool)})
                    for _ in range(self.randint(0, 3))
                ]
            )

        return {
            "id_str": self.maybe(str(self.randrange(90))),
            "author": self.maybe({"screen_name": self.pick([*AUTHORS, "#first"])}),
            "created_at": self.moment(),
            "lang": self.pick(["en", "EN", "de", ""]),
            "favorite_count": self.number(),
            "retweet_count": self.number(),
            "retweeted": self.pick([True, False]),
            "retweeted_status": self.maybe(
                {"author": self.maybe({"name": self.pick(AUTHORS[:4])})}, 0.5
            ),
            "entities": self.maybe(
                {
                    "hashtags": make_entities("text", FLAIRS),
                    "urls": make_entities("expanded_url", LINKS),
                }
            ),
            "text": self.text(),
        }
