"""Small edge-case input tables with nulls, duplicates, ties and malformed values.

All data is synthetic, including the deliberately corrupted texts and message bodies.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from postpulse.plans.common import DEFAULT_AUTHOR, DEFAULT_NOW
from tests.helpers import append_input_rows

ACCOUNTS = [
    DEFAULT_AUTHOR,
    "0" + DEFAULT_AUTHOR,
    *(str(number) for number in range(5, 35)),
]
USERNAMES = [
    "Ana_1",
    "ANA_1",
    "bo",
    "Cy",
    "Émile",
    "dee",
    "",
    "x y",
    None,
    *(f"User{n}" for n in range(14)),
]
WORDS = (
    "good Good GOOD bad bad meh glad cross goal song tired rude bueno Bueno malo malo gol canción ÑU nube sol río "
    "bon mauvais плохо ПЛОХО good, (bad) good_bad bad2good glad😀cross café 日本語 EspaÃ±a Ã© Ã "
    '@Ana_1 @ana_1 @BO @@bo a@bo @bo@Cy @Cy! é@dee @User1 @User2 @user3 @nobody "quoted" back\\slash \\u0041 [1.50]'
).split() + [
    "",
    "",
    "good\nbad",
    "malo\t",
    "\x01",
    "\N{LINE SEPARATOR}",
    "good\N{NO-BREAK SPACE}bad",
]
GLOSSARY = [
    ("es", "bueno", "good"),
    ("es", "malo", "very bad"),
    ("es", "gol", "goal"),
    ("es", "canción", "song"),
    ("es", "ñu", "malo"),
    ("fr", "bon", "good"),
    ("fr", "mauvais", "Bad"),
    ("ru", "плохо", "bad"),
    ("en", "good", "never used"),
]
LEXICON = {
    "sentiment_analysis": {"POS": "good glad", "NEG": "bad cross", "NEU": "meh glad"},
    "emotion_analysis": {
        "joy": "glad good",
        "anger": "cross bad",
        "neutral": "meh",
        "Awe": "cafe",
    },
    "topic_detector": {
        "sports": "goal",
        "music": "song goal",
        "film_&_stage": "日本語 very",
    },
    "mental_health_analysis": {"stress": "tired cross"},
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30T10:00:00.000Z",
    "2024-01-01T00:30:00",
    "2024-01-01 00:30:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:29:60Z",
    "2024-01-01T00:30:00Z\n",
    " 2024-01-01T00:30:00Z",
    "2024-01-01T00:30:00+0100",
    "2024-01-01",
]
PLACES = [
    {},
    {},
    None,
    {"place_id": "p1"},
    {"place_id": 7},
    {"place_id": None},
    {"place_id": "p😀"},
    {
        "place_id": "p1",
        "coordinates": {"type": "Point", "coordinates": [0.0005, -3.25]},
    },
    {"place_id": "p1", "coordinates": {"type": "Point", "coordinates": [12, 40.5, 3]}},
    {"place_id": "p2", "coordinates": {"type": "Point", "coordinates": ["1.5", 2.5]}},
    {"place_id": "p2", "coordinates": {"coordinates": [8.5]}},
    {"place_id": "p3", "coordinates": "unknown"},
    ["p1"],
    "nowhere",
]
MALFORMED_BODIES = [
    None,
    b"",
    b" \t\r\n",
    b"{bad",
    b"null",
    b"12",
    b'"{}"',
    b"{}",
    b'{"data":{}}',
    b'{"data":null}',
    b'{"data":[{"id":"1"}],"matching_rules":[{"id":"r","tag":"t"}]}',
    b'{"data":"{\\"id\\":\\"1\\"}"}',
    b'[{"data":{"id":"1"}}]',
    b'{"data":{"id":"1"}} x',
    b'{"data":{"id":"1"}}{"data":{"id":"2"}}',
    b'{"data":{"id":"1"}},{"data":{"id":"2"}}',
    b'{"data":{"id":"1"}}]}',
    b"{'data':{'id':'1'}}",
    b'{"data":{"id":01}}',
    b'{"data":{"id":"1",1.5:2.5}}',
    b'{"data":{"id":"1","text":"\xff\xfe"}}',
    b'{"data":{"id":"1","text":"\\x"}}',
    b'{"errors":[{"title":"stream interrupted"}]}',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value: object, probability: float = 0.92) -> object:
        return value if self.random() < probability else None

    def account(self) -> str:
        return DEFAULT_AUTHOR if self.random() < 1 / 3 else self.choice(ACCOUNTS)

    def post_id(self) -> str:
        return str(self.randrange(900, 1_200))

    def arrivals(self, count: int) -> list[datetime]:
        max_ages_seconds = [90, 90, 1_500, 9_000, 200_000]
        return sorted(
            DEFAULT_NOW
            - timedelta(seconds=self.randrange(self.choice(max_ages_seconds)))
            for _ in range(count)
        )

    def created_at(self, arrival_time: datetime) -> str | None:
        if self.random() < 0.12:
            return self.choice(INVALID_TIMESTAMPS)
        event_time = arrival_time - timedelta(
            seconds=self.choice(
                [0, 1, 1, 2, 30, 59.9995, 60, 61, 600, 86_400, -0.0005, -50]
            )
        )
        tz = timezone(timedelta(minutes=self.choice([0, 0, 0, 0, 330, -720])))
        precision = (
            "microseconds"
            if event_time.microsecond
            else self.choice(["milliseconds", "milliseconds", "seconds"])
        )
        return (
            event_time.astimezone(tz)
            .isoformat(timespec=precision)
            .replace("+00:00", "Z")
        )

    def text(self) -> str | None:
        text = " ".join(
            self.choices(WORDS, k=self.choice([0, 1, 2, 4, 4, 8, 8, 12, 300]))
        )
        return self.maybe(
            text.encode().decode("latin-1") if self.random() < 0.1 else text
        )

    def post(self, arrival_time: datetime) -> dict:
        post_id = self.post_id()
        previous_ids = [
            str(self.randrange(900, 910)) for _ in range(self.choice([1, 2]))
        ]
        return {
            "id": self.maybe(post_id),
            "author_id": self.maybe(self.account()),
            "created_at": self.created_at(arrival_time),
            "edit_history_tweet_ids": self.choice(
                [
                    [post_id],
                    [post_id],
                    [*previous_ids, post_id],
                    [],
                    [901, 5],
                    ["902", None],
                    None,
                ]
            ),
            "geo": self.choice(PLACES),
            "lang": self.choice(
                ["en", "en", "es", "es", "es", "fr", "ru", "ES", "und", None]
            ),
            "source": self.choice(["Web", "web", "Web ", "Móvil", "", None]),
            "text": self.text(),
            "matching_rules": self.maybe([{"id": "r1", "tag": "inner ⚽😀"}], 0.2),
            "tag": self.choice([None, None, "", "match", "prensa ñ"]),
        }

    def stored_post(self, arrival_time: datetime) -> dict:
        row = {
            name: _to_json_text(value)
            for name, value in self.post(arrival_time).items()
        }
        if self.random() < 0.05:
            row.update(geo='{"place_id":"p1"} x', edit_history_tweet_ids='["901",')
        return dict.fromkeys(row) if self.random() < 0.02 else row

    def body(self, arrival_time: datetime) -> bytes:
        data = {
            name: value
            for name, value in self.post(arrival_time).items()
            if value is not None or self.random() < 0.5
        }
        ref_types = self.choice(
            [
                [],
                ["replied_to"],
                ["replied_to"],
                ["quoted", "replied_to", "replied_to"],
                ["retweeted"],
            ]
        )
        data["referenced_tweets"] = [
            {"type": ref_type, "id": self.maybe(self.post_id())}
            for ref_type in ref_types
        ]
        if self.random() < 0.15:
            malformed_refs = [
                [None, 3, *data["referenced_tweets"]],
                {"type": "replied_to", "id": "901"},
            ]
            data["referenced_tweets"] = self.choice(malformed_refs)
            data.update(
                author_id=int(self.account()),
                in_reply_to_user_id=True,
                unknown={"deep": [1, 2.5]},
            )
        two_rules = [{"id": "r2", "tag": "outer 😀"}, {"id": "r3"}]
        rules = self.choice([None, [], [{"id": "r2"}], two_rules, {"tag": "no array"}])
        message = {"data": data, "matching_rules": rules}
        text = json.dumps(
            message, ensure_ascii=self.random() < 0.3, indent=self.maybe(1, 0.1)
        )
        return (
            text.replace("good\\n", "good\n") if self.random() < 0.3 else text
        ).encode()

    def response(self, response_id: int) -> dict:
        endpoint = self.choice(["mentions", "mentions", "users"])
        if endpoint == "mentions":
            data = [
                {"id": self.post_id(), "author_id": self.maybe(self.account())}
                for _ in range(self.randrange(6))
            ]
        else:
            data = [
                {
                    "id": self.maybe(self.choice([*ACCOUNTS, "77", 78])),
                    "name": self.choice(["A", None]),
                    "username": self.choice(USERNAMES),
                }
                for _ in range(self.randrange(4))
            ]
        valid_bodies = [{"data": data}] * 6 + [
            {"data": data, "errors": []},
            {"data": [None, 5, *data]},
        ]
        invalid_bodies = [
            {"errors": [1]},
            {"meta": {}},
            {"data": {"id": "5"}},
            {"data": 1, "errors": 1},
            data,
        ]
        body = json.dumps(self.choice(valid_bodies + invalid_bodies))
        return {
            "response_id": response_id,
            "endpoint": endpoint,
            "user_id": self.maybe(self.account()),
            "fetched_at": DEFAULT_NOW - timedelta(days=self.randrange(6)),
            "http_status": self.choice([200] * 6 + [429, 503, None]),
            "body": self.choice([body] * 8 + [body[:-1], body + "}", "<html>", None]),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)


def _to_json_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    bronze = [
        {
            "message_id": message_id,
            "received_at": arrival_time,
            **generator.stored_post(arrival_time),
        }
        for message_id, arrival_time in enumerate(generator.arrivals(400))
    ]
    arrival_times = generator.arrivals(400)
    bodies = [generator.body(arrival_time) for arrival_time in arrival_times]
    for index, body in zip(
        generator.sample(range(len(bodies)), len(MALFORMED_BODIES)), MALFORMED_BODIES
    ):
        bodies[index] = body
    gold = [
        generator.stored_post(arrival_time) for arrival_time in generator.arrivals(250)
    ]
    gold += [{**row, "id": "1"} for row in generator.sample(bronze, 60)]
    for row in gold:
        row["text_en"] = generator.text()
        row["sentiment_analysis"] = generator.choice(
            ["POS", "POS", "NEG", "NEG", "NEU", "NEU", "pos", "NEG ", None]
        )
        row["emotion_analysis"] = generator.choice(["joy", "anger", 'say "ñ" 😀', None])
        row["topic_detector"] = generator.choice(
            ["sports", "music", "food", "Zoo", "film_&_stage", None]
        )
    mentions = [
        {
            "id": generator.post_id(),
            "author_id": generator.maybe(generator.choice(ACCOUNTS)),
            "target_id": generator.account(),
            "created_ts": generator.maybe(event_time),
        }
        for event_time in generator.arrivals(120)
    ]
    profiles = [
        {
            "id": account_id,
            "name": generator.choice(["A", "", None]),
            "username": generator.choice(USERNAMES),
            "fetched_at": DEFAULT_NOW - timedelta(days=age_days),
        }
        for account_id in ACCOUNTS[1:-3]
        for age_days in generator.sample(range(6), generator.choice([1, 1, 3]))
    ]
    profiles.append(
        {"id": DEFAULT_AUTHOR, "name": "A", "username": "Bo", "fetched_at": DEFAULT_NOW}
    )
    rules = [
        {
            "rule_id": generator.choice(["9", "10", "11", "12"]),
            "tag": generator.choice([None, "", "teams", "Teams", "ñ"]),
            "username": name,
            "added_at": generator.choice(bronze[:200])["received_at"],
            "deleted_at": generator.maybe(
                generator.choice(bronze[200:])["received_at"], 0.3
            ),
        }
        for name in [
            "BO",
            "bo",
            "bo",
            "ana_1",
            "ÉMILE",
            "cy",
            " dee",
            "user1",
            "User2",
            "User2",
            "user5",
            "gone",
        ]
    ]
    return {
        "bronze_posts": bronze,
        "broker_messages": [
            {"message_id": message_id, "enqueued_at": arrival_time, "body": body}
            for message_id, (arrival_time, body) in enumerate(
                zip(arrival_times, bodies)
            )
        ],
        "labeled_posts": generator.repeated(gold),
        "mention_log": generator.repeated(mentions),
        "user_profiles": generator.repeated(profiles),
        "api_responses": [
            generator.response(response_id) for response_id in range(200)
        ],
        "watchlist": [
            {"username": name}
            for name in [
                "bo",
                "BO",
                "ana_1",
                "@cy",
                "émile",
                "user3",
                "user4 ",
                "",
                None,
                "gone",
            ]
        ],
        "stream_rules": generator.repeated(rules),
        "glossary": [
            {"lang": lang, "term": term, "english": english}
            for lang, term, english in GLOSSARY
        ],
        "lexicon": [
            {"model_name": model, "label": label, "term": term}
            for model, labels in LEXICON.items()
            for label, terms in labels.items()
            for term in terms.split()
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    for table_name, rows in generate_edge_case_tables(seed).items():
        append_input_rows(data_dir, table_name, rows)
