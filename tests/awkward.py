"""Edge-case tables covering ties, boundary values, nulls and duplicates.

All texts and feed lines are synthetic, and the malformed ones are intentional.
"""

import random

from tests.builders import at, line, retweet, tweet, timestamp_ms_at

TEXT_FRAGMENTS = [
    *(
        "Almar",
        "ÁLMAR,",
        "álmar",
        "calmar",
        "al#mar",
        "Almar/Brenes",
        "almar_x",
        "Almarя",
    ),
    *(
        "Coßio",
        "Cossío.",
        "U.U.",
        "u'u",
        "u’u",
        "uuu",
        "u…u",
        "UU",
        "faro-almar",
        "“Faro”",
        "olmo",
    ),
    *("Brenes\nBrenes", "brenesvive", "brenesvence", "bre️nes", "Brenes ya", "ДЕБАТЫ"),
    *(
        "#Voto",
        "#Voto",
        "#Voto",
        "#voto",
        "#Vóto,",
        "##voto",
        "#",
        "#…",
        "(#Voto)",
        "＃Voto",
    ),
    *(
        "#Almar",
        '#"a\\',
        "#a\nb",
        "#fin\t",
        "#cr\r\nlf\r",
        "#選挙",
        "#🔥",
        "#￮",
        "#a,b",
    ),
    *("", "", "hoy", "ya", "de", "@ana", "http://x.example/1", "&amp;", "🔥"),
]

INVALID_LINES = [
    *("", " ", "null", "17", '"text"', "plain words", '[{"text":"#Voto Almar"}]', "{}"),
    *(
        '{"text":"#Voto Almar',
        '{"text":"#Voto Almar",',
        '{"text":"Almar","user":{"id":1',
    ),
    *('{"text":"Almar"} tail', '{"text":"Almar"}{"text":"Almar"}', "{'text':'Almar'}"),
    *('{"text":null,"id":4}', '{"limit":{"track":3}}', '{"limit":null}'),
    '{"warning":{"text":"#Voto Almar"}}',
]

EDGE_CASE_LINES = [
    '{"text":5,"id":"7"}',
    '{"text":true,"id":7.0,"user":"ana","entities":[1]}',
    ' { "entities" : {"hashtags": {"text": "x"}}, "text" : "", "id": 8, "limit": 1 } ',
    '{"user":{"followers_count":"12"},"text":"\\u0023Voto \\u00c1lmar","id":9007199254740993}',
    '{"text":"faro","entities":{"hashtags":[1,{"text":"x"},null,{"text":null}]},"id":1e3}',
    '{"text":"faro","entities":{"hashtags":[{"text":null}]},"timestamp_ms":1715724000000}',
    '{"text":"faro","id":99999999999999999999,"user":{"followers_count":1.5}}',
]

_TIME_OFFSETS = [
    0,
    14.999999,
    15,
    30,
    45.000001,
    74.9,
    75,
    299.999,
    300,
    359.999,
    360,
    600,
    615,
    630,
]
_LATER_TIME_OFFSETS = [
    1230,
    1499.5,
    1500,
    1800,
    3599.999999,
    3600,
    3615,
    7199,
    7200,
    7200.5,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "1715724000",
    "1715724000000\n",
    "１７１５７２４００００００",
]
_DATES = [
    *(None, "unknown", "Fri Feb 30 22:00:00 +0000 2024"),
    *("Tue May 14 22:04:59 +0000 2024", "Wed May 15 00:00:07 +0200 2024"),
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for ``tweets``, ``feed_lines`` and ``tone_labels`` in random order."""
    rng = random.Random(seed)
    tweets = [_random_tweet(rng) for _ in range(400)]
    tweets += rng.sample(tweets, 30) + _handcrafted_tweets()
    rng.shuffle(tweets)

    payloads = (
        [_to_json_payload(row) for row in tweets[:200]]
        + INVALID_LINES
        + EDGE_CASE_LINES
    )
    payloads += rng.choices(payloads, k=40)
    rng.shuffle(payloads)
    lines = [
        line(line_id, _random_time_offset(rng), payload)
        for line_id, payload in enumerate(payloads)
    ]

    tones = ["positive", "negative", "neutral", None]
    ratings = [
        {"tweet_id": rng.randrange(170), "rater_id": i % 3, "tone": rng.choice(tones)}
        for i in range(200)
    ]
    return {"tweets": tweets, "feed_lines": lines, "tone_labels": ratings}


def _random_time_offset(rng: random.Random) -> float:
    return rng.choice(_TIME_OFFSETS + _LATER_TIME_OFFSETS)


def _random_text(rng: random.Random) -> str:
    prefix = rng.choice(["", "", "", "RT @ana: ", "RT @: ", "@ana "])
    return prefix + " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))


def _random_tweet(rng: random.Random) -> dict:
    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.85 else None

    def make_nullable_structs(field: str, values: list) -> object:
        return maybe_null([maybe_null({field: maybe_null(value)}) for value in values])

    arrival_seconds = _random_time_offset(rng)
    lag_seconds = rng.choice([0, 0, 0.001, -2, 7, 60, 300, 1800, 3600, 5000])
    timestamp = (
        timestamp_ms_at(arrival_seconds - lag_seconds)
        if rng.random() < 0.8
        else rng.choice(_INVALID_TIMESTAMPS)
    )
    user = {
        "screen_name": maybe_null(rng.choice(["ana", "Ana", "eva"])),
        "verified": maybe_null(rng.random() < 0.5),
        "followers_count": maybe_null(rng.choice([0, 5, 5, 70, 10**12])),
    }
    entities = {
        "hashtags": make_nullable_structs(
            "text", rng.choices(["Voto", "voto", ""], k=rng.randrange(4))
        ),
        "user_mentions": make_nullable_structs(
            "id", rng.choices(range(25), k=rng.randrange(3))
        ),
    }
    return tweet(
        3 if rng.random() < 0.2 else rng.randrange(150),
        arrival_seconds,
        maybe_null(_random_text(rng)),
        timestamp_ms=timestamp,
        created_at=rng.choice(_DATES),
        lang=rng.choice(["es", "und", "*", None]),
        user_id=maybe_null(rng.randrange(20)),
        user=maybe_null(user),
        in_reply_to_status_id=rng.choice([None, None, 3, rng.randrange(-10, 150)]),
        entities=maybe_null(entities),
        extended_tweet=rng.choice(
            [None, None, {"full_text": maybe_null(_random_text(rng))}]
        ),
    )


def _handcrafted_tweets() -> list[dict]:
    """Build scenarios that random generation would not produce."""
    reply_chain = [
        tweet(1000 + i, 600, "ya", in_reply_to_status_id=999 + i) for i in range(40)
    ]
    hashtag_pairs = [f"#c{i * 7 % 13} #c{(i + 1) * 7 % 13}" for i in range(12)]
    cooccurrence_tweets = [
        tweet(2000 + i, 615, text) for i, text in enumerate(hashtag_pairs * 2)
    ]
    near_duplicates = [
        tweet(3000 + i, seconds, f"@u{i}  vota ya http://x.example/{i}", user_id=i % 4)
        for i, seconds in enumerate([0, 600, 1200, 1800.000001, 1801, 1802, 4000])
    ]
    verified_users = [
        (0, "FaroOficial"),
        (1, "Brenes_uu"),
        (2, "olmo"),
        (2, "faro"),
        (40, "Cossio"),
    ]
    verified_user_tweets = [
        tweet(
            4000,
            0,
            None,
            user_id=user_id,
            user={"screen_name": screen_name, "verified": True},
        )
        for user_id, screen_name in verified_users
    ]
    retweet_chain = [retweet(5000 + i, 41 + i, 40 + i) for i in range(3)] + [
        retweet(5009, 41, 0)
    ]
    long_tweets = [
        tweet(6000, 3615, "de " * 5000 + "#Final Cossío", received_at=at(3616))
    ]
    # User 40 repeatedly posts the same text that other users retweet.
    repeated_posts = [tweet(i << 40, 0, "hola", user_id=40) for i in (2, 5, 9)]
    repeated_posts += [retweet(i << 40, 41, 40) for i in range(1, 11)]
    return (
        reply_chain
        + cooccurrence_tweets
        + near_duplicates
        + verified_user_tweets
        + retweet_chain
        + long_tweets
        + repeated_posts
    )


def _to_json_payload(row: dict) -> dict:
    return {key: value for key, value in row.items() if key != "received_at"}
