"""Small edge-case datasets with many ties, nulls, duplicates and extreme values.

All data, including the corrupted text, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import URL

LONG_MAX = 2**63 - 1
# A Monday at midnight UTC, six days before daylight saving time starts in New York.
START_EPOCH = 1_709_510_400

USER_IDS = [0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -3, 2**40, LONG_MAX]
VIDEO_IDS = [7, 7, 7, 7, 7, 0, 1, 2, 3, 4, 5, 10, 15, -LONG_MAX - 1, 2**40]
TAGS = ["a", "b", "c", "A", " a", "", "é", "é", "～", "\U0001f3ac"]

_VALID_TIMES = [
    "01.03.2024T00:00:00",
    "04.03.2024T00:00:00",
    "04.03.2024T00:30:00",
    "10.03.2024T02:30:00",
    "29.02.2024T23:59:59",
    "31.12.2023T12:00:00",
    "01.01.0001T00:00:00",
    "10.10.1582T00:00:00",
]
_BAD_TIMES = [
    "31.02.2024T09:15:00",
    "29.02.2023T00:00:00",
    "01.01.0000T00:00:00",
    "01.03.2024T24:00:00",
    "01.03.2024T23:59:60",
    "1.3.2024T00:00:00",
    "01.03.2024T00:00:00\n",
    "٠١.03.2024T00:00:00",
]
_BAD_EMAILS = ["a@b", "é@mail.example", "a@mail.example\n", "a b@mail.example", ""]
_BAD_NUMBERS = ["0", "-5", "1.5", "1e3", "soon", "", str(LONG_MAX + 1), "١٢", "\x0012"]


def _choose_mostly_valid(rng, valid_values, edge_cases=()):
    return rng.choice(valid_values if rng.random() < 0.95 else [None, *edge_cases])


def _random_arrival_time(rng):
    offset = rng.choice(
        [-4 * 86_400, 0, 7_200, 7_200.5, 86_401, 6 * 86_400 + 9_000, 2_000_000]
    )
    return datetime(1970, 1, 1) + timedelta(seconds=START_EPOCH + offset)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return [(*row, _random_arrival_time(rng)) for row in rows]


def user_rows(seed=1):
    rng = Random(seed)

    def make_row():
        user_id = _choose_mostly_valid(
            rng, USER_IDS[:-2] + list(range(100, 130)) + [LONG_MAX]
        )
        email = (
            f"{rng.choice('uU')}{(user_id or 0) + (rng.random() < 0.1)}@mail.example"
        )
        return (
            user_id,
            _choose_mostly_valid(
                rng, ["Ida", "Ida", "Ida", " ", "～", "\U0001f3ac"], [""]
            ),
            _choose_mostly_valid(rng, ["Voss"], [""]),
            _choose_mostly_valid(rng, [email], _BAD_EMAILS),
            _choose_mostly_valid(rng, ["US", "US", "CA", "UK"], ["us", "GB", "DE", ""]),
            _choose_mostly_valid(rng, ["0", "1"], ["01", "2", " 1", "xx"]),
            rng.choice([None, None, "", ";", "a", "a;a;b", "A; a;é"]),
            _choose_mostly_valid(rng, _VALID_TIMES, _BAD_TIMES),
        )

    return _with_duplicates(rng, [make_row() for _ in range(500)])


def video_rows(seed=2):
    rng = Random(seed)
    creation_times = [
        "1",
        f" +{START_EPOCH}\t",
        f"000{START_EPOCH + 1_800}",
        "4102444800",
        str(LONG_MAX),
    ]

    def make_row():
        return (
            _choose_mostly_valid(rng, VIDEO_IDS[3:-1] + list(range(20, 30))),
            _choose_mostly_valid(rng, ["red fox", "Red hen", " ", "?!", "猫"], [""]),
            _choose_mostly_valid(
                rng, [URL], [URL + "\n", URL.upper(), URL[:-3], URL.replace(".", "x")]
            ),
            rng.choice(creation_times * 4 + _BAD_NUMBERS + [None]),
            _choose_mostly_valid(rng, [0, 1, 2, 3, 4, 999]),
            _choose_mostly_valid(rng, [0, 0, 1], [2, -1]),
        )

    return _with_duplicates(rng, [make_row() for _ in range(90)])


def event_rows(seed=3):
    rng = Random(seed)
    event_types = (
        ["like"] * 5 + ["commented"] * 2 + ["created", "add_tags", "remove_tags"]
    )

    def make_row():
        day = rng.choice([0, 0, 1, 2, 6, 7, 21])
        timestamp = (
            START_EPOCH
            + day * 86_400
            + rng.choice([-1, 0, 0, 1, 1_800, 3_600, 3_601, 5_402])
        )
        tags = ",".join(rng.choices(TAGS, k=rng.randint(1, 3)))
        return (
            _choose_mostly_valid(rng, USER_IDS, range(50, 70)),
            _choose_mostly_valid(rng, VIDEO_IDS, range(25, 40)),
            _choose_mostly_valid(rng, event_types, ["Like", "like ", "shared", ""]),
            _choose_mostly_valid(
                rng, [timestamp], [0, -1, 1, 300_000, 2**31, 2**53 + 1, LONG_MAX]
            ),
            rng.choice([tags] * 5 + [None]),
            rng.choice([None, None, "", "nice"]),
        )

    return _with_duplicates(rng, [make_row() for _ in range(1_500)])


EDGE_CASE_RECORDS = [
    "{}",
    '{"events": []}',
    '{"events": null, "user_id": 1, "video_id": 1, "event": "like", "timestamp": 1}',
    '{"events": {"user_id": 1}}',
    '{"events": "[1]"}',
    '{"events": [1, null, "{\\"user_id\\": 1}", [], {"events": [{"user_id": 1}], "video_id": 2}]}',
    '{"events": [{"user_id": 1}], "events": 5, "user_id": 2}',
    '{"user_id": 1, "user_id": 2, "video_id": 3, "video_id": "4", "x": {"y": 1, "y": 2}}',
    '{"User_id": 1, "\\u0076ideo_id": -0, "event": 5, "timestamp": 1e3, "comment": {"a": 1}}',
    '{"user_id": true, "video_id": 1.0, "event": ["like"], "timestamp": 9223372036854775808}',
    '{"user_id": -9223372036854775808, "timestamp": 9223372036854775807, "x": 1e999}',
    '{"tags": []}',
    '{"tags": [""]}',
    '{"tags": "a,b"}',
    '{"tags": ["a", null]}',
    '{"tags": ["a", 1]}',
    '{"tags": [["a"]]}',
    '{"user_id"= 1}',
    '{"user_id": 01}',
    '{"user_id": 1,}',
    '{"user_id": NaN}',
    "{'user_id': 1}",
    '{"comment": "a\tb"}',
    '{"comment": "\\q"}',
    '{"user_id": 1 /* one */}',
    '{"user_id": 1, "x": ' + '{"y": ' * 60 + "0" + "}" * 61,
]
_COMMENTS = ["}", "{", '"}{"', "\\", '\\"{', "two\nlines", "\U0001f3ac é", "", None]


def _random_event_record(rng, indent=None):
    def make_event():
        return {
            "user_id": _choose_mostly_valid(rng, [1, 2, 3], ["12"]),
            "video_id": rng.choice([7, 7, 1]),
            "event": _choose_mostly_valid(
                rng, ["like", "commented", "add_tags"], ["shared"]
            ),
            "timestamp": _choose_mostly_valid(
                rng, [START_EPOCH, START_EPOCH + 1], [0, 1.5]
            ),
            "tags": rng.choice([None, ["a"], ["a,b"], ["a", "b"]]),
            "comment": rng.choice(_COMMENTS),
        }

    record = (
        make_event()
        if rng.random() < 0.8
        else {"events": [make_event() for _ in range(4)]}
    )
    return json.dumps(record, indent=indent, ensure_ascii=rng.random() < 0.5)


def event_files(seed=4):
    """Return well-formed and malformed JSON event file contents, keyed by file name."""
    rng = Random(seed)

    def make_records(separator, indent=None):
        return separator.join(_random_event_record(rng, indent) for _ in range(40))

    return {
        "a lines.jsonl": make_records("\r\n") + "\r\n",
        "b+pretty%20.jsonl": make_records("\n", indent=2),
        "c-é.jsonl": make_records(""),
        "d-stray.jsonl": '} "' + make_records(' -- it said "stop } \\ ') + "}",
        "e-odd.jsonl": "\n".join(EDGE_CASE_RECORDS),
        "f-cut.jsonl": make_records("\n")
        + '{"events": [{"user_id": 1}, {"comment": "}',
        "g-open.jsonl": make_records("\n") + "{" + make_records("\n"),
        "h-blank.jsonl": " \n",
        "i-empty.jsonl": "",
        "j-left.jsonl.tmp": make_records("\n"),
    }


def generate_event_line_files(seed=5):
    """Return line-delimited JSON file contents, including malformed lines, keyed by file name."""
    rng = Random(seed)
    valid = '{"user_id": 1, "video_id": 1, "event": "like", "timestamp": 1}'
    trailing_data_lines = [
        valid + " x",
        valid + valid,
        valid + "," + valid,
        valid + "]",
        valid + ",0]",
        valid + ",",
    ]
    other_lines = [
        f"[{valid}]",
        "7",
        "null",
        f" {valid}\t",
        valid.replace(" ", "\r"),
        valid[:20],
        "",
        " \t",
    ]
    return {
        "a.jsonl": "\r\n".join(_random_event_record(rng) for _ in range(40)),
        "b.jsonl": "\n".join(EDGE_CASE_RECORDS + trailing_data_lines + other_lines)
        + "\n",
        "c.jsonl": "\n".join(_random_event_record(rng) for _ in range(40)) + "\n",
        "d.jsonl.tmp": valid,
    }
