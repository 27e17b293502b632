"""Edge-case rows for every table. All names, addresses and malformed records are synthetic."""

from datetime import date, datetime
from itertools import cycle, zip_longest

from tests.support.tables import ANSWER, day, make_delivery, post

BODIES = [
    None,
    "",
    " \t\n",
    "<p></p>",
    "The AND a",
    "<p>one</p><p>two</p>",
    '<a\nhref="x">broken</a> over <b\r\n>lines',
    "1 < 2 and 3 > 2 but 4 < 5",
    "<x\u0085y> <x\u2028y> <x\u2029y> <x\x0by>",
    "see http://a.example/b\u00a0c HTTP://kept.example http xhttps:y\x0bend",
    "snake_case [x]^2 `code` C:\\dir &amp; <script>run()</script>",
    "naïve İstanbul \u212a 東京 🙂",
    "already clean",
    "long " * 20_000 + "end",
]

TAGS = [
    None,
    "",
    " <a> ",
    "<a> <b>",
    "<a><a>",
    "<A><b",
    '<a,b><"quoted"><back\\slash>',
    "<line\nfeed><carriage\rreturn><both\r\nends><\ttab\t>",
    "<#hash><NULL><007><topic>",
    "<\uffee><🙂><é>",
    "<>",
]

POSTS = [
    *[post(n, body, owneruserid=1) for n, body in enumerate(BODIES, 1)],
    *[
        post(n, "<p>shared text</p>", tags, owneruserid=2)
        for n, tags in enumerate(TAGS, 21)
    ],
    *[
        post(40 + n, posttypeid=type_id)
        for n, type_id in enumerate([None, 3, 4, 5, 7, 99])
    ],
    *[post(50, "<p>copied copied row</p>", "<a><copied>", owneruserid=3, score=-0.0)]
    * 6,
    post(
        51,
        creationdate=None,
        owneruserid=404,
        lasteditoruserid=405,
        acceptedanswerid=406,
    ),
    post(52, tags="<old>", lasteditdate=day(10), score=0.0),
    post(53, tags="<retagged><a>", title="", score=-2.5),
    post(54, None, None),
    post(-1, owneruserid=-1),
    post(2**62, "<p>huge id</p>"),
    *[post(60, "<p>an answer</p>", "<ignored>", posttypeid=ANSWER, parentid=50)] * 2,
    post(61, None, None, posttypeid=ANSWER, parentid=50),
    post(62, posttypeid=ANSWER, parentid=60),
    post(63, posttypeid=ANSWER, parentid=407),
    post(64, posttypeid=ANSWER),
    post(65, posttypeid=ANSWER, parentid=1),
]

DELIVERIES = [
    *[
        make_delivery(n, post(n, body, tags))
        for n, (body, tags) in enumerate(zip(BODIES, cycle(reversed(TAGS))), 100)
    ],
    make_delivery(1, post(52, "<p>older</p>", "<stale>", lasteditdate=day(3)), on=6),
    make_delivery(2, post(53, tags="<a><fresh>")),
    make_delivery(3, post(1, "<p>a body at last</p>")),
    make_delivery(4, post(2, None, lasteditdate=day(2))),
    make_delivery(5, post(6, "<p>one</p><p>two</p> ", lasteditdate=day(2))),
    make_delivery(6, post(200, tags="<second>", lasteditdate=day(2)), on=2),
    make_delivery(7, post(200, tags="<first>"), on=4),
    make_delivery(
        8, post(201, tags="<lower-row>"), file_path="Posts/day=2024-03-02/a.parquet"
    ),
    make_delivery(
        9, post(201, tags="<higher-row>"), file_path="Posts/2024/03/retry/b.parquet"
    ),
    make_delivery(10, post(202, creationdate=None), file_path="Posts/c.parquet.tmp"),
    make_delivery(
        11, post(203, creationdate=date(2021, 12, 31)), file_path="Posts_old/d.parquet"
    ),
    make_delivery(12, post(204, posttypeid=None), file_path="posts/e.parquet"),
    make_delivery(
        13, post(205, posttypeid=ANSWER, parentid=50), file_path="Posts/f.PARQUET"
    ),
    *[
        make_delivery(n, post(206, "<p>again</p>", "<a><a>"), on=n - 12)
        for n in (14, 15, 16)
    ],
]

# Row IDs of deliveries in files that the daily copy skips.
INVALID_ROW_IDS = {10, 11, 12, 13}

_TEXT_NUMBERS = [
    "7",
    " 7 ",
    "+7",
    "-7.9",
    "7.0",
    "7.",
    ".5",
    "",
    "\t7",
    "1e3",
    "٧",
    "NaN",
    "x",
]
_TEXT_NUMBERS += ["2147483647.9", "2147483648", "-2147483648", "9" * 50, "7\n"]
_TEXT_DATES = [
    "2020-02-29",
    " 2020-02-29 ",
    "2020-02-29 10:00",
    "2020-02-29Tnoon\nsharp",
    "",
]
_TEXT_DATES += [
    "2021-02-29",
    "2020-2-9",
    "29-02-2020",
    "2020-02-29x",
    "2020-02",
    "yesterday",
]
_DOUBLES = [
    1.0,
    -1.9,
    0.5,
    2147483647.5,
    2147483648.0,
    -2147483648.5,
    float("nan"),
    float("inf"),
]
_LONGS = [-1, 2**31 - 1, 2**31, -(2**31) - 1]
_TIMES = [
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 23, 59, 59),
    datetime(1969, 12, 31, 0, 0, 1),
]

LEGACY_POSTS = [
    post(n, score=number, answercount=number, lasteditdate=edit_date, isclosed=True)
    | {"commentcount": double, "viewcount": long, "creationdate": timestamp}
    for n, (number, edit_date, double, long, timestamp) in enumerate(
        zip_longest(_TEXT_NUMBERS, _TEXT_DATES, _DOUBLES, _LONGS, _TIMES)
    )
] * 2

FREE_TEXTS = [
    None,
    "",
    "  padded  ",
    "Town, Country",
    'the "quoted" one',
    '"',
    "back\\slash",
    "ends in \\",
    '\\"\\\\',
    "line\nfeed",
    "carriage\rreturn and both\r\nends",
    "NULL",
    "#hash",
    "\ufeffmarked 東京 🙂",
    "wide " * 2_000,
]

USERS = [
    {
        "id": n,
        "displayname": text,
        "location": text,
        "reputation": n,
        "creationdate": day(1),
    }
    for n, text in enumerate(FREE_TEXTS, 1)
] + [{"id": -1}, {"id": 2**62, "accountid": 2**40, "age": -3}]

_RECORDS = [
    "id,Age,CreationDate,DisplayName",
    None,
    "",
    '"1","","2024-03-01","","","","","1","","","",""',
    "2,,2024-03-01 08:15:00,,,,,2,,,,",
    "3,,2024-03-01,superseded,,,,3,,,,",
    "3,,2024-03-01,  padded  ,,,  padded  ,3,,,,",
    '4,,2024-03-01,"Town, Country",,,"town, country",40,,,,',
    r'5,,2024-03-01,"the \"quoted\" one",,,"a\b\\",5,,,c\d,',
    '10,,2024-03-01,"line\nfeed",,,NULL,10,,,,',
    "70,30",
    "71,,,,,,,,,,,,extra",
    "72, 30,2024-02-30,,,,,,,,,",
    "73,+30,2024-3-1,,1.5,,,2147483648,,,,9223372036854775808",
    "74,,2024-03-01T08:15:00,,,,,,,,,",
    *["x,,,,,,,,,,,"] * 2,
    ",30,,no id,,,,,,,,",
    " ",
]

USER_RECORDS = [
    {"record_id": n, "file_name": "users.txt", "record_no": n, "record_text": text}
    for n, text in enumerate(_RECORDS, 1)
]
