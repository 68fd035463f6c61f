"""Small test tables of edge-case values. All names, addresses and messages are synthetic."""

import random

from tabulark.sources import datasets

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# A mix of valid and deliberately malformed numeric strings.
NUMERIC_STRINGS = [
    *["0", "1", "-3", "14", "15", "60", "120", "+5", " 7 ", "-0", "007", "999999999"]
    * 3,
    *[
        None,
        "",
        " ",
        "NA",
        " NA ",
        "na",
        "?",
        "12.5",
        "12.",
        ".5",
        "12 min",
        "1e3",
        "+",
        "- 1",
    ],
    *["1234567890", "5\n", "\t5", "٣"],
]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CODES = [
    None,
    "",
    "NA",
    "PDX",
    "pdx",
    " PDX",
    "QXH",
    'a,"b"',
    "two\nlines",
    "007",
    "～",
    "😀",
]
TAIL_NUMBERS = [
    None,
    "",
    "NA",
    "T1",
    "T1",
    "T1",
    "T2",
    "T2",
    "t1",
    "T3",
    "T4",
    "T5",
    "unregistered",
]


def _generate_rows(num_rows, **choices):
    """Generate rows by sampling each column from its choices, then duplicate every tenth row."""
    rng = random.Random(num_rows)
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(num_rows)
    ]
    return rows + rows[::10]


def _with_ids(id_column, rows):
    """Add non-contiguous IDs that extend beyond 32 bits, then shuffle the rows."""
    rows_with_ids = [
        {id_column: index * 2**29 - 5, **row} for index, row in enumerate(rows)
    ]
    random.Random(0).shuffle(rows_with_ids)
    return rows_with_ids


def _make_line_rows(lines):
    return _with_ids("line_id", [{"line": line} for line in lines])


FLIGHTS = _generate_rows(
    900,
    flight_year=[2023, 2024] * 6 + [None, 1899, 1900, 9999, 10000, INT_MIN],
    flight_month=[1, 2, 2, 12] * 3 + [None, 0, 13],
    flight_day=[1, 28, 29, 30, 31] * 2 + [None, 0, 32, INT_MIN],
    dep_time=NUMERIC_STRINGS,
    dep_delay=NUMERIC_STRINGS,
    arr_delay=NUMERIC_STRINGS,
    carrier=CODES,
    tailnum=TAIL_NUMBERS,
    flight=[None, 1],
    origin=CODES,
    dest=CODES,
    air_time=NUMERIC_STRINGS,
    distance=[None, 0, -2, -7, 999, 1000, 1001, 1002, INT_MIN, INT_MAX, INT_MAX - 1],
)

AIRPORTS = [
    ("PDX", 'Field "North", Ré ', 45.5, -122.5, 30, -8),
    ("QXH", None, None, None, None, None),
    ("", "No code", 0.0, -0.0, 0, 0),
    ("ZZZ", "Never used", 1.0, 2.0, 3, 4),
]

PLANES = [
    ("T1", "2001", "Maker", "M-1", 2, 100),
    ("T2", " 2030 ", None, None, None, None),
    ("T3", "NA", "maker", "M-2", 1, 4),
    ("T4", None, "Maker", "M-1", 2, 100),
    ("T5", "2024", "Maker", "M-1", 2, 100),
    ("", "1999", "Maker", "M-3", 4, 300),
    ("idle", "1990", "Maker", "M-3", 4, 300),
]

DEPARTURES = _generate_rows(
    500,
    mon=[1, 6, 12] * 5 + [None, 0],
    dom=[1, 15, 31] * 5 + [None],
    dow=[0, 3, 6] * 5 + [None],
    carrier=CODES,
    flight=[None, 7],
    org=[*CODES, *(f"O{number}" for number in range(40))],
    mile=[100, 500, 2500] * 3 + [None, 0, 25000, -25000, 75000, INT_MAX],
    depart=[0.0, -0.0, 2.9999999999999996, 3.0, 12.5, 21.0, 23.99, 24.0] * 2
    + [None, -0.01, 24.5, float("nan"), float("inf")],
    duration=[30, 90, 200] * 5 + [None, -1],
    delay=[None, None, -10, 0, 14, 15, 16, 400],
)

LISTINGS = _generate_rows(
    300,
    streetnumbernumeric=[None, 1],
    streetaddress=[
        None,
        "",
        "1 Elm",
        "1 elm",
        "1  Elm",
        *(f"{n} Oak" for n in range(30)),
    ],
    unitnumber=[None, "2b"],
    city=[None, "", "Aton", "Aton", "aton", "Bton"],
    property_class=[None, "House"],
    listprice=[None, 0, -1, 90_000, 120_000, 300_000],
    salescloseprice=[100_000, 150_000, 125_892, 125_893] * 12
    + [None, 0, -1, 1, 999, 1000, 10**9],
    livingarea=[None, 0, 800, 1500, 2200],
    bedrooms=[None, 1, 2, 3, 4],
    yearbuilt=[None, 1990, 1990, 1990, 1990],
    assumablemortgage=[
        None,
        "",
        "No",
        "No",
        "Yes w/ Qualifying",
        "Yes w/No Qualifying",
        "yes",
    ],
    remarks=[None, "", "NA", 'say "hi",\nthen leave'],
) + [
    {},
    {"remarks": ""},
    {"city": "Single", "livingarea": 900, "salescloseprice": 110_000},
    *(
        {"city": "Same area", "livingarea": 900, "salescloseprice": p}
        for p in (10**5, 10**6)
    ),
    *(
        {"city": "Same price", "livingarea": a, "salescloseprice": 100_001}
        for a in (7, 8, 13)
    ),
]

VOTERS = _generate_rows(
    300,
    vote_date=[None, "", "01/02/2023", "2023-01-02", "NA"],
    title=[None, "", "Councilmember", "Councilmember", "Mayor", "mayor", " Mayor"],
    voter_name=[
        *[
            None,
            "",
            " ",
            "Solo",
            " Solo",
            "Solo ",
            "Ann  B Cole",
            "Ann B Cole",
            "Ann\tB\nCole",
        ],
        *[
            "Ann\xa0Cole",
            "A\x0bB\x0cC\rD",
            'Di "Dee" Eff, Jr.\\',
            "0042",
            "NA",
            "Éa 😀b",
        ],
    ],
)

RATING_LINES = [
    *(
        "{user},{item},{rating}".format(**row)
        for row in _generate_rows(
            400,
            user=[*range(1, 25), 2**32 + 1, 10**18 - 1],
            item=[*range(1, 30), 2**32 + 1],
            rating=[
                "0.5",
                "1",
                "2.5",
                "3.0",
                "4",
                "4.5,1700000000",
                "5.0,",
                "9.99,x,y",
            ],
        )
    ),
    *(f"50,{item},3.3" for item in (1, 2, 3, 60, 61, 62)),
    *["51,70,4", "0001,002,3.5", "52,71,1", "52,72,5", "52,73,5"],
    # Deliberately malformed lines.
    *[
        "",
        "user,item,rating",
        "1,2",
        "1,2,",
        "1,2,NA",
        "1,2,NaN",
        "1;2;3",
        " 1,2,3",
        "1,2,3 ",
    ],
    *["1,2,3\n", "1,2,10", "1,2,3.", "-1,2,3", "1234567890123456789,2,3"],
]

POINT_LINES = [
    *(
        "{x}\t{y}".format(**row)
        for row in _generate_rows(
            200, x=range(-40, 40, 5), y=[*range(0, 100, 10), 999_999_999]
        )
    ),
    *["007\t-0", "1\t2\tmore", "3\t4\t"],
    # Deliberately malformed lines.
    *[
        "",
        "col1\tcol2",
        "1 2",
        "\t1\t2",
        "1.5\t2",
        "NA\t2",
        "1\t2\n",
        "+1\t2",
        "1234567890\t1",
    ],
]

MAIL = [
    "",
    " ",
    "a",
    "a  b ",
    "b a  ",
    "A\ta",
    "é é 😀",
    "no\xa0break",
    "same",
    "same",
]
SPAM_LINES = [
    *MAIL,
    *["win cash now", "now cash win"] * 8,
    " ".join(map(str, range(5000))),
]
NON_SPAM_LINES = [*MAIL, *["see you at lunch"] * 16]

SMS_LINES = [
    *[
        "1;win cash;1",
        '2;"lunch; then home";0',
        '3;";0";0',
        "4;5;0",
        "5; ;1",
        "006;é😀;0",
    ]
    * 4,
    # Deliberately malformed lines.
    *[
        "",
        "  ",
        "\t",
        ";",
        ";;",
        "7",
        "7;only",
        "8;;1",
        '9;"";1',
        "x;text;1",
        "10;text;spam",
    ],
    *[
        "11;text;2",
        "12;a;b;0",
        '13;"open;0',
        '14;in"side;0',
        '"15";"q";"1"',
        " 16 ;t; +1 ",
    ],
    *["17;t;1;", '18;t;1;"bad', "19;t;1\n", "id;text;label", "20;" * 30_000],
]

PEOPLE_LINES = [
    *[
        "Ann,31,Aton",
        '"Cole, Ann",31,"Aton, East"',
        " , -1 ,NA",
        'Bo,"42",Bton',
        "Ann,31,Aton",
    ],
    # Deliberately malformed lines.
    *[
        "",
        ",,",
        ",31,Aton",
        '"",x,',
        "Ann,,Aton",
        "Ann,31.5,",
        "Ann,12345678901,Aton",
        "Ann,31,",
    ],
    *[
        "Ann,31",
        "Ann,31,Aton,",
        "Ann\t31\tAton",
        '"Ann,31,Aton',
        'A"nn,31,Aton',
        '"A" ,31,Aton',
    ],
    *["name,age,city", "Ann,31,Aton\n", "Ann,31,Aton" * 10_000],
]

TABLES = [
    (datasets.FLIGHTS, _with_ids("record_id", FLIGHTS)),
    (datasets.AIRPORTS, AIRPORTS),
    (datasets.PLANES, PLANES),
    (datasets.DEPARTURES, _with_ids("record_id", DEPARTURES)),
    (datasets.LISTINGS, _with_ids("listing_no", LISTINGS)),
    (datasets.VOTERS, [*VOTERS, {}, {}]),
    (datasets.RATING_LINES, _make_line_rows(RATING_LINES)),
    (datasets.POINT_LINES, _make_line_rows(POINT_LINES)),
    (datasets.SPAM_LINES, _make_line_rows(SPAM_LINES)),
    (datasets.NON_SPAM_LINES, _make_line_rows(NON_SPAM_LINES)),
    (datasets.SMS_LINES, _make_line_rows(SMS_LINES)),
    (datasets.PEOPLE_LINES, _make_line_rows(PEOPLE_LINES)),
]
