"""Small synthetic tables of edge cases, with deliberately malformed text.

Values are sampled from small sets, so ties, duplicates and boundary values are common. The data is skewed: one id,
one aircraft, one stand and one flight number each account for about a third of the rows. Many timestamps fall
around the start of European daylight saving time.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from offblock.sources.tables import FIELDS
from tests.builders import (
    export_line,
    header,
    message,
    minutes,
    movement,
    make_movement_rows,
)

_DAYS = [datetime(2024, 3, 30), datetime(2024, 3, 31)] * 3 + [
    datetime(2023, 3, 31),
    datetime(2023, 12, 31),
    datetime(2024, 2, 29),
    datetime(2024, 3, 24),
    datetime(2024, 4, 1),
]
_CARRIERS = [
    "DL",
    "DL",
    " dl",
    "UA",
    "UA",
    "ua\t",
    "IZ",
    "IZ\xa0",
    "EY",
    "ethiad",
    "3U",
    "CZ",
    "MU",
    "AR",
    "CI",
    "A/B",
]
_DELAYS = [
    None,
    -241,
    -120,
    -60.5,
    -15,
    0,
    0,
    0.5,
    15,
    16,
    60,
    60.5,
    61.5,
    90,
    91,
    120,
    180,
    181,
    241,
    1500,
]
_CODES = [
    None,
    None,
    "93",
    "93",
    "31",
    "031",
    "32.0",
    "3.3e1",
    "31D",
    "31.5",
    "RC012",
    " 41 ",
    "22",
    "7",
    "9" * 25,
]
_MINUTES = [
    None,
    "0",
    "0.4",
    "15",
    "30,5",
    "60",
    "7.5",
    "+90",
    "-5",
    "0:20",
    "1e2",
    "inf",
    "\u200316",
]
_DIRTY_VALUES = [
    None,
    "",
    "NA",
    "null",
    "#N/A N/A",
    " ",
    "\xa0",
    " NA",
    "é",
    '"x", y',
    "\U0001d4b3",
    "\uff5e",
]
_DATE_FORMATS = ["%d/%m/%Y", "%d/%m/%Y", "%d.%m.%y", "%Y-%m-%d", " %d-%m/%Y\t"]


def _generate_leg(
    rng: random.Random,
    rotation_id: str,
    ad: str,
    scheduled_at: datetime,
    shared_fields: dict,
) -> dict:
    leg = movement(
        rotation_id, ad, at=scheduled_at, late=rng.choice(_DELAYS), **shared_fields
    ) | {
        "std_1": scheduled_at.strftime(rng.choice(_DATE_FORMATS)),
        "transport": rng.choice(["PASSEGGERI", "cargo ", "Sanità"]),
        "flt_type": rng.choice(["LINEA", "LINEA", "ferry / posizionamento", "CHARTER"]),
        "origin": rng.choice(["XXX", "XXX", "QQQ", "QQR"]),
        "dest": rng.choice(["XXX", "XXX", "QQQ", "QQS"]),
        "mtow": rng.choice(["78", "78", "78.0", "250,0"]),
        "atot": rng.choice(
            [f"{scheduled_at + minutes(20):%H:%M}"] * 6 + ["0:05 ", "24:00"]
        ),
        **{f"dly_{slot}": rng.choice(_CODES) for slot in (1, 2)},
        **{f"dly_{slot}_t": rng.choice(_MINUTES) for slot in (1, 2)},
    }
    return leg | {
        name: rng.choice(_DIRTY_VALUES) for name in FIELDS if rng.random() < 0.025
    }


def _generate_legs(rng: random.Random, num_rotations: int) -> list[dict]:
    legs = []
    for index in range(num_rotations):
        rotation_id = rng.choice(
            ["0", "0", "0", f"R{rng.randrange(num_rotations)}", None]
            + [f"R{index}"] * 5
        )
        departure_time = rng.choice(_DAYS) + minutes(30 * rng.randrange(48))
        arrival_time = departure_time - minutes(
            rng.choice([-60, 0, 30, 90, 90, 600, 1440, 2880])
        )
        shared_fields = {
            "iata": rng.choice(_CARRIERS),
            "reg": rng.choice(["QA-HOT", "qa-hot ", *[f"QA-{rng.randrange(60)}"] * 4]),
            "stand": rng.choice(["APRON", "101", "102"]),
            "flt_n": rng.choice(["0182", "182", "7"]),
            "model": rng.choice(["NB20", "nb20 ", "WD33"]),
        }
        for ad, scheduled_at in (
            ("A", arrival_time),
            (rng.choice(["P", "D", " p "]), departure_time),
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                legs += [
                    _generate_leg(rng, rotation_id, ad, scheduled_at, shared_fields)
                ] * rng.choice([1] * 9 + [2])
    rng.shuffle(legs)
    return legs


def _generate_feed(rng: random.Random) -> list[dict]:
    feed = []
    for msg_id, leg in enumerate(_generate_legs(rng, 150) * 2):
        sent = datetime(2024, 3, 30) + minutes(150 * rng.randrange(16))
        received = sent + timedelta(seconds=rng.choice([-1.5, 0, 40, 86400.5, 86401]))
        msg_type = rng.choice(["SET"] * 12 + ["CANCEL", "CANCEL", "set", None])
        leg = leg | {"atd": None} if rng.random() < 0.3 else leg
        feed += [
            message(
                msg_id, sent if rng.random() < 0.97 else None, leg, msg_type, received
            )
        ] * rng.choice([1, 1, 2])
    rng.shuffle(feed)
    return feed


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def quote_fields(leg: dict) -> dict:
        return {
            name: text
            and (
                '"' + text.replace('"', '""') + '"' if {"\t", '"'} & set(text) else text
            )
            for name, text in leg.items()
        }

    data_lines = [
        export_line(quote_fields(leg), rng.choice([64] * 8 + [27, 70]))
        for leg in _generate_legs(rng, 120)
    ]
    blanks = ["", " \t", "\xa0"]
    preambles = {
        1: [header()],
        2: ["", "\xa0\t", header(66)],
        3: [header(63)],
        10: ["\t".join(["c"] * 64)],
    }
    files = {
        file_no: preamble + rng.choices(data_lines + blanks * 3, k=90)
        for file_no, preamble in preambles.items()
    }
    files |= {11: [header()], 12: blanks}
    return [
        (file_no, 2 * index, line)
        for file_no, lines in files.items()
        for index, line in enumerate(lines)
    ]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    fees = [
        None,
        Decimal("0.00"),
        Decimal("0.10"),
        Decimal("-0.10"),
        Decimal("100.10"),
        Decimal("30.03"),
    ]
    start_dates = [date(2023, 1, 1), date(2024, 3, 31)]
    end_dates = [None, date(2024, 3, 31)]
    return {
        "movements": make_movement_rows(_generate_legs(rng, 900)),
        "movement_feed": _generate_feed(rng),
        "export_lines": _generate_export_lines(rng),
        "handling_invoices": [
            (
                line,
                rng.choice([None, "NA", "0"] + [f"R{rng.randrange(900)}"] * 20),
                rng.choice(["DL", "ua ", "IZ", None]),
                date(2024, 4, 30),
                rng.choice(fees),
                rng.choice(fees),
            )
            for line in range(2000)
        ],
        "report_presets": [
            (1, "CZ", "delay", 120),
            (2, " cz", "delay", 120),
            (3, "CZ", "delay", 0),
            (4, "AR", "early", 60),
            (5, "NA", "delay", 5),
            (6, "DL", "Delay", 5),
            (7, "0Z", "early", 5),
            (8, "a/b", "delay", -1),
            (9, " ", "early", 0),
            (10, '"x", y', "delay", 15),
            (11, "é", "early", 15),
            (12, " NA", "delay", 15),
        ],
        "contract_tiers": [
            (
                tier,
                rng.choice(_CARRIERS),
                rng.choice(["gross", "net", "early", "NET"]),
                rng.choice([-1, 60, 90]),
                rng.randrange(100),
                rng.choice(start_dates),
                rng.choice(end_dates),
            )
            for tier in range(80)
        ],
        "delay_codes": [
            (31, "RAMP", None),
            (32, "RAMP", ""),
            (22, "CARGO", None),
            (41, "ramp", None),
            (93, "KNOCK_ON", None),
        ],
    }
