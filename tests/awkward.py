"""A small hospital dataset of edge cases and dirty data. All names and corrupted values are synthetic.

The data is skewed: one patient, physician, MRN and staged event each account for about a third of their table.
Values are drawn from short lists, so ties and boundary-case gaps are common.
"""

from __future__ import annotations

import json
from datetime import date
from random import Random

from tests.support import (
    make_change,
    day,
    make_event,
    timestamp_at_hour,
    make_staged_line,
    physician,
)

PLACEHOLDER_PATIENT_ID = 2**40
SKEWED_PHYSICIAN_ID = 1

COSTS = [
    None,
    0,
    "0.01",
    "-0.05",
    "-250.00",
    100,
    100,
    100,
    "333.33",
    "1200.50",
    "98765432.10",
]
DIAGNOSES = [
    None,
    "",
    "  ",
    "I21.0",
    "I21.0",
    "I21.9",
    " i21.0",
    "J18",
    "J189",
    "k35.8 ",
    "?",
    "A\nB",
]
DEPARTMENTS = [
    None,
    "",
    "Unknown",
    "Ward A",
    "Ward A",
    "Ward A ",
    "ward a",
    'Annex "B", 2',
    "Over\r\nflow",
]
SPECIALTIES = [
    None,
    "",
    "Unknown",
    "Cardiology",
    "Cardiology",
    "cardiology",
    "Surgery ",
    "Médecine",
    "Oncology",
]
BAD_DATES = [
    None,
    "",
    " ",
    "2024",
    "2024-3-7",
    "2023-02-29",
    "0000-01-01",
    "2024-01-05\n",
    "2024-01-05 00:00",
]
BAD_COSTS = [
    None,
    "",
    "1e3",
    "1.005",
    "12345678901",
    "+5",
    ".5",
    "5.",
    "NaN",
    "١٢",
    "5\n",
    "\t5",
]
CODES = [None, "", "er", " ER ", "E.R.", "PLAN", "home", "BOTH", "GONE", "???"]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '{"mrn": "cut',
    '{"mrn": "a"} x',
    "{'mrn': 'a'}",
    "{},{}",
]
PAYLOAD_VALUES = {
    "mrn": [None, "", " M-1 ", "M" * 20, "M" * 21],
    "first_name": [None, 'Zoë "Z"', "a\\b"],
    "last_name": [None, "Ödegaard", True],
    "date_of_birth": [None, "1980-02-29", "2001-07-04", "1999-12-31", "1981-02-29"],
    "gender": [None, "F", "M", "😀"],
    "zip_code": [None, "01234", 48213],
    "created_at": [
        None,
        "2025-03-09 02:30:00",
        "2025-01-01 23:59:59",
        "2025-01-01 24:00:00",
    ],
    "desk": [{"mrn": "x" * 99}],
}


def tables(seed=7):
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def maybe_corrupt(value, bad_values):
        return value if rng.random() < 0.85 else choice(bad_values)

    def random_event(event_id):
        admit_day = rng.randrange(0, 150)
        length_of_stay = choice([None, 0, 0, 1, 1, 2, 2, 3, 7, -1, -9, -31, 45, 400])
        return make_event(
            event_id,
            skewed_choice(PLACEHOLDER_PATIENT_ID, range(-2, 45)),
            admit_day,
            None if length_of_stay is None else admit_day + length_of_stay,
            choice(COSTS),
            physician_id=skewed_choice(SKEWED_PHYSICIAN_ID, [None, *range(2, 15)]),
            admission_type_id=choice([None, 1, 1, 1, 2, 3, 4, 99]),
            discharge_type_id=choice([None, 1, 1, 1, 1, 1, 2, 2, 3, 99]),
            diagnosis_code=choice(DIAGNOSES),
            department=choice(DEPARTMENTS),
            created_at=timestamp_at_hour(choice([None, -100])),
            updated_at=timestamp_at_hour(choice([None, 1, 2])),
        )

    def random_physician(physician_id):
        name = choice(["Ada", "A" * 50, "Íñigo"]), choice(["Vane", "V" * 50])
        return physician(
            physician_id,
            choice(SPECIALTIES),
            *name,
            hire_date=day(choice([None, -900, 20])),
        )

    def random_patient(patient_id):
        return {
            "patient_id": patient_id,
            "mrn": skewed_choice(
                " temp",
                [None, "", " ", *(f"{choice('mM')}-{number}" for number in range(25))],
            ),
            "first_name": choice([None, "", "Éva", " éva", "E\u0301va", "Ян"]),
            "last_name": choice(["Roe", "ROE ", "Roe", "Poe"]),
            "date_of_birth": choice(
                [
                    None,
                    *(
                        date(year, 12, 31)
                        for year in (1959, 1960, 1979, 2006, 2007, 2090)
                    ),
                ]
            ),
            "created_at": timestamp_at_hour(choice([None, -5])),
        }

    def random_staged_line(line_id):
        admit_day = rng.randrange(0, 150)
        return make_staged_line(
            line_id,
            delivery_id=skewed_choice(0, range(1, 90)),
            source_system=choice([None, "desk", "Desk", "ward"]),
            event_id=skewed_choice(9000, [None, *range(230, 330)]),
            patient_id=maybe_corrupt(choice(range(40)), [None]),
            physician_id=choice([None, *range(1, 15)]),
            admit_date=maybe_corrupt(f"{day(admit_day)}{choice(['', ' '])}", BAD_DATES),
            discharge_date=maybe_corrupt(
                str(day(admit_day + choice([-1, 0, 3]))), BAD_DATES
            ),
            admission_code=choice(CODES),
            discharge_code=choice(CODES),
            total_cost=maybe_corrupt(
                choice(["100", " 0.5 ", "-0.00", "007.10", "9999999999.99"]), BAD_COSTS
            ),
            diagnosis_code=maybe_corrupt(
                choice(DIAGNOSES), ["😀" * 10, "x" * 11, "A.1.2.B", "A12BCDEF"]
            ),
            department=maybe_corrupt(choice(DEPARTMENTS), [f" {'é' * 50} ", "é" * 51]),
            updated_at=timestamp_at_hour(choice([None, 1, 2, 3])),
        )

    def random_message(message_id):
        fields = rng.sample(list(PAYLOAD_VALUES), rng.randrange(5))
        return {
            "message_id": message_id,
            "received_at": timestamp_at_hour(rng.randrange(100)),
            "patient_id": skewed_choice(3, [None, *range(35, 60)]),
            "payload": maybe_corrupt(
                json.dumps({name: choice(PAYLOAD_VALUES[name]) for name in fields}),
                BAD_PAYLOADS,
            ),
        }

    def add_duplicates(records):
        records = records + rng.choices(records, k=len(records) // 8)
        return rng.sample(records, len(records))

    events = [
        random_event(event_id) for event_id in (-(2**63), 2**63 - 1, *range(-5, 260))
    ]
    events += [
        make_event(1000 + index, 7, 40, 43, 100, physician_id=SKEWED_PHYSICIAN_ID)
        for index in range(30)
    ]
    events += [
        make_event(2000 + week, 50, 7 * week, 7 * week, 10, admission_type_id=1)
        for week in range(20)
    ]
    events += [
        make_event(3000, 8, -3400, -3399, 5),
        make_event(3001, 50, -364, -364, 5, admission_type_id=1),
    ]
    events += [
        {**event, "event_id": 4000 + index} for index, event in enumerate(events[:8])
    ]

    changes = [
        make_change(
            change_id,
            random_event(skewed_choice(12, range(220, 290))),
            rng.random() < 0.2,
            rng.randrange(100),
        )
        for change_id in range(120)
    ]
    changes.append(make_change(120, make_event(3000, 8, 20, 21, 5), arrival=99))

    return {
        "medical_events": rng.sample(events, len(events)),
        "patients": [
            random_patient(patient_id) for patient_id in (*range(40), *range(100, 160))
        ],
        "physicians": [
            random_physician(physician_id) for physician_id in (*range(1, 13), 20)
        ],
        "admission_types": [
            {
                "admission_type_id": key,
                "admission_type_code": code,
                "admission_type_desc": desc,
                "is_emergency": flag,
            }
            for key, code, desc, flag in [
                (1, "ER", "Emergency", True),
                (2, "PLAN", "Planned", False),
                (3, "PLAN", "Emergency", None),
                (4, " ", "Unknown", True),
            ]
        ],
        "discharge_types": [
            {
                "discharge_type_id": key,
                "discharge_type_code": code,
                "discharge_type_desc": desc,
            }
            for key, code, desc in [
                (1, "HOME", "Home"),
                (2, "died", "Home"),
                (3, "DIED", "Died"),
            ]
        ],
        "staged_events": [random_staged_line(line_id) for line_id in range(240)],
        "event_changes": add_duplicates(changes),
        "physician_changes": add_duplicates(
            [
                {
                    "change_id": index,
                    "received_at": timestamp_at_hour(-index),
                    **random_physician(skewed_choice(1, range(8, 16))),
                }
                for index in range(14)
            ]
        ),
        "patient_feed": add_duplicates(
            [random_message(message_id) for message_id in range(160)]
        ),
        "code_spellings": [
            {
                "spelling": spelling,
                "admission_type_id": admission_type_id,
                "discharge_type_id": discharge_type_id,
            }
            for spelling, admission_type_id, discharge_type_id in [
                ("ER", 1, None),
                ("E.R.", 1, None),
                ("PLAN", 2, None),
                ("HOME", None, 1),
                ("BOTH", 3, 3),
                ("GONE", 77, 77),
            ]
        ],
        "fiscal_periods": [
            {
                "period_start": date(2024, month, 1),
                "fiscal_year": 2024,
                "fiscal_quarter": (month + 5) // 3,
            }
            for month in range(1, 5)
        ],
    }
