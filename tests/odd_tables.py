"""Small tables of edge-case rows. All IDs, people, locations and errors are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cohortcast.cohorts import CLASS_NAMES, COHORTS


def make_ring(*corners: tuple[float, float]) -> list[dict]:
    return [{"lon": float(lon), "lat": float(lat)} for lon, lat in corners]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


POLYGONS = [
    (1, "Asia/Shanghai", [make_box(90, 15, 125, 50), make_box(95, 20, 105, 30)]),
    (2, "Asia/Tokyo", [make_ring((125, 15), (125, 55), (165, 15), (125, 15))]),
    (
        3,
        "Europe/Paris",
        [make_ring((-5, 30), (40, 30), (40, 40), (15, 40), (15, 55), (-5, 55))],
    ),
    (4, "Asia/Kolkata", [make_box(65, 5, 90, 35)]),
    (5, "America/New_York", [make_box(-90, 20, -60, 50)]),
    (6, "Asia/Bangkok", [make_box(98, 22, 102, 26)]),
    (7, "Asia/Macau", [make_box(110, 20, 115, 25)]),
    (8, "Asia/Macau", [make_box(112, 22, 118, 27)]),
    (9, "Mars/Olympus", [make_box(-150, -40, -140, -30)]),
    (10, "Antarctica/Davis", [make_box(60, -80, 90, -70)]),
]

OFFSETS = [
    ("Asia/Shanghai", 0),
    ("Asia/Tokyo", 1),
    ("Europe/Paris", -6),
    ("Asia/Kolkata", -3),
    ("America/New_York", -12),
    ("Asia/Bangkok", -1),
    ("Asia/Macau", 0),
    ("Mars/Olympus", -41),
    ("Europe/Oslo", -6),
]

# Covers polygon interiors, holes, edges, vertices and overlaps, plus no GPS fix, out-of-range and partly null points.
POSITIONS = [
    (116.0, 40.0),
    (96.0, 21.0),
    (100.0, 24.0),
    (125.0, 30.0),
    (90.0, 15.0),
    (145.0, 35.0),
    (113.0, 23.0),
    (2.0, 48.0),
    (-74.0, 40.0),
    (77.0, 28.0),
    (-145.0, -35.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (40.0, 116.0),
    (500.0, -500.0),
    (None, 40.0),
    (116.0, None),
]

TEXTS = [
    "Acme",
    "acme",
    "Acme ",
    " ",
    "",
    "nan",
    "A",
    "cme",
    'A "5.5"',
    "a, b",
    "a:b",
    "é",
    "é",
    "～",
    "\U0001f4f1",
]

CSV_FILES = {
    ("device_events", "events_b.csv"): [
        "id,device_id,when,x,y",
        "1,007,2021-10-26 08:15:00,1.5,-2e3",
        "1,007,2021-10-26 08:15:00,1.5,-2e3",
        '"2","","2021-03-14 02:30:00","",""',
        ",,,,",
        "",
        "id,device_id,when,x,y",
        "3,d,2021-02-29 08:15:00,1,1",
        "3,d,2021-10-26 24:00:00,1,1",
        "3,d,2021-10-26 23:59:60,1,1",
        "3,d,2021-10-26T08:15:00,1,1",
        "3,d,2021-10-26 08:15:00,.5,1",
        "3,d,2021-10-26 08:15:00,1,NaN",
        "9223372036854775807,d,,1E+2,0",
        "9223372036854775808," + "d" * 41 + ",,,",
        "-9223372036854775808," + "\U0001f4f1" * 40 + ",,,",
        "+4,d,,,",
        " 4,d,,,",
        "٤,d,,,",
        "4," + "d" * 41 + ",,,east",
        "4,d,,",
    ],
    ("device_events", "events_a.csv"): [
        "id,device_id,when,x,y",
        "0000000000000000000000005,-1,,0,0",
    ],
    ("app_events", "apps.csv"): [
        "event_id,app_id,,on",
        "1,12,1,0",
        "1,12,true,0",
        "1,12,1,2",
        "1,12,1,0,",
    ],
    ("app_labels", "only_header.csv"): ["app_id,label_id"],
    ("label_categories", "names.csv"): [
        'label,"name',
        '1,"a, ""b"""',
        '2,"a"b',
        '3,a"b',
        '4,"a',
        '5,""""',
        '6,"' + 'x""' * 3_000 + '"',
    ],
    ("phone_brand_device_model", "phones.csv"): [
        "device_id,brand,model",
        "new,Acme,",
        "new,Acme,",
        'new,Acme,""',
        "new,acme,",
        "d1,Other,Phone",
        ",Acme,A",
    ],
    ("gender_age_train", "train.csv"): [
        "device_id,g,age,group",
        "x,M,2147483648,M39+",
        "x,male,30,M29-31 or so",
        "x,F,1e2,",
    ],
    ("gender_age_test", "test.csv"): ["device_id", '""', " ", "a,b"],
    ("weather", "weather.csv"): ["day,rain", "1,99999999999999999999", '2,"', ""],
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls in every nullable column, duplicate keys and one hot key per key type."""
    rng = random.Random(7)

    def sample_value(
        values: list, null_fraction: float = 0.05, hot_fraction: float = 0.0
    ):
        if rng.random() < null_fraction:
            return None
        return values[0] if rng.random() < hot_fraction else rng.choice(values)

    devices = [f"d{i}" for i in range(60)] + [
        "123",
        "0123",
        "-5",
        "D1",
        "d1 ",
        "",
        'x,"y',
    ]
    active_devices = devices[:45] + devices[60:]
    devices_with_phone = devices[:55] + devices[60:]
    apps = [f"a{i}" for i in range(30)] + ["", "nan", "a 1", "\U0001f4f1", "～"]
    labels = [10, 2, 30, -1, 100, 7, 8, 2**40]
    event_ids = [*range(150), 2**40]
    # These two weeks span the end of daylight saving time in both Europe and America.
    timestamps = [
        datetime(2021, 10, 26) + timedelta(minutes=97 * step) for step in range(200)
    ]
    timestamps += [
        datetime(2021, 11, 7, 1, 30, 59, 250_000),
        datetime(2021, 3, 14, 2, 30),
    ]

    events = [
        (
            sample_value(event_ids, hot_fraction=0.05),
            sample_value(active_devices, hot_fraction=0.3),
            sample_value(timestamps),
            *sample_value(POSITIONS, 0),
        )
        for _ in range(300)
    ]
    events += [
        *events[:20],
        (None,) * 5,
        (1, "d2", timestamps[0], 0.0, 0.0),
        (1, "d2", timestamps[0], -0.0, 0.0),
    ]
    app_events = [
        (
            sample_value([*event_ids, 999], hot_fraction=0.2),
            sample_value(apps, hot_fraction=0.3),
            sample_value([True, False]),
            sample_value([True, False]),
        )
        for _ in range(600)
    ]
    demographics = [
        (c.gender, age, c.name)
        for c in COHORTS[1:]
        for age in (c.min_age or 1, c.max_age or 121)
    ]
    demographics += [
        ("m", 30, "M29-31"),
        ("F", 30, "M29-31"),
        ("M", 0, "M22-"),
        ("F", 44, "F43+ "),
        (None, None, "F43+"),
    ]
    train = [
        (
            sample_value(devices[:38] + devices[50:], hot_fraction=0.1),
            *(sample_value(demographics) or (None,) * 3),
        )
        for _ in range(110)
    ]
    phones = [
        (
            sample_value(devices_with_phone, hot_fraction=0.2),
            sample_value(TEXTS, hot_fraction=0.3),
            sample_value(TEXTS),
        )
        for _ in range(120)
    ]
    categories = [*TEXTS, None, "Acme", 'a,, "b" ,c', "two\nlines\r\n\\"]

    def make_score_row(run_name: str) -> tuple:
        probs = [
            sample_value([0.0, 1.0, 0.25, 1e-14, rng.random(), rng.random()], 0.01)
            for _ in CLASS_NAMES
        ]
        if run_name == "gappy":
            probs[3] = None
        aux_outputs = (
            (sample_value([0.0, 1.0, 0.3]), sample_value([3.0, 3.5]))
            if run_name == "multi"
            else (None, None)
        )
        return run_name, sample_value(devices, hot_fraction=0.1), *probs, *aux_outputs

    scores = [
        make_score_row(run_name)
        for run_name in ("plain", "multi", "gappy", "odd/name [*]")
        for _ in range(80)
    ]
    scores += [*scores[:15], ("stray", "nobody", *[0.5] * 14)]
    lines = [
        (*file_key, line_no, text)
        for file_key, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]

    def index_and_shuffle(rows: list[tuple]) -> list[tuple]:
        indexed_rows = [(3 * i + 1, *row) for i, row in enumerate(rows)]
        return rng.sample(indexed_rows, len(indexed_rows))

    return {
        "device_events": index_and_shuffle(events),
        "app_events": [*app_events, (None,) * 4],
        "app_labels": [
            (
                sample_value(apps[:25] + apps[30:]),
                sample_value(labels, hot_fraction=0.3),
            )
            for _ in range(90)
        ],
        "label_categories": [(sample_value(labels[:-1]), name) for name in categories],
        "phone_brand_device_model": index_and_shuffle(phones),
        "gender_age_train": index_and_shuffle(train),
        "gender_age_test": [(sample_value(devices[30:]),) for _ in range(40)]
        + [(None,), (" ",), ("device_id",)],
        "csv_lines": index_and_shuffle(lines),
        "model_scores": scores,
        "zone_polygons": POLYGONS,
        "zone_offsets": OFFSETS,
        "events": [
            (
                sample_value(event_ids, 0),
                sample_value(timestamps),
                sample_value([1, 2, 3], hot_fraction=0.3),
                sample_value(TEXTS),
            )
            for _ in range(100)
        ],
        "later_device_events": index_and_shuffle(
            [
                (row[0], sample_value([*devices, "newcomer"]), *row[2:])
                for row in events[::2]
            ]
        ),
        "later_app_events": [
            (row[0], sample_value([*apps[5:], "new app"]), *row[2:])
            for row in app_events[::3]
        ],
    }
