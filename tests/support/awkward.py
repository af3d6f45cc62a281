"""Generators for small edge-case tables. All data, including the corrupt files, is synthetic.

Values are sampled from short lists so that ties, duplicates and near matches are common.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta
from tests.support.build import box, multipolygon, point, polygon, ring

COUNTIES = (1, 2, 3, 4, -5, 2**40)
PRECINCTS = (
    "001",
    "002A",
    "002a",
    "003 ",
    "4",
    "5",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "é",
    "Ａ",
    "\U0001f5f3",
    "",
)
TYPES = (
    "Vote-By-Mail",
    "Vote-By-Mail",
    "In Person Live Ballot",
    "CVR",
    "Early",
    "cvr",
    " EARLY ",
    "",
    None,
)
METHODS = (
    "Mail",
    "Mail",
    "Drop Box",
    "Vote Center Drop Off",
    "FAX",
    "fax ",
    'a,"b"\nc',
    "In Person",
    None,
    None,
)
PLACES = ("Ash", "Ash", "Ash", "Río Birch", "ash", " Cedar ", "", None)
TIMESTAMPS = (
    *(
        "2026-11-01 01:30:00.250",
        "2026-03-08 02:30:00.000",
        "2026-11-05 23:59:59.999",
        "2026-10-30 07:00:01.001",
    ),
    *(
        "41:07.3",
        "2026-02-30 10:00:00.000",
        "2026-11-01 08:00:00",
        "2026-11-01 08:00:00.000\n",
        "",
        None,
    ),
)
FILE_NAMES = (
    *(
        "11042026_815am.zip",
        "11042026_1200NOON.zip",
        "in/box.d/01022026_1205 a-m.v2.zip",
        "11042026_0130pm.ZIP",
    ),
    *(
        "02302026_815am.zip",
        "1142026_815am.zip",
        "11042026_9am.zip",
        "11042026_1360pm.zip",
        "11042026_0015am.zip",
    ),
    *(
        "11042026_815éam.zip",
        "a_b_c.zip",
        "notes.txt",
        ".zip",
        "_",
        "11040000_815am.zip",
    ),
)
NAMES = (
    *(
        "OAK'S 3RD HALL",
        "OAK'S 3RD HALL - GYM",
        "OAK'S 3RD HALL - ROOM 1",
        "OAK'S 3RD HALL -  ",
        "SALÓN PEÑA",
    ),
    *(
        'THE "BARN", EAST',
        "POP STAND",
        "MILL, ANNEX",
        "BOAT HOUSE",
        "- -",
        "X",
        "",
        None,
    ),
)
MISSPELLED = (
    *(
        "oak's  3rd hall ",
        "OAKS 3RD HAL",
        "OAK'S 3RD HALL - AUDITORIUM",
        "SALON PENA",
        "POP STAND - CO/EL",
    ),
    *("MILL ANNEX", "OLD DOCK 7", "NOWHERE AT ALL", " line\nbreak ", "\U0001f5f3Y"),
)
ADDRESSES = ("1 MAIN ST", "1 MAIN ST", "1 Main St", "2 ELM", 'É "3"', "", None)
HOURS = (
    "OCTOBER 24 - NOVEMBER 3",
    "OCTOBER 30 - NOVEMBER 3",
    "OCTOBER 30\nGATE \\2",
    "october 24",
    None,
)
COUNTS = (0, 1, 1, 2, 3, 5, 8, 16, 40, 1234, None)
RULES = [
    (30, "DOCK", None, "BOAT HOUSE"),
    (10, "POP", " - CO/EL", ""),
    (20, "MILL", "MILL", "MILL,"),
    (40, "BOAT", "", "never"),
    (50, "", "no such text", "x"),
]
GRID_CELL_SIZE = 1 / 512


def make_degenerate_geometry_tables(seed):
    """Generate shapes from random walks on a fine grid, so they often touch, overlap, cross and backtrack."""
    rng, step = random.Random(seed), 2.0**-14

    def random_walk(x, y):
        path = [(x, y)]
        for _ in range(rng.randint(2, 6)):
            dx, dy = rng.randint(-1, 1), rng.randint(-1, 1)
            for _ in range(rng.randint(1, 7)):
                path.append((path[-1][0] + dx, path[-1][1] + dy))
        return path

    def random_grid_point():
        return rng.randrange(130), rng.randrange(130)

    paths = [random_walk(*random_grid_point()) for _ in range(150)]
    paths += [
        path[rng.randrange(len(path)) :: -1] + random_walk(*path[0]) for path in paths
    ]
    rings = [ring(*[(5 + x * step, 5 + y * step) for x, y in path]) for path in paths]
    shapes = [polygon(*rng.sample(rings, rng.choice((1, 1, 2)))) for _ in range(200)]
    points = [
        point(*[5 + value * step for value in random_grid_point()]) for _ in range(300)
    ]
    return {
        "boundaries": [
            (index % 2, str(index), shape) for index, shape in enumerate(shapes)
        ],
        "sites": [
            (index, index % 2, None, None, "late" if index > 40 else None, geom)
            for index, geom in enumerate(points)
        ],
    }


def _random_spelling(rng, precinct):
    return rng.choice((precinct, f"{precinct[:1]}-{precinct[1:]}", f".{precinct}"))


def _make_delivery(rng, ambiguous):
    """Generate the extract rows for one delivery, with fields in CSV header order."""
    choice = rng.choice
    registration = [
        (
            _random_spelling(rng, key),
            "Area",
            choice(PLACES),
            choice((0, 7, 16, 80, 200, 2000, 2000, None)),
        )
        for key in PRECINCTS
    ]
    keys = [_random_spelling(rng, key) for key in PRECINCTS] + [None]
    if ambiguous:
        choice(
            (
                lambda: registration.append(("0-0-1", None, None, 5)),
                lambda: keys.extend(["0-0-1"] * 4),
            )
        )()
    ballots = [
        (choice(keys), *map(choice, (TYPES, METHODS, PLACES, COUNTS, TIMESTAMPS)))
        for _ in range(45)
    ]
    ballots += [("4", "Early", None, None, choice((1, 1, 2)), None)] * (
        keys[4] == "4"
    ) + ballots[:3]
    days = [date(2026, 11, day) for day in range(1, rng.randint(2, 5))] + [None]
    site_votes = [
        tuple(
            map(
                choice,
                (
                    NAMES + MISSPELLED + (None,) * 5,
                    ("1 MAIN", "1 MAIN", "", None),
                    days,
                    PLACES,
                    METHODS,
                    COUNTS,
                ),
            )
        )
        for _ in range(40)
    ]
    return (
        [row for row in registration if rng.random() < 0.9],
        ballots,
        site_votes + site_votes[:3],
    )


def _make_extracts(rng):
    tables = {
        name: []
        for name in (
            "deliveries",
            "registration",
            "ballots",
            "site_votes",
            "run_history",
        )
    }
    for county in COUNTIES:
        for snapshot in sorted(rng.sample(range(1, 10), rng.randint(4, 7))):
            registration, ballots, site_votes = _make_delivery(
                rng, ambiguous=rng.random() < 0.2
            )
            arrival_time = datetime(2026, 10, 30, 7) + timedelta(
                days=rng.randrange(5), microseconds=rng.choice((0, 700))
            )
            rows_by_table = {
                "deliveries": [(rng.choice(FILE_NAMES), arrival_time)],
                "registration": registration,
                "ballots": [(3 * index - 7, *row) for index, row in enumerate(ballots)],
                "site_votes": site_votes,
            }
            for name, rows in rows_by_table.items():
                if rng.random() < 0.88:
                    tables[name] += [(county, snapshot, *row) for row in rows]
        for run in rng.sample(
            (-3, 1, 2, 3, 7, 65_535, 65_536, 10**9), rng.randint(0, 8)
        ):
            tables["run_history"].append(
                (county, run, *map(rng.choice, (COUNTS, COUNTS, COUNTS, TIMESTAMPS)))
            )
    tables["ballots"] += [
        (9, 1, 1, "001", "CVR", None, "Ash", 4),
        (9, 2, 1, None, None, None, "Ash", None),
    ]
    tables["site_votes"] += [
        (9, 1, "X", "1 MAIN", date(2026, 11, 1), None, None, 2),
        (9, 2),
        (9, 3, "X"),
    ]
    return tables


def _make_grid_cell(column, row):
    """Return a grid cell's vertices, with edges jittered identically for adjacent cells."""
    corners = [
        (-120 + (column + dx) * GRID_CELL_SIZE, 30 + (row + dy) * GRID_CELL_SIZE)
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))
    ]
    vertices = []
    for start, end in zip(corners, corners[1:] + corners[:1]):
        (x1, y1), (x2, y2) = sorted((start, end))
        edge_rng = random.Random(f"{x1} {y1} {x2} {y2}")
        steps, max_jitter = edge_rng.choice((1, 2, 6, 40)), edge_rng.choice(
            (0, 3e-7, 2e-5, 2e-4)
        )
        offsets = [
            (step / steps, max_jitter * edge_rng.uniform(-1, 1))
            for step in range(1, steps)
        ]
        edge_vertices = [
            (
                x1 + t * (x2 - x1) + jitter * (x1 == x2),
                y1 + t * (y2 - y1) + jitter * (y1 == y2),
            )
            for t, jitter in offsets
        ]
        vertices += [start, *(edge_vertices if start < end else edge_vertices[::-1])]
    return vertices


def _make_map_tables(rng):
    boundaries, sites, allocations = [], [], []
    for index, county in enumerate(COUNTIES[:5]):
        x, y = -120 + 4 * index * GRID_CELL_SIZE, 30
        for cell, key in enumerate(PRECINCTS):
            vertices = _make_grid_cell(4 * index + cell % 4, cell // 4)
            start = rng.randrange(len(vertices))
            vertices = (vertices[start:] + vertices[: start + rng.randint(0, 1)])[
                :: rng.choice((1, -1))
            ]
            vertices.insert(2, vertices[2])
            rings = [
                ring(*vertices),
                *[
                    box(
                        x + GRID_CELL_SIZE / 4,
                        y + GRID_CELL_SIZE / 4,
                        GRID_CELL_SIZE / 2,
                    )
                ]
                * (cell == 0),
            ]
            if rng.random() < 0.95:
                boundaries.append(
                    (county, key, polygon(*rings) if rng.random() < 0.9 else None)
                )
        locations = [
            (
                x + rng.randrange(-2, 20) * GRID_CELL_SIZE / 4,
                y + rng.randrange(16) * GRID_CELL_SIZE / 4,
            )
            for _ in range(9)
        ]
        locations += [
            (x + GRID_CELL_SIZE / 2 + step * 0.0004, y + GRID_CELL_SIZE / 2)
            for step in range(4)
        ] + [(0, 0), (0, 0), (179.9, -80)]
        for _ in range(0 if county == 4 else 14):
            geom = point(*rng.choice(locations)) if rng.random() < 0.9 else None
            sites.append(
                (
                    len(sites) * 3 - 10,
                    county,
                    *map(rng.choice, (NAMES, ADDRESSES, HOURS)),
                    geom,
                )
            )
    edge_case_shapes = {
        "enclave": polygon(
            box(-120 + GRID_CELL_SIZE / 4, 30 + GRID_CELL_SIZE / 4, GRID_CELL_SIZE / 2)[
                ::-1
            ]
        ),
        "copy": polygon(ring(*_make_grid_cell(1, 1))),
        "second copy": polygon(ring(*_make_grid_cell(1, 1))),
        "islands": multipolygon(
            [ring(*_make_grid_cell(-1, 0))], [box(-120.01, 30, 4e-7)]
        ),
        "bow tie": polygon(
            ring((-119, 30), (-118.999, 30.001), (-118.999, 30), (-119, 30.002))
        ),
        "spike": polygon(
            ring((0, 0), (0.001, -0.0), (0.002, 0), (0.001, 0), (0.001, 0.001))
        ),
        "dot": polygon(ring(*[(-120.1234565, 30.0000005)] * 3)),
        "pole": polygon(box(179.9995, 89.9995, 0.0005)),
        "0-01": polygon(box(-120.005, 29.995, 0.02)),
    }
    boundaries += [
        (rng.choice((1, 1, 2)), key, shape) for key, shape in edge_case_shapes.items()
    ] + [(77, "alone", None)]
    for site_id, county, *_ in [*sites, *sites[::4], (None, 1), (None, 1), (9999, 2)]:
        row = (
            site_id,
            rng.choice((county, county, 3)),
            rng.choice(("X-LARGE", "small", "", None)),
        )
        allocations += [(*row, rng.choice(COUNTS), rng.choice(COUNTS))] * rng.choice(
            (0, 1, 1, 1, 2)
        )
    return {"boundaries": boundaries, "sites": sites, "allocations": allocations}
