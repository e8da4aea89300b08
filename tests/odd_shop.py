"""Generators for small shop tables full of edge cases: nulls, duplicates, ties, hot keys and special characters.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import csv
import io
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from cartcast.schemas import CATEGORICAL, EVENTS, FEATURES

START_TIME = datetime(2024, 2, 28, 22, 30, tzinfo=UTC)
BRANDS = [
    None,
    "",
    "unknown",
    "NA",
    "null",
    "acme",
    "Acme",
    " acme ",
    'a "b", c',
    "x\\y",
    "é",
    "é",
    "ｚ",
    "🛒",
]
CATEGORY_CODES = [
    None,
    "",
    ".",
    "toys",
    "toys.",
    ".parts",
    "toys..mini",
    "toys.cars.red",
    "Toys.Cars",
    "unknown.sets",
    "雑貨.かご",
]
EVENT_TYPES = (
    ["view"] * 6 + ["cart"] * 4 + ["purchase"] * 2 + ["Cart", "wishlist", None]
)
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.25,
    1,
    59.75,
    300,
    1_799.5,
    3_600,
    3_600.5,
    86_400,
    86_430.75,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    event_rows = events(rng, range(700))
    trials = search_trials(rng)
    return {
        "shop_events": add_duplicates(rng, event_rows),
        "late_events": add_duplicates(
            rng, events(rng, range(700, 740)) + rng.sample(event_rows, 15)
        ),
        "event_lines": event_lines(rng),
        "cart_rows": cart_rows(rng),
        "feature_rows": feature_rows(rng),
        "model_nodes": model_nodes(rng),
        "model_codes": [
            (name, text, code)
            for name in CATEGORICAL
            for code, text in enumerate(BRANDS[:0:-2])
        ],
        "score_log": add_duplicates(rng, score_log(rng)),
        "search_trials": trials,
        "trial_folds": add_duplicates(rng, trial_folds(rng, len(trials) + 2)),
    }


def add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 12
    return rng.sample(rows, len(rows))


def events(rng: Random, event_ids: range) -> list[tuple]:
    """Generate skewed events: a crawler has about a third, and a guest account owns a third of the other sessions."""
    rows = []
    for event_id in rng.sample(event_ids, len(event_ids)):
        session_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 130)
        user_id = 1 if session_id % 3 == 1 else session_id % 17
        offset_seconds = rng.choice(
            TIME_OFFSETS_SECONDS[: 1 + session_id % len(TIME_OFFSETS_SECONDS)]
            if session_id
            else TIME_OFFSETS_SECONDS
        )
        rows.append(
            (
                event_id,
                START_TIME
                + timedelta(hours=session_id % 9 * 7, seconds=offset_seconds),
                rng.choice(EVENT_TYPES),
                rng.choice([None, 1, 1, 1, 2, 3, 2**40]),
                rng.choice([None, 2**53 + 1]),
                rng.choice(CATEGORY_CODES),
                rng.choice(BRANDS),
                rng.choice([None, 0.0, 0.5, 3.0, 49.95]),
                rng.choice([user_id] * 8 + [None, 5]),
                rng.choice([None] + ["" if session_id == 1 else f"s{session_id}"] * 20),
            )
        )
    return rows


def format_csv_line(rng: Random, event: tuple) -> str:
    local_time = event[1].astimezone(
        timezone(timedelta(minutes=rng.choice([0, 0, 330, -300])))
    )
    timestamp = local_time.isoformat(" ", "seconds").replace("+00:00", " UTC")
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        [event[0], timestamp, *event[2:]]
    )
    return buffer.getvalue()


def event_lines(rng: Random) -> list[tuple]:
    header = ",".join(EVENTS.names)
    well_formed_lines = [
        format_csv_line(rng, event)
        for event in add_duplicates(rng, events(rng, range(200)))
    ]
    corruptions = [
        lambda line: line[: len(line) // 2],
        lambda line: line + ",extra",
        lambda line: line.replace("2024-", "24-"),
        lambda line: line.replace(str(2**53 + 1), "9e15"),
        lambda line: line[line.index(",") :],
    ]
    lines = (
        well_formed_lines
        + [rng.choice(corruptions)(line) for line in well_formed_lines[:40]]
        + ["", "", " ", header, header]
    )
    rng.shuffle(lines)
    files = {
        name: [header, *lines[index::4]]
        for index, name in enumerate(["a.csv", "b 1.csv", "c=d.csv", "é.csv"])
    }
    files["empty.csv"] = [header]
    return [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]


def cart_rows(rng: Random) -> list[tuple]:
    return [
        (
            *(f"s{index // 3}", index % 3, rng.choice([None, 1, 2]), rng.randrange(2)),
            *(
                rng.choice(BRANDS),
                rng.choice([None, 0.0, 2.5]),
                rng.randrange(9),
                rng.randrange(3),
            ),
            *(rng.choice(BRANDS), rng.choice(BRANDS[:4])),
            *(
                rng.randrange(24),
                rng.randrange(60),
                rng.randrange(7),
                rng.randrange(86_400),
            ),
            *(rng.choice([None, 0, 3]), rng.choice([None, 0, 1])),
        )
        for index in range(121)
    ]


def feature_rows(rng: Random, count: int = 150) -> list[tuple]:
    def generate_value(feature: str):
        if feature == "price":
            return rng.choice([None, math.nan, 0.0, 1e-5, 1.5, 2.0, 49.95])
        return (
            rng.choice([None, 0, 1, 2, 3])
            if feature.startswith("num_prev")
            else rng.randrange(5)
        )

    return [
        (
            row_id,
            rng.choice(["train", "train", "test"]),
            rng.randrange(2),
            *map(generate_value, FEATURES),
        )
        for row_id in range(count)
    ]


def model_nodes(
    rng: Random, depths: tuple[int, ...] = (4, 0, 1, 5, 3, 4)
) -> list[tuple]:
    """Generate unbalanced trees. Most features are unused, some repeat along paths, and depth 0 gives a single leaf."""
    split_features = [
        "price",
        "hour",
        "num_prev_sessions",
        "product_id",
        "num_views_session",
    ]
    nodes = []

    def build_subtree(tree_id: int, node_id: int, depth: int) -> int:
        if depth == 0 or node_id > 2 and rng.random() < 0.25:
            nodes.append(
                (
                    tree_id,
                    node_id,
                    "",
                    0.0,
                    False,
                    -1,
                    -1,
                    rng.randrange(-40, 41) / 64,
                    rng.randrange(1, 50),
                )
            )
        else:
            children = 2 * node_id + 2, 2 * node_id + 1
            cover = sum(build_subtree(tree_id, child, depth - 1) for child in children)
            split = (
                rng.choice(split_features),
                rng.choice([0.0, 1.0, 1.5, 2.0, 3.0]),
                rng.random() < 0.5,
            )
            nodes.append((tree_id, node_id, *split, *children, 0.0, cover))
        return nodes[-1][-1]

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, 0, depth)
    return rng.sample(nodes, len(nodes))


def score_log(rng: Random) -> list[tuple]:
    scorers = {
        "main": lambda: rng.choice([rng.random()] * 6 + [None, math.nan, -0.1, 1.5]),
        "Main": lambda: rng.choice([rng.randrange(21) * 0.05, rng.randrange(21) / 20]),
        "grid": lambda: rng.choice(
            [rng.randrange(500) * (1 / 499), rng.randrange(500) / 499]
        ),
        "flat": lambda: 0.5,
    }
    rows = [(0, "lone", START_TIME, 1, 0.25), (0, "failed", START_TIME, 1, None)]
    for cart_id in range(160):
        timestamp, label = START_TIME + timedelta(minutes=17 * cart_id), rng.choice(
            [0, 0, 0, 1, 1, None, 2]
        )
        rows += [
            (cart_id, name, timestamp, label, scorer())
            for name, scorer in scorers.items()
            if rng.random() < 0.8
        ]
        rows += [(cart_id, "no purchases", timestamp, 0, rng.random())] * (cart_id < 20)
    return rows


def search_trials(rng: Random) -> list[tuple]:
    return [
        (
            *(
                trial_id,
                rng.choice([0, 0, 0, 1, 2, 3, trial_id + 10]),
                rng.randrange(6),
                rng.random(),
            ),
            *(
                rng.choice([100, 120]),
                rng.choice([6, 12]),
                rng.choice([10, 130]),
                0.5,
                0.75,
            ),
            *(rng.choice([0, 10]), rng.choice([0.0, 0.1]), rng.choice([2.0, 10.0])),
        )
        for trial_id in range(70)
    ]


def trial_folds(rng: Random, num_trials: int) -> list[tuple]:
    """Generate low-cardinality scores so losses tie exactly or up to rounding. The last IDs have no matching trial."""
    return [
        (
            trial_id,
            fold,
            rng.choice([None, 0.9, 1.0]),
            rng.choice([None] + [0.1, 0.7, 0.7, 0.7] * 5),
        )
        for trial_id in range(num_trials)
        for fold in range(4)
        if trial_id != 3 and rng.random() < 0.95
    ]
