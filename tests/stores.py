"""Test stores represented as lists of tuples. All names, texts and data defects are synthetic."""

import random
from datetime import datetime, timedelta
from zlib import crc32

from keymend.store import (
    APPS,
    CLASSES,
    CONTEXTS,
    ENTRIES,
    LINKS,
    REDIRECTS,
    STRING_CLASS,
    STRINGS,
    VALUES,
)

NOON = datetime(2022, 7, 1, 12)


def word(row_id: int, text: str, faulty: bool = False) -> tuple:
    """Build a class or string row; ``faulty`` mimics the release that failed to lowercase the lookup key."""
    return row_id, text, text if faulty else text.lower(), crc32(text.encode())


def small_store(**extra_rows) -> dict[str, list[tuple]]:
    """Build a consistent store that exercises every repair step, appending any extra rows by table name."""
    old_texts = {
        2: "admin",
        3: "default",
        4: "app-a",
        58: "app-b",
        59: "app-c",
        60: "app-d",
        65: "path",
        68: "link-1",
    }
    old_values = {2: 2, 3: 3, 5: 4, 72: 58, 73: 59, 74: 60, 81: 37, 82: 65, 86: 68}
    new_values = {
        878: 2,
        879: 3,
        881: 58,
        883: 59,
        884: 4,
        885: 60,
        913: 918,
        914: 65,
        916: 68,
        920: 919,
    }
    app_name_ids = {1: 5, 2: 72, 3: 73, 4: 74, 5: 881, 6: 883, 7: 884, 8: 885}
    store = {
        CLASSES: [
            word(1, STRING_CLASS),
            word(21, STRING_CLASS, faulty=True),
            word(2, "java.lang.Long"),
        ],
        STRINGS: [
            *(word(string_id, text) for string_id, text in old_texts.items()),
            word(37, "publicLinks"),
            word(918, "publicLinks", faulty=True),
            word(919, "NewUser", faulty=True),
        ],
        VALUES: [
            *(
                (value_id, 1, 3, string_id)
                for value_id, string_id in old_values.items()
            ),
            *(
                (value_id, 21, 3, string_id)
                for value_id, string_id in new_values.items()
            ),
            (90, 2, 1, 918),
        ],
        CONTEXTS: [
            (38, 0, 81, 86, 3, 49),
            (71, 0, 913, 916, 879, 685),
            (72, 0, 913, 920, 879, 686),
            (73, 0, 914, 916, 879, None),
        ],
        LINKS: [(49, 0, 2, 82), (685, 0, 878, 914), (685, 1, 913, 920)],
        APPS: [
            (app_id, 0, name_id, 1, 30 + app_id)
            for app_id, name_id in app_name_ids.items()
        ],
        ENTRIES: [
            (1, 2, 2, NOON, 49),
            (2, 5, 878, NOON, 685),
            (3, 7, 920, NOON, None),
            (4, 6, None, None, None),
        ],
    }
    return {name: [*rows, *extra_rows.get(name, [])] for name, rows in store.items()}


def store_with_unforeseen_collision() -> dict[str, list[tuple]]:
    """Build a store where two contexts differ only in one duplicated component and collide after the plain repair."""
    return small_store(
        prop_unique_ctx=[(74, 0, 2, 82, 3, 50), (75, 0, 878, 82, 3, 687)]
    )


def random_dirty_store(
    seed: int, null_fraction: float = 0.04
) -> dict[str, list[tuple]]:
    """Generate a random schema-valid store with nulls, dangling references, corrupt keys, duplicates and hot keys."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < null_fraction else value

    def sample_id(ids):
        """Sample an ID, skewed toward the first one and occasionally null or nonexistent."""
        return maybe_null(
            ids[0] if rng.random() < 1 / 3 else rng.choice([*ids, 999_999])
        )

    def make_dictionary_rows(ids, texts):
        rows = (
            word(row_id, text, rng.random() < 0.5)
            for row_id, text in zip(ids, texts, strict=True)
        )
        return [
            (row_id, text, maybe_null(key), maybe_null(crc))
            for row_id, text, key, crc in rows
        ]

    class_names = (
        [STRING_CLASS] * 3
        + ["a.Number"] * 2
        + ["a.Flag"] * 4
        + ["a.Odd"] * 2
        + ["a.NUMBER", "a.Flag "]
    )
    classes = [
        *make_dictionary_rows(range(1, 14), class_names),
        (14, None, None, None),
        (15, None, "Key", 0),
    ]
    texts = [
        "",
        "Ann",
        "ann",
        "Ann ",
        "Élan",
        "Élan",
        "\U0001f4ceClip",
        "A long note, " * 5,
        "7",
    ]
    string_ids = list(range(1, 25))
    strings = [
        *make_dictionary_rows(string_ids, rng.choices(texts, k=24)),
        (25, None, "NoText", 5),
    ]

    value_ids = rng.sample(range(2**33, 2**33 + 500), 150)
    class_ids = rng.choices(
        [1, 3, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 99],
        [6, 6, 2, 2, 2, *[1] * 9],
        k=150,
    )
    values = [
        (value_id, class_id, maybe_null(3), rng.choice([*string_ids, 25, 500]))
        for value_id, class_id in zip(value_ids, class_ids)
    ]
    values += [
        (1, 10, 0, None),
        (2, 11, 0, None),
        (3, 5, 0, None),
        (4, None, 1, 7),
        (5, 11, 1, 900),
    ]

    by_payload = sorted(
        (row for row in values[:150] if row[1] in (1, 3)), key=lambda row: row[3]
    )
    duplicate_pairs = [
        (a[0], b[0])
        for a, b in zip(by_payload, by_payload[1:])
        if a[3] == b[3] and a[1] != b[1]
    ]
    component_ids = [value_id for pair in duplicate_pairs[:2] for value_id in pair]
    bundle_ids = list(range(100, 130))
    contexts = [
        (
            i,
            maybe_null(int(rng.random() < 0.05)),
            *(sample_id(component_ids) for _ in range(3)),
            sample_id(bundle_ids),
        )
        for i in range(120)
    ]
    ref_ids = component_ids + value_ids
    links = [
        (
            sample_id(bundle_ids),
            maybe_null(rng.randrange(3)),
            sample_id(ref_ids[:12]),
            sample_id(ref_ids),
        )
        for _ in range(300)
    ]
    apps = [
        (i, 0, maybe_null(rng.choice(by_payload[:24])[0]), maybe_null(1), None)
        for i in range(20)
    ]
    entries = [
        (
            i,
            sample_id(range(20)),
            sample_id(ref_ids),
            maybe_null(NOON + timedelta(minutes=37 * i)),
            sample_id(bundle_ids),
        )
        for i in range(150)
    ]
    redirects = [
        (
            rng.choice(ref_ids[:50]),
            sample_id(ref_ids[:60]),
            maybe_null(NOON + timedelta(days=rng.randrange(3))),
        )
        for _ in range(60)
    ]
    return {
        CLASSES: classes,
        STRINGS: strings,
        VALUES: values,
        CONTEXTS: contexts,
        LINKS: links + links[:1] * 100 + links[1:10],
        APPS: apps,
        ENTRIES: entries + entries[:1] * 70 + entries[1:10],
        REDIRECTS: redirects + redirects[:5],
    }
