"""Brute-force reference implementation of the plain repair: all twenty steps in order, on lists, unoptimized."""

from collections import defaultdict

from keymend.store import (
    APPS,
    CLASSES,
    CONTEXTS,
    ENTRIES,
    LINKS,
    STRING_CLASS,
    STRINGS,
    VALUES,
)


def is_definitely_absent(key, lookup_keys) -> bool:
    return all(
        any(a is not None and b is not None and a != b for a, b in zip(key, other))
        for other in lookup_keys
    )


def map_newest_to_oldest(rows, key_fn) -> dict[int, int]:
    ids_by_key = defaultdict(list)
    for row in rows:
        ids_by_key[key_fn(row)].append(row[0])
    return {max(ids): min(ids) for ids in ids_by_key.values() if len(ids) > 1}


def map_class_copies(store) -> dict[int, int]:
    return map_newest_to_oldest(
        [row for row in store[CLASSES] if row[1] is not None], lambda row: row[1]
    )


def repair(store) -> tuple[dict[str, list[tuple]], dict[int, int]]:
    """Return the repaired store and the value ID map."""
    class_map = map_class_copies(store)
    string_map = map_newest_to_oldest(store[STRINGS], lambda row: (row[1], row[3]))
    duplicate_texts = [
        (text,) for string_id, text, _, _ in store[STRINGS] if string_id in string_map
    ]
    values, value_map = _repair_values(store, class_map, string_map)
    app_map = {
        app[0]: min(
            (other[0] for other in store[APPS] if other[2] == value_map[app[2]]),
            default=None,
        )
        for app in store[APPS]
        if app[2] in value_map
    }
    repaired = {
        CLASSES: [row for row in store[CLASSES] if row[0] not in class_map],
        STRINGS: [
            (
                string_id,
                text,
                (
                    key.lower()
                    if key and is_definitely_absent((text,), duplicate_texts)
                    else key
                ),
                crc,
            )
            for string_id, text, key, crc in store[STRINGS]
        ],
        VALUES: values,
        CONTEXTS: _repair_contexts(store[CONTEXTS], value_map),
        LINKS: [
            (*row[:2], *(value_map.get(value_id, value_id) for value_id in row[2:]))
            for row in store[LINKS]
        ],
        APPS: [row for row in store[APPS] if row[0] not in app_map],
        ENTRIES: [
            (
                entry_id,
                app_map.get(app_id, app_id),
                value_map.get(user_id, user_id),
                *rest,
            )
            for entry_id, app_id, user_id, *rest in store[ENTRIES]
        ],
    }
    return repaired, value_map


def _repair_values(store, class_map, string_map):
    latest_string_class_id = max(
        (row[0] for row in store[CLASSES] if row[1] == STRING_CLASS), default="none"
    )
    values = [
        (
            value_id,
            class_id,
            value_type,
            (
                string_map.get(payload, payload)
                if class_id == latest_string_class_id
                else payload
            ),
        )
        for value_id, class_id, value_type, payload in store[VALUES]
    ]
    keys = [(class_id, payload) for _, class_id, _, payload in values]
    retained_rows, value_map = [], {}
    for value_id, class_id, value_type, payload in values:
        if class_id in class_map:
            target_key = (class_map[class_id], payload)
            matching_ids = [
                row[0]
                for row, key in zip(values, keys)
                if key == target_key and payload is not None
            ]
            if matching_ids:
                value_map[value_id] = min(matching_ids)
                continue
            if is_definitely_absent(target_key, keys):
                class_id = class_map[class_id]
        retained_rows.append((value_id, class_id, value_type, payload))
    return retained_rows, value_map


def _repair_contexts(contexts, value_map):
    existing_keys = {row[2:5] for row in contexts}
    conflicting_keys = {
        tuple(value_map[value_id] for value_id in key)
        for key in existing_keys
        if set(key) <= value_map.keys()
    } & existing_keys
    repaired = []
    for context_id, version, *key, bundle_id in contexts:
        for position in range(3):
            if bundle_id is not None and key[position] in value_map:
                candidate = [
                    *key[:position],
                    value_map[key[position]],
                    *key[position + 1 :],
                ]
                if is_definitely_absent(candidate, conflicting_keys):
                    key = candidate
        repaired.append((context_id, version, *key, bundle_id))
    return repaired
