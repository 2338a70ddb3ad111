"""Helpers for normalizing and validating common arguments."""

from collections.abc import Mapping, Sequence
from typing import Any, get_args

# Join keys: a column name, a sequence of names, or a mapping from left to right column names.
On = str | Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: On) -> dict[str, str]:
    """Return the join keys as a mapping from left to right column names."""
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in column_names(on)}


def column_names(columns: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def validate_choice(name: str, value: str, choices: Any) -> None:
    """Reject values not in the ``Literal`` type ``choices``, so a typo cannot silently fall back to a default."""
    if value not in get_args(choices):
        raise ValueError(
            f"{name} must be one of {', '.join(get_args(choices))}; got {value!r}"
        )
