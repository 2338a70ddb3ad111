"""Schemas, keys and foreign keys of the property store's seven tables.

The application stores each class, string and value once, in three dictionary tables, and references them by id
from contexts, links, audit apps and audit entries. Lower ids indicate older rows.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

CLASSES = "prop_class"
STRINGS = "prop_string_value"
VALUES = "prop_value"
CONTEXTS = "prop_unique_ctx"
LINKS = "prop_link"
APPS = "audit_app"
ENTRIES = "audit_entry"

# Id mapping maintained manually by administrators. It is stored alongside the store but isn't part of it.
REDIRECTS = "user_redirect"

# Values of this class store a string id in ``long_value``.
STRING_CLASS = "java.lang.String"
# The ``persisted_type`` of a value that stores a string id, regardless of its class.
STRING_ID = 3


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# Required columns for each table. Extra columns are passed through unchanged.
SCHEMAS = {
    CLASSES: _schema(
        id=_LONG,
        java_class_name=_TEXT,
        java_class_name_short=_TEXT,
        java_class_name_crc=_LONG,
    ),
    STRINGS: _schema(
        id=_LONG, string_value=_TEXT, string_end_lower=_TEXT, string_crc=_LONG
    ),
    VALUES: _schema(
        id=_LONG, actual_type_id=_LONG, persisted_type=_INT, long_value=_LONG
    ),
    CONTEXTS: _schema(
        id=_LONG,
        version=_INT,
        value1_prop_id=_LONG,
        value2_prop_id=_LONG,
        value3_prop_id=_LONG,
        prop1_id=_LONG,
    ),
    LINKS: _schema(
        root_prop_id=_LONG, prop_index=_INT, key_prop_id=_LONG, value_prop_id=_LONG
    ),
    APPS: _schema(
        id=_LONG,
        version=_INT,
        app_name_id=_LONG,
        audit_model_id=_LONG,
        disabled_paths_id=_LONG,
    ),
    ENTRIES: _schema(
        id=_LONG,
        audit_app_id=_LONG,
        audit_user_id=_LONG,
        audit_time=_TIME,
        audit_values_id=_LONG,
    ),
}
REDIRECT_SCHEMA = _schema(from_id=_LONG, to_id=_LONG, noted_at=_TIME)
ID_MAP_SCHEMA = _schema(after_id=_LONG, before_id=_LONG)

TABLE_NAMES = tuple(SCHEMAS)

CLASS_KEY = ("java_class_name",)
STRING_KEY = ("string_value", "string_crc")
VALUE_KEY = ("actual_type_id", "long_value")
COMPONENTS = ("value1_prop_id", "value2_prop_id", "value3_prop_id")
LINK_PAIR = ("key_prop_id", "value_prop_id")
ENTRY_PAIR = ("audit_app_id", "audit_user_id")

# Rows that match on these columns are duplicates.
NATURAL_KEYS = {
    CLASSES: CLASS_KEY,
    STRINGS: STRING_KEY,
    VALUES: VALUE_KEY,
    CONTEXTS: COMPONENTS,
    APPS: ("app_name_id",),
}

# Unique constraints enforced by the application's database. Keys containing a null are exempt.
UNIQUE_KEYS = {VALUES: VALUE_KEY, CONTEXTS: COMPONENTS}


class Reference(NamedTuple):
    """A foreign key from ``table.column`` to ``target.id``."""

    table: str
    column: str
    target: str


# This foreign key applies only to values of the string class; other values store plain numbers in the column.
STRING_REFERENCE = Reference(VALUES, "long_value", STRINGS)

REFERENCES = (
    Reference(VALUES, "actual_type_id", CLASSES),
    STRING_REFERENCE,
    *(Reference(CONTEXTS, column, VALUES) for column in COMPONENTS),
    *(Reference(LINKS, column, VALUES) for column in LINK_PAIR),
    Reference(APPS, "app_name_id", VALUES),
    Reference(ENTRIES, "audit_app_id", APPS),
    Reference(ENTRIES, "audit_user_id", VALUES),
)


class TextDictionary(NamedTuple):
    """A table that the application queries by lookup key and checksum, both derived from a text column."""

    table: str
    text: str
    lookup_key: str
    checksum: str
    key_length: int


CLASS_DICTIONARY = TextDictionary(
    CLASSES, "java_class_name", "java_class_name_short", "java_class_name_crc", 32
)
STRING_DICTIONARY = TextDictionary(
    STRINGS, "string_value", "string_end_lower", "string_crc", 16
)
TEXT_DICTIONARIES = (CLASS_DICTIONARY, STRING_DICTIONARY)


def string_class_ids(classes: DataFrame, string_class: str = STRING_CLASS) -> DataFrame:
    """Return the ``id`` of every class whose values store string ids."""
    return classes.filter(col("java_class_name") == string_class).select("id")
