"""Data quality checks on a store's current state: row counts, key integrity and signs of duplicate dictionary rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    right,
    when,
)

from keymend.functions.columns import quoted
from keymend.functions.conditions import all_not_null, or_zero
from keymend.functions.text import is_mixed_case
from keymend.operators import integrity
from keymend.operators.joins import lookup_join
from keymend.operators.ranges import fit_id_range
from keymend.operators.sketches import estimate_key_cardinality
from keymend.operators.stacking import row_counts, union_with_label
from keymend.store import (
    CLASSES,
    NATURAL_KEYS,
    STRING_DICTIONARY,
    STRING_KEY,
    STRINGS,
    TEXT_DICTIONARIES,
    UNIQUE_KEYS,
    VALUES,
    Tables,
)


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute control totals for detecting differences between two copies of a store without a shuffle.

    Returns:
        ``table_name``, ``n_rows``, ``id_sum`` (the exact sum of all bigint columns) and ``n_mixed_case``,
        the number of strings whose lookup key isn't lower-case.
    """

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        sums = [
            f"coalesce(sum(CAST({quoted(column)} AS DECIMAL(38, 0))), 0)"
            for column, data_type in table.dtypes
            if data_type == "bigint"
        ]
        return table.agg(
            count("*").alias("n_rows"),
            expr(" + ".join(sums) or "0").cast("decimal(38,0)").alias("id_sum"),
            count_if(
                is_mixed_case("string_end_lower") if name == STRINGS else lit(False)
            ).alias("n_mixed_case"),
        )

    return union_with_label(
        {name: compute_totals(name, table) for name, table in tables.items()}
    )


def key_health(tables: Tables) -> DataFrame:
    """Return ``n_rows``, ``n_distinct_rows``, ``n_rows_with_null`` and ``n_repeated_keys`` for each table.

    ``n_repeated_keys`` counts duplicated natural keys that contain no nulls. It is null for tables with no natural key.
    """
    return union_with_label(
        {
            name: _key_health(table, NATURAL_KEYS.get(name, ()))
            for name, table in tables.items()
        }
    )


def _key_health(table: DataFrame, key: Sequence[str]) -> DataFrame:
    count_cols = ("n_rows", "n_distinct_rows", "n_rows_with_null")
    sums = [F.sum(name).alias(name) for name in count_cols]
    table = table.toDF(
        *(
            name if name in key else f"column_{position}"
            for position, name in enumerate(table.columns)
        )
    )
    groups = (
        table.groupBy(*table.columns)
        .agg(count("*").alias("n_rows"), lit(1).alias("n_distinct_rows"))
        .withColumn(
            "n_rows_with_null", when(~all_not_null(table.columns), col("n_rows"))
        )
    )
    n_repeated = lit(None).cast("long")
    if key:
        groups = groups.groupBy(*key).agg(*sums)
        n_repeated = count_if(all_not_null(key) & (col("n_rows") > 1))
    return groups.agg(*sums, n_repeated.alias("n_repeated_keys")).select(
        *map(or_zero, count_cols), "n_repeated_keys"
    )


def count_unique_violations(tables: Tables) -> dict[str, int]:
    """Count the duplicated key values in each table that has a unique key."""
    violations = {
        name: integrity.unique_violations(tables[name], key)
        for name, key in UNIQUE_KEYS.items()
    }
    return dict(row_counts(violations).collect())


def case_variants(tables: Tables) -> DataFrame:
    """Find classes and strings stored with both a lower-case and a mixed-case lookup key, a symptom of the fault."""
    return union_with_label(
        {
            table: integrity.case_variants(tables[table], text, key).withColumnRenamed(
                text, "full_text"
            )
            for table, text, key, _, _ in TEXT_DICTIONARIES
        }
    ).select("table_name", "first_id", "full_text", "n_rows", "n_lower", "n_mixed")


def key_drift(tables: Tables) -> DataFrame:
    """Find classes and strings whose stored lookup key or checksum differs from the one derived from their text."""
    return union_with_label(
        {
            table: integrity.find_key_drift(
                tables[table], text, key, crc, length
            ).select("id", "expected_key", "expected_crc", "key_state", "crc_state")
            for table, text, key, crc, length in TEXT_DICTIONARIES
        }
    )


def lookup_key_clashes(strings: DataFrame) -> DataFrame:
    """Find (lower-cased key, checksum) collisions between different texts, which make lookups ambiguous."""
    text_stats = (
        strings.filter(all_not_null(["string_value", "string_end_lower", "string_crc"]))
        .groupBy(
            lower("string_end_lower").alias("lookup_key"), "string_crc", "string_value"
        )
        .agg(
            count("*").alias("n_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return (
        text_stats.groupBy("lookup_key", "string_crc")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_texts"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter(col("n_texts") > 1)
    )


def estimate_copies(tables: Tables) -> DataFrame:
    """Return approximate duplicate counts for strings and values: ``n_rows``, ``n_keys`` and ``n_surplus``."""
    class_names = tables[CLASSES].select("id", "java_class_name").dropna()
    values = lookup_join(
        tables[VALUES].dropna(subset="long_value"),
        class_names,
        {"actual_type_id": "id"},
        "inner",
    )
    return union_with_label(
        {
            STRINGS: estimate_key_cardinality(tables[STRINGS], STRING_KEY),
            VALUES: estimate_key_cardinality(values, ["java_class_name", "long_value"]),
        }
    ).withColumn("n_surplus", col("n_rows") - col("n_keys"))


def estimate_fault_id_range(strings: DataFrame) -> DataFrame:
    """Estimate the fault window as the string id range that best fits the mixed-case keys, as rows have no timestamp.

    Only texts with upper-case letters in the suffix used as the key can distinguish a faulty release from a correct one.
    """
    key_suffix = right("string_value", lit(STRING_DICTIONARY.key_length))
    examples = strings.filter(isnotnull("string_end_lower") & is_mixed_case(key_suffix))
    return fit_id_range(
        examples, "id", is_mixed_case("string_end_lower")
    ).withColumnRenamed("n_positive", "n_faulty")
