"""Test streaming queries across multiple micro-batches, with restarts and failures in between."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from keymend.errors import DestinationInUseError
from keymend.jobs.entry_maps import EntryMaps
from keymend.sources import parquet, versioned
from keymend.store import ENTRIES, ID_MAP_SCHEMA, REDIRECTS, STRINGS
from keymend.streaming import entries, monitors
from keymend.streaming.runner import CHECKPOINT, StreamOptions
from tests.stores import NOON, word
from tests.support import row_multiset, setting, write_rows

ONE_FILE_PER_BATCH = StreamOptions(max_files=1)
OLD_TIMESTAMP = NOON - timedelta(days=400)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new file in the stream's source directory and returns the directory."""

    def write(table_name, *rows):
        write_rows(
            tmp_path / "in" / f"{len(list(tmp_path.glob('in/*')))}.parquet",
            table_name,
            rows,
        )
        return str(tmp_path / "in")

    return write


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def maps(table):
    return EntryMaps(
        app_map=table(ID_MAP_SCHEMA, (5, 2), (9, None)),
        value_map=table(ID_MAP_SCHEMA, (878, 2)),
    )


def run_with_write_failure(monkeypatch, module, start_query, after_commit: bool):
    """Run a streaming query whose next write fails just before or just after it commits."""

    def failing_publish(df, path):
        if after_commit:
            parquet.publish(df, path)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(module, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_each_entry_is_appended_exactly_once(
    spark, deliver, maps, output, monkeypatch, after_commit
):
    first_entry = (1, 5, 878, NOON, 7)
    null_time_entry = (2, 9, None, None, None)
    late_entry = (3, 1, 4, OLD_TIMESTAMP, 8)
    source = deliver(ENTRIES, first_entry, first_entry)

    def start_query():
        return entries.repoint_arriving_entries(
            spark, source, maps, output, ONE_FILE_PER_BATCH
        )

    start_query().awaitTermination()
    deliver(ENTRIES, first_entry, null_time_entry)
    run_with_write_failure(monkeypatch, entries, start_query, after_commit)
    deliver(ENTRIES, late_entry, null_time_entry, first_entry)
    start_query().awaitTermination()

    expected = [(1, 2, 2, NOON, 7), (2, None, None, None, None), late_entry]
    assert row_multiset(entries.read_repointed_entries(spark, output)) == row_multiset(
        expected
    )


def test_late_entries_are_counted_once_in_their_event_time_hour(
    spark, deliver, maps, output, monkeypatch
):
    berlin_dst_gap_start = datetime(2022, 3, 27, 2)
    clean_entry = (1, 2, 4, NOON, None)
    stale_entry = (2, 2, 878, NOON + timedelta(minutes=59), None)
    source = deliver(
        ENTRIES,
        clean_entry,
        (3, None, 878, berlin_dst_gap_start, None),
        (4, 5, 4, None, None),
    )

    def start_query():
        return entries.count_stale_writers(
            spark, source, maps, output, ONE_FILE_PER_BATCH
        )

    with setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        start_query().awaitTermination()
        deliver(ENTRIES, stale_entry, clean_entry, (5, 1, 4, NOON, None))
        run_with_write_failure(monkeypatch, versioned, start_query, after_commit=True)
        deliver(
            ENTRIES,
            stale_entry,
            (6, None, 4, berlin_dst_gap_start + timedelta(minutes=30), None),
        )
        start_query().awaitTermination()

    assert row_multiset(entries.read_stale_writers(spark, output)) == row_multiset(
        [(NOON, 2, 2, 1), (berlin_dst_gap_start, None, 2, 1)]
    )


def test_duplicate_strings_are_detected_across_batches_and_restarts(
    spark, deliver, output
):
    source = deliver(
        STRINGS, word(50, "Ann", faulty=True), word(2, "Bob"), (3, None, None, None)
    )
    monitors.monitor_string_copies(spark, source, output).awaitTermination()
    assert not row_multiset(monitors.string_copies_table(spark, output).read())

    deliver(STRINGS, word(9, "Ann"), (4, None, "Key", None))
    deliver(STRINGS, word(1, "Ann"), word(5, "bob"))
    monitors.monitor_string_copies(
        spark, source, output, ONE_FILE_PER_BATCH
    ).awaitTermination()

    expected = [("Ann", word(0, "Ann")[3], 1, 50, 3, 1), (None, None, 3, 4, 2, 1)]
    assert row_multiset(
        monitors.string_copies_table(spark, output).read()
    ) == row_multiset(expected)


def test_string_monitor_excludes_text_from_state_and_recovers_from_crash(
    spark, deliver, output, monkeypatch
):
    long_text = "a long note " * 2000
    source = deliver(STRINGS, word(1, long_text), word(2, ""))

    def start_query():
        return monitors.monitor_string_copies(spark, source, output, ONE_FILE_PER_BATCH)

    run_with_write_failure(monkeypatch, versioned, start_query, after_commit=True)
    deliver(
        STRINGS,
        word(7, long_text),
        word(8, long_text + "!"),
        (9, None, None, word(0, "")[3]),
    )
    start_query().awaitTermination()

    assert row_multiset(
        monitors.string_copies_table(spark, output).read()
    ) == row_multiset([(long_text, word(0, long_text)[3], 1, 7, 2, 0)])
    state_rows = (
        spark.read.format("statestore").load(f"{output}/{CHECKPOINT}").collect()
    )
    assert len(state_rows) == 4 and all(len(str(row)) < 500 for row in state_rows)


def test_late_older_redirect_does_not_overwrite_newer_mapping(spark, deliver, output):
    source = deliver(REDIRECTS, (1, 10, NOON), (2, 20, None), (3, 30, NOON))
    monitors.maintain_id_map(spark, source, output).awaitTermination()
    deliver(
        REDIRECTS,
        (1, 99, OLD_TIMESTAMP),
        (1, 10, NOON),
        (2, None, OLD_TIMESTAMP),
        (3, 31, NOON),
        (3, None, NOON),
    )
    monitors.maintain_id_map(spark, source, output).awaitTermination()

    expected = [(1, 10, NOON, 3), (2, None, OLD_TIMESTAMP, 2), (3, 31, NOON, 3)]
    assert row_multiset(monitors.id_map_table(spark, output).read()) == row_multiset(
        expected
    )


def test_stream_fails_if_table_version_is_ahead_of_checkpoint(spark, deliver, output):
    source = deliver(REDIRECTS, (1, 10, NOON))
    monitors.maintain_id_map(spark, source, output).awaitTermination()
    table = monitors.id_map_table(spark, output)
    for _ in range(2):
        table.replace(table.read())
    deliver(REDIRECTS, (2, 20, NOON))
    with pytest.raises(StreamingQueryException, match="doesn't match its checkpoint"):
        monitors.maintain_id_map(spark, source, output).awaitTermination()


def test_stream_rejects_output_directory_with_unrelated_data(spark, deliver):
    source = deliver(REDIRECTS, (1, 10, NOON))
    with pytest.raises(DestinationInUseError):
        monitors.maintain_id_map(spark, source, source)
