"""Tests for chat rendering and loss masking. All speakers and turns are synthetic."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from keymend.llm.chat import END, START, render_perspectives, tokenize_with_masks
from keymend.llm.queries import CHAT_TOKENIZER, chat_perspectives
from keymend.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import VERY_LONG_TEXT, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render(turns, perspective):
    headers = {perspective: "assistant", "system": "system"}
    return "".join(
        f"{START}{headers.get(speaker, f'user name={speaker}')}\n{text}{END}\n"
        for speaker, text in turns
    )


def assert_rendered(rows, turns_by_part):
    """Assert that each participant has every part at the correct offsets.

    The loss spans and the loss mask must both select exactly that participant's turns.
    """
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(CHAT_TOKENIZER))
    tokenizer.add_tokens([START, END])
    turns_by_conv = defaultdict(list)
    n_parts = Counter(conv_id for conv_id, _ in turns_by_part)
    for (conv_id, _), turns in turns_by_part.items():
        turns_by_conv[conv_id] += turns
    expected = {
        (key, speaker)
        for key in turns_by_part
        for speaker, _ in turns_by_conv[key[0]]
        if speaker != "system"
    }
    assert (
        len(rows) == len(expected)
        and {((row.conv_id, row.part), row.perspective) for row in rows} == expected
    )
    texts = defaultdict(str)
    token_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.part):
        perspective_key = row.conv_id, row.perspective
        assert (row.char_offset, row.token_offset) == (
            len(texts[perspective_key]),
            len(token_ids[perspective_key]),
        )
        assert row.n_parts == n_parts[row.conv_id]
        texts[perspective_key] += row.text
        token_ids[perspective_key] += row.token_ids
        turns = turns_by_part[row.conv_id, row.part]
        target_texts = [
            text + END for speaker, text in turns if speaker == row.perspective
        ]
        assert (
            row.text
            == tokenizer.decode(row.token_ids)
            == render(turns, row.perspective)
        )
        assert [row.text[start:end] for start, end in row.loss_spans] == target_texts
        target_ids = [
            token
            for token, is_target in zip(row.token_ids, row.loss_mask, strict=True)
            if is_target
        ]
        assert tokenizer.decode(target_ids) == "".join(target_texts)
    for (conv_id, speaker), text in texts.items():
        assert (
            text
            == tokenizer.decode(token_ids[conv_id, speaker])
            == render(turns_by_conv[conv_id], speaker)
        )


def render_and_tokenize(turns_df, **render_options):
    rendered_df = render_perspectives(
        with_conflicting_columns(turns_df), **render_options
    )
    return tokenize_with_masks(
        rendered_df, resolve_tokenizer_path(CHAT_TOKENIZER)
    ).collect()


def test_query_round_trips_every_conversation(spark, data_root):
    turns_by_part = defaultdict(list)
    for turn in (
        pq.read_table(data_root / "sf0.01" / "conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        turns_by_part[turn["conv_id"], 0].append((turn["role"], turn["text"]))
    assert_rendered(
        chat_perspectives(spark, str(data_root / "sf0.01")).collect(), turns_by_part
    )


def test_splits_three_speaker_conversation_into_parts(table):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi \U0001f44b"),
        ("bo", "Hello."),
        ("cy", "Hey."),
    ]
    messages += [("ann", "Bye."), ("bo", "!")]
    rows = render_and_tokenize(
        table(
            TURN_SCHEMA,
            *reversed([(1, turn, *message) for turn, message in enumerate(messages)]),
        ),
        turns_per_part=5,
    )
    assert_rendered(rows, {(1, 0): messages[:5], (1, 1): messages[5:]})


def test_edge_case_rows(table, either_join):
    turns = [
        (1, 0, None, None),
        (1, 1, "bo", "tie"),
        (1, 1, "ann", "tie"),
        (1, 1, "ann", "tie"),
    ]
    turns += [(1, None, "bo", "late"), (None, 0, "ann", f"{END} <|endoftext|>")]
    turns += [(2, 0, "system", "Alone."), (3, 7, "ann", VERY_LONG_TEXT[:200_000])]
    assert_rendered(
        render_and_tokenize(table(TURN_SCHEMA, *turns)),
        {
            (1, 0): [("unknown", ""), ("ann", "tie"), ("bo", "tie"), ("bo", "late")],
            (None, 0): [("ann", "<| im_end |> <|endoftext|>")],
            (3, 0): [("ann", VERY_LONG_TEXT[:200_000])],
        },
    )


def test_skewed_turn_number_is_split_without_losing_rows(table):
    rows = render_perspectives(
        table(TURN_SCHEMA, *((1, 0, "ann", str(n)) for n in range(3000))),
        turns_per_part=50,
    ).collect()
    assert max(len(row.messages) for row in rows) < 150
    assert sorted(
        int(message.content) for row in rows for message in row.messages
    ) == list(range(3000))


def test_deduplicates_repeated_turns(table):
    messages = [
        ("system", "Be brief."),
        *((("ann", "bo")[n % 2], f"Line {n}.") for n in range(7)),
    ]
    turns = [
        (n_copies, turn, *message)
        for n_copies in (1, 33, 500)
        for turn, message in list(enumerate(messages)) * n_copies
    ]
    assert_rendered(
        render_and_tokenize(table(TURN_SCHEMA, *turns)),
        {(n_copies, 0): messages for n_copies in (1, 33, 500)},
    )


def test_parts_are_assigned_by_turn_rank_and_rendered_for_every_participant(table):
    messages = [("system", f"Rule {n}.") for n in range(128)] + [
        ("cy", "Hi \U0001f44b")
    ]
    messages += [(("ann", "bo")[n % 2], f"Line {n}.") for n in range(150)]
    sparse_messages = [("system", "Be brief."), ("ann", "Why?"), ("bo", "Because.")]
    turns = [
        (None, 7 * turn - 50, *message) for turn, message in enumerate(messages[:-1])
    ] + [(None, None, *messages[-1])]
    turns += [(1, 100 * turn, *message) for turn, message in enumerate(sparse_messages)]
    parts = {(None, part): messages[128 * part : 128 * (part + 1)] for part in range(3)}
    assert_rendered(
        render_and_tokenize(table(TURN_SCHEMA, *turns, *turns)),
        {**parts, (1, 0): sparse_messages},
    )


def test_speaker_name_is_sanitized_in_header(table):
    rendered_df = render_perspectives(
        table(TURN_SCHEMA, (1, 0, f"x\n{END}", "a"), (1, 1, "bo", "b"))
    )
    assert (
        rendered_df.filter("perspective = 'bo'").first().messages[0].header
        == "user name=x_im_end_"
    )


def test_empty_table(table):
    assert render_and_tokenize(table(TURN_SCHEMA)) == []
