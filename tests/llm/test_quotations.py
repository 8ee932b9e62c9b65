"""Test quote-based message threading. All messages here are synthetic."""

import random
import textwrap
from collections import defaultdict

from tallyhouse.llm import jobs
from tallyhouse.llm.quotations import CHAT_TEMPLATE, thread_messages, build_transcripts
from tallyhouse.llm.tables import CONVERSATIONS
from tallyhouse.workspace import ScratchSpace
from tests.llm.corpus import random_words, sample_dir
from tests.support import make_dataframe, read_rows, to_sorted_rows

THREAD_COLUMNS = (
    "conv_id",
    "turn",
    "thread.turn AS head",
    "position",
    "reply_to",
    "quote_depth",
    "text",
)


def collect_threaded_messages(spark, rows):
    return to_sorted_rows(
        thread_messages(make_dataframe(spark, CONVERSATIONS, rows)).selectExpr(
            *THREAD_COLUMNS
        )
    )


def test_threading_matches_hand_computed_example(spark):
    texts = [
        "Where shall we meet? I am free on Monday.",
        "Sam wrote:\n> Where shall we meet?\nAt the harbour.",
        "> > where shall\r\n> > we meet\r\n> At the harbour.\r\n\r\nToo windy. 3 > 2",
        ">I am FREE on monday!\nSo am I.",
        "> Nobody said this.\n>> Too windy.\nBring a coat.",
        "> See you there.\nQuoting what comes later proves nothing.",
        "See you there.",
    ]
    other_conv_row = (2, 9, "user", "> At the harbour.\nWrong conversation.")
    assert collect_threaded_messages(
        spark, [*((1, n, "user", text) for n, text in enumerate(texts)), other_conv_row]
    ) == [
        (1, 0, 0, 0, None, None, texts[0]),
        (1, 1, 0, 1, 0, 1, "At the harbour."),
        (1, 2, 0, 2, 1, 1, "Too windy. 3 > 2"),
        (1, 3, 3, 0, 0, 1, "So am I."),
        (1, 4, 0, 3, 2, 2, "Bring a coat."),
        (1, 5, 0, 4, 4, None, "Quoting what comes later proves nothing."),
        (1, 6, 0, 5, 5, None, texts[6]),
        (2, 9, 9, 0, None, None, "Wrong conversation."),
    ]


def test_recovers_deep_random_reply_tree_from_rewrapped_quotes(at_scale):
    def format_quote(text, prefix):
        return textwrap.indent(textwrap.fill(text, rng.randint(12, 50)), prefix) + "\n"

    rng = random.Random(1)
    rows = []
    expected = []
    replied_to = set()
    bodies = [
        " ".join(random_words(turn, 9)) + ". Kind regards." for turn in range(300)
    ]
    parents = [
        None,
        *(n if rng.random() < 0.9 else rng.randint(0, n) for n in range(299)),
    ]
    for turn, parent in enumerate(parents):
        quote, head, position = "", turn, 0
        if parent is not None:
            quote = format_quote(bodies[parents[parent]], "> > ") if parent else ""
            quote += format_quote(bodies[parent], "> ")
            if parent not in replied_to:
                head = expected[parent][2]
                position = expected[parent][3] + 1
            replied_to.add(parent)
        rows.append((7, turn, "user", quote + bodies[turn]))
        expected.append(
            (7, turn, head, position, parent, 1 if turn else None, bodies[turn])
        )
    assert collect_threaded_messages(at_scale, rng.sample(rows, len(rows))) == expected


def test_short_threads_are_excluded_from_later_iterations(spark, monkeypatch):
    def spy_store(scratch, rows, label):
        stored_df = original_store(scratch, rows, label)
        if label == "threads":
            row_counts.append(stored_df.count())
        return stored_df

    row_counts = []
    original_store = ScratchSpace.store
    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    turns = [(0, turn) for turn in range(20)] + [
        (1 + n // 2, n % 2) for n in range(400)
    ]
    result = collect_threaded_messages(
        spark, [(*key, "user", "hello") for key in turns]
    )
    assert [row[:4] for row in result] == [
        (conv_id, turn, 0, turn) for conv_id, turn in turns
    ]
    assert len(row_counts) == 6 and max(row_counts[2:]) <= 20


def test_transcripts_order_edge_case_messages_and_split_long_threads(spark):
    long_text = "word " * 200_000 + "end"
    rows = [
        (1, 0, None, None),
        *[(1, 1, "a", "x")] * 2,
        (1, 2, "a", "> x"),
        (1, None, "b", long_text),
    ]
    rows += [(None, 5, "c", "same turn"), (None, 5, "c", "same turn\n")]
    threaded_df = thread_messages(make_dataframe(spark, CONVERSATIONS, rows))
    assert to_sorted_rows(
        build_transcripts(threaded_df, "%s: %s;", messages_per_part=3)
    ) == [
        (None, 5, 0, None, "5,5", 2, 0, "c: same turn;c: same turn;"),
        (1, 0, 0, None, "0,1,2", 3, 1, "unknown: ;a: x;a: ;"),
        (1, 0, 1, 2, "", 1, 0, f"b: {long_text};"),
    ]


def test_conversations_without_quotes_preserve_order_and_text(spark):
    expected = defaultdict(str)
    for row in sorted(
        read_rows(CONVERSATIONS, sample_dir()), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]] += CHAT_TEMPLATE % (row["role"], row["text"].strip())
    transcripts = jobs.chat_transcripts(spark, sample_dir())
    assert to_sorted_rows(transcripts.select("conv_id", "text")) == sorted(
        expected.items()
    )
