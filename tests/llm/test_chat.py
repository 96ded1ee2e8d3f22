"""Tests for chat layout detection and formatting. All chat turns are synthetic."""

import hashlib
import json

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from marketstar.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnSpec,
    field_paths,
    with_turns,
)
from marketstar.llm.chat_template import (
    SPECIAL_TOKENS,
    TURNS_PER_PART,
    compute_conversation_digests,
    format_chats,
    format_turns,
    parse_turns,
    group_turns_into_parts,
    unescaped,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows, table

SINGLE_TURN_CHAT = [("user", "Hi"), ("assistant", "Hello")]
texts = st.lists(st.sampled_from([*SPECIAL_TOKENS, *"\\\n<[$a😀\r", "|im_end|>"])).map(
    "".join
)
conversations = st.lists(
    st.tuples(st.just("assistant") | texts, texts), min_size=1, max_size=6
)


def records(spark, values, ids=None):
    serialized = [
        v if v is None or isinstance(v, str) else json.dumps(v) for v in values
    ]
    input_rows = zip(ids or range(len(values)), range(len(values)), serialized)
    df = table(spark, "conv_id BIGINT, part BIGINT, record STRING", input_rows)
    return with_conflicting_columns(
        df.selectExpr("*", "0 AS turns", "0 AS formatted", "0 AS layout")
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layout_from_record_fields(spark):
    parts = [{"type": "text", "text": "Hel"}, {"text": "lo"}]
    speakers = [{"from": "human", "value": "Hi"}, {"value": "Hello", "from": "gpt"}]
    cases = [
        (
            {**messages(SINGLE_TURN_CHAT), "meta": {"id": 7}},
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", [{"text": "Hi"}]), ("assistant", parts)]),
            "content_parts",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", "Hi"), ("assistant", parts)]),
            "mixed_content",
            SINGLE_TURN_CHAT,
        ),
        (
            messages(
                [
                    ("user", '[{"text": "x"}]'),
                    ("tool", None),
                    ("user", []),
                    ("a", parts),
                ]
            ),
            "mixed_content",
            [("user", '[{"text": "x"}]'), ("tool", ""), ("user", ""), ("a", "Hello")],
        ),
        ({**messages(SINGLE_TURN_CHAT), "prompt": "Hi"}, "messages", SINGLE_TURN_CHAT),
        (messages([]), "messages", []),
        (
            {**messages([]), "prompt": "Hi", "completion": "Hello"},
            "prompt",
            SINGLE_TURN_CHAT,
        ),
        ({"conversations": speakers}, "speakers", SINGLE_TURN_CHAT),
        (
            {"completion": "Hello", "prompt": "Hi", "system": None},
            "prompt",
            SINGLE_TURN_CHAT,
        ),
        (
            {"question": {"text": "Hi"}, "answer": {"text": "Hello"}},
            "question",
            SINGLE_TURN_CHAT,
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction",
            SINGLE_TURN_CHAT,
        ),
        (
            {"system": "", "instruction": "Add", "input": "1 2", "output": None},
            "instruction",
            [("system", ""), ("user", "Add\n\n1 2"), ("assistant", "")],
        ),
        (
            messages([(None, None), ("tool", "x")]),
            "messages",
            [("", ""), ("tool", "x")],
        ),
        *(
            (invalid, None, None)
            for invalid in (None, "", "[1]", '{"prompt": "cut', {"prompt": "alone"})
        ),
    ]
    input_df = records(spark, [record for record, *_ in cases])
    converted = with_turns(input_df).orderBy("part").collect()
    actual = [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in converted
    ]
    assert actual == [case[1:] for case in cases]


def test_discovers_field_paths_and_supports_custom_layouts(spark):
    input_df = records(
        spark, [{"q": "Hi", "a": {"parts": [{"t": "Hel"}, {"t": "lo"}]}}]
    )
    assert input_df.select(field_paths("record")).first()[0] == ["a.parts[].t", "q"]
    custom = ChatLayout(
        "own", (TurnSpec("user", ("q",)), TurnSpec("assistant", ("a.parts[].t",)))
    )
    assert (
        list(map(tuple, with_turns(input_df, layouts=[*LAYOUTS, custom]).first().turns))
        == SINGLE_TURN_CHAT
    )
    with pytest.raises(ValueError, match="same fields"):
        with_turns(input_df, layouts=[custom, custom])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(conversations, min_size=1, max_size=30))
@example(
    [
        [
            ("a\nb\\", "<<s></s>[INST]\\"),
            ("assistant", "😀<|im_end|>\n"),
            ("assistant", ""),
        ]
    ]
)
@example([[("assistant", "long \\<s>" * 100_000)]])
def test_formatting_round_trips_and_escapes_special_tokens(spark, chats):
    formatted = (
        format_chats(records(spark, list(map(messages, chats))))
        .orderBy("part")
        .collect()
    )
    for turns, row in zip(chats, formatted, strict=True):
        assert list(parse_turns(row.formatted)) == turns
        loss_texts = [
            row.formatted[span.start : span.start + span.length]
            for span in row.loss_spans
        ]
        assert list(map(unescaped, loss_texts)) == [
            text for role, text in turns if role == "assistant"
        ]
        special_token_count = sum(map(row.formatted.count, SPECIAL_TOKENS))
        assert special_token_count == 2 * len(turns)


def test_multipart_digest_matches_full_conversation(spark):
    input_df = records(
        spark, [messages(SINGLE_TURN_CHAT)] * 3 + ["junk"] * 2, [None, 1, 1, 1, 2]
    ).repartition(3)
    transcript = "user\nHi\nassistant\nHello\n"
    assert rows(compute_conversation_digests(format_chats(input_df))) == [
        (None, 2, sha256_hex(transcript), 5, sha256_hex("Hello"), 68, 0),
        (1, 4, sha256_hex(transcript * 2), 10, sha256_hex("HelloHello"), 136, 1),
        (2, 0, sha256_hex(""), 0, sha256_hex(""), 0, 1),
    ]


def test_21_million_character_turn_is_not_truncated(spark):
    text = "long " * 4_200_000
    input_df = records(
        spark, [messages([("assistant", text)]), {"prompt": "", "completion": text}]
    )
    digests = compute_conversation_digests(format_chats(input_df))
    assert (
        rows(digests, "loss_chars", "loss_sha256")
        == [(len(text), sha256_hex(text))] * 2
    )


def test_formats_turn_rows_in_order_with_bounded_part_size(spark, as_if_large):
    turn_rows = [
        (1, n - 70, ("user", "assistant")[n % 2], f"<s>{n}") for n in range(200)
    ]
    turn_rows += [
        (2, turn, "assistant", str(n)) for n in range(150) for turn in (None, 3)
    ]
    turn_rows += [(2, 4, None, None), (None, 0, "user", "a"), (None, 0, "user", "a")]
    input_df = table(
        spark, "conv_id BIGINT, turn INT, role STRING, text STRING", turn_rows
    )
    parts = group_turns_into_parts(with_conflicting_columns(input_df))
    assert parts.where(f"size(turns) > {TURNS_PER_PART}").isEmpty()

    def compute_expected_digest(conv_id):
        conv_rows = (
            (n is None, n, role or "", text or "")
            for c, n, role, text in turn_rows
            if c == conv_id
        )
        turns = [turn[2:] for turn in sorted(conv_rows)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
            0,
        )

    digests = compute_conversation_digests(format_turns(parts)).drop("formatted_chars")
    assert rows(digests) == list(map(compute_expected_digest, (None, 1, 2)))
    assert format_turns(group_turns_into_parts(input_df.limit(0))).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(format_chats(records(spark, []))).collect() == []
    )
