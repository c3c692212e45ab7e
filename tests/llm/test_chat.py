"""Tests for the chat template compiler and conversation round trips. All turns are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from graftline.llm.chat.compiler import Renderer, RenderBuffer, Template
from graftline.llm.chat.formatting import (
    MARKED_TURNS_TEMPLATE,
    format_conversations,
    compute_round_trip_digests,
    parse_turns,
)
from graftline.llm.chat.syntax import Constant, For, TemplateError, Write
from graftline.llm.queries import compute_conversation_digests
from tests.compare import collect_sorted_tuples

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, part INT"
FRAGMENTS = ["\\", "#", "### ", "<turn>", "</turn>", "</", "turn>", ": ", "\n", "é😀"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def render_with_loss_spans(template, *turns):
    buffer = RenderBuffer()
    renderer = Renderer(template)
    for index, (role, text) in enumerate(turns):
        renderer.render(buffer, role, text, index, len(turns))
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.loss_spans]


def in_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    text, _ = render_with_loss_spans(MARKED_TURNS_TEMPLATE, *turns)
    assert parse_turns(text) == turns
    assert [text.count(control) for control in MARKED_TURNS_TEMPLATE.controls] == [
        len(turns)
    ] * 3


def test_folds_constants_and_eliminates_dead_branches():
    body = "{{ start ~ (1 + 2) }}{% if short and 3 in [3] %}!{% else %}{{ m.content }}{% endif %} {{- 'a' | upper }}"
    tree = Renderer(
        Template(in_loop(body), constants={"start": "<s>", "short": True})
    ).tree
    assert tree == (For("m", (Write(Constant("<s>3!A")),)),)


def test_renders_all_template_constructs():
    source = """{# a comment #}{% set bar = "|" %}{{ "}}" }}
    {%- for m in messages -%}
        {% set name = "other" %}
        {%- if m.role == "user" %}{% set name = m["role"] | capitalize %}{% elif not m.content %}{% set name = none %}
        {%- endif -%}
        {{ loop.index }}/{{ loop.length }} {{ name | default("nobody") }}
        {{- ":" if loop.index0 % 2 == 0 or false else ">" }}
        {%- if m.role in ["assistant", "tool"] %}{% generation %}{{ m.content | trim | lower }}<end>{% endgeneration %}
        {%- else %}{{ m.content + bar }}{% endif -%}
    {% endfor %}{{ bar }}"""
    turns = (
        ("user", "Hi <end>"),
        ("assistant", " OK <END> "),
        ("system", ""),
        ("system", "x"),
    )
    text, loss_texts = render_with_loss_spans(
        Template(source, controls=("<end>",)), *turns
    )
    assert (
        text
        == r"}}1/4 User:Hi <\end>|2/4 other>ok <\end><end>3/4 nobody:|4/4 other>x||"
    )
    assert loss_texts == [r"ok <\end><end>"]


def test_appends_generation_prompt_after_last_turn():
    template = replace(
        MARKED_TURNS_TEMPLATE,
        constants=MARKED_TURNS_TEMPLATE.constants | {"add_generation_prompt": True},
    )
    assert render_with_loss_spans(template, ("user", "hi")) == (
        "### user: <turn>hi</turn>\n### assistant: <turn>",
        [],
    )


@pytest.mark.parametrize(
    "source",
    [
        *map(
            in_loop,
            [
                "{{ m.__class__ }}",
                "{{ m.role.upper }}",
                "{{ open('x') }}",
                "{{ secret }}",
                "{{ m | eval }}",
            ],
        ),
        *map(
            in_loop,
            [
                "{{ 'a' * 9 }}",
                "{{ '%9s' % 1 }}",
                "{{ m }}",
                "{{ m.role",
                "{% if m.role %}",
            ],
        ),
        in_loop("{% import os %}"),
        in_loop(in_loop("")),
        in_loop("{% set a = m.role %}" + "{% set a = a ~ a %}" * 40),
        in_loop("{{" + "(" * 999 + "1" + ")" * 999 + "}}"),
        "no loop",
    ],
    ids=range(15),
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        render_with_loss_spans(Template(source), ("user", "hi"))


def test_edge_case_conversations_round_trip_regardless_of_chunking(
    frame, many_partitions
):
    long_turns = [
        (turn, "assistant" if turn % 2 else "user", f"</turn> {turn} 😀")
        for turn in range(-5, 300)
    ]
    edge_case_turns = [
        (0, None, "a"),
        (0, "user", "b"),
        (0, "user", "b"),
        (1, "assistant", None),
    ]
    edge_case_turns.append((None, "assistant", "\\" * 10**6))
    conversations = {None: [(0, "user", "")], 1: long_turns, 2: edge_case_turns}
    turns_df = frame(
        SCHEMA,
        *reversed(
            [
                (conv_id, *turn, 0)
                for conv_id, rows in conversations.items()
                for turn in rows
            ]
        ),
    )
    expected = []
    for conv_id, rows in conversations.items():
        messages = [(role or "", text or "") for _, role, text in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(rows),
                digests[0],
                len(loss_text),
                digests[1],
                len(render_with_loss_spans(MARKED_TURNS_TEMPLATE, *messages)[0]),
            )
        )
    chunks_df = format_conversations(turns_df, piece_turns=2)
    assert chunks_df.filter("conv_id = 1").count() == 153
    assert (
        collect_sorted_tuples(compute_round_trip_digests(chunks_df))
        == collect_sorted_tuples(compute_conversation_digests(turns_df))
        == expected
    )


@pytest.mark.parametrize("conv_id, turn", [(1, 7), (None, None)])
def test_large_conversation_with_duplicate_rows_is_spread_across_partitions(
    frame, many_partitions, conv_id, turn
):
    messages = [("assistant", "again")] * 1001 + [
        ("user", f"{i:03d}") for i in range(200)
    ]
    turns_df = frame(
        SCHEMA, *((conv_id, turn, role, text, 0) for role, text in reversed(messages))
    )
    chunks_df = format_conversations(turns_df, piece_turns=10).withColumn(
        "task", spark_partition_id()
    )
    first_turns, texts, partition_ids = zip(
        *collect_sorted_tuples(chunks_df, "first_turn", "text", "task")
    )
    assert (
        first_turns == tuple(range(0, len(messages), 10))
        and "".join(texts)
        == render_with_loss_spans(MARKED_TURNS_TEMPLATE, *messages)[0]
    )
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3


def test_empty_input_returns_no_rows(frame):
    assert collect_sorted_tuples(compute_conversation_digests(frame(SCHEMA))) == []
