import ast
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gapcast.llm.chat import (
    INSTRUCTION_FORMAT,
    format_conversations,
    compute_conversation_digests,
    parse_turns,
)
from gapcast.llm.expressions import TemplateError
from gapcast.llm.templates import (
    SequenceSlice,
    ForNode,
    OutputNode,
    compile_template,
    fold,
    parse,
)
from tests.llm.corpus import make_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# All turns in this file are synthetic.
MESSAGES = [
    {"role": role, "content": content}
    for role, content in [("user", " hi "), ("assistant", "é😀"), ("tool", "")]
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCTION_FORMAT.control_strings, *"\\[]</s> \n", "INST]"])
).map("".join)


def in_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ loop.index }}/{{ loop.length }}{{ '' if loop.last else ',' }}",
            "1/3,2/3,3/3",
        ),
        (
            "{% if loop.first %}a{% elif m.role in ['x', 'assistant'] %}b{% else %}c{% endif %}",
            "abc",
        ),
        ("{% set said = upper(trim(m['content'])) %}{{ said or '-' }}", "HIÉ😀-"),
        (" {#- nothing -#}\n {{- m.role[:2] + mark -}} ", "us!as!to!"),
        (
            "{% for mark in 'xy' %}{{ mark }}{% endfor %}{{ loop.index0 % 2 > 0 and not false }}",
            "xyFalsexyTruexyFalse",
        ),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        compile_template(in_loop(body), {"mark": "!"})(
            SequenceSlice(MESSAGES, 0, 3)
        ).text
        == expected
    )


def test_folds_constants():
    source = "{% set tag = upper(name) + '>' %}<{{ tag }}{% if n > 1 %}!{% else %}{{ unknown }}{% endif %}"
    output_node, loop_node = fold(
        parse(source + in_loop("{{ m.role + (tag if n else m.other) }}")),
        {"name": "s", "n": 2},
    )
    assert isinstance(output_node, OutputNode) and output_node.value.value == "<S>!"
    assert isinstance(loop_node, ForNode) and [
        ast.unparse(node.value) for node in loop_node.body
    ] == ["m.role + 'S>'"]


@pytest.mark.parametrize(
    "source",
    [
        *map(
            in_loop,
            [
                "{{ open('x') }}",
                "{{ m.role.upper() }}",
                "{{ 'a' * 9 }}",
                "{{ [x for x in m] }}",
            ],
        ),
        *map(
            in_loop,
            [
                "{% if false %}{{ (lambda: 1)() }}{% endif %}",
                "{{ nobody }}",
                "{{ messages }}",
                "{{ m",
            ],
        ),
        *map(in_loop, ["{% if m %}", "{% include 'x' %}", "{{ 1 + }}", in_loop("")]),
        "no loop",
    ],
)
def test_rejects_unsafe_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_templates_cannot_access_python_attributes():
    with pytest.raises(KeyError):
        compile_template(in_loop("{{ m.__class__ }}"), {})(
            SequenceSlice(MESSAGES, 0, 3)
        )


def test_rendered_slices_concatenate_to_full_output():
    render = compile_template(
        "(" + in_loop("{% generation %}{{ m.content }};{% endgeneration %}|") + ")", {}
    )
    full_output = render(SequenceSlice(MESSAGES, 0, 3))
    assert (full_output.text, full_output.generated) == (
        "( hi ;|é😀;|;|)",
        [(1, 6), (7, 10), (11, 12)],
    )
    assert [
        render(SequenceSlice([message], i, 3)).text
        for i, message in enumerate(MESSAGES)
    ] == ["( hi ;|", "é😀;|", ";|)"]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    escape = INSTRUCTION_FORMAT.escape
    messages = [{"role": escape(role), "content": escape(text)} for role, text in turns]
    render = compile_template(INSTRUCTION_FORMAT.template, INSTRUCTION_FORMAT.constants)
    assert parse_turns(render(SequenceSlice(messages, 0, len(turns))).text) == turns
    assert not any(
        control in m["content"]
        for m in messages
        for control in INSTRUCTION_FORMAT.control_strings
    )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns_df = make_dataframe(
        spark, [(1, 1, "assistant", "a</s>"), (1, 0, "user", "q")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert (row.text, list(map(tuple, row.loss_spans))) == (
        "<s>[INST] q [/INST][REPLY] a<\\/s></s>",
        [(27, 33)],
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_edge_case_conversations_round_trip(spark, turns_per_part):
    conversations = {
        1: [
            (-3, "system", None),
            (0, None, "\\"),
            (1, "user", "a"),
            *[(1, "user", "b")] * 2,
            (None, "x", ""),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"😀 {turn} [INST]")
            for turn in range(700)
        ],
        None: [(0, "assistant", "long </s>" * 100_000)],
    }
    rows = [
        (conv_id, *turn, 0, 0)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        make_dataframe(spark, rows, f"{TURNS_SCHEMA}, key int, part int"),
        turns_per_part=turns_per_part,
    )
    actual = {
        row.conv_id: tuple(row)[1:5]
        for row in compute_conversation_digests(formatted_df).collect()
    }
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert actual.pop(conv_id) == (
            len(turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
        )
    assert not actual


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
