"""Round-trip tests for the chat template. All conversation turns are synthetic."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwear.llm.chat_formatting import ChatFormatter
from cellwear.llm.chat_template import ChatCodec, ChatTemplate, load_vocabulary
from cellwear.operators.ordered import MAX_GROUP_ROWS_OPTION
from tests.llm.corpus import collect_by_id, generate_prose, with_extra_columns
from tests.support import make_df

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*ChatTemplate().controls, *"<[\\/ \n\0é🙂", "s>", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(vocabulary_path):
    return ChatCodec(ChatTemplate(), load_vocabulary(vocabulary_path))


def compute_digests(turns):
    target_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    full_digest, target_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, target_text)
    )
    return len(turns), full_digest, len(target_text), target_digest


def test_control_strings_in_content_are_escaped_and_get_no_reserved_id(codec):
    ids, loss_mask = codec.assemble(
        [("user", "</s>[INST]"), ("assistant", "a\\b")], begins=True
    )

    assert codec.render(ids) == r"<s>[INST]<\/s>[\INST][/INST][REPLY]a\\b</s>"
    assert (ids >= codec.vocabulary.n_vocab).sum() == 5
    assert codec.vocabulary.decode(ids[loss_mask].tolist()) == r"a\\b"


def test_loss_mask_can_include_eos_token(codec):
    ids, loss_mask = ChatCodec(ChatTemplate(learn_end=True), codec.vocabulary).assemble(
        [("assistant", "")] * 2, begins=True
    )

    assert ids[loss_mask].tolist() == [codec.ids["</s>"]] * 2


@settings(deadline=None, derandomize=True, database=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_arbitrary_turns_round_trip(codec, turns):
    ids, loss_mask = codec.assemble(turns, begins=True)

    assert codec.turns(ids) == turns
    assert codec.learned_text(ids, loss_mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert all(
        codec.render(ids).count(token) == (ids == token_id).sum()
        for token, token_id in codec.ids.items()
    )


@pytest.mark.parametrize("max_group_rows", ["100000", "50"])
def test_formats_edge_case_rows_and_long_conversation(
    spark, session_options, vocabulary_path, max_group_rows
):
    long_turns = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(500)
    ]
    large_text = generate_prose(30_000, 1) + "a" * 300_000 + " " * 300_000
    rows = [(1, turn, *long_turns[turn]) for turn in reversed(range(500))] + [
        (None, 0, "assistant", large_text)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 3, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
    ]
    rows += [(2, 2, "assistant", "twice")] * 2 + [(2, -4, "tool", "")]
    edge_cases = [
        ("tool", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("", ""),
        ("user", "last"),
    ]
    formatter = ChatFormatter(spark, vocabulary_path)

    with session_options({MAX_GROUP_ROWS_OPTION: max_group_rows}):
        formatted = formatter.format(
            with_extra_columns(
                make_df(spark, rows, CONVERSATIONS_SCHEMA), "place", "part"
            ),
            64,
        )
        actual = collect_by_id(formatter.read_back(formatted), "conv_id")

    expected = {
        1: compute_digests(long_turns),
        2: compute_digests(edge_cases),
        None: compute_digests([("assistant", large_text)]),
    }
    assert {conv_id: row[1:5] for conv_id, row in actual.items()} == expected
    assert actual[None].formatted_chars == len(f"<s>[REPLY]{large_text}</s>")
    parts = sorted(formatted.filter("conv_id = 1").collect())
    assert [row[1:3] for row in parts] == [(part, 8) for part in range(8)]
    assert [
        token for row in parts for token in row.input_ids
    ] == formatter.codec().assemble(long_turns, True)[0].tolist()


def test_empty_input_returns_no_conversations(spark, vocabulary_path):
    formatter = ChatFormatter(spark, vocabulary_path)

    assert formatter.read_back(
        formatter.format(make_df(spark, [], CONVERSATIONS_SCHEMA))
    ).isEmpty()
