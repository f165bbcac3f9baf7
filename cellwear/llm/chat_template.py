"""Chat template and codec for converting turns to and from token ids and loss masks with a byte-level vocabulary."""

import base64
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

# Pre-tokenization pattern that byte-level rank-file vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so extremely long words are encoded in chunks.
_CHUNK_CHARS = 2000
_CHAR_RUN_PATTERN = re.compile(r"\S+|\s+")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_DEFAULT_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """Load a tokenizer, without special tokens, from a file of base64-encoded tokens and their ranks."""
    pairs = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class ChatTemplate:
    r"""Control tokens and loss masking rules for a chat format.

    ``begin`` starts a conversation, and ``marks`` maps each role to its opening and closing markers. For any other
    role, the role name is written after the first of the ``named_marks``. Each control token has a reserved id,
    numbered from the end of the vocabulary. In message text, control strings are escaped with a backslash after the
    first character (``[\INST]``) and backslashes are doubled, which prevents turn injection in both the ids and the
    decoded text. The loss covers the text of ``learned_roles``, plus their closing marker if ``learn_end`` is set.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    named_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self):
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )

    @property
    def controls(self) -> list[str]:
        """The control tokens, ordered by reserved id."""
        return [
            self.begin,
            *(marker for pair in self.marks.values() for marker in pair),
            *self.named_marks,
        ]


class ChatCodec:
    """Encode and decode conversations with a given template and vocabulary."""

    def __init__(self, template: ChatTemplate, vocabulary: tiktoken.Encoding):
        self.template = template
        self.vocabulary = vocabulary
        self.controls = dict(enumerate(template.controls, vocabulary.n_vocab))
        self.ids = {control: token_id for token_id, control in self.controls.items()}
        self.roles = {opening: role for role, (opening, _) in template.marks.items()}
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in template.controls
        )
        self.needs_escape = re.compile("|".join([r"\\", *prefix_patterns]))

    def assemble(
        self, turns: Iterable[tuple[str, str]], begins: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``(role, text)`` turns as token ids and a loss mask. Tokens never cross segment boundaries."""
        segments = [[self.ids[self.template.begin]] * begins]
        loss_segments = []
        for role, text in turns:
            *role_prefix, opening, closing = self.template.marks.get(
                role, self.template.named_marks
            )
            if role_prefix:
                segments += [[self.ids[role_prefix[0]]], self._encode(role)]
            segments += [[self.ids[opening]], self._encode(text), [self.ids[closing]]]
            if role in self.template.learned_roles:
                loss_segments.append(len(segments) - 2)
        offsets = np.cumsum([0, *map(len, segments)])
        loss_segments = np.array(loss_segments, int)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_segments]] += 1
        mask_deltas[offsets[loss_segments + 1 + self.template.learn_end]] -= 1
        return (
            np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1]),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids into formatted text."""
        return _decode_utf8(self._spell(ids)[0])

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into the original ``(role, text)`` turns."""
        turns, custom_role = [], ""
        for control, content in self._segments(ids):
            if control == self.template.named_marks[0]:
                custom_role = _unescape(content)
            elif control in self.roles or control == self.template.named_marks[1]:
                turns.append((self.roles.get(control, custom_role), _unescape(content)))
        return turns

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text selected by the loss mask, excluding control tokens."""
        return _unescape(self.render(ids[mask & (ids < self.vocabulary.n_vocab)]))

    def _encode(self, text: str) -> list[int]:
        text = self.needs_escape.sub(r"\g<0>\\", text)
        splits = [
            end
            for end in range(_CHUNK_CHARS, len(text), _CHUNK_CHARS)
            if _CHAR_RUN_PATTERN.fullmatch(text, end - _CHUNK_CHARS, end)
        ]
        ids = []
        for start, end in pairwise([0, *splits, len(text)]):
            ids += self.vocabulary.encode_ordinary(text[start:end])
        return ids

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, including control tokens. Unused ids map to empty bytes."""
        tokens = {
            self.vocabulary.encode_single_token(token): token
            for token in self.vocabulary.token_byte_values()
        }
        ordinary_tokens = (
            tokens.get(token_id, b"") for token_id in range(self.vocabulary.n_vocab)
        )
        return pa.array(
            [*ordinary_tokens, *map(str.encode, self.template.controls)],
            pa.large_binary(),
        )

    def _spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the concatenated token bytes and the byte offsets of the token boundaries."""
        _, offsets, data = self._spellings.take(pa.array(ids)).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        return data.to_pybytes()[: offsets[-1]], offsets

    def _segments(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Return each control token paired with the escaped content that follows it."""
        data, offsets = self._spell(ids)
        spans = pairwise(
            [*np.flatnonzero(ids >= self.vocabulary.n_vocab).tolist(), len(ids)]
        )
        return [
            (
                self.controls[ids[pos]],
                _decode_utf8(data[offsets[pos + 1] : offsets[end]]),
            )
            for pos, end in spans
        ]


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="replace")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)
