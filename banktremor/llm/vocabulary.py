"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import math
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

# English contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merge ranks by pair, the (rank, left, right) of each merged id, and special token ids."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    specials: dict[bytes, int]

    def stay_apart(self, left: int, right: int, before_rank: float = math.inf) -> bool:
        """Check whether two adjacent tokens' bytes encode back to that pair, using merges below ``before_rank``.

        Merges at the token boundary are undone in reverse rank order. The check fails if the pair across the
        boundary ever has a merge that would have applied earlier. On equal rank, the leftmost merge applies first.
        """
        while self.merges.get((left, right), math.inf) >= before_rank:
            left_rank, _, left_end = self.origins.get(left, (-1, left, left))
            right_rank, right_start, _ = self.origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                before_rank, left = left_rank, left_end
            elif right_rank >= 0:
                before_rank, right = right_rank + 1, right_start
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.

    Only the process that starts the job reads the file. Anything but plain byte-level BPE is refused.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, 256))
    token_to_id = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: token.translate(to_latin_1).encode("latin-1", "replace")
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in specials.items()}
    vocabulary = Vocabulary(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        {},
        {},
        specials,
    )
    for rank, merge in enumerate(model["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        pair_ids = token_to_id[pair[0]], token_to_id[pair[1]]
        both_defined = all(
            len(id_to_bytes[token_id]) == 1 or token_id in vocabulary.origins
            for token_id in pair_ids
        )
        if not (both_defined and vocabulary.stay_apart(*pair_ids, rank)):
            raise ValueError(
                f"The merges of {path} are not in the order in which BPE learns them"
            )
        vocabulary.merges[pair_ids], vocabulary.origins[token_to_id["".join(pair)]] = (
            rank,
            (rank, *pair_ids),
        )
    return vocabulary


class WordSplitter:
    """Splits a batch of texts at the same boundaries as the byte-level pre-tokenizer.

    A word is a run of letters, of numbers or of other visible characters, with at most one leading space. The last
    character of a whitespace run before a word is split off. Contractions and special tokens are separate words.
    """

    def __init__(self, specials: list[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(0x110000, -1, np.int8)
        self._ascii_kinds = self._kinds_of(np.arange(256)).tobytes()

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order, and each text's starting word offset followed by the total word count."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        raw = np.frombuffer(data, np.uint8)
        char_classes = self._byte_kinds(data)
        special_spans = [
            np.add(offset, match.span())
            for offset, text in zip(text_offsets, texts)
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([text_offsets, *special_spans])] = True

        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_word_start[last_space + 1] = raw[last_space] != 32
        while (is_continuation_byte := raw[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_word_start[last_space] = True
        for start, end in map(re.Match.span, _CONTRACTION.finditer(data)):
            if is_word_start[start] and not is_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words, offsets.searchsorted(text_offsets)

    def _byte_kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        raw = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(data.translate(self._ascii_kinds), np.int8).copy()
        non_ascii = np.flatnonzero(raw > 127)
        code_points = np.frombuffer(
            raw[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing ``tokenizers``, so as to match its Unicode version. Results are cached."""
        for code_point in np.unique(code_points[self._kinds[code_points] < 0]):
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            class_matches = [
                len(pre_tokenize(example + chr(code_point))) == 1 for example in "a1!"
            ]
            self._kinds[code_point] = (_LETTER, _NUMBER, _OTHER, _SPACE)[
                [*class_matches, True].index(True)
            ]
        return self._kinds[code_points]
