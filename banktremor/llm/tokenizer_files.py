"""A common interface to byte-level BPE and SentencePiece files: token bytes and an encoder for space-prefixed words.

A *word* here begins at a space that follows a visible character. Neither format lets a token cross such a boundary,
so a text's tokens are the concatenation of its words' tokens, and each distinct word only needs encoding once. The
file's contents are serialised with the tasks, so only the driver reads the file.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from banktremor.llm.vocabulary import load_vocabulary

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Maps words to their flattened token ids and the token count per word.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WORDS_PER_SEQUENCE = 64

# Non-ASCII characters classified as whitespace in at least one Unicode version.
_MULTIBYTE_WHITESPACE = [
    chr(point).encode()
    for point in range(128, 0x3001)
    if chr(point).isspace() or point == 0x180E
]


@dataclass(frozen=True)
class TokenizerFile:
    """The bytes of each token id, and a factory that creates the encoder inside a task."""

    tokens: list[bytes]
    start: Callable[[], Encoder]


def load_tokenizer(path: str) -> TokenizerFile:
    """Load a byte-level BPE ``.json`` file or a SentencePiece model. A bare filename is resolved in ``TOKENIZER_DIR``.

    Both formats treat special token strings as plain text. A model with tokens that span words is rejected.
    """
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ["TOKENIZER_DIR"]) / path
    )
    if file.suffix == ".json":
        tokens = load_vocabulary(str(file)).tokens
        return TokenizerFile(
            tokens,
            partial(
                _byte_level_encoder, file.read_bytes(), np.array(list(map(len, tokens)))
            ),
        )
    model = SentencePieceProcessor(model_file=str(file))
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    if any(re.search(b"[^ ] ", token) for token in tokens):
        raise ValueError(f"{file} has tokens that span several words")
    return TokenizerFile(tokens, partial(_sentencepiece_encoder, file.read_bytes()))


def split_space_prefixed_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words.

    Returns the flattened words and each text's offset into them, with the total word count as the last offset.
    A trailing space stays with the last word, because SentencePiece produces no tokens for a lone space.
    """
    prefixed = [b" " + body if body else b"" for body in texts]
    data = b"".join(prefixed)
    bounds = np.cumsum([0, *map(len, prefixed)])
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (byte_values[1:] == 32) & (byte_values[:-1] > 32)
    ambiguous_starts = np.flatnonzero(is_word_start[1:] & (byte_values > 127)) + 1
    preceding_bytes = sum(
        byte_values[ambiguous_starts - lag].astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    whitespace_codes = list(map(int.from_bytes, _MULTIBYTE_WHITESPACE))
    is_word_start[
        ambiguous_starts[
            np.isin(preceding_bytes, whitespace_codes)
            | np.isin(preceding_bytes & 0xFFFF, whitespace_codes)
        ]
    ] = False
    is_word_start[bounds[bounds > 0] - 1] = False
    is_word_start[bounds] = True
    offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, offsets.searchsorted(bounds)


def _byte_level_encoder(stored: bytes, lengths: np.ndarray) -> Encoder:
    """Create an encoder that batches words into sequences and recovers word boundaries from token lengths."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(stored)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = words.cast(pa.string()).to_pylist()
        sequences = [
            texts[start : start + _WORDS_PER_SEQUENCE]
            for start in range(0, len(texts), _WORDS_PER_SEQUENCE)
        ]
        encodings = model.encode_batch_fast(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        word_ends = np.cumsum(lengths[ids]).searchsorted(
            np.cumsum(pc.binary_length(words)), "right"
        )
        return ids, np.diff(word_ends, prepend=0)

    return encode


def _sentencepiece_encoder(stored: bytes) -> Encoder:
    """Create a SentencePiece encoder. Each word's leading space is stripped because the model adds it back."""
    model = SentencePieceProcessor(model_proto=stored)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_by_word = model.encode(
            [word[1:] for word in words.cast(pa.string()).to_pylist()], num_threads=1
        )
        return np.fromiter(chain.from_iterable(ids_by_word), np.int64), np.fromiter(
            map(len, ids_by_word), np.int64
        )

    return encode
