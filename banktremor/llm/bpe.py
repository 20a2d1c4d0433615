"""Byte-pair encoding (BPE) and decoding. The encoder runs a depth-first traversal over a trie of distinct words.

The encoding of a word prefix is determined by its last token: the unique token that ends the prefix and is compatible
with the last token of the preceding bytes (Berglund and van der Merwe 2023). That token is the only state a trie node
needs, so words with a common prefix share its encoding. The words in each Arrow batch of documents are deduplicated,
encoded in one traversal and mapped back to their original positions. No shuffle is required.
"""

from array import array
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from banktremor.llm.frames import column
from banktremor.llm.texts import SLICE_BYTES, chunk_ranges, iter_text_slices, utf8_bytes
from banktremor.llm.vocabulary import Vocabulary, WordSplitter

TRIE_TEXT_BYTES = 40 << 20


def encode(text_col: str, vocabulary: Vocabulary) -> Column:
    """Encode each full text in a column as token ids, matching ``tokenizers`` with ``add_special_tokens=False``.

    Null and empty texts produce no ids. Special tokens that appear literally in a text map to their own ids. The
    result depends only on the text, so duplicate rows and other columns do not affect it.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(list(vocabulary.specials))
        walker = TrieWalker(vocabulary)
        for batch in batches:
            for texts in iter_text_slices(batch, TRIE_TEXT_BYTES):
                yield from _encode_texts(texts, splitter, walker)
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(encode_batches, "array<int>")(utf8_bytes(text_col))


def decode(ids_col: str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    return with_decoded_text(column(ids_col), vocabulary)["decoded"]


def with_decoded_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``ids`` and their ``decoded`` text.

    When applied directly to the result of ``encode``, both UDFs run in the same Python worker.
    """
    tokens = vocabulary.tokens

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_lookup = pa.array([b"", *tokens, b""])
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for start, end in chunk_ranges(lengths, SLICE_BYTES):
                pieces = token_lookup.take(
                    batch[start:end]
                    .flatten()
                    .fill_null(-1)
                    .to_numpy()
                    .clip(-1, len(tokens))
                    + 1
                )
                offsets, data = (
                    np.frombuffer(pieces.buffers()[1], np.int32),
                    pieces.buffers()[2].to_pybytes(),
                )
                bounds = offsets[np.cumsum([0, *lengths[start:end]])]
                texts = pa.array(
                    [
                        data[a:b].decode(errors="replace")
                        for a, b in zip(bounds, bounds[1:])
                    ],
                    pa.string(),
                )
                yield pa.StructArray.from_arrays(
                    [batch[start:end], texts], ["ids", "decoded"]
                )

    return F.arrow_udf(decode_batches, "ids array<int>, decoded string")(ids)


def _encode_texts(
    texts: pa.Array, splitter: WordSplitter, walker: "TrieWalker"
) -> Iterator[pa.Array]:
    """Yield token ids for each slice of texts.

    Each slice is dictionary-encoded as soon as it is split, so the split text does not have to stay in memory.
    """
    split_slices = (
        splitter.split(text_slice.to_pylist()) for text_slice in iter_text_slices(texts)
    )
    dict_slices = [
        (words.dictionary_encode(), bounds) for words, bounds in split_slices
    ]
    distinct_words = pa.concat_arrays(
        [words.dictionary for words, _ in dict_slices]
    ).dictionary_encode()
    encodings = walker.encode(distinct_words.dictionary)
    offset = 0
    for words, bounds in dict_slices:
        word_tokens = encodings.take(
            distinct_words.indices.slice(offset, len(words.dictionary))
        ).take(words.indices)
        offset += len(words.dictionary)
        yield pa.ListArray.from_arrays(
            word_tokens.offsets.take(bounds), word_tokens.values
        )


class _Trie(NamedTuple):
    """Array-backed trie with nodes in depth-first order and the root at index 0.

    ``labels`` holds the incoming edge byte of each non-root node, ``depths`` the depth of every node, and ``leaves``
    the terminal node of each word.
    """

    labels: bytes
    depths: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of_sorted(cls, words: pa.Array) -> "_Trie":
        """Build a trie from sorted words, adding a node for each byte past the prefix shared with the previous word."""
        data = np.frombuffer(b"".join(words.to_numpy(False)), np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        ends = np.cumsum(lengths, dtype=np.int32)
        positions = np.arange(len(data), dtype=np.int32)
        starts = np.repeat(ends - lengths, lengths)
        prev_lengths = np.repeat(np.insert(lengths[:-1], 0, 0), lengths)
        is_mismatch = (positions - starts >= prev_lengths) | (
            data != data[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts
        depths = np.insert((positions - starts + 1)[is_new], 0, 0)
        return cls(data[is_new].tobytes(), depths, positions[is_new].searchsorted(ends))

    def encodings(self, tokens: np.ndarray, backpointers: np.ndarray) -> pa.ListArray:
        """Recover each word's tokens by backtracking from its node, writing each token at its last byte's position."""
        bounds = np.insert(np.cumsum(self.depths[self.leaves]), 0, 0)
        token_slots = np.full(bounds[-1], -1, np.int32)
        nodes = self.leaves
        starts = bounds[:-1]
        while (is_active := nodes > 0).any():
            nodes = nodes[is_active]
            starts = starts[is_active]
            token_slots[starts + self.depths[nodes] - 1] = tokens[nodes]
            nodes = backpointers[nodes]
        positions = np.flatnonzero(token_slots >= 0)
        return pa.ListArray.from_arrays(
            positions.searchsorted(bounds).astype(np.int32), token_slots[positions]
        )


class _Suffix(NamedTuple):
    """Automaton state for the longest suffix of the input so far that is also a prefix of some token.

    ``successors`` holds the transitions by byte, and ``endings`` the (length, id) of each token that ends here.
    """

    content: bytes
    successors: dict[int, "_Suffix"]
    endings: list[tuple[int, int]]


class TrieWalker:
    """Encodes sets of distinct words, caching the vocabulary's automaton states across calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        tokens = enumerate(vocabulary.tokens)
        self._ids = {
            token: token_id
            for token_id, token in tokens
            if len(token) == 1 or token_id in vocabulary.origins
        }
        self._suffixes = dict.fromkeys(
            token[:end] for token in self._ids for end in range(len(token) + 1)
        )
        self.nodes_visited = 0

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words are sorted into depth-first trie order and traversed in slices."""
        order = pc.sort_indices(words).to_numpy()
        specials = self._vocabulary.specials
        pair_cache = {}
        tries = map(_Trie.of_sorted, iter_text_slices(words.take(order)))
        encodings = [trie.encodings(*self._walk(trie, pair_cache)) for trie in tries]
        encodings.append(
            pa.array(
                [[token_id] for token_id in specials.values()], pa.list_(pa.int32())
            )
        )
        special_idx = (
            pc.index_in(words, pa.array(list(specials), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return pa.concat_arrays(encodings).take(
            np.where(special_idx < 0, np.argsort(order), len(words) + special_idx)
        )

    def _walk(
        self, trie: _Trie, pair_cache: dict[int, bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and a backpointer to the node just before that token.

        Traversal state is only kept for the current path.
        """
        vocab_size = len(self._vocabulary.tokens)
        is_valid_pair = self._vocabulary.stay_apart
        height = int(trie.depths.max()) + 1
        path_suffixes = [self._suffix(b"")] * height
        path_tokens = [-1] * height
        path_nodes = [0] * height
        tokens = array("i", [-1]) * len(trie.depths)
        backpointers = array("i", [0]) * len(trie.depths)
        self.nodes_visited += len(trie.labels)
        for node, depth, byte in zip(
            count(1), memoryview(trie.depths[1:]), trie.labels
        ):
            suffix = path_suffixes[depth - 1]
            suffix = path_suffixes[depth] = suffix.successors.get(
                byte
            ) or self._advance(suffix, byte)
            for length, token in suffix.endings:
                prev_token = path_tokens[depth - length]
                is_valid = prev_token < 0 or pair_cache.get(
                    pair_key := prev_token * vocab_size + token
                )
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = is_valid_pair(prev_token, token)
                if is_valid:
                    break
            tokens[node] = path_tokens[depth] = token
            backpointers[node], path_nodes[depth] = path_nodes[depth - length], node
        return np.asarray(tokens), np.asarray(backpointers)

    def _advance(self, suffix: _Suffix, byte: int) -> _Suffix:
        content = suffix.content + bytes([byte])
        while content not in self._suffixes:
            content = content[1:]
        return suffix.successors.setdefault(byte, self._suffix(content))

    def _suffix(self, content: bytes) -> _Suffix:
        if self._suffixes[content] is None:
            suffixes = (content[start:] for start in range(len(content)))
            endings = [
                (len(suffix), self._ids[suffix])
                for suffix in suffixes
                if suffix in self._ids
            ]
            self._suffixes[content] = _Suffix(content, {}, endings)
        return self._suffixes[content]
