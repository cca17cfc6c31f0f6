"""Exact byte-pair encoding (BPE) without replaying merges, and decoding through an offset table.

A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*: encoding
the pair's concatenated text returns the same two tokens. The encoder therefore tries the longest token
at each position, then shorter ones, and backtracks when none is compatible. It never retries a failed
candidate, so it runs in time linear in the word length.
"""

import json
import math
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path
from string import ascii_letters, punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tickstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffers,
)
from tickstrata.llm.frames import map_batches, map_texts, cache_per_worker
from tickstrata.llm.vocabulary import (
    CLIP_SPLIT_PATTERN,
    GPT2_SPLIT_PATTERN,
    parse_merges,
    token_to_bytes,
    get_pretokenizer_pattern,
)

# Prime, so that a pair's hash slot depends on both tokens.
PAIR_SLOTS = 262_139
CACHE_BYTES = 16 << 20
# A word's last symbol is shifted into this private-use plane to match tokens with an end-of-word suffix.
WORD_END = 0xF0000
# Normalizers that need no context across segment boundaries.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Possible leading bytes of a UTF-8 whitespace character.
MAY_OPEN_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def read_tokenizer(tokenizer_file: str) -> str:
    """Return the JSON text of a ``tokenizers`` file, raising ``ValueError`` for unsupported options."""
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(source)
    normalizer = spec["normalizer"] or {"normalizers": []}
    is_supported = (
        get_pretokenizer_pattern(spec) in (CLIP_SPLIT_PATTERN, GPT2_SPLIT_PATTERN)
        and all(
            step in LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level BPE tokenizer with a known word pattern"
        )
    return source


class BacktrackingEncoder:
    """Encodes individual words that are already mapped to the vocabulary's alphabet."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str | None = None,
    ):
        self._word_end = end_of_word_suffix
        self._merge_rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._parts = {
            vocabulary[left + right]: (vocabulary[left], vocabulary[right])
            for left, right in merges
        }
        if len(self._parts) < len(merges):
            raise ValueError("Each token must come from one merge only")
        self._rank = {
            token: self._merge_rank.get(self._parts.get(token), -1)
            for token in vocabulary.values()
        }
        self._pair_table = array("q", [-1]) * PAIR_SLOTS

        unreachable = set()
        for token, (left, right) in self._parts.items():
            if {left, right} & unreachable or not self._stay_apart(
                left, right, self._rank[token]
            ):
                unreachable.add(token)
        token_ids = {
            self._symbols(text): token
            for text, token in vocabulary.items()
            if token not in unreachable
        }
        # Matching in reverse makes the automaton report the tokens that start at a position, longest first.
        self._automaton = ahocorasick.Automaton()
        self._length, self._next_shorter = {}, {}
        for symbols, token in token_ids.items():
            self._automaton.add_word(symbols[::-1], token)
            prefixes = (symbols[:length] for length in reversed(range(len(symbols))))
            self._next_shorter[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids), None
            )
            self._length[token] = len(symbols)
        self._automaton.make_automaton()

    def _symbols(self, text: str) -> str:
        if not (self._word_end and text.endswith(self._word_end)):
            return text
        text = text.removesuffix(self._word_end)
        return text[:-1] + chr(WORD_END + ord(text[-1]))

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no earlier merge crosses the token boundary by undoing both tokens' merges, latest first."""
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge would take precedence.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _compatible(self, left: int, right: int) -> bool:
        """Check pair compatibility via the cache. A slot holds its latest pair, with the result in the lowest bit."""
        pair = left << 31 | right
        slot = pair % PAIR_SLOTS
        if self._pair_table[slot] >> 1 != pair:
            self._pair_table[slot] = pair << 1 | self._stay_apart(left, right)
        return self._pair_table[slot] & 1 == 1

    def encode(self, word: str) -> list[int]:
        symbols = self._symbols(word + (self._word_end or ""))
        # Positions count down to -1. A prefix has only one compatible tokenization, so each token
        # needs to be tried at most once per position.
        next_candidate = dict(reversed(list(self._automaton.iter(symbols[::-1]))))
        tokens, position = [], len(symbols) - 1
        while position >= 0:
            token = next_candidate[position]
            if token is None:
                position += self._length[tokens.pop()]
                continue
            next_candidate[position] = self._next_shorter[token]
            if not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position -= self._length[token]
        return tokens


class Encoder:
    """Encodes batches of texts, splitting them into words with the tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self._words = BacktrackingEncoder(
            model["vocab"], parse_merges(spec), model["end_of_word_suffix"]
        )
        empty_vocab_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._ends_word = np.isin(
            np.arange(256), [*map(ord, set(punctuation).difference("'", *self._added))]
        )
        self._known = pa.record_batch(
            [pa.array([], pa.large_binary())] * 2, ["segment", "ids"]
        )

    def _segment_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find segment boundaries that do not affect any word, special token, whitespace run or accent."""
        prev_byte, next_byte = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(prev_byte)] = (prev_byte == 32) & ~MAY_OPEN_SPACE[next_byte]
        is_boundary[1:-1] |= (next_byte == 10) & (prev_byte > 32) & (
            prev_byte < 127
        ) | ASCII_LETTER[prev_byte] & self._ends_word[next_byte]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, segment: bytes) -> bytes:
        ids = array("i")
        for part in self._around_added(segment.decode()):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids.extend(self._words.encode(word))
        return ids.tobytes()

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return packed token ids for distinct segments, encoding only cache misses in Python.

        A full cache evicts its newer half, since the most frequent segments tend to be seen first.
        """
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        segment_indices = (
            pc.index_in(self._known["segment"], segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.array(
            map(self._segment, misses.to_pylist()), pa.large_binary(), size=len(misses)
        )
        self._known = pa.concat_batches(
            [self._known, pa.record_batch([misses, ids], schema=self._known.schema)]
        )
        return self._known["ids"].take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        data, offsets = to_byte_buffers(texts)
        boundaries = self._segment_offsets(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffers(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )


class Decoder:
    """Decodes token ids by copying from a single buffer of token bytes, indexed by an offset table."""

    def __init__(self, source: str):
        spec = json.loads(source)
        id_to_text = {token: text for text, token in spec["model"]["vocab"].items()}
        added_tokens = {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._spaced = spec["decoder"] is None
        if self._spaced:
            id_to_bytes = {
                token: f" {text}".encode()
                for token, text in (id_to_text | added_tokens).items()
            }
        else:
            id_to_bytes = {
                token: token_to_bytes(text) for token, text in id_to_text.items()
            }
            id_to_bytes |= {
                token: text.encode() for token, text in added_tokens.items()
            }
        self._table = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = len(self._table) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = to_byte_buffers(
            self._table.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        if self._spaced:
            return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.large_string())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )


def encode_texts(
    docs: DataFrame, tokenizer_file: str, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching ``tokenizers`` without adding special tokens.

    If ``decoded`` is set, the same pass adds a ``decoded`` column with the round-tripped text. Null or
    empty text produces no ids, nothing is truncated, and duplicate rows are encoded identically. Rows
    with a null ``doc_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    source = read_tokenizer(tokenizer_file)
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, source)
    if not decoded:
        return map_texts(
            docs, lambda texts: [get_encoder().encode(texts)], "ids array<int>"
        )
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, source)

    def round_trip(texts: pa.Array) -> list:
        ids = get_encoder().encode(texts)
        return [ids, get_decoder().decode(ids)]

    return map_texts(docs, round_trip, "ids array<int>, decoded string")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``decoded``, preserving special tokens.

    As in ``tokenizers``, tokens are joined with spaces if the file has no decoder, unknown ids are
    skipped and invalid UTF-8 becomes U+FFFD. Null ids are also skipped, and a null list is treated as empty.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, Decoder, read_tokenizer(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["doc_id"], get_decoder().decode(batch["ids"])]

    input_df = encoded.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return map_batches(input_df, decode_batches, "doc_id long, decoded string")
