"""Exact token counts for documents of any size, by resynchronising overlapping chunks.

A tokenizer needs hundreds of bytes of memory per character, so long texts are encoded in chunks. Tokens
near a chunk boundary may be wrong, so adjacent chunks overlap and are spliced where their tokens match.

Why the splice is exact: the pre-tokenizer only scans forward, so two scans that share a few tokens and
their word boundaries are in the same state from there on. Within a word, a token sequence is the BPE
encoding if and only if each adjacent pair is, and every pair in the spliced sequence occurs in one chunk.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickstrata.llm.arrays import sizes_to_offsets
from tickstrata.llm.frames import map_texts, cache_per_worker
from tickstrata.llm.vocabulary import (
    GPT2_SPLIT_PATTERN,
    parse_merges,
    token_to_bytes,
    get_pretokenizer_pattern,
)

MIN_MATCHING_TOKENS = 4


class Token(NamedTuple):
    id: int
    start: int
    stop: int
    word: int


class Chunk(NamedTuple):
    """The encoding of ``text[start:stop]``, with token offsets relative to the full text."""

    start: int
    stop: int
    n_tokens: int
    token: Callable[[int], Token]

    def runs(self, low: int, high: int) -> Iterator[tuple[tuple, int]]:
        """Yield each run of ``MIN_MATCHING_TOKENS`` tokens between two offsets, with its first token's index."""
        indices = range(self.n_tokens)
        first = bisect_left(indices, low, key=lambda index: self.token(index).start)
        last = bisect_left(indices, high, key=lambda index: self.token(index).stop)
        tokens = [self.token(index) for index in range(first, last)]
        match_keys = [
            (token.id, token.start, token.stop, token.word != prev.word)
            for prev, token in pairwise(tokens)
        ]
        for index in range(len(match_keys) - MIN_MATCHING_TOKENS + 1):
            yield tuple(
                match_keys[index : index + MIN_MATCHING_TOKENS]
            ), first + 1 + index


class HuggingFaceEncoder:
    """Encoder for a ``tokenizers`` file. ``margin`` bounds the length of a special token split at a chunk boundary."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = max((len(token.content) for token in added_tokens), default=1)

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:stop], add_special_tokens=False)
        ids = encoding.ids

        def get_token(index: int) -> Token:
            low, high = encoding.token_to_chars(index)
            return Token(
                ids[index], start + low, start + high, encoding.token_to_word(index)
            )

        return Chunk(start, stop, len(ids), get_token)


class TiktokenEncoder(HuggingFaceEncoder):
    """Encoder that uses ``tiktoken`` for a compatible ``tokenizers`` file: same ids, about seven times faster."""

    def __init__(self, model: bytes):
        super().__init__(model)
        ranks = {
            token_to_bytes(token): token_id
            for token, token_id in self._tokenizer.get_vocab(False).items()
        }
        added_tokens = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=GPT2_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._chars_begun = np.zeros(self._encoding.n_vocab, np.int64)
        for token_id in [*ranks.values(), *added_tokens.values()]:
            self._chars_begun[token_id] = sum(
                byte >> 6 != 2
                for byte in self._encoding.decode_single_token_bytes(token_id)
            )

    @staticmethod
    def suits(model: bytes) -> bool:
        """Check ``tiktoken`` compatibility: ids must follow merge order and every token must encode to itself."""
        config = json.loads(model)
        if (
            config["normalizer"]
            or get_pretokenizer_pattern(config) != GPT2_SPLIT_PATTERN
            or config["model"]["end_of_word_suffix"]
        ):
            return False
        vocabulary = config["model"]["vocab"]
        bpe_model = Tokenizer.from_buffer(model).model
        ids = [vocabulary[left + right] for left, right in parse_merges(config)]
        return ids == sorted(set(ids)) and all(
            len(bpe_model.tokenize(token)) == 1 for token in vocabulary
        )

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        try:
            ids = self._encoding.encode_to_numpy(
                text[start:stop], allowed_special="all"
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
            return super().chunk(text, start, stop)
        offsets = start + sizes_to_offsets(self._chars_begun[ids])
        return Chunk(
            start,
            stop,
            len(ids),
            lambda index: Token(ids[index], *offsets[index : index + 2].tolist(), 0),
        )


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` BPE model, which has no pre-tokenizer and does not match special tokens."""

    margin = 16

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._processor.encode(
            text[start:stop], return_type="offset_mapping"
        )
        ids = encoding["ids"]
        offsets = encoding["offsets"]

        def get_token(index: int) -> Token:
            return Token(
                ids[index], start + offsets[index][0], start + offsets[index][1], 0
            )

        return Chunk(start, stop, len(ids), get_token)


def select_encoder_class(path: Path) -> type[HuggingFaceEncoder | SentencePieceEncoder]:
    """Return the fastest encoder class whose output exactly matches the tokenizer file's native library."""
    if path.suffix == ".json":
        return (
            TiktokenEncoder
            if TiktokenEncoder.suits(path.read_bytes())
            else HuggingFaceEncoder
        )
    if path.suffix == ".model":
        return SentencePieceEncoder
    raise ValueError(f"A tokenizer file must end in .json or .model: {path}")


def _find_common_boundary(
    left: Chunk, right: Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk where their first matching run starts, or None if there is none."""
    low = right.start + margin
    high = left.stop - margin
    left_runs = dict(left.runs(low, high))
    return next(
        (
            (left_runs[run], index)
            for run, index in right.runs(low, high)
            if run in left_runs
        ),
        None,
    )


def count_tokens_chunked(
    encoder: HuggingFaceEncoder | SentencePieceEncoder,
    text: str,
    chunk_chars: int,
    overlap: int,
) -> tuple[int, int]:
    """Encode a text in chunks and return its token count and the number of times an overlap was widened.

    An overlap without a common boundary is doubled. If it reaches the previous splice, e.g. when one
    character repeats for longer than a chunk, counting restarts with larger chunks.
    """
    left = encoder.chunk(text, 0, chunk_chars)
    n_tokens = splice_offset = n_widenings = 0
    current_overlap = overlap
    while left.stop < len(text):
        if left.stop - current_overlap <= splice_offset:
            total, retry_widenings = count_tokens_chunked(
                encoder, text, 4 * chunk_chars, current_overlap
            )
            return total, n_widenings + retry_widenings
        right = encoder.chunk(
            text, left.stop - current_overlap, left.stop + chunk_chars
        )
        if boundary := _find_common_boundary(left, right, encoder.margin):
            n_tokens += boundary[0] - boundary[1]
            left = right
            splice_offset = right.token(boundary[1]).stop
            current_overlap = overlap
        else:
            current_overlap = 2 * current_overlap + 1
            n_widenings = n_widenings + 1
    return n_tokens + left.n_tokens, n_widenings


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Count each text's tokens as the tokenizer's library would, without adding special tokens or truncating.

    ``tokenizer_file`` is a BPE tokenizer for ``tokenizers`` (.json) or ``sentencepiece`` (.model); it only
    needs to exist on the driver. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_widenings``,
    one row per input row, including duplicates. Null or empty text has no tokens, and token counts
    do not depend on ``chunk_chars`` or ``overlap``. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    path = Path(tokenizer_file)
    if not 0 < overlap < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    get_encoder = cache_per_worker(
        docs.sparkSession, select_encoder_class(path), path.read_bytes()
    )

    def count_batch_tokens(texts: pa.Array) -> list:
        counts = [
            count_tokens_chunked(get_encoder(), text, chunk_chars, overlap)
            for text in texts.to_pylist()
        ]
        return [pc.binary_length(texts), *np.array(counts).T]

    return map_texts(
        docs, count_batch_tokens, "n_bytes long, n_tokens long, n_widenings long"
    )
