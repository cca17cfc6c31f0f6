"""Helpers for locating and parsing byte-level BPE files from the ``tokenizers`` library."""

import os

# Published pre-tokenizer patterns: GPT-2 keeps a word's leading space, while CLIP drops all whitespace.
GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_to_bytes(token: str) -> bytes:
    """Decode a vocabulary entry to its raw bytes."""
    return token.translate(REMAPPED_BYTES).encode("latin-1")


def parse_merges(config: dict) -> list[list[str]]:
    """Return the BPE merges as pairs, whether they are stored as space-separated strings or lists."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]


def get_pretokenizer_pattern(config: dict) -> str | None:
    """The pattern by which a plain byte-level BPE file finds words; None if the file is anything else."""
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    *preceding, last = pretokenizer.get("pretokenizers", [pretokenizer])
    unsupported_options = [
        model.get(name)
        for name in ["dropout", "continuing_subword_prefix", "ignore_merges"]
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ["single_word", "lstrip", "rstrip"]
    ]
    unsupported_options += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or last.get("type") != "ByteLevel"
        or last["add_prefix_space"]
    ):
        return None
    match preceding, last.get("use_regex", True):
        case [], True:
            return GPT2_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            }
        ], False:
            return pattern
    return None
