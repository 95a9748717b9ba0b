"""Encode text as token IDs using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

Encoder = Callable[[str], np.ndarray]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer regex, minus the lookahead that leaves the last character of a
# whitespace run to the next word. Splitting the text there is equivalent and avoids backtracking.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WHITE_SPACE_RUN = re.compile(f"{_WHITE_SPACE}{_WHITE_SPACE}+")


def load_encoder(path: str | None = None) -> Encoder:
    """Return an encoder equivalent to ``Tokenizer.encode`` with ``add_special_tokens=False``.

    The file is read on the driver, not the executors. ``path`` defaults to ``DEFAULT_TOKENIZER`` in
    ``TOKENIZER_DIR``. Plain byte-level BPE uses tiktoken, which produces the same IDs six times
    as fast.
    """
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(config_json)
    if _is_plain_byte_level(config):
        return _build_byte_level_encoder(config)
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with no text-altering options and merges in token ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    split_settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
        pre_tokenizer.get("add_prefix_space"),
    )
    if model.get("type") != "BPE" or split_settings != ("ByteLevel", True, False):
        return False
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_settings = [
        config["normalizer"],
        *(model.get(option) for option in options),
    ]
    for token in config["added_tokens"]:
        unsupported_settings += [token["lstrip"], token["rstrip"], token["single_word"]]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_settings) and merged_ids == sorted(set(merged_ids))


def _build_byte_level_encoder(config: dict) -> Encoder:
    # Visible Latin-1 characters map to their own byte; code points from U+0100 map to the rest.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    codepoint_to_byte = dict(enumerate(remapped_bytes, start=256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    bpe = tiktoken.Encoding(
        "local",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )

    def encode(text: str) -> np.ndarray:
        split_points = [
            run.end() - 1
            for run in _WHITE_SPACE_RUN.finditer(text)
            if run.end() < len(text)
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return np.concatenate(
            [bpe.encode_to_numpy(chunk, allowed_special="all") for chunk in chunks]
        )

    return encode
