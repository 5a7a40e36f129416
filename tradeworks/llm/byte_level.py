"""Fast encoding with byte-level BPE vocabularies stored as ``tokenizers`` files."""

from __future__ import annotations

import json
import re

import tiktoken

#: How texts are split before pairs merge: contractions, words, numbers and other signs with the space before them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without a match of TOUCHING_SPACES; patterns without a look-ahead are found faster.
SPLIT_SINGLE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
TOUCHING_SPACES = re.compile(r"\s\s")
#: A text without a match begins a token at every space: no space stands at an end, beside another or between other white space.
UNSURE_SPACE = re.compile(r"  |\s \s|^ | $")


def _bytes_of_characters() -> dict[str, int]:
    """The bytes that a vocabulary's characters stand for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_encoding(tokenizer_file: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The file's vocabulary as an encoding that gives the ids that the file's own library gives.

    ``encode_ordinary`` takes the strings of special tokens for ordinary text,
    ``encode`` with ``allowed_special="all"`` for these tokens.  Merges must
    have rising ids, as pairs are merged in the order of ids.  With SPLIT_SINGLE
    as ``split`` it is right only for the texts that this pattern is for.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    splitter = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) \
            or splitter.get("add_prefix_space") or merged != sorted(merged):
        raise ValueError("not a plain byte-level vocabulary with merges in the order of ids")
    of, special = _bytes_of_characters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
