"""Files of public tokenizers, read once in every Python process."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_RUN = 100_000  # white-space characters; the split pattern can't match about a million of them
_LONG_SPACES = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file; END_OF_TEXT in a text is the first free id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str | None, end_is_special: bool = True) -> np.ndarray:
    """The ids of a text, none for null. END_OF_TEXT in it is one id if it ``end_is_special``, else plain text.

    Very long runs of white space are encoded apart from the text around them, with the same ids.
    """
    text, start, found = text or "", 0, []
    special = {"allowed_special": {END_OF_TEXT}} if end_is_special else {"disallowed_special": ()}
    for run in _LONG_SPACES.finditer(text) if len(text) >= LONG_RUN else ():
        last = run.end() == len(text) or end_is_special and text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1  # the last one belongs to what follows
        found.append(encoding.encode_to_numpy(text[start : run.start()], **special))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    rest = encoding.encode_to_numpy(text[start:], **special)
    return np.concatenate([*found, rest]) if found else rest
