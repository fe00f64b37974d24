"""Token ids of texts, from a public byte-level BPE vocabulary.

The vocabulary is a ``.tiktoken`` rank file; its path is an argument. The string of the
end-of-text token in a text is ordinary text unless the encoder is told to allow it.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: Takes the first id after the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: len(ranks)},
    )
