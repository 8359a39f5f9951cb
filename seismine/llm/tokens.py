"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import tiktoken

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Closes each document.
END_ID = 1
#: The vocabulary's one special token. Its name in a text is this one id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The id of each token's bytes, from the contents of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Encoder:
    """Turns texts into little-endian 16-bit token ids."""

    def __init__(self, vocabulary: bytes):
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={SPECIAL: SPECIAL_ID})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, without an end id; a null text has none."""
        ids = lambda text: self._bpe.encode_to_numpy(text, allowed_special={SPECIAL}, disallowed_special=())
        return [ids(text).astype("<u2").tobytes() if text else b"" for text in texts]
