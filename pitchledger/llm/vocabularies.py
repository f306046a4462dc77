"""Tokenizers loaded from published vocabulary files, used for token counting."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum chunk length when encoding long text, to bound memory use and stack depth.
PIECE_CHARS = 200_000

_UP_TO_LAST_SPACE = re.compile(r"(?s).*\S(?= \S)")


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.tiktoken``, a tokenizers ``.json`` or a SentencePiece ``.model`` file."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read the file once. The content is serialized with tasks, so executors need no copy."""
        path = Path(path)
        if path.suffix not in _ENCODERS:
            raise ValueError(f"Not a known kind of vocabulary: {path.name}")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from a changed file never add to old totals."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function. Special tokens are neither added nor parsed.

        Text is chunked at single spaces between words, which no token spans. Only a run of
        ``PIECE_CHARS`` characters with no such space is split elsewhere, which may add a token.
        """
        encode = _ENCODERS[Path(self.file_name).suffix](self.content)
        return lambda text: sum(
            len(encode(chunk, i > 0)) for i, chunk in enumerate(_iter_text_chunks(text))
        )


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        boundary_match = _UP_TO_LAST_SPACE.match(text, start, start + PIECE_CHARS)
        end = boundary_match.end() if boundary_match else start + PIECE_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _build_tiktoken_encoder(content: bytes) -> Callable[[str, bool], list[int]]:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda chunk, _is_continuation: encoding.encode_ordinary(chunk)


def _build_tokenizers_encoder(content: bytes) -> Callable[[str, bool], list[int]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda chunk, _is_continuation: tokenizer.encode(
        chunk, add_special_tokens=False
    ).ids


def _build_sentencepiece_encoder(content: bytes) -> Callable[[str, bool], list[int]]:
    """Build an encoder that strips a continuation chunk's leading space (SentencePiece adds one)."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda chunk, is_continuation: processor.encode(
        chunk.removeprefix(" " * is_continuation)
    )


_ENCODERS = {
    ".tiktoken": _build_tiktoken_encoder,
    ".json": _build_tokenizers_encoder,
    ".model": _build_sentencepiece_encoder,
}
