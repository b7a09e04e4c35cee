"""Helpers for texts inside tasks: bounded blocks, word hashes and character n-grams."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, end)`` of ``texts`` holding about ``limit`` characters, at least one text each.

    Array work on a block then needs memory in proportion to the block, not to the batch.
    """
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    base, inverse = int(_BASE), pow(int(_BASE), -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        powers = np.ones(1 << bits, np.uint64)
        powers[1:] = np.uint64(factor)
        with np.errstate(over="ignore"):
            out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment ``data[start:end]`` that depends only on its content."""
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def parts(words: Sequence[str], size: int = 20_000) -> Iterator[Sequence[str]]:
    """``words`` in parts whose n-grams take little memory."""
    for start in range(0, len(words), size):
        yield words[start : start + size]


def word_ngrams(words: Sequence[str], buckets: int, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word between ``<`` and ``>``, and of the whole word.

    Returns ``(word index, bucket)`` arrays. Every word has at least one entry.
    """
    joined = "".join([f"<{w}>" for w in words])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    found = [(np.arange(len(words)), segment_hashes(codes, ends - lengths, ends))]
    with np.errstate(over="ignore"):
        for n in sizes:
            if len(codes) < n:
                continue
            h = np.full(len(codes) - n + 1, n, np.uint64)
            for i in range(n):
                h = h * _BASE + codes[i : len(codes) - n + 1 + i]
            inside = owner[: len(h)] == owner[n - 1 :]
            found.append((owner[: len(h)][inside], mix(h[inside])))
    return np.concatenate([w for w, _ in found]), (np.concatenate([h for _, h in found]) % np.uint64(buckets)).astype(np.int64)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, from ``folder`` or else the one in ``TOKENIZER_DIR``.

    It is read once by the caller and sent to the tasks, which need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@cache
def tokenizer(definition: str):
    """The tokenizer of a JSON definition, built once in each worker, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    built = Tokenizer.from_str(definition)
    built.no_truncation()
    built.no_padding()
    return built
