"""Repeatable hashing.

``unit_hash`` maps a seed and a key to a number in [0, 1): the first 8 hex digits
of ``md5('<seed>:<key>')`` read as an integer over 2**32.  Membership in splits,
folds and bootstrap draws then depends only on the key, never on partitioning.

``bucket_of`` gives the standard MurmurHash3 x86 32-bit hash of a token's UTF-8
bytes with seed 42, taken non-negative modulo the bucket count.  It is the hash
``pyspark.ml.feature.HashingTF`` uses, so hashed counts written as rows agree with
the vectors a fitted text pipeline sees.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def unit_hash(seed: int, key) -> Column:
    """u in [0, 1) from md5 of '<seed>:<key>' (decimal key)."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def unit_hash_sql(seed: int, key_sql: str) -> str:
    """The same rule as DuckDB SQL text, for reference queries."""
    return (
        f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / 4294967296.0)"
    )


_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _fmix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint32(16)
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(13)
    h *= np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(16)
    return h


def _murmur3_same_width(data: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """Hash rows of a zero-padded uint8 matrix whose width is a multiple of 4."""
    n = data.shape[0]
    h = np.full(n, seed, dtype=np.uint32)
    words = data.view("<u4")
    nblocks = lengths // 4
    with np.errstate(over="ignore"):
        for b in range(words.shape[1]):
            active = nblocks > b
            if not active.any():
                break
            k = words[:, b] * _C1
            k = _rotl(k, 15) * _C2
            mixed = _rotl(h ^ k, 13) * np.uint32(5) + np.uint32(0xE6546B64)
            h = np.where(active, mixed, h)
        tail_len = lengths % 4
        k1 = np.zeros(n, dtype=np.uint32)
        rows = np.arange(n)
        base = nblocks * 4
        for t in (2, 1, 0):
            has = tail_len > t
            idx = np.minimum(base + t, data.shape[1] - 1)
            k1 = np.where(has, k1 ^ (data[rows, idx].astype(np.uint32) << np.uint32(8 * t)), k1)
        k1 = _rotl(k1 * _C1, 15) * _C2
        h = np.where(tail_len > 0, h ^ k1, h)
        h ^= lengths.astype(np.uint32)
        h = _fmix(h)
    return h


def murmur3_32(tokens, seed: int = 42) -> np.ndarray:
    """Signed 32-bit MurmurHash3 x86 of each string's UTF-8 bytes."""
    encoded = [t.encode("utf-8") for t in tokens]
    n = len(encoded)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out.view(np.int32)
    lengths = np.fromiter((len(e) for e in encoded), dtype=np.int64, count=n)
    order = np.argsort(lengths, kind="stable")
    # Hash tokens of similar length together so padding stays small.
    start = 0
    while start < n:
        width = int(lengths[order[start]])
        cap = max(4, ((width * 2 + 3) // 4) * 4)
        stop = start
        while stop < n and lengths[order[stop]] <= cap and stop - start < 65536:
            stop += 1
        idx = order[start:stop]
        w = max(4, ((int(lengths[idx].max()) + 3) // 4) * 4)
        buf = np.zeros((len(idx), w), dtype=np.uint8)
        for row, i in enumerate(idx):
            e = encoded[i]
            buf[row, : len(e)] = np.frombuffer(e, dtype=np.uint8)
        out[idx] = _murmur3_same_width(buf, lengths[idx], seed)
        start = stop
    return out.view(np.int32)


def bucket_of(tokens, num_buckets: int, seed: int = 42) -> np.ndarray:
    """Non-negative ``murmur3 mod num_buckets`` for each token."""
    h = murmur3_32(tokens, seed).astype(np.int64)
    return np.mod(h, num_buckets).astype(np.int32)
