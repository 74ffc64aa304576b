"""Rolling hashes, MinHash signatures and compact sorted hash lists, on numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hashes of all windows of ``length`` items, modulo 2**64.

    Those of 1, 2, 4, ... items are made from each other, and the wanted length is put together from them.
    """
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes, covered, part, size = None, 0, items, 1
    while True:
        if length & size:
            added = part[covered:covered + n] * _inverse_power(covered)
            hashes = added if hashes is None else np.add(hashes, added, out=added)
            covered += size
        if covered == length:
            break
        longer = part[size:] * _inverse_power(size)
        longer += part[:-size]
        part, size = longer, 2 * size
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(INVERSE), exponent, 1 << 64))


def minhash(values: np.ndarray, starts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Signatures of consecutive non-empty sets: one row per start, one column per hash function."""
    rng = np.random.default_rng(2024)
    factors = rng.integers(0, 1 << 31, n_hashes, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, n_hashes, np.uint32)
    small = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), n_hashes), np.uint32)
    hashed = np.empty_like(small)
    for k in range(n_hashes):
        np.multiply(small, factors[k], out=hashed)
        np.bitwise_xor(hashed, shifts[k], out=hashed)
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per set and band; sets that agree on a whole band share its key."""
    n, width = len(signatures), signatures.shape[1] // bands
    parts = signatures.reshape(n, bands, width).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for i in range(width):
        keys = (keys ^ parts[:, :, i]) * BASE
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending distinct 64-bit hashes as their differences, in as few bytes each as the largest needs."""
    gaps = np.diff(hashes, prepend=np.uint64(0))
    width = max(1, (int(gaps[1:].max()).bit_length() + 7) // 8) if len(gaps) > 1 else 1
    planes = gaps[1:].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + int(hashes[0]).to_bytes(8, "little") + planes.T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The hashes that ``pack_sorted`` packed."""
    width, body = packed[0], np.frombuffer(packed, np.uint8, offset=9)
    gaps = np.zeros((1 + len(body) // width, 8), np.uint8)
    gaps[0] = np.frombuffer(packed, np.uint8, 8, 1)
    gaps[1:, :width] = body.reshape(width, -1).T
    return np.cumsum(gaps.reshape(-1).view("<u8").astype(np.uint64))
