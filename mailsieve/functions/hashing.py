"""Signed feature hashing (Weinberger et al., 2009) with MurmurHash3 x86 32-bit, seed 0.

Spark's own ``hash``/``HashingTF`` use seed 42 and a non-standard tail, so they
give other buckets.  Hashing runs here as an Arrow UDF: a whole Arrow batch of
token lists is hashed with vectorised NumPy on the executors, each row's
buckets are summed with one ``bincount`` and L2-normalised, and the sparse
vector goes back to the JVM as ``array<struct<idx:int,val:double>>``.  There is
no shuffle: every row is featurised where it was read.

For a term with hash ``h`` (signed 32-bit) the bucket is ``|h| mod n_features``
and the occurrence adds ``+1`` when ``h >= 0``, else ``-1``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsieve.functions.text import MIN_TERM_CHARS
from mailsieve.workers import ship_by_value

ship_by_value(__name__)

N_FEATURES = 256

FEATURES_TYPE = "array<struct<idx:int,val:double>>"

# MurmurHash3 x86 32-bit mixing constants (Appleby's public-domain reference).
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M5 = np.uint32(5)
_N1 = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)

# Tokens longer than this many 4-byte blocks are hashed one by one so that a
# rare very long token does not keep the vectorised loop running.
_VECTOR_BLOCKS = 64


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_block(h: np.ndarray, k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    k = k * _C2
    h = h ^ k
    h = _rotl(h, 13)
    return h * _M5 + _N1


def _murmur3_one(data: bytes) -> int:
    """Scalar MurmurHash3 x86 32-bit, seed 0, as a signed int."""
    buf = np.frombuffer(data, dtype=np.uint8)
    n = len(buf)
    nblocks = n // 4
    h = np.zeros(1, dtype=np.uint32)
    if nblocks:
        blocks = buf[: nblocks * 4].view("<u4").astype(np.uint32)
        for k in blocks:
            h = _mix_block(h, np.array([k], dtype=np.uint32))
    tail = buf[nblocks * 4 :]
    k1 = np.zeros(1, dtype=np.uint32)
    if len(tail) >= 3:
        k1 ^= np.uint32(tail[2]) << np.uint32(16)
    if len(tail) >= 2:
        k1 ^= np.uint32(tail[1]) << np.uint32(8)
    if len(tail) >= 1:
        k1 ^= np.uint32(tail[0])
        k1 = _rotl(k1 * _C1, 15) * _C2
        h ^= k1
    return int(_finalise(h, np.array([n], dtype=np.uint32)).view(np.int32)[0])


def _finalise(h: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    h = h ^ lengths.astype(np.uint32)
    h = h ^ (h >> np.uint32(16))
    h = h * _F1
    h = h ^ (h >> np.uint32(13))
    h = h * _F2
    return h ^ (h >> np.uint32(16))


def murmur3_32(strings: pa.Array) -> np.ndarray:
    """Signed MurmurHash3 x86 32-bit (seed 0) of each string's UTF-8 bytes.

    ``strings`` is an Arrow string array without nulls; the result is int32.
    """
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_string())
    n = len(strings)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + n + 1]
    data_buf = strings.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    # Pad so that 4-byte reads past a string's end never leave the buffer.
    data = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    nblocks = lengths // 4
    h = np.zeros(n, dtype=np.uint32)

    long_rows = np.nonzero(nblocks > _VECTOR_BLOCKS)[0]
    short_blocks = np.minimum(nblocks, _VECTOR_BLOCKS)
    for b in range(int(short_blocks.max())):
        active = np.nonzero((nblocks > b) & (nblocks <= _VECTOR_BLOCKS))[0]
        if len(active) == 0:
            break
        pos = starts[active] + 4 * b
        k = (
            data[pos].astype(np.uint32)
            | (data[pos + 1].astype(np.uint32) << np.uint32(8))
            | (data[pos + 2].astype(np.uint32) << np.uint32(16))
            | (data[pos + 3].astype(np.uint32) << np.uint32(24))
        )
        h[active] = _mix_block(h[active], k)

    rem = lengths & 3
    tail_at = starts + nblocks * 4
    k1 = np.zeros(n, dtype=np.uint32)
    three = rem >= 3
    k1[three] ^= data[tail_at[three] + 2].astype(np.uint32) << np.uint32(16)
    two = rem >= 2
    k1[two] ^= data[tail_at[two] + 1].astype(np.uint32) << np.uint32(8)
    one = rem >= 1
    k1[one] ^= data[tail_at[one]].astype(np.uint32)
    k1[one] = _rotl(k1[one] * _C1, 15) * _C2
    h[one] ^= k1[one]
    out = _finalise(h, lengths).view(np.int32)

    for i in long_rows:
        s, e = int(starts[i]), int(offsets[i + 1])
        out[i] = _murmur3_one(data[s:e].tobytes())
    return out


def bucket_and_sign(hashes: np.ndarray, n_features: int = N_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Bucket ``|h| mod n`` (computed in 64 bits, so the smallest int is safe) and sign of each hash."""
    wide = hashes.astype(np.int64)
    return (np.abs(wide) % n_features).astype(np.int32), np.where(wide >= 0, 1.0, -1.0)


def hash_token_lists(
    token_lists: pa.Array,
    n_features: int = N_FEATURES,
    min_chars: int = MIN_TERM_CHARS,
    normalise: bool = True,
) -> pa.Array:
    """Featurise a batch of token lists into sparse signed hashed vectors.

    Tokens shorter than ``min_chars`` code points are dropped, each remaining
    occurrence adds its sign to its bucket, each row is divided by its L2 norm
    (zero rows stay zero) and zero buckets are left out.  Entries are sorted by
    bucket.  NULL lists give empty vectors.
    """
    if isinstance(token_lists, pa.ChunkedArray):
        token_lists = token_lists.combine_chunks()
    n_rows = len(token_lists)
    counts = pc.fill_null(pc.list_value_length(token_lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(token_lists)
    row_of = np.repeat(np.arange(n_rows, dtype=np.int64), counts)
    if len(flat):
        keep = pc.and_(pc.is_valid(flat), pc.greater_equal(pc.utf8_length(flat), min_chars))
        keep_np = keep.to_numpy(zero_copy_only=False)
        flat = pc.filter(flat, keep)
        row_of = row_of[keep_np]
    hashes = murmur3_32(flat)
    buckets, signs = bucket_and_sign(hashes, n_features)

    dense = np.bincount(
        row_of * n_features + buckets, weights=signs, minlength=n_rows * n_features
    ).reshape(n_rows, n_features)
    if normalise:
        norms = np.sqrt(np.einsum("ij,ij->i", dense, dense))
        safe = np.where(norms > 0, norms, 1.0)
        dense = dense / safe[:, None]
    rows, cols = np.nonzero(dense)
    per_row = np.bincount(rows, minlength=n_rows)
    list_offsets = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
    values = pa.StructArray.from_arrays(
        [pa.array(cols.astype(np.int32), pa.int32()), pa.array(dense[rows, cols], pa.float64())],
        names=["idx", "val"],
    )
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def _make_udf(n_features: int, min_chars: int, normalise: bool):
    @F.arrow_udf(FEATURES_TYPE)
    def hashed_vector(tokens: pa.Array) -> pa.Array:
        return hash_token_lists(tokens, n_features, min_chars, normalise)

    return hashed_vector


_UDFS: dict[tuple[int, int, bool], object] = {}


def hashed_vector(
    tokens: Column, n_features: int = N_FEATURES, min_chars: int = MIN_TERM_CHARS, normalise: bool = True
) -> Column:
    """Column of sparse L2-normalised signed hashed vectors from a column of lower-cased tokens."""
    key = (n_features, min_chars, normalise)
    if key not in _UDFS:
        _UDFS[key] = _make_udf(*key)
    return _UDFS[key](tokens)


def term_hash_udf():
    """Arrow UDF giving the signed seed-0 MurmurHash3 of each string (NULL stays NULL)."""

    @F.arrow_udf("int")
    def term_hash(terms: pa.Array) -> pa.Array:
        if isinstance(terms, pa.ChunkedArray):
            terms = terms.combine_chunks()
        valid = pc.is_valid(terms)
        filled = pc.fill_null(terms, "")
        hashes = murmur3_32(filled)
        return pa.array(hashes, pa.int32(), mask=~valid.to_numpy(zero_copy_only=False))

    return term_hash
