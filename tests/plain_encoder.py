"""A plain writer of both set layouts, kept separate from the library's encoders, and ids of decoded words."""

import struct
from itertools import groupby


def payload_of(ids) -> bytes:
    """Portable Roaring payload without run containers."""
    groups = [(high, [i & 0xFFFF for i in g]) for high, g in groupby(sorted(map(int, ids)), lambda i: i >> 16)]
    bodies = []
    for _, lows in groups:
        if len(lows) <= 4096:
            bodies.append(struct.pack(f"<{len(lows)}H", *lows))
        else:
            bodies.append(sum(1 << low for low in lows).to_bytes(8192, "little"))
    out = struct.pack("<II", 12346, len(groups)) + b"".join(struct.pack("<HH", h, len(lows) - 1) for h, lows in groups)
    at = len(out) + 4 * len(groups)
    for body in bodies:
        out += struct.pack("<I", at)
        at += len(body)
    return out + b"".join(bodies)


def encoded(ids) -> bytes:
    """Serving layout."""
    ids = sorted(map(int, ids))
    if len(ids) <= 32:
        return struct.pack(f"<BB{len(ids)}I", 0, len(ids), *ids)
    payload = payload_of(ids)
    length, n = b"", len(payload)
    while n > 127:
        length += bytes([n & 127 | 128])
        n >>= 7
    return b"\x01" + length + bytes([n]) + payload


def ids_of(pieces) -> list[int]:
    """Member ids of set-table rows that come in pieces."""
    return [
        word * 64 + i for words, bits in pieces for word, b in zip(words.tolist(), bits.tolist()) for i in range(64) if b >> i & 1
    ]
