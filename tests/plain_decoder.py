"""A plain, loop-based reader of the serving set layout, kept separate from the library's decoder."""

import base64
import struct


def members(data: bytes) -> list[int]:
    if data[0] == 0:
        n = data[1]
        return [struct.unpack_from("<I", data, 2 + 4 * i)[0] for i in range(n)]
    length, shift, pos = 0, 0, 1
    while True:
        b = data[pos]
        pos += 1
        length |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            break
    p = data[pos:]
    assert len(p) == length
    cookie = struct.unpack_from("<I", p, 0)[0]
    if cookie == 12346:
        n = struct.unpack_from("<I", p, 4)[0]
        runs, at = [False] * n, 8
    else:
        n = (cookie >> 16) + 1
        flags = p[4 : 4 + (n + 7) // 8]
        runs = [bool(flags[i // 8] >> (i % 8) & 1) for i in range(n)]
        at = 4 + (n + 7) // 8
    heads = [struct.unpack_from("<HH", p, at + 4 * i) for i in range(n)]
    at += 4 * n
    if cookie == 12346 or n >= 4:
        at += 4 * n
    out = []
    for i, (high, card_minus_one) in enumerate(heads):
        card = card_minus_one + 1
        if runs[i]:
            nr = struct.unpack_from("<H", p, at)[0]
            for j in range(nr):
                s, l = struct.unpack_from("<HH", p, at + 2 + 4 * j)
                out += [(high << 16) + s + k for k in range(l + 1)]
            at += 2 + 4 * nr
        elif card <= 4096:
            out += [(high << 16) + struct.unpack_from("<H", p, at + 2 * j)[0] for j in range(card)]
            at += 2 * card
        else:
            for w in range(1024):
                word = struct.unpack_from("<Q", p, at + 8 * w)[0]
                out += [(high << 16) + w * 64 + b for b in range(64) if word >> b & 1]
            at += 8192
    return out


def members_b64(text: str) -> list[int]:
    return members(base64.b64decode(text))
