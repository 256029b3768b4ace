"""MD5 digests of many short texts at once, with numpy; ``hashlib`` takes them one by one."""

from __future__ import annotations

import math

import numpy as np

#: Texts worked on together, so that their state stays in a core's cache.
CHUNK = 1 << 15

_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_WORD = ((1, 0), (5, 1), (3, 5), (7, 0))  # step i of a round reads word (factor * i + first) % 16
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_number = lambda value: np.array(value % 2**32, np.uint32)
_SHIFTS = [(_number(s), _number(32 - s)) for s in (_TURNS[i // 16][i % 4] for i in range(64))]


def text_words(texts: list[bytes]) -> np.ndarray:
    """Texts of one length as columns of little-endian 32-bit words, the last one filled with zeros."""
    length = len(texts[0])
    held = np.zeros((len(texts), -(-length // 4) * 4), np.uint8)
    held[:, :length] = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), length)
    return np.ascontiguousarray(held.view("<u4").T)


def md5_leads(words: np.ndarray, length: int, suffix: bytes) -> np.ndarray:
    """The first 8 hex digits, as a number, of the MD5 digest of each text followed by ``suffix``.

    ``words`` are the texts as ``text_words`` gives them, ``length`` is their length in bytes.
    """
    size = length + len(suffix)
    rest = bytearray(((size + 8) // 64 + 1) * 64)
    rest[length : size + 1] = suffix + b"\x80"
    rest[-8:] = (8 * size).to_bytes(8, "little")
    fixed = [int(w) for w in np.frombuffer(rest, "<u4")]
    out = np.empty(words.shape[1], np.uint32)
    for at in range(0, len(out), CHUNK):
        own = words[:, at : at + CHUNK]
        message = [own[k] + _number(w) if k < len(own) else w for k, w in enumerate(fixed)]
        out[at : at + CHUNK] = _digest_starts(message, own.shape[1])
    return out.byteswap()


def _digest_starts(message: list[np.ndarray | int], rows: int) -> np.ndarray:
    """The first word of each digest; a message word is an array, or one number for all rows."""
    state = [np.full(rows, value, np.uint32) for value in _START]
    mixed = np.empty(rows, np.uint32)
    for first in range(0, len(message), 16):
        last = first + 16 == len(message)
        a, b, c, d = (part.copy() for part in state)
        for i in range(61 if last else 64):  # the last three steps don't touch the first word
            if i < 16:
                np.bitwise_xor(c, d, out=mixed)
                np.bitwise_and(mixed, b, out=mixed)
                np.bitwise_xor(mixed, d, out=mixed)
            elif i < 32:
                np.bitwise_xor(b, c, out=mixed)
                np.bitwise_and(mixed, d, out=mixed)
                np.bitwise_xor(mixed, c, out=mixed)
            elif i < 48:
                np.bitwise_xor(b, c, out=mixed)
                np.bitwise_xor(mixed, d, out=mixed)
            else:
                np.invert(d, out=mixed)
                np.bitwise_or(mixed, b, out=mixed)
                np.bitwise_xor(mixed, c, out=mixed)
            np.add(a, mixed, out=a)
            factor, start = _WORD[i // 16]
            word = message[first + (factor * i + start) % 16]
            if isinstance(word, int):
                np.add(a, _number(word + _SINES[i]), out=a)
            else:
                np.add(a, word, out=a)
                np.add(a, _number(_SINES[i]), out=a)
            left, right = _SHIFTS[i]
            np.right_shift(a, right, out=mixed)
            np.left_shift(a, left, out=a)
            np.bitwise_or(a, mixed, out=a)
            np.add(a, b, out=a)
            a, b, c, d = d, a, b, c
        if last:
            return state[0] + b
        state = [old + new for old, new in zip(state, (a, b, c, d))]
    raise ValueError("a message has at least one block")
