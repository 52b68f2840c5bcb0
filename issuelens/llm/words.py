"""Words of UTF-8 text as bytes, split and lower-cased without decoding."""

from __future__ import annotations


def splitter(digits: bool):
    """A function from a text's bytes to its words: the longest runs of ASCII
    letters, characters beyond ASCII and, with ``digits``, digits. Only A to Z
    are lower-cased."""
    keep = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100), *(range(0x30, 0x3A) if digits else ())}
    table = bytes(c if c in keep else 0x20 for c in range(256)).lower()

    def split(body: bytes | None) -> list[bytes]:
        return (body or b"").translate(table).split()

    return split
