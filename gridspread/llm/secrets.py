"""Secret scan: patterns first, then proof by decoding.

Assignments, access ids and long hex runs are found by pattern.  Encoded
candidates are reported only if their content has the structure of a secret:
a base64 or hex run that decodes to a private key whose nested lengths add up,
or a signed token whose header is JSON and names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from gridspread.llm.frames import derive

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
#: One character of base64, also URL-safe or with an escaped slash; five dashes end a key.
UNIT = r"(?:[A-Za-z0-9+/_]|\\+/|-(?!----))"
#: A line break, also an escaped one, with the indentation around it.
BREAK = r"[ \t]*+(?:\\+[nrt]|[\r\n])(?:\\+[nrt]|[ \t\r\n])*+"
#: First characters of an encoded key, at the start of a word or after an escape.
KEY_START = re.compile(
    r"[Mb36](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))(?:(?<=M)[A-I]|(?<=b)3BlbnNz|(?<=3)0|(?<=6)[fF]70656[eE])(?=%s{32})" % UNIT, re.DOTALL)
#: A long base64 or hex run with the lines that go on after it.
ENCODED = re.compile(rf"{UNIT}{{40,}}+(?:{BREAK}{UNIT}++)*+")
#: A sequence that starts with a version number, or the OpenSSH layout; spares decoding long runs of other data.
KEY_HEAD = re.compile(rb"0(?:[\x18-\x7f]|\x81.|\x82..|\x83.{3}|\x84.{4})\x02\x01[\0\1]|openssh-", re.DOTALL)
BETWEEN = re.compile(rf"{BREAK}|\\+(?=/)")
KINDS = ("assign", "access", "hex", "key", "signed")
SSH_MAGIC = b"openssh-key-v1\0"


def _decoded(run: str) -> bytes:
    run = run.replace("-", "+").replace("_", "/")[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the DER element at ``at``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at: at + n], "big"), at + n
    return (tag, at, at + size) if at + size <= end else None


def key_bytes(data: bytes) -> int:
    """Length of the private key that ``data`` starts with, else 0.

    Accepts a DER sequence of a small version number and at least one more
    element, all of whose lengths add up, and the OpenSSH private-key layout.
    """
    if data.startswith(SSH_MAGIC):
        at = len(SSH_MAGIC)
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        if at + 4 >= len(data):
            return 0
        keys, at = int.from_bytes(data[at: at + 4], "big"), at + 4
        for _ in range(keys + 1):  # the public keys, and all private ones in one
            if at >= len(data):
                break
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return min(at, len(data))
    outer = _element(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] < 24:
        return 0
    at, tags = outer[1], []
    while at < outer[2]:
        inner = _element(data, at, outer[2])
        if not inner:
            return 0
        if not tags and (inner[0] != 0x02 or inner[2] - inner[1] != 1 or data[inner[1]] > 1):
            return 0
        tags.append(inner[0])
        at = inner[2]
    return outer[2] if len(tags) > 1 and tags[1] in (0x02, 0x04, 0x30) else 0


def _end_of(run: str, units: int) -> int:
    """Offset in ``run`` after so many characters that belong to the code."""
    at = 0
    for gap in BETWEEN.finditer(run):
        if units <= gap.start() - at:
            break
        units -= gap.start() - at
        at = gap.end()
    return min(at + units, len(run))


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of encoded private keys and signed tokens."""
    found = []
    for m in SIGNED.finditer(text):
        try:
            header = json.loads(_decoded(m[1]))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and "alg" in header:
            found.append((m.start(), m.end(), "signed"))
    end = 0
    for m in KEY_START.finditer(text):
        start = m.start()
        hexed = text[start] in "36"
        head = BETWEEN.sub("", text[start: start + 64])[:24]
        if start < end or not hexed and not KEY_HEAD.match(_decoded(head)) or not (m := ENCODED.match(text, start)):
            continue
        run = BETWEEN.sub("", m[0])
        if hexed:
            run = re.match(r"(?:[0-9a-fA-F]{2})*", run)[0]
        if n := key_bytes(binascii.unhexlify(run) if hexed else _decoded(run)):
            end = start + _end_of(m[0], 2 * n if hexed else -(-n * 4 // 3))
            found.append((start, end, "key"))
    return found


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in code points, end exclusive,
    by start and then by kind as listed in ``KINDS``.  Null is an empty text."""
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += confirmed_spans(text)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(df: DataFrame, text: str = "text", name: str = "secrets",
                 keep: list[str] | None = None) -> DataFrame:
    """Adds a struct ``name`` whose array ``spans`` has kind, start and end of
    every secret of the row's whole text; no text gives an empty array."""
    def prepare():
        return lambda texts: [([(k, a, b) for a, b, k in secret_spans(t)],) for t in texts]

    return derive(df, [text], name, "spans array<struct<kind: string, start: bigint, end: bigint>>", prepare, keep)
