"""Secrets in text: assignments, key ids and long hex values by pattern, keys and tokens by structure.

A run of base64 or hex digits is reported as a private key or a signed token
only if it decodes to one: the lengths of its nested fields must add up, and its
algorithm or version must be where the format has it.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds found by pattern: the pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*PATTERNS, "private-key", "signed-token")

# Key encodings start with the byte of a sequence or of OpenSSH's mark. Their lines may be broken, also by a backslash and n, as in quoted strings.
_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[fF])(?:[0-9A-Fa-f]{2}){31,}")
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))[Mb][A-Za-z0-9+/_-]{39,}(?:(?:\r?\n|\\n)[A-Za-z0-9+/]+)*={0,2}")
_LINE = re.compile(r"(?:\r?\n|\\n)?([A-Za-z0-9+/_-]+)")
# The header is a JSON object, so it starts with a brace.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[yw][A-Za-z0-9_-]{6,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")

_INTEGER, _OCTETS, _NAME, _SEQUENCE = 2, 4, 6, 48
_OPENSSH = b"openssh-key-v1\0"


def decoded64(text: str) -> bytes:
    """Bytes of base64 digits in either alphabet, without padding; a last digit that adds no byte is left out."""
    text = text.replace("-", "+").replace("_", "/")
    text = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER fields that fill the data exactly; None if their lengths don't."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            more = size - 128
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more]), at + more
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that the data starts with, 0 if its lengths don't fit."""
    at, left = len(_OPENSSH), 3  # cipher, key derivation and its options; then a count, public keys and the private part
    counted = False
    while left or not counted:
        if at + 4 > len(data):
            return 0
        size, at = int.from_bytes(data[at : at + 4]), at + 4
        if left:
            at, left = at + size, left - 1
        elif size:
            counted, left = True, size + 1
        else:
            return 0
    return at if at <= len(data) else 0


def key_size(data: bytes) -> int:
    """Bytes of the private key that the data starts with, in PKCS #1, PKCS #8, SEC 1 or OpenSSH form; 0 without one."""
    if data.startswith(_OPENSSH):
        return openssh_size(data)
    more = max(data[1] - 128, 0) if data[:1] == b"\x30" and len(data) > 1 else 5
    size = 2 + more + (int.from_bytes(data[2 : 2 + more]) if more else data[1]) if more < 5 else len(data) + 1
    inner = fields(data[2 + more : size]) if size <= len(data) else None
    if not inner or inner[0][0] != _INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return 0
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [_SEQUENCE, _OCTETS]:  # PKCS #8: the algorithm's name, then the key
        known = (fields(inner[1][1]) or [(0, b"")])[0][0] == _NAME
    elif len(tags) >= 9:  # PKCS #1: modulus, exponents, primes and coefficient
        known = set(tags[:9]) == {_INTEGER}
    else:  # SEC 1: the key, then its curve
        known = tags[1:2] == [_OCTETS] and len(tags) > 2 and set(tags[2:]) <= {0xA0, 0xA1}
    return size if known else 0


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the two parts are the JSON objects of a signed web token, the first with its algorithm."""
    parts = []
    for text in (header, payload):
        try:
            parts.append(json.loads(decoded64(text)))
        except (ValueError, RecursionError):
            return False
    return all(isinstance(part, dict) for part in parts) and isinstance(parts[0].get("alg"), str)


def end_of_digits(text: str, digits: int) -> int:
    """Where the first so many base64 digits of a text end, padding included; line breaks don't count."""
    for line in _LINE.finditer(text):
        if digits <= len(line[1]):
            end = line.start(1) + digits
            return end + len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))
        digits -= len(line[1])
    return len(text)


def key_spans(text: str) -> Iterator[tuple[int, int]]:
    for found in _BASE64.finditer(text):
        # The next line of text may look like one more line of the key, so the key's own size decides.
        size = key_size(decoded64("".join(line[1] for line in _LINE.finditer(found[0]))))
        if size:
            yield found.start(), found.start() + end_of_digits(found[0], -(-size * 4 // 3))
    for found in _HEX.finditer(text):
        size = key_size(bytes.fromhex(found[0]))
        if size:
            yield found.start(), found.start() + 2 * size


def spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in the text, by start, then in the order of KINDS."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(kind, *match.span()) for match in pattern.finditer(text) if len(match[group]) >= least]
    found += [("private-key", *span) for span in key_spans(text)]
    found += [("signed-token", *match.span()) for match in _SIGNED.finditer(text) if is_signed_token(match[1], match[2])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets() -> Callable[[Column], Column]:
    """A column function from text to its secrets, each with kind, start and end in characters.

    Spans of different kinds may overlap; spans of one kind don't. A null or empty text has none.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def run(text: pa.Array) -> pa.Array:
        found = [spans(value.as_py() or "") for value in text]
        rows = [[dict(zip(("kind", "start", "end"), span)) for span in some] for some in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return run
