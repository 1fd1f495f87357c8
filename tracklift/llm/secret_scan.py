"""Secrets in texts: credential patterns, and key material confirmed by its structure.

Long base64 and hex runs are common and mostly harmless, so a run is reported as key
material only if it decodes and the bytes parse: a private key whose nested DER lengths
add up, an OpenSSH key whose length-prefixed fields follow its magic string, or a signed
token whose header is JSON that names an algorithm. A key file that was encoded once more, as
configuration stores do, is decoded twice.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklift.llm.words import text_slices

Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
# Inside JSON and source strings, line breaks are written as escapes, and slashes may be.
_BREAK = r"(?:\\+[nrt]|\\+(?=[/\s])|\s)"
_ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}?)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/\s])++)-----END \1PRIVATE KEY-----")
_BASE64_RUN = re.compile(r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")

# How the opening of a key file looks in base64, by the bytes before it modulo 3, and in hex.
_OPENING = b"-----BEGIN"
_LEAD = [base64.b64encode(b"\0" * k + b"-")[:-(-8 * k // 6)].decode() for k in range(3)]
_OPENINGS = [base64.b64encode(b"\0" * k + _OPENING)[-(-8 * k // 6):(k + len(_OPENING)) * 8 // 6].decode() for k in range(3)]
_WRAPPED = re.compile("|".join("(" + f"{_BREAK}*+".join(f"[{c}{c.upper()}]" if o == _OPENING.hex() else c for c in o) + ")"
                               for o in [*_OPENINGS, _OPENING.hex()]))

# Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "key", "signed_token")


def base_spans(text: str) -> list[Span]:
    """Spans of the credential patterns, leftmost and non-overlapping for each kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _der_value(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at`` if its length is well-formed and fits."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > end:
            return None
        length = int.from_bytes(data[start:start + size], "big")
        start += size
    return (tag, start, start + length) if start + length <= end else None


def _der_values(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The DER values that fill ``data`` from ``at`` to ``end``; none if they do not fit."""
    values = []
    while at < end:
        value = _der_value(data, at, end)
        if not value:
            return []
        values.append(value)
        at = value[2]
    return values


def is_der_private_key(data: bytes) -> bool:
    """A sequence that fills ``data``, nests exactly, and is laid out as a plain or encrypted key."""
    outer = _der_value(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    values = _der_values(data, outer[1], outer[2])
    tags = [v[0] for v in values]
    if tags == [0x30, 4]:
        # An encrypted key follows the name of its cipher and the cipher's parameters. In a
        # digest, which looks alike, the parameters are empty.
        return [v[0] for v in _der_values(data, values[0][1], values[0][2])] == [6, 0x30]
    if tags[:1] != [2] or values[0][2] - values[0][1] != 1 or data[values[0][1]] > 1:
        return False
    # The version is followed by eight or more integers (RSA), an algorithm and a key
    # (PKCS 8), or the key itself (elliptic curves).
    return tags[1:2] == [4] or tags[1:3] == [0x30, 4] or (len(tags) >= 6 and set(tags[:6]) == {2})


def is_openssh_key(data: bytes) -> bool:
    """The magic string, then cipher, key-derivation name and options as counted fields."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        at += 4 + size
    return int.from_bytes(data[at:at + 4], "big") >= 1


def _decoded(run: str) -> bytes:
    run = run.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _is_key(data: bytes) -> bool:
    return is_der_private_key(data) or is_openssh_key(data)


def _key_over_lines(text: str, start: int) -> int:
    """Where the DER key ends that starts at ``start`` and goes on over line breaks, or -1.

    Its first bytes say how long it is, so words on the lines after it do no harm.
    """
    head = _decoded(text[start:start + 8])
    if len(head) < 6 or head[0] != 0x30 or not 0x81 <= head[1] <= 0x84:
        return -1
    width = head[1] & 0x7F
    size = 2 + width + int.from_bytes(head[2:2 + width], "big")
    letters = -(-size * 4 // 3)
    if letters > len(text) - start:
        return -1
    found = re.compile(rf"[A-Za-z0-9+/_-](?:{_BREAK}*+[A-Za-z0-9+/_-]){{{letters - 1}}}={{0,2}}").match(text, start)
    return found.end() if found and _is_key(_decoded(re.sub(_BREAK, "", found[0]))) else -1


def _wrapped_keys(text: str) -> Iterator[Span]:
    """Key files in armour that were encoded once more in base64 or hex, also over several lines.

    Each is read up to where the next one opens, so the work stays in proportion to the text.
    """
    openings = list(_WRAPPED.finditer(text))
    for found, stop in zip(openings, [m.start() for m in openings[1:]] + [len(text)]):
        shift = found.lastindex - 1
        is_hex = shift == 3
        letter = "[0-9A-Fa-f]" if is_hex else "[A-Za-z0-9+/_-]"
        run = re.compile(rf"(?:{letter}|{_BREAK})++").match(text, found.start(), stop)
        letters = re.sub(_BREAK, "", run[0])
        if is_hex:
            lead, file = "", bytes.fromhex(letters[:len(letters) // 2 * 2])
        else:
            lead = _LEAD[shift]
            letters = letters[:len(letters) - ((len(lead) + len(letters)) % 4 == 1)]
            file = _decoded(lead + letters)
        armour = _ARMOUR.match(file.decode("latin-1"), 0 if is_hex else shift)
        if armour and _is_key(_decoded(re.sub(_BREAK, "", armour[2]))):
            used = 2 * armour.end() if is_hex else -(-8 * armour.end() // 6) - len(lead)
            yield "key", found.start(), re.compile(rf"{letter}(?:{_BREAK}*+{letter}){{{used - 1}}}").match(text, found.start()).end()


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token decodes to JSON that names an algorithm."""
    try:
        fields = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def confirmed_spans(text: str) -> list[Span]:
    """Key material and signed tokens whose decoded structure holds up."""
    found = []
    if "-----BEGIN" in text:
        found += [("key", *m.span()) for m in _ARMOUR.finditer(text) if _is_key(_decoded(re.sub(_BREAK, "", m[2])))]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
    for m in _BASE64_RUN.finditer(text):
        if m[0].startswith(("M", "b3BlbnNzaC")):    # 0x30 encodes as M
            end = m.end() if _is_key(_decoded(m[0])) else _key_over_lines(text, m.start())
            if end > 0:
                found.append(("key", m.start(), end))
    found += [("key", *m.span()) for m in _HEX_RUN.finditer(text) if m[0].startswith("30") and _is_key(bytes.fromhex(m[0]))]
    if any(dashes in text for dashes in ("LS0t", "tLS0", "0tLS", "2d2d", "2D2D")):
        found += _wrapped_keys(text)
    kept, reach = [], -1
    for span in sorted(found, key=lambda s: (s[1], -s[2])):     # a key in armour is reported once
        if span[2] > reach:
            kept.append(span)
            reach = span[2]
    return kept


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by start, then kind; code points, end exclusive."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts by pattern, all spans, and a digest of the pattern spans.

    A null text counts as empty and has no spans (an empty string). Repeated rows each
    give a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                base = base_spans(text or "")
                more = confirmed_spans(text or "")
                kinds = [s[0] for s in base]
                rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(describe(base).encode()).hexdigest(),
                             describe(base + more), len(more)))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.record_batch([part.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, "
                             "spans string, n_confirmed long")
            .withColumnRenamed("id", id_col))
