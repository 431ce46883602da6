"""Secrets in texts: by pattern, and by decoding what looks like an encoded key.

Assignments such as ``password=...``, access key ids and long hexadecimal
strings are reported by their pattern.  Private keys and signed tokens are
reported only after their structure is confirmed: base64 and hexadecimal
candidates are decoded, and every nested length of a key, or the header of a
token, has to hold.  Random letters and digits don't pass.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import read_documents
from orbitkit.session import ship_package

#: Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")

#: Base64 text, also over several lines and with line ends written as \n.  Keys and tokens have at least so many letters.
BASE64 = re.compile(r"(?:(?<=\\)n|(?<![A-Za-z0-9+/]))([A-Za-z0-9+/]{40,}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]+)*)")
LINE_END = re.compile(r"\r?\n|(?:\\r)?\\n")
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){30,}")
FILLING = re.compile("={0,2}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"

SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the DER element at ``at``; None if its length isn't written as DER asks or passes ``end``."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        digits = size - 0x80
        if not 1 <= digits <= 4 or start + digits > end:
            return None
        size = int.from_bytes(data[start : start + digits], "big")
        start += digits
        if size < 0x80 or size >> 8 * (digits - 1) == 0:
            return None
    return (tag, start, start + size) if start + size <= end else None


def members(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The DER elements that fill ``at`` to ``end`` exactly, or None."""
    found = []
    while at < end:
        part = element(data, at, end)
        if part is None:
            return None
        found.append(part)
        at = part[2]
    return found


def der_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with: PKCS#1, PKCS#8 (also encrypted), DSA or SEC1; 0 if none."""
    outer = element(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE:
        return 0
    parts = members(data, *outer[1:])
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]

    def algorithm(k: int) -> bool:
        inner = members(data, *parts[k][1:])
        return bool(inner) and inner[0][0] == OBJECT_ID

    version = int.from_bytes(data[parts[0][1] : parts[0][2]], "big") if tags[0] == INTEGER else -1
    numbers = tags == [INTEGER] * len(tags) and version == 0 and len(tags) in (6, 9)
    wrapped = tags[:3] == [INTEGER, SEQUENCE, OCTETS] and version in (0, 1) and algorithm(1)
    curve = tags[:2] == [INTEGER, OCTETS] and version == 1 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    encrypted = tags == [SEQUENCE, OCTETS] and algorithm(0)
    return outer[2] if numbers or wrapped or curve or encrypted else 0


def openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with; 0 if none."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)

    def number() -> int:
        return int.from_bytes(data[at : at + 4], "big") if at + 4 <= len(data) else len(data)

    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number()
    keys = number()
    at += 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):  # the public keys, then all private ones in one block
        at += 4 + number()
    return at if at <= len(data) else 0


def key_size(data: bytes) -> int:
    return der_key_size(data) or openssh_key_size(data)


def decoded(digits: str) -> bytes:
    """Bytes of base64 text, with or without the signs that fill up its last four; a single letter left over is ignored."""
    return binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + "==")


def base64_keys(text: str) -> Iterator[tuple[int, int]]:
    for found in BASE64.finditer(text):
        size = key_size(decoded(LINE_END.sub("", found.group(1))))
        if size:
            left, end = (size * 8 + 5) // 6, found.start(1)
            while left:
                gap = LINE_END.match(text, end)
                end, left = (gap.end(), left) if gap else (end + 1, left - 1)
            yield found.start(1), FILLING.match(text, end).end()


def hex_keys(text: str) -> Iterator[tuple[int, int]]:
    for found in HEX_BYTES.finditer(text):
        size = key_size(bytes.fromhex(found.group()))
        if size:
            yield found.start(), found.start() + 2 * size


def json_object(part: str) -> dict | None:
    """The JSON object that a part of a token encodes, or None."""
    try:
        value = json.loads(decoded(part.replace("-", "+").replace("_", "/")))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    for found in TOKEN.finditer(text):
        header = json_object(found.group(1))
        if header is not None and isinstance(header.get("alg"), str) and json_object(found.group(2)) is not None:
            yield found.span()


def secrets(text: str) -> list[dict]:
    """Spans of all secrets in a text, by start and kind; ends are exclusive."""
    spans = {
        "assign": [m.span() for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= LEAST_VALUE],
        "access": [m.span() for m in ACCESS_KEY.finditer(text)],
        "hex": [m.span() for m in HEXADECIMAL.finditer(text)],
        "private_key": [*base64_keys(text), *hex_keys(text)],
        "signed_token": signed_tokens(text),
    }
    found = [(start, KINDS.index(kind), end) for kind, places in spans.items() for start, end in places]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """Spans (kind, start, end) of all secrets in a text, in characters; a null or empty text has none."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([secrets(t.as_py() or "") for t in texts], pa.list_(SPAN))

    return F.arrow_udf(scan, SPANS_TYPE).asNondeterministic()(text)


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of those found by pattern, a digest of these, and all spans.

    Texts are searched whole.  Repeated rows give repeated results.
    """
    ship_package(spark)
    found = read_documents(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("found"))
    by_pattern = KINDS[:3]
    return found.select(
        "doc_id",
        *[F.size(of_kinds(F.col("found"), [kind])).cast("long").alias(f"n_{kind}") for kind in by_pattern],
        F.sha2(joined(of_kinds(F.col("found"), by_pattern)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
