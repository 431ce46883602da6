"""Secret scans.  All keys, tokens and passwords here are made up for the tests and open nothing."""

from __future__ import annotations

import base64
import json
import random
import textwrap

from orbitkit.llm.secret_scan import document_secrets, secrets

RNG = random.Random(12)


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body).to_bytes((len(body).bit_length() + 7) // 8 or 1, "big")
    return bytes([tag]) + (size if len(body) < 128 else bytes([0x80 + len(size)]) + size) + body


def number(size: int) -> bytes:
    return der(2, b"\x01" + RNG.randbytes(size - 1))


RSA = der(0x30, der(2, b"\0"), *[number(s) for s in (128, 3, 128, 64, 64, 64, 64, 64)])
ALGORITHM = der(0x30, der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01"), der(5))
WRAPPED = der(0x30, der(2, b"\0"), ALGORITHM, der(4, RSA))
CURVE = der(0x30, der(2, b"\x01"), der(4, RNG.randbytes(32)), der(0xA0, der(6, b"\x2a\x86\x48")))
PUBLIC = der(0x30, ALGORITHM, der(3, b"\0", RNG.randbytes(140)))


def field(body: bytes) -> bytes:
    return len(body).to_bytes(4, "big") + body


OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(RNG.randbytes(51)) + field(RNG.randbytes(136))


def kinds(text: str) -> list[tuple[str, str]]:
    return [(s["kind"], text[s["start"] : s["end"]]) for s in secrets(text)]


def test_patterns():
    text = "é😀 password: hunter22, API_Key='a.b/c+d=' tokens=longer token = 'short' AKIA" + "Z9" * 8 + " " + "0a" * 12 + " " + "0b" * 11
    assert kinds(text) == [("assign", "password: hunter22"), ("assign", "API_Key='a.b/c+d="), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]
    # The long s and the Kelvin sign are no letters of these words; a value that is too short still takes its text.
    assert kinds("paſſword=abcdefg toKen=abcdefg token='token:abcdefg") == []


def test_keys_in_every_encoding():
    for key in (RSA, WRAPPED, CURVE, OPENSSH):
        plain = base64.b64encode(key).decode()
        lines = "\n".join(textwrap.wrap(plain, 64))
        for written in (plain, lines, lines.replace("\n", "\r\n")):
            assert kinds(f"-----BEGIN KEY-----\n{written}\n-----END KEY-----") == [("private_key", written)]
        escaped = lines.replace("\n", "\\n")
        assert kinds(f'"-----BEGIN KEY-----\\n{escaped}\\n-----END KEY-----\\n"') == [("private_key", escaped)]
        assert ("private_key", key.hex().upper()) in kinds(f"<{key.hex().upper()}>")


def test_unconfirmed_structures():
    cut, longer = RSA[:-1], RSA[:3] + b"\xff" + RSA[4:]
    for data in (PUBLIC, cut, longer, RNG.randbytes(400), OPENSSH[:-1], b"\x30\x80" + bytes(60)):
        assert kinds(base64.b64encode(data).decode()) == []


def part(value: object) -> str:
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def test_signed_tokens():
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'é?>'})}.c2lnbmF0dXJl"
    assert kinds(f"Bearer {token}, and so on") == [("signed_token", token)]
    for other in (f"{part({'typ': 'JWT'})}.{part({})}.x", f"{part(['alg'])}.{part({})}.x", "www.example.com", "abcdefgh.ijkl.mnop"):
        assert kinds(other) == []


def test_documents(spark, scratch):
    long_text = "word " * 200_000 + "secret=abcdef"
    rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (4, "A" * 500_000), (5, "f" * 30 + " token=" + "f" * 30)]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(document_secrets(spark, scratch).collect())
    assert [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans) for r in found] == [
        (1, 0, 0, 0, ""), (2, 0, 0, 0, ""), (3, 1, 0, 0, "assign:1000000:1000013"), (3, 1, 0, 0, "assign:1000000:1000013"), (4, 0, 0, 0, ""),
        (5, 1, 0, 2, "hex:0:30,assign:31:67,hex:37:67"),
    ]
