"""Find credentials in text, confirming encoded ones by their inner structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm import fingerprints as fp

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
PEM = re.compile(r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY)-----([^-]*+(?:-(?!----)[^-]*+)*+)-----END \1-----")
ESCAPED_BREAK = re.compile(r"\\+(?:[nrt]|u000[9AaDd])")
PEM_HEADER = re.compile(r"(?:Proc-Type|DEK-Info):\s*\S+|^[ \t]*(?!Proc-Type|DEK-Info)[A-Za-z][A-Za-z0-9-]*:[^\n]*", re.M)
PEM_BODY = re.compile(r"[A-Za-z0-9+/=\s]+")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: A DER sequence of up to 127 bytes or with a longer size, or an OpenSSH key.
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))(?:M[A-H]|MI[A-P]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/_-]{30,}={0,2}")
#: What begins with "-----BEGIN" when decoded, in one line or several.
ENCODED_PEM = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))LS0tLS1CRUdJTi[A-Za-z0-9+/_-]{18,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?:[2-7][0-9A-Fa-f]|8[12][0-9A-Fa-f]{2})[0-9A-Fa-f]{40,}")
KINDS = ("assign", "access", "hex", "pem", "signed", "key")
OPENSSH = b"openssh-key-v1\x00"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, value) of the DER elements that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            size, at = int.from_bytes(data[at:at + count], "big"), at + count
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """A DER private key (PKCS#1, PKCS#8 or EC, plain or encrypted) or an OpenSSH key container."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 8 < len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02 and len(inner[0][1]) == 1:  # a version comes first
        numbers = tags[1:9] == [0x02] * 8
        return numbers or tags[1:3] == [0x30, 0x04] and bool(der_items(inner[1][1])) or tags[1] == 0x04 and len(inner[1][1]) >= 20 if len(tags) > 1 else False
    return tags == [0x30, 0x04] and (der_items(inner[0][1]) or [(0, b"")])[0][0] == 0x06


def decoded(text: str) -> bytes:
    """Base64 in either alphabet, padded or not; empty if it is not valid."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_pem_key(label: str, body: str) -> bool:
    """Whether a private key, or an encrypted one, stands between PEM marks.

    Header lines may come first, and line breaks may be escaped as in JSON strings.
    """
    body = ESCAPED_BREAK.sub("\n", body).replace("\\", "")
    data = PEM_HEADER.sub("", body)
    encrypted = any("ENCRYPTED" in x for x in (label, *PEM_HEADER.findall(body)))
    return bool(PEM_BODY.fullmatch(data)) and (encrypted or is_private_key(decoded(data)))


def pem_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys in PEM form."""
    return [m.span() for m in PEM.finditer(text) if is_pem_key(m[1], m[2])]


def encoded_pem_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of base64 that holds private keys in PEM form, up to the end of the line where the last one ends."""
    found = []
    for m in ENCODED_PEM.finditer(text):
        places = [i for i, c in enumerate(m[0]) if not c.isspace() and c != "="]
        places = places[:len(places) - (len(places) % 4 == 1)]  # a single last character holds no byte
        if keys := pem_keys(decoded("".join(m[0][i] for i in places)).decode("latin-1")):
            last = places[(keys[-1][1] * 4 + 2) // 3 - 1]
            line_end = m[0].find("\n", last)
            found.append((m.start(), m.end() if line_end < 0 else m.start() + len(m[0][:line_end].rstrip())))
    return found


def is_signed_token(head: str, body: str) -> bool:
    """Whether the first two parts hold JSON objects and the first names a signing algorithm."""
    try:
        header, claims = json.loads(decoded(head)), json.loads(decoded(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str, long_runs: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by the order of KINDS.

    ``long_runs`` may be False for a text without 32 base64 characters in a row.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if "PRIVATE KEY-----" in text:
        found += [(start, end, "pem") for start, end in pem_keys(text)]
    if "eyJ" in text:
        found += [(m.start(), m.end(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    if long_runs:
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
        found += [(m.start(), m.end(), "key") for m in BASE64.finditer(text) if is_private_key(decoded(m[0]))]
        found += [(start, end, "key") for start, end in encoded_pem_keys(text)]
        found += [(m.start(), m.end(), "key") for m in HEX_KEY.finditer(text)
                  if is_private_key(bytes.fromhex(m[0][:len(m[0]) // 2 * 2]))]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redact(text: str, found: list[tuple[int, int, str]]) -> str:
    """The text with every found span, or run of overlapping ones, replaced by its first kind."""
    out, at = [], 0
    for start, end, kind in found:
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = "array<struct<start:int,end:int,kind:string>>"
BASE64_BYTES = np.zeros(256, bool)
BASE64_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")] = True


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The documents with ``secrets``, the (start, end, kind) of each finding, and ``redacted`` text.

    Plain patterns find assignments to password-like names, access key ids
    and long hexadecimal strings.  Encoded candidates are decoded and reported
    only if they are private keys whose nested lengths add up, or signed tokens
    whose header names an algorithm.  Null text has no findings and stays null.
    Columns of the input called secrets or redacted are replaced.
    """
    kept = docs.drop("secrets", "redacted")
    names = kept.columns
    text = next(c for c in names if c.lower() == "text")
    schema = kept.withColumn("secrets", F.expr(f"cast(null as {SPANS})")).withColumn("redacted", F.lit(None).cast("string")).schema
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            for lo, hi, data, offsets in fp.slices(column):
                texts = column.slice(lo, hi - lo).to_pylist()
                starts, ends, _ = fp.word_bounds(data, offsets, BASE64_BYTES)
                long_ = np.zeros(hi - lo, bool)
                long_[np.searchsorted(offsets, starts[ends - starts >= 32], "right") - 1] = True
                found = [find_secrets(t, has) if t else [] for t, has in zip(texts, long_.tolist())]
                clean = [redact(t, f) if f else t for t, f in zip(texts, found)]
                part = batch.slice(lo, hi - lo)
                secrets = pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found], spans)
                yield pa.RecordBatch.from_arrays([*part.columns, secrets, pa.array(clean, pa.string())], names=[*names, "secrets", "redacted"])

    return kept.mapInArrow(run, schema)


def span_text(*kinds: str):
    """kind:start:end of the findings of these kinds (all, if none is named), joined by commas."""
    chosen = F.filter("secrets", lambda s: s["kind"].isin(*kinds)) if kinds else F.col("secrets")
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
