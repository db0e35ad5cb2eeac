"""Secrets in texts: pattern matches, and candidates confirmed by their decoded structure.

Three patterns find assigned secrets, cloud access keys and long hex strings. Beyond them, long
runs of base64 or hex characters are decoded and reported only if the bytes parse as a key:
nested DER lengths that add up exactly, the length-prefixed fields of an SSH key, or a signed
token whose header names its algorithm. Random-looking text does not pass these parsers, so no
entropy threshold is needed.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import sliced
from civicflow.session import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: base64url has no slash, so a token can follow one in a web address; the n of a backslash-n is no part of a run
SIGNED = re.compile(r"(?:(?<=\\[nrt])|(?<![A-Za-z0-9_-]))eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){2}")
ENCODED = re.compile(r"(?:(?<=\\[nrt])|(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt]))[A-Za-z0-9+/_-]{24,}={0,2}")
#: line breaks in a key may be escaped, as in JSON files
BREAK = re.compile(r"\\+[nrt]|\s+")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[nrt])++)-----END \1-----")

#: kinds in the order in which spans with the same start are listed
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "pem_key", "der_key", "ssh_key", "signed_token")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the DER values that fill data[start:end] exactly, or None."""
    items = []
    while start < end:
        if end - start < 2:
            return None
        tag, length, body = data[start], data[start + 1], start + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or body + size > end:
                return None
            length = int.from_bytes(data[body:body + size], "big")
            body += size
        if body + length > end:
            return None
        items.append((tag, body, body + length))
        start = body + length
    return items


def is_der_key(data: bytes) -> bool:
    """One DER sequence of at least two values, one of them an integer, bit or octet string of 16
    bytes or more; every nested sequence adds up."""
    outer = der_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    queue, material, values = [outer[0]], False, 0
    while queue:
        tag, start, end = queue.pop()
        if tag in (0x30, 0x31):
            inner = der_items(data, start, end)
            if inner is None:
                return False
            queue += inner
            values += len(inner)
        elif tag in (0x02, 0x03, 0x04) and end - start >= 16:
            material = True
    return material and values >= 2


def is_ssh_key(data: bytes) -> bool:
    """A private-key container, or length-prefixed fields of which the first names a key type."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def decoded(text: str) -> bytes | None:
    """The bytes of base64 text in either alphabet, with or without padding."""
    bare = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot is a header that names its algorithm."""
    head = decoded(text.split(".")[0])
    try:
        header = json.loads(head) if head else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def confirmed_kind(text: str) -> str | None:
    """What a run of encoded characters turns out to be, or None."""
    readings = [decoded(text)]
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text):
        readings.append(bytes.fromhex(text))
    for data in filter(None, readings):
        if is_der_key(data):
            return "der_key"
        if is_ssh_key(data):
            return "ssh_key"
    return None


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN " in text:
        for m in PEM.finditer(text):
            data = decoded(BREAK.sub("", m[2]))
            if data and (is_der_key(data) or is_ssh_key(data)):
                spans.append(("pem_key", *m.span()))
    tokens = [m.span() for m in SIGNED.finditer(text) if is_signed_token(m[0])] if "eyJ" in text else []
    spans += [("signed_token", *span) for span in tokens]
    for m in ENCODED.finditer(text):
        kind = confirmed_kind(m[0])
        if kind and not any(start <= m.start() < end for start, end in tokens):
            spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t or "")]
                 for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.list_(SPAN))], names=["doc_id", "secrets"])


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and secrets (kind, start, end in code points, end exclusive), one row per row.

    Null and empty texts have no secrets; repeated rows are scanned each; other columns are not read.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def _of_kind(kind: str):
    return F.filter("secrets", lambda s: s["kind"] == kind)


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all ``documents``: a count for each base kind, a digest of the base spans and
    the list of all spans."""
    found = secret_spans(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
