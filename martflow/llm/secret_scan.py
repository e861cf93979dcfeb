"""Finding credentials in texts."""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import slices
from martflow.sources.tables import read_table

# Keywords in lower case, by the kind of secret they announce.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
# Patterns are tried only where a keyword begins.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "checked")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum62(body: str) -> str:
    """The six characters that end a checksummed token: its CRC-32 in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _tests(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """Where the pattern of ``kind`` ends if it fits at ``start``, and whether what it found counts as a secret."""
    if kind == "assign":
        found = ASSIGN.match(text, start)
        return found and (found.end(), len(found[2]) >= 12)
    if kind == "access":
        found = ACCESS.match(text, start)
        return found and (found.end(), found.end() - start >= 18)
    found = CHECKED.match(text, start)
    return found and (found.end(), checksum62(found[1]) == found[2])


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret of a text, in code points."""
    # Lower-casing bytes changes ASCII letters only, so positions stay.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    spans, free = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)], dict.fromkeys(KEYWORDS, 0)
    for start, kind in sorted((end + 1 - length, kind) for end, (kind, length) in automaton.iter(lowered)):
        if start >= free[kind] and (found := _tests(kind, text, start)):
            free[kind] = found[0]
            if found[1]:
                spans.append((start, found[0], kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every text: doc_id and ``secrets``, an array of kind, start and end (exclusive) by start.

    Kinds: ``assign``, a value of 12 or more characters given to a name such as
    password; ``access``, an access key id; ``hex``, 16 or more hexadecimal digits;
    ``checked``, a token whose last six characters are the right checksum of the
    rest.  One pass of an Aho-Corasick automaton finds the keywords, and the patterns
    run only there; long hexadecimal runs have no keyword and are searched as such.
    Null and empty texts have no secrets.  Other columns are ignored.
    """
    def scan(batches):
        automaton = keyword_automaton()
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows in slices(batch):
                found = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(text or "", automaton)]
                         for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, span)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    secrets = F.col("secrets")
    counts = [F.size(_of(secrets, kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(_of(secrets, "assign", "access", "hex")), 256).alias("base_sha256"),
        _listed(secrets).alias("spans"))
