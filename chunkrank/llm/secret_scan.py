"""Secret scans: credentials in texts, told from copied examples by who uses them.

A value that many owners have in their texts is an example out of some manual.
One that a few owners have to themselves may be live.  Plain patterns find
assignments, access keys and long hexadecimal strings, whoever has them.  Private
key blocks, passwords in addresses and long strings that look random are reported
only where few owners have them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import cut_lineage, map_batches, texts

KINDS = ["assign", "access", "hex", "key", "address", "mixed"]
HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\:,]|-(?!-))+")
ADDRESS = re.compile(r"://[^\s:/@?#\"'<>]{1,256}:([^\s/@\"'<>]{1,256})@")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
PART = re.compile(r"[A-Za-z0-9_-]{16,}")
LONG_BYTES = re.compile(rb"[A-Za-z0-9+/_-]{16,}|://[^\s:/@]+:")
#: Letter pairs that make up about 85 percent of those in words of European languages, and 22 percent of random ones.
PAIRS = set("ab ac ad ag ai al am an ap ar as at au av ay be bl br ca ce ch ci ck cl co cr ct cu da de di do du ea ec ed ee ei el em en ep "
            "er es et ev ex fe ff fi fo ge gh ha he hi ho ht ia ic id ie if ig il im in io ir is it iv ke la ld le li ll lo ly ma me mi mm "
            "mo mp na nc nd ne ng ni no ns nt ol om on oo op or os ot ou ow pa pe pl po pr qu ra rd re ri ro rs rt sc se sh si so sp ss st "
            "su ta te th ti to tr ts tt tu ul um un up ur us ut va ve vi wa we wh wi".split())
#: Logarithms of how much likelier a pair is in words than in a random string.
COMMON, RARE, LETTER_AND_DIGIT = 1.35, -1.65, -1.5
#: Strings shorter than this need clearer signs: letters of both cases, digits, and this much less likely pairs for each character.
LONG, SHORT_MARGIN = 24, 0.6


def looks_random(value: str) -> bool:
    """Whether a string of any length has letters, varied characters, and pairs of them that are likelier by chance than in words."""
    same = sum(n * (n - 1) for n in Counter(value).values()) / (len(value) * (len(value) - 1))  # how often two characters agree
    if same > 1 / 8 or not any(map(str.isalpha, value)):
        return False
    small, wordlike = value.lower(), 0.0
    for a, b in zip(small, small[1:]):
        if a.isalpha() and b.isalpha():
            wordlike += COMMON if a + b in PAIRS else RARE
        elif a.isalpha() and b.isdigit() or a.isdigit() and b.isalpha():
            wordlike += LETTER_AND_DIGIT
    if len(value) >= LONG:
        return wordlike < 0
    return wordlike < -SHORT_MARGIN * len(value) and value not in (small, value.upper()) and any(map(str.isdigit, value))


def random_strings(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and value of strings that look random; those of several parts as a whole, or else the parts that do."""
    for found in MIXED.finditer(text):
        if looks_random(found[0]):
            yield found.start(), found.end(), found[0]
        elif "/" in found[0] or "+" in found[0]:
            for part in PART.finditer(text, *found.span()):
                if looks_random(part[0]):
                    yield part.start(), part.end(), part[0]


def secret_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """Kind, start, end (in code points) and a hash of the value for each candidate."""
    small = text.lower()
    hinted = any(h in small for h in HINTS)
    if not hinted and not LONG_BYTES.search(text):
        return []
    text = text.decode()
    found = [(0, *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if hinted else []
    found += [(kind, *m.span(), m[0]) for kind, pattern in ((1, ACCESS), (2, HEX), (3, KEY)) for m in pattern.finditer(text)]
    found += [(4, *m.span(1), m[1]) for m in ADDRESS.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in covered], list(accumulate((end for _, end in covered), max))
    for start, end, value in random_strings(text):
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:
            found.append((5, start, end, value))
    return [(kind, start, end, int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True))
            for kind, start, end, value in found]


def secrets(docs: DataFrame, owner: str = "source", repository: str = "source", example_owners: int = 3) -> DataFrame:
    """One row per row of ``docs`` with its secrets.

    ``owner`` and ``repository`` name the columns that say whose text it is.  A
    value found with ``example_owners`` owners or in as many repositories is an
    example.  Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and
    ``n_hex``, ``base_sha256`` of the spans of these three kinds, ``spans`` with
    those of the other kinds that are no examples, and ``n_live``, how many spans are no
    examples.  Spans read ``kind:start:end`` and are joined by commas.  Null and
    empty texts have none.  Null owners count as one.  Repeated rows are reported
    each; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "value"), s)) for s in secret_spans(t or b"")] for t in texts(batch)]
            kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(spans, kind)],
                                             ["row_key", "doc_id", "owner", "repository", "found"])

    rows = docs.select(F.xxhash64("doc_id", "text", owner, repository).alias("row_key"), F.col("doc_id").cast("long"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), "text")
    scanned = cut_lineage(map_batches(rows, run, "row_key long, doc_id long, owner string, repository string, "
                                             "found array<struct<kind int, start long, end long, value long>>"))
    spans = (scanned.where("size(found) > 0").dropDuplicates(["row_key"])
             .select("row_key", "owner", "repository", F.explode("found").alias("span")).select("*", "span.*").drop("span"))
    used = spans.select("value", "owner", "repository").distinct().groupBy("value")
    examples = (used.agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
                .where(F.greatest("owners", "repositories") >= example_owners).select("value", F.lit(True).alias("example")))
    named = F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), "start", "end")
    judged = (spans.join(examples, "value", "left").where("kind < 3 OR example IS NULL")
              .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", named.alias("name"), "example"))).alias("spans")))
    count = [F.size(F.expr(f"filter(coalesce(spans, array()), s -> {test})")).cast("long").alias(name) for name, test in
             (("n_assign", "s.kind = 0"), ("n_access", "s.kind = 1"), ("n_hex", "s.kind = 2"))]
    names = "array_join(transform({}, s -> s.name), ',')"
    return scanned.select("row_key", "doc_id").join(judged, "row_key", "left").select(
        "doc_id", *count,
        F.sha2(F.coalesce(F.expr(names.format("filter(spans, s -> s.kind < 3)")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.expr(names.format("spans")), F.lit("")).alias("spans"),
        F.size(F.expr("filter(coalesce(spans, array()), s -> s.example IS NULL)")).cast("long").alias("n_live"))
