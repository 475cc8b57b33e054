"""Secrets in texts, told apart by who else has them.

A value that many repositories of several owners carry is an example that people copy; one that
belongs to a single owner looks live. Patterns find the candidates, counts over the whole corpus
judge them.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import add_columns, bound_batches, release_memory, slices
from leadflow.session import checkpoint_root

#: An assignment to a telling name: the value is group 2.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Any run that might be a random key, with its padding; it counts only if it mixes letters and digits at random.
KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: The same between slashes, and names of folders there, which no key holds.
PART = re.compile(r"[A-Za-z0-9+_-]{20,}=*")
FOLDER = re.compile(r"(?<![^/])(?:[A-Z]?[a-z]{4,}|(?=[^/]{6,19}(?:/|$))[a-z]{5,}[0-9_-][a-z0-9_-]*|com|org|net|api|src|lib|usr|bin|var|tmp|opt|v\d)(?:/|$)")

ASSIGN_CHARS, ACCESS_CHARS = 6, 20
#: Bits per character from which a KEY looks random.
RANDOM_BITS = 3.3
#: Share of its characters that a key with slashes has in runs of three small letters or more at most; paths have more.
WORDLIKE = 0.45

#: A value is an example if at least so many repositories and owners have it.
EXAMPLE_REPOSITORIES, EXAMPLE_OWNERS = 10, 3

KINDS = ["assign", "access", "hex", "key"]
SPAN = "struct<start:int,kind:int,end:int,value_start:int,hash:string>"


def find_candidates(text: str | None) -> list[tuple[int, int, int, int, str]]:
    """(start, kind, end, start of the value, hash of the value), in code points, by start and kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m.start(2), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    found += [(m.start(), 1, m.end(), m.start(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_CHARS]
    found += [(m.start(), 2, m.end(), m.start(), m[0]) for m in HEX.finditer(text)]
    free = _free_of([(start, end) for start, _, end, *_ in found])
    for m in KEY.finditer(text):
        found += [(start, 3, end, start, text[start:end]) for start, end in keys_in(text, m.start(), m.end(), free)]
    return [(*rest, hashlib.sha256(value.encode()).hexdigest()[:32]) for *rest, value in sorted(found)]


def _free_of(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch meets none of the spans, looked up in their sorted union."""
    begins, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(start), ends.append(end)
    return lambda start, end: not (k := bisect_left(begins, end)) or ends[k - 1] <= start


def keys_in(text: str, start: int, end: int, free: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Where the random keys of a run stand that are `free`: between folder names whole, slashes included, else by parts."""
    if "/" not in (run := text[start:end]):
        return [(start, end)] if looks_random(run) and free(start, end) else []
    found, at = [], 0
    for a, b in [*(m.span() for m in FOLDER.finditer(run)), (len(run), len(run))]:
        to = a if a == len(run) else max(at, a - 1)
        piece = run[at:to]
        if len(piece) >= 20 and looks_random(piece) and ("/" not in piece.strip("/") or is_mixed(piece)) and free(start + at, start + to):
            found.append((start + at, start + to))
        else:
            parts = ((start + at + m.start(), start + at + m.end()) for m in PART.finditer(piece) if looks_random(m[0]))
            found += [p for p in parts if free(*p)]
        at = b
    return found


def is_mixed(run: str) -> bool:
    """Whether a run with slashes has the signs of base64 and no more words than chance brings."""
    words = sum(map(len, re.findall(r"[a-z]{3,}", run)))
    return not re.search(r"[_-]", run) and bool(re.search(r"[A-Z]", run)) and words <= WORDLIKE * len(run)


def looks_random(value: str) -> bool:
    """Whether a run has digits, letters and the variety of a generated key."""
    if not (re.search(r"\d", value) and re.search(r"[A-Za-z]", value)):
        return False
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= RANDOM_BITS


def scan(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """docs without its text, with `spans`: the secrets of each text, by start.

    A span has start, end and value_start (code points, end exclusive), kind (see KINDS), the number
    of distinct repositories and owners that hold the value, and `example`. Spans of kind `key` are
    kept only if they are no example. Null owners and repositories count as one. Null and empty
    texts have no spans. Repeated rows are reported alike. Columns `spans` and `scan_row` are replaced.
    """
    checkpoint_root(docs.sparkSession)
    compute = lambda texts: [pa.array([_spans(t) for t in texts.to_pylist()], _SPANS)]
    # Numbered once, in files that all executors read: a repeated task can't number rows anew.
    rows = add_columns(docs, text, f"spans array<{SPAN}>", compute).drop(text)
    rows = rows.withColumn("scan_row", F.monotonically_increasing_id()).checkpoint()
    each = rows.select(
        "scan_row", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.explode("spans").alias("s"),
    )
    spread = (
        each.select(F.col("s.hash").alias("hash"), "owner", "repository").distinct()
        .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("hash").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )
    example = (F.col("repositories") >= EXAMPLE_REPOSITORIES) & (F.col("owners") >= EXAMPLE_OWNERS)
    judged = each.withColumn("hash", F.col("s.hash")).join(spread, "hash").withColumn("example", example)
    judged = judged.where((F.col("s.kind") < KINDS.index("key")) | ~F.col("example"))
    names = F.array(*map(F.lit, KINDS))
    span = F.struct(
        "s.start", F.col("s.kind").alias("place"), F.element_at(names, F.col("s.kind") + 1).alias("kind"),
        "s.end", "s.value_start", "repositories", "owners", "example",
    )
    spans = judged.groupBy("scan_row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    out = rows.drop("spans").join(spans, "scan_row", "left").drop("scan_row")
    none = F.expr(f"cast(array() as {spans.schema['spans'].dataType.simpleString()})")
    return out.withColumn("spans", F.coalesce("spans", none))


#: Stands for a masked secret.
MASK = "<secret>"


def mask(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """docs with live secrets in its text masked; values that count as examples stay. Repeated rows are masked alike."""
    names = docs.columns
    keyed = docs.select(
        F.struct(*[c for c in names if c != text]).alias("own"), docs[text].alias("text"), docs[repository].alias("repository"),
        docs[owner].alias("owner"), F.struct(docs[repository], F.xxhash64(docs[text])).alias("at"),
    )
    found = scan(keyed.select("at", "repository", "owner", "text"), "text", "repository", "owner")
    places = F.transform(F.filter("spans", lambda s: ~s.example), lambda s: F.struct(s.value_start.alias("begin"), s.end.alias("end")))
    live = found.select("at", F.array_sort(places).alias("live")).where(F.size("live") > 0).dropDuplicates(["at"])
    joined = keyed.join(live, "at", "left").select("own", "text", "live")
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [masked(t, live) if live else t for t, live in zip(part.column("text").to_pylist(), part.column("live").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("own"), pa.array(texts, pa.string())], ["own", "text"])
        release_memory()

    out = joined.mapInArrow(run, joined.select("own", "text").schema)
    return out.select(*[F.col("text").alias(c) if c == text else F.col("own").getField(c).alias(c) for c in names])


def masked(text: str, places: list[dict]) -> str:
    """text with the stretches that sorted places cover, each as one MASK; places that overlap form one."""
    parts, done = [], 0
    for place in places:
        if place["begin"] >= done:
            parts += [text[done : place["begin"]], MASK]
        done = max(done, place["end"])
    return "".join(parts) + text[done:]


_NAMES = ["start", "kind", "end", "value_start", "hash"]
_SPANS = pa.list_(pa.struct([(name, pa.string() if name == "hash" else pa.int32()) for name in _NAMES]))


def _spans(text: str | None) -> list[dict]:
    return [dict(zip(_NAMES, span)) for span in find_candidates(text)]
