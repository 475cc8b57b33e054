"""Documents linked by the Jaccard similarity of their word n-grams, exactly and at any group size.

N-grams have one global order, that of their hashes, which is cut into fragments. Overlaps are counted
in each fragment by itself and summed: first per document, to see which share enough of their n-grams
with others at all, then per pair of those. Documents with equal n-gram sets count as one set. Pairs
inside a component that is already linked are never formed, so a large group of near copies costs
about as many pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.arrow_text import (
    LOWER, add_columns, mix, release_memory, slices, text_bytes, window_hashes, word_hashes, word_starts,
)
from leadflow.session import checkpoint_root

NGRAM = 5
#: Two sets link if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: N-grams that one task counts, and fragments in which the overlap of a pair is counted.
FRAGMENT_NGRAMS, PAIR_FRAGMENTS = 4_000_000, 4
#: Sets whose sizes differ by less than this factor may wait together for larger ones.
SIZE_BAND = 1.05
#: Owner of an n-gram that several sets of one batch have.
_SEVERAL = np.int64(-1)


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashes of each text's n-grams, ascending; a shorter text is one n-gram, an empty one none."""
    data, starts = text_bytes(texts)
    words, places = word_hashes(LOWER[data], starts)
    grams, bounds = window_hashes(words, NGRAM), word_starts(places, starts).tolist()
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= NGRAM:
            sets.append(np.unique(grams[a : b - NGRAM + 1]))
        else:
            sets.append(mix(window_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else grams[:0])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 63-bit number for each set of n-grams."""
    return np.array([int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] >> np.uint64(1)) for s in sets], np.int64)


def components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, `n_shingles` and `component_id` for each row of docs.

    The component is the smallest key reachable by links, its own included. Null, empty and blank
    texts have no n-grams and link with nothing. A null key is never the smallest; repeated rows and
    keys are kept, each linked by its own text. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))

    def measure(texts: pa.Array) -> list:
        sets = ngram_sets(texts)
        return [set_ids(sets), np.array([len(s) for s in sets], np.int64)]

    sized = add_columns(rows, "text", "set_id long, n long", measure).drop("text").checkpoint()
    distinct = sized.where("n > 0").groupBy("set_id", "n").agg(F.min("text_hash").alias("text_hash"))
    near = distinct.join(shared_ngrams(rows, sized), "set_id").where(100 * F.col("shared") >= SIMILAR * F.col("n"))
    linked = link_sets(rows, near.drop("shared").checkpoint())

    named = sized.join(linked, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = named.where("n > 0").groupBy("label").agg(F.min("key").alias("smallest"))
    out = named.join(smallest, "label", "left")
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key"))
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))


def shared_ngrams(rows: DataFrame, sized: DataFrame) -> DataFrame:
    """set_id and `shared`: how many n-grams of a set another set has too, summed over fragments."""
    total = sized.agg(F.sum("n")).first()[0] or 0
    fragments = max(1, -(-total // FRAGMENT_NGRAMS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                yield _fragments(ngram_sets(part.column("text")), fragments)
        release_memory()

    def count(table: pa.Table) -> pa.Table:
        return _count_fragment(table, fragments)

    # Counts travel packed by ranges of sets, since a set has some in most fragments.
    parts = rows.select("text").mapInArrow(cut, "fragment int, owners binary, counts binary, ngrams binary")
    counted = parts.groupBy("fragment").applyInArrow(count, "part int, set_ids binary, counts binary")
    return counted.groupBy("part").applyInArrow(_sum_counts, "set_id long, shared long")


def _fragments(sets: list[np.ndarray], fragments: int) -> pa.RecordBatch:
    """The n-grams of a batch by fragment, with their owners; one that several sets have comes once.

    Fragment -1 stands for what the batch knows by itself: each set's n-grams that others in it have.
    """
    ids = set_ids(sets)
    _, first = np.unique(ids, return_index=True)
    sets, ids = [sets[k] for k in first.tolist()], ids[first]
    sizes = np.array([len(s) for s in sets], np.int64)
    grams, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    alone = new & np.append(new[1:], True)[: len(grams)]
    local = np.bincount(owner[~alone], minlength=len(sets))
    keep = np.flatnonzero(new)
    grams, holder = grams[keep], np.where(alone[keep], ids[owner[keep]], _SEVERAL)
    # The global order is that of the hashes; a fragment is a range of it, its lower bits tell n-grams apart.
    edges = np.searchsorted(grams, np.array([(k << 64) // fragments for k in range(fragments)], np.uint64))
    edges = np.append(edges, len(grams)).tolist()
    out = [(k % fragments, ids[k::fragments], local[k::fragments], None) for k in range(min(fragments, len(ids)))]
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        by = np.argsort(holder[a:b], kind="stable")
        owners, counts = np.unique(holder[a:b], return_counts=True)
        out.append((k, owners, counts, (grams[a:b] & np.uint64(0xFFFFFFFF)).astype(np.uint32)[by]))
    binary = lambda values, kind: pa.array([None if v is None else v.astype(kind).tobytes() for v in values], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([o[0] for o in out], pa.int32()), binary([o[1] for o in out], "i8"), binary([o[2] for o in out], "i4"),
         binary([o[3] for o in out], "u4")],
        names=["fragment", "owners", "counts", "ngrams"],
    )


def _count_fragment(table: pa.Table, parts: int) -> pa.Table:
    """For each set, its n-grams in the fragment that another set has too, and what its batch knew.

    The sets are dealt into so many parts by their number.
    """
    rows = [
        (np.frombuffer(o, "i8"), np.frombuffer(c, "i4"), None if g is None else np.frombuffer(g, "u4"))
        for o, c, g in zip(*(table.column(n).to_pylist() for n in ("owners", "counts", "ngrams")))
    ]
    known = [(o, c) for o, c, g in rows if g is None]
    owner = np.concatenate([np.repeat(o, c) for o, c, g in rows if g is not None] + [np.zeros(0, np.int64)])
    grams = np.concatenate([g for _, _, g in rows if g is not None] + [np.zeros(0, np.uint32)])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    # An n-gram is shared if two owners in its run differ, or several sets had it in one batch.
    differs = np.append(False, owner[1:] != owner[:-1])[: len(grams)]
    differs[begins] = owner[begins] == _SEVERAL
    shared = np.repeat(np.maximum.reduceat(differs, begins), np.diff(np.append(begins, len(grams)))) if len(grams) else differs
    found = owner[shared & (owner != _SEVERAL)]
    ids, counts = np.unique(found, return_counts=True)
    ids = np.concatenate([ids, *(o for o, _ in known)])
    counts = np.concatenate([counts, *(c for _, c in known)])
    order = np.argsort(ids % parts, kind="stable")
    ids, counts = ids[order], counts[order]
    edges = np.searchsorted(ids % parts, np.arange(parts + 1)).tolist()
    spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return pa.table({
        "part": pa.array([k for k, _, _ in spans], pa.int32()),
        "set_ids": pa.array([ids[a:b].astype("i8").tobytes() for _, a, b in spans], pa.binary()),
        "counts": pa.array([counts[a:b].astype("i4").tobytes() for _, a, b in spans], pa.binary()),
    })


def _sum_counts(table: pa.Table) -> pa.Table:
    """Each set of a part with the sum of its counts."""
    ids = np.concatenate([np.frombuffer(x, "i8") for x in table.column("set_ids").to_pylist()])
    counts = np.concatenate([np.frombuffer(x, "i4") for x in table.column("counts").to_pylist()])
    sets, which = np.unique(ids, return_inverse=True)
    return pa.table({"set_id": sets, "shared": np.bincount(which, counts, len(sets)).astype(np.int64)})


def link_sets(rows: DataFrame, near: DataFrame) -> DataFrame:
    """set_id and `label` for the sets (set_id, n, text_hash) that link with others; one label per component."""
    texts = rows.join(near.select("text_hash"), "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text")
    grams = pa.list_(pa.int64())

    def collect(column: pa.Array) -> list:
        sets = ngram_sets(column)
        return [set_ids(sets), np.array([len(s) for s in sets]), pa.array([s.view(np.int64) for s in sets], grams)]

    sets = add_columns(texts, "text", "set_id long, n long, ngrams array<long>", collect).drop("text").checkpoint()
    prefix = rare_prefix(sets).checkpoint()

    # First each set meets the most central one that has an n-gram of its prefix; that joins most groups.
    hubs = prefix.groupBy("ngram").agg(F.max(F.struct("central", "set_id", "n", "place")).alias("hub"), F.count(F.lit(1)).alias("sets"))
    met = prefix.join(hubs.where("sets > 1"), "ngram").where(F.col("set_id") != F.col("hub.set_id"))
    met = met.where(may_link(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")))
    links = verified(met.select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct(), sets).checkpoint()
    labels = label_components(links)

    # Then all pairs that a shared n-gram could still link, unless both are in one component.
    marked = prefix.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    more = verified(open_pairs(marked), sets).checkpoint()
    return label_components(links.unionByName(more))


def open_pairs(marked: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets with different labels that a shared n-gram of their prefixes could still link.

    How much of a set stands behind an n-gram bounds the size of sets that it can be similar to. So the
    smaller set of a pair waits under its n-gram and its own size, and the larger asks only for sizes that
    it could link with. Pages that share a template, but not enough of it, never meet.
    """
    mixed = marked.groupBy("ngram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    most = F.floor((100 + SIMILAR) * (1 + F.col("n") - F.col("place")) / SIMILAR) - F.col("n")
    open_ = marked.join(mixed.select("ngram"), "ngram").withColumn("most", most)
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_BAND)))
    least = F.ceil(SIMILAR * F.col("n") / 100)
    waits = open_.where("most >= n").withColumn("band", band(F.col("n"))).alias("a")
    asks = open_.where(F.col("most") >= least).withColumn("band", F.explode(F.sequence(band(least), band(F.least("n", "most"))))).alias("b")
    apart = (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.band") == F.col("b.band")) & (F.col("a.label") != F.col("b.label"))
    apart &= F.struct("a.n", "a.set_id") < F.struct("b.n", "b.set_id")
    apart &= may_link(F.col("a.n"), F.col("a.place"), F.col("b.n"), F.col("b.place"))
    return waits.join(asks, apart).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether two sets can be similar if their first common n-gram has these places (from 1) in them."""
    most = 1 + F.least(n - place, other_n - other_place)
    return (100 + SIMILAR) * most >= SIMILAR * (n + other_n)


def rare_prefix(sets: DataFrame) -> DataFrame:
    """The n-grams of each set of which similar sets must share one: its rarest, without those no other has.

    `place` is that of the n-gram in the set, rarest first. `central` is higher the more sets have the
    n-grams of this one: of a group of near copies, the text that the others vary comes first.
    """
    each = sets.select("set_id", "n", F.explode("ngrams").alias("ngram"))
    common = each.groupBy("ngram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    held = each.join(common, "ngram")
    own = Window.partitionBy("set_id")
    ranked = held.withColumn("rank", F.row_number().over(own.orderBy("df", "ngram"))).withColumns({
        "held": F.count(F.lit(1)).over(own), "central": F.round(F.sum(F.log("df")).over(own) / F.col("n"), 6),
    })
    ranked = ranked.withColumn("place", (F.col("n") - F.col("held") + F.col("rank")).cast("long"))
    length = F.col("n") - F.ceil(SIMILAR * F.col("n") / 100) + 1
    return ranked.where(F.col("place") <= length).select("ngram", "set_id", "n", "place", "central")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: overlaps are counted by fragment of the global order and summed."""
    width = (1 << 64) // PAIR_FRAGMENTS
    # The hashes are unsigned; as signed numbers they stand in two ascending runs.
    low = lambda k: k * width - (1 << 64 if k * width >= 1 << 63 else 0)
    inside = lambda k: lambda g: (g >= F.lit(low(k))) & (g <= F.lit(low(k) + width - 1))
    parts = F.array(*(F.struct(F.lit(k).alias("fragment"), F.filter("ngrams", inside(k)).alias("own")) for k in range(PAIR_FRAGMENTS)))
    cut = sets.select("set_id", "n", F.explode(parts).alias("part")).select("set_id", "n", "part.*")
    a = cut.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("own").alias("own_a"))
    b = cut.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("own").alias("own_b"))
    both = F.size(F.array_intersect("own_a", "own_b"))
    counted = pairs.join(a, "a").join(b, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(F.sum(both).alias("both"))
    return counted.where(100 * F.col("both") >= SIMILAR * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def label_components(links: DataFrame) -> DataFrame:
    """set_id and the smallest set_id of its component as `label`, for all sets in links (a, b)."""
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = edges.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("label"))
    labels = labels.select("set_id", F.least("set_id", "label").alias("label")).checkpoint()
    while True:
        # The smallest label among neighbours, then the label of that label.
        near = edges.join(labels, edges.b == labels.set_id).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.set_id == near.a).select("set_id", "label", F.least("label", "near").alias("new"))
        up = labels.select(F.col("set_id").alias("new"), F.col("label").alias("up"))
        new = lower.join(up, "new").select("set_id", "label", F.least("new", "up").alias("new")).checkpoint()
        changed = new.where("new <> label").limit(1).count()
        labels = new.select("set_id", F.col("new").alias("label"))
        if not changed:
            return labels
