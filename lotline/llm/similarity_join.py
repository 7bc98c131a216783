"""Link documents whose sets of word shingles are similar: a grouped prefix join.

Two sets with a Jaccard similarity of ``t`` or more share a shingle among the first
``n - ceil(t n) + 1`` of each, under any order that is the same for all. The order
used here puts common shingles last, so prefixes hold mostly rare ones, and
shingles of a single document, which cannot match, are then left out.

The join works on distinct sets, not documents: exact copies are one row from the start.

1. Every set is compared with its best partner: one it shares many rare prefix shingles with, and the middle of the
   long lists of widespread ones. The links found give components.
2. Other pairs are compared only where they join two components: a few for every
   set first, which attaches most sets that belong to a family, then all that are left. In the long
   lists, two sets make a pair only if their sizes, the rest of their prefixes and their sketches allow a link.

A large family of near copies thus costs a few comparisons per member, and
still no link between two components is missed. Sketches of the sets, longer ones for large sets, rule out most pairs
that are not similar, such as documents that share one long passage, before any text travels to the task that compares it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.texts import WHITE_SPACE, Words, column, mix, text_slices
from lotline.operators.components import connected_components
from lotline.session import materialize, shared_location


@dataclass(frozen=True)
class JoinRules:
    """What counts as similar, and how the work is laid out. Only the first two change the result."""

    shingle_words: int = 5
    percent: int = 75
    #: Shingles that are counted together when looking for common ones, and the fewest that count.
    count_together: int = 4 << 20
    common: int = 32
    most_common: int = 1 << 20
    #: Up to this length, all sets that share a prefix shingle are paired at once.
    short_list: int = 32
    #: Partners that a set is compared with in one place.
    partners_together: int = 256
    #: Rounds in which every set is compared with its next best partner in another component.
    partners: int = 1
    #: Pairs of every set outside a family that are compared before all others, and groups of 64 slots for ids that are needed.
    first_tries: int = 32
    slots: int = 1 << 20
    #: 64-bit words in the short sketch of a set. Sets with more shingles than it has bits get a long one as well.
    sketch_words: int = 16


def _shingle_sets(data, offsets, rules: JoinRules) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text and hash, the text of each, set sizes, and a digest of each set."""
    hashes, text = Words(data, offsets, WHITE_SPACE).runs(rules.shingle_words)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    size = np.bincount(text, minlength=len(offsets) - 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
    end = np.cumsum(size)
    return hashes, text, size, mix(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)


def _sketches(hashes: np.ndarray, text: np.ndarray, size: np.ndarray, rules: JoinRules) -> pa.Array:
    """For every set, bits that tell whether an odd number of its shingles fall in a place.

    Two sets differ in at least as many shingles as their sketches differ in bits. About half of the bits of a short sketch
    are set once a set is large, whatever it holds; so a long sketch with a bit or more for each shingle follows there.
    """
    words = rules.sketch_words
    doubled = np.ceil(np.log2(np.maximum(size, 1) / (64 * words))).astype(np.int64)
    long = np.where(doubled > 0, words << np.maximum(doubled, 0), 0)
    end = np.cumsum(words + long)
    begin = end - words - long
    sketch = np.zeros(end[-1] if len(end) else 0, np.uint64)
    place, bit = hashes >> np.uint64(6), np.uint64(1) << (hashes & np.uint64(63))
    np.bitwise_xor.at(sketch, begin[text] + (place % np.uint64(words)).astype(np.int64), bit)
    is_long = long[text] > 0
    text, place, bit = text[is_long], place[is_long], bit[is_long]
    np.bitwise_xor.at(sketch, begin[text] + words + (place % long[text].astype(np.uint64)).astype(np.int64), bit)
    return pa.ListArray.from_arrays(pa.array(np.append(0, end).astype(np.int32)), pa.array(sketch.view(np.int64)))


def _survey(docs: DataFrame, rules: JoinRules) -> DataFrame:
    """A row for each document (``doc_id``, ``n_shingles``, ``digest``, ``sketch``), and for shingles that repeat nearby."""
    names = ["doc_id", "n_shingles", "digest", "sketch", "shingle", "seen"]

    def repeated(held: list[np.ndarray]):
        found, seen = np.unique(np.concatenate(held), return_counts=True)
        found, seen = found[seen > 2].view(np.int64), seen[seen > 2]
        nothing = pa.nulls(len(found), pa.int64())
        no_sketch = pa.nulls(len(found), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([nothing, nothing, nothing, no_sketch, pa.array(found), pa.array(seen)], names=names)

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                hashes, text, size, digest = _shingle_sets(data, offsets, rules)
                nothing = pa.nulls(end - row, pa.int64())
                document = [batch.column(0).slice(row, end - row), pa.array(size), pa.array(digest)]
                sketches = _sketches(hashes, text, size, rules)
                yield pa.RecordBatch.from_arrays([*document, sketches, nothing, nothing], names=names)
                held.append(hashes)
                count += len(hashes)
                if count >= rules.count_together:
                    yield repeated(held)
                    held, count = [], 0
        if held:
            yield repeated(held)

    found = docs.mapInArrow(run, "doc_id long, n_shingles long, digest long, sketch array<long>, shingle long, seen long")
    place = shared_location(docs.sparkSession, "shingles")
    found.withColumn("is_document", F.col("shingle").isNull()).write.parquet(place)
    return docs.sparkSession.read.parquet(place)


def _common_shingles(survey: DataFrame, rules: JoinRules) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles and their counts, ``most_common`` at most. They only steer the order."""
    found = survey.filter("NOT is_document")
    total = found.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    least = max(rules.common, -(-total // rules.most_common))
    table = found.groupBy("shingle").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least).toArrow()
    hashes = table.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table.column("seen").to_numpy()[order]


def _prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], rules: JoinRules) -> DataFrame:
    """``shingle``, ``digest``, ``size``: the prefix of every distinct set, once for each task that meets it."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        known, seen = shared.value
        met: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, text, size, digest = _shingle_sets(data, offsets, rules)
                new = np.zeros(len(size), bool)
                for i, d in enumerate(digest.tolist()):
                    if d not in met:
                        met.add(d)
                        new[i] = True
                keep = new[text]
                hashes, text = hashes[keep], text[keep]
                rank = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    rank = np.where(known[at] == hashes, seen[at], 0)
                order = np.lexsort((rank, text))  # hashes are in order already
                hashes, text = hashes[order], text[order]
                length = size - -(-size * rules.percent // 100) + 1
                size_left = np.where(new, size, 0)
                place = np.arange(len(hashes)) - (np.cumsum(size_left) - size_left)[text]
                first = place < length[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(digest[text[first]]), pa.array(size[text[first]])],
                    names=["shingle", "digest", "size"],
                )

    return docs.select("text").mapInArrow(run, "shingle long, digest long, size long")


def _shared_lists(prefixes: DataFrame, rules: JoinRules) -> DataFrame:
    """Drop repeated rows, and shingles that only one set has in its prefix; ``long`` marks those of many sets."""

    def out(rows: np.ndarray, is_long: np.ndarray):
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(is_long)], names=["shingle", "digest", "size", "long"])

    def run(batches):
        held = np.zeros((3, 0), np.int64)  # the last list, while it may still turn out to be short
        last, is_long = (None, None), False  # shingle and set of the row before, and whether its list is a long one
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
            new[0] = last != (rows[0, 0], rows[1, 0])
            before, last = last[0], (rows[0, -1], rows[1, -1])
            rows = np.concatenate([held, rows[:, new]], axis=1)
            if not rows.shape[1]:
                continue
            begin = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
            length = np.diff(np.append(begin, rows.shape[1]))
            long = length > rules.short_list
            long[0] |= is_long and before == rows[0, 0]
            is_long = bool(long[-1])
            ready = long | (length > 1)
            ready[-1] = is_long
            held = rows[:, rows.shape[1] if is_long else begin[-1] :]
            ready = np.repeat(ready, length)
            yield out(rows[:, ready], np.repeat(long, length)[ready])
        if held.shape[1] > 1:
            yield out(held, np.zeros(held.shape[1], bool))

    ordered = prefixes.repartition("shingle").sortWithinPartitions("shingle", "digest")
    return ordered.mapInArrow(run, "shingle long, digest long, size long, long boolean")


def _possible(both, rules: JoinRules):
    """Whether sizes and shared prefix shingles allow a link; ``both`` bounds the shared ones.

    Behind the prefixes at most ``ceil(t n) - 1`` shingles of the larger set are left to share.
    """
    t = rules.percent
    larger, smaller = F.greatest("size_a", "size_b"), F.least("size_a", "size_b")
    rest = F.ceil(larger * t / 100) - 1
    return (smaller * 100 >= larger * t) & ((both + rest) * (100 + t) >= (larger + smaller) * t)


def _comparable(rules: JoinRules):
    """Whether two sets can be linked at all, if every shared prefix shingle of one were in the other too."""
    return _possible(F.least("kept_a", "kept_b"), rules)


def _few(different, rules: JoinRules):
    """Whether two sets can be linked although they differ in so many shingles."""
    return different * (100 + rules.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - rules.percent)


def _near(rules: JoinRules):
    """Whether the short sketches of two sets allow a link."""
    words = [F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(rules.sketch_words)]
    return _few(sum(words[1:], words[0]), rules)


def _near_at_length(rules: JoinRules):
    """Whether the long sketches of two sets allow a link, if both have one.

    Sets that can be linked have sketches of one length, or one is twice as long and its halves are laid over each other.
    """
    short = rules.sketch_words
    words = F.least(F.size("sketch_a"), F.size("sketch_b")) - short

    def folded(sketch: str):
        halves = F.slice(sketch, short + 1, words), F.slice(sketch, words + short + 1, words)
        return F.zip_with(*halves, lambda x, y: x.bitwiseXOR(F.coalesce(y, F.lit(0))))

    bits = F.zip_with(folded("sketch_a"), folded("sketch_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _few(F.aggregate(bits, F.lit(0), lambda total, x: total + x), rules)


def _ends(rows: DataFrame, end: str, *names: str) -> DataFrame:
    return rows.select("shingle", *[F.col(n).alias(f"{n}_{end}") for n in names])


def _near_pairs(lists: DataFrame, rules: JoinRules) -> tuple[DataFrame, DataFrame]:
    """All possible pairs of sets from short lists, and pairs with the middle of long ones; ``shared`` counts their lists.

    The middle of a family of near copies is the set with the fewest shingles of its own: the widespread ones fill its
    prefix. There is one for each range of sizes.
    """
    short = lists.filter("NOT long")
    names = ("digest", "size", "widespread", "kept")
    pairs = _ends(short, "a", *names).join(_ends(short, "b", *names), "shingle").filter("digest_a < digest_b")
    pairs = pairs.filter(_comparable(rules))
    counted = pairs.groupBy("digest_a", "digest_b", "size_a", "size_b").agg(
        F.count("*").alias("shared"), F.least(F.max("widespread_a"), F.max("widespread_b")).alias("widespread")
    )
    possible = counted.filter(_possible(F.col("shared") + F.col("widespread"), rules))

    long = lists.filter("long").withColumn("sizes", F.floor(F.log("size") / F.log(F.lit(100 / rules.percent))))
    middle = F.max_by("digest", F.struct("widespread", "digest")).alias("a")
    near = long.join(long.groupBy("shingle", "sizes").agg(middle), ["shingle", "sizes"]).filter("a <> digest")
    return (
        possible.select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b"), "shared"),
        near.groupBy("a", F.col("digest").alias("b")).agg(F.count("*").alias("shared")),
    )


def _ranked(pairs: DataFrame, number: int) -> DataFrame:
    """For every ``b`` the pairs with the most shared lists, by ``place`` from 0."""
    partner = F.struct((-F.col("shared")).alias("order"), "a")
    best = pairs.groupBy("b").agg(F.slice(F.array_sort(F.collect_list(partner)), 1, number).alias("best"))
    return best.select(F.posexplode("best.a").alias("place", "a"), "b").select("a", "b", "place")


def _apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs whose sets lie in different components."""
    left, right = parts.toDF("a", "part_a"), parts.toDF("b", "part_b")
    found = pairs.join(left, "a", "left").join(right, "b", "left")
    return found.filter("coalesce(part_a, a) <> coalesce(part_b, b)").select("a", "b")


def _grow(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    spanning = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(links.unionByName(spanning))


def _pairs_across(lists: DataFrame, parts: DataFrame, chosen: DataFrame, rules: JoinRules) -> DataFrame:
    """Pairs of sets in different components that share a widespread shingle and may be linked.

    ``a`` lies outside the largest component of a shared shingle. Pairs that share a rare shingle as well are
    among those of the short lists already, so here the widespread ones are all that two prefixes share: at the first
    one, both have at least as many left as they share. Sets meet only where their sketches allow a link, too.
    """
    long = lists.filter("long").select("shingle", "digest", "size", F.col("left").alias("kept"))
    rows = materialize(long.join(parts, long["digest"] == parts["node"], "left").select(
        "shingle", "digest", "size", "kept", F.coalesce("component", "digest").alias("component")
    ))
    main = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")
    )
    rows = rows.join(main.filter("parts > 1"), "shingle").withColumn("outside", F.expr("component <> main"))
    sketches = chosen.select("digest", F.slice("sketch", 1, rules.sketch_words).alias("sketch"))
    rows = materialize(rows.drop("main", "parts").join(sketches, "digest"))
    names = ("digest", "size", "kept", "component", "outside", "sketch")
    pairs = _ends(rows.filter("outside"), "a", *names).join(_ends(rows, "b", *names), "shingle").filter(
        "component_a <> component_b"
    ).filter("digest_a < digest_b OR NOT outside_b").filter(_comparable(rules)).filter(_near(rules))
    return pairs.select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")).distinct()


def _compare_sets(batches, rules: JoinRules):
    """Pairs that are similar enough; every place holds the text of one set ``a``, then those of its partners.

    Other texts under the same id are left out.
    """
    place, one = None, None
    for batch in batches:
        a, part, expected = (batch.column(k).to_numpy() for k in (0, 1, 3))
        is_partner = batch.column(2).to_numpy(zero_copy_only=False)
        linked = np.zeros(len(batch), bool)
        for row, end, data, offsets in text_slices(batch.column(4)):
            hashes, _, size, digest = _shingle_sets(data, offsets, rules)
            right = digest == expected[row:end]
            for i, other in enumerate(np.split(hashes, np.cumsum(size)[:-1]), row):
                if not right[i - row]:
                    continue
                if not is_partner[i]:
                    place, one = (a[i], part[i]), other.copy()
                elif place == (a[i], part[i]):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked[i] = 100 * both >= rules.percent * (len(one) + len(other) - both)
        yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(expected[linked])], names=["a", "b"])


def _alike(pairs: DataFrame, chosen: DataFrame, rules: JoinRules) -> DataFrame:
    """The pairs whose sketches allow a link: all that are similar enough, and few others."""
    sketches = chosen.select("digest", "n_shingles", "sketch")
    both = pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
    return both.filter(_near(rules)).filter(_near_at_length(rules)).select(pairs.columns)


def _links(pairs: DataFrame, docs: DataFrame, chosen: DataFrame, rules: JoinRules) -> DataFrame:
    """The pairs of digests whose sets are similar enough, by exact comparison.

    ``chosen`` names one document for each digest. The text of each set, which takes less room than the hashes of its
    shingles, travels once to the place where its pairs are compared. A set with very many partners is compared in
    several places.
    """
    pairs = materialize(pairs)
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / rules.partners_together).alias("parts")).filter("parts > 1")
    placed = pairs.join(many, "a", "left").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).alias("part")
    )

    def ends(name: str, is_partner: bool) -> DataFrame:
        place = F.struct("a", "part", F.lit(is_partner).alias("is_partner"))
        return placed.select(F.col(name).alias("digest"), place.alias("place"))

    places = ends("a", False).unionByName(ends("b", True)).groupBy("digest").agg(F.collect_set("place").alias("places"))
    wanted = materialize(chosen.select("digest", "doc_id").join(places, "digest"))
    slot, bit = F.pmod(F.xxhash64("doc_id"), F.lit(rules.slots)), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(64)).cast("int")
    # At most ``slots`` rows with a bit for each of their 64 slots; other texts are not shuffled.
    needed = wanted.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot")
    needed = needed.agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    near = docs.withColumn("slot", slot).join(F.broadcast(needed), "slot").filter(F.getbit("bits", bit) == 1)
    sets = near.join(wanted, "doc_id").select("digest", "text", F.explode("places").alias("place"))
    sets = sets.select("place.*", "digest", "text")
    gathered = sets.repartition("a", "part").sortWithinPartitions("a", "part", "is_partner")
    return gathered.mapInArrow(lambda batches: _compare_sets(batches, rules), "a long, b long")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: JoinRules = JoinRules()
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of characters other than white space, without regard to the
    case of A-Z; a text of fewer words than a shingle is one shingle as a whole.
    A null text, or one without words, has no shingles and stays alone. Equal
    texts are always linked. A row without an id is linked with its equals only,
    and its component has the smallest id among them, or none.
    """
    docs = docs.select(column(docs, key).cast("long").alias("doc_id"), column(docs, text).alias("text"))
    survey = _survey(docs, rules)
    documents = survey.filter("is_document")
    chosen = materialize(documents.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    ))
    lists = _shared_lists(_prefixes(docs, _common_shingles(survey, rules), rules), rules)
    prefix = Window.partitionBy("digest")
    lists = materialize(lists.select(
        "*", F.count_if("long").over(prefix).alias("widespread"), F.count("*").over(prefix).alias("kept"),
        F.count_if("long").over(prefix.orderBy(F.desc("shingle"))).alias("left"),
    ))

    possible, near = _near_pairs(lists, rules)
    possible = materialize(_alike(possible, chosen, rules))
    near = _alike(_ranked(near, rules.partners), chosen, rules)
    partners = materialize(_ranked(possible, rules.partners).unionByName(near))
    parts = docs.sparkSession.createDataFrame([], "node long, component long")
    for place in range(rules.partners):
        pairs = _apart(partners.filter(F.col("place") == place), parts).distinct()
        parts = _grow(parts, _links(pairs, docs, chosen, rules))
    across = materialize(_alike(_pairs_across(lists, parts, chosen, rules), chosen, rules))
    order = Window.partitionBy("a").orderBy(F.xxhash64("a", "b"))
    first = across.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= rules.first_tries)
    parts = _grow(parts, _links(first.select("a", "b"), docs, chosen, rules))
    remaining = _apart(possible.select("a", "b").union(across), parts)
    remaining = remaining.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_links(remaining, docs, chosen, rules))
    if not links.isEmpty():
        parts = _grow(parts, links)

    labelled = documents.join(parts, documents["digest"] == parts["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "digest").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
