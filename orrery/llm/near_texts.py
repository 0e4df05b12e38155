"""Near-duplicate texts by weighted min-hashing of five-word shingles.

A shingle weighs more the oftener it occurs in a text and the fewer texts of
the corpus hold it (TF-IDF, both damped, so that a large group of copies
doesn't make its own passages worthless). Improved consistent weighted
sampling draws 64 samples of a text's weighted shingles; texts that agree on
all four samples of a band are compared. A link needs a weighted Jaccard
similarity of the whole texts of at least the threshold.

In each band, members are first compared with the most central of them only.
Where that leaves a band in several groups, the samples of all its members are
compared, block by block, and each text's likeliest partners in other groups
are compared in full. That joins nearly all groups that belong together. Of
the groups still apart, every two texts that share a band and that 256 samples
show to be likely links are then compared, so that no link is missed for the
number of likelier partners, and copies never have to be compared all with all.

Null texts count as empty. Texts without words are copies only of equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.components import components
from orrery.llm.pairing import comparable, each_block, in_blocks
from orrery.llm.totals import summed
from orrery.llm.words import blocks, mix, shingle_sets
from orrery.session import materialize

SHINGLE = 5
BANDS, ROWS = 16, 4
COUNTER_BITS = 20
RARITY = 0.25  # how much more the rarest shingle weighs than one that all texts hold
PARTNERS = 4  # other groups' texts that a text is compared with first, for each band
FINE = 256  # samples that decide which texts of groups still apart are compared in full


def rarity_weights(rows: DataFrame) -> np.ndarray:
    """A weight for each hash bucket of shingles, from the number of texts in which it occurs."""
    width = 1 << COUNTER_BITS

    def count(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(width + 1)
        for _, block in blocks(batch["text"].to_pylist()):
            ids, _, bounds = shingle_sets(block, SHINGLE)
            out[:width] += np.bincount((ids >> np.uint64(40 - COUNTER_BITS)).astype(np.int64), minlength=width)
            out[width] += len(bounds) - 1
        return out

    counts = summed(rows.select("text"), count, width + 1)
    texts = counts[width] + 2
    rare = np.log(texts / (np.minimum(counts[:width], counts[width]) + 1)) / np.log(texts)
    return (1 + RARITY * rare).astype(np.float32)


def weighted(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's shingles, their weights, and the texts' offsets."""
    ids, times, bounds = shingle_sets(texts, SHINGLE)
    return ids, weights[(ids >> np.uint64(40 - COUNTER_BITS)).astype(np.int64)] * (1 + np.log(times.astype(np.float32))), bounds


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme, looked up by hash."""
    source = np.random.default_rng(20)
    r, c = source.gamma(2, 1, 1 << 16), source.gamma(2, 1, 1 << 16)
    shift = source.uniform(0, 1, 1 << 16)
    return tuple(x.astype(np.float32) for x in (r, 1 / r, shift, np.log(c) - r + r * shift))


def samples(ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray, number: int = BANDS * ROWS) -> np.ndarray:
    """Consistent weighted samples, a row for each text with shingles.

    Two texts agree on a sample with a probability of their weighted Jaccard similarity.
    """
    counts = np.diff(bounds)
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    r, inverse, shift, offset = _draws()
    logs = np.log(weights)
    out = np.zeros((len(counts), number), np.uint64)
    for k in range(number):
        at = ((ids * (mix(np.array([k + 1], np.uint64)) | np.uint64(1))) >> np.uint64(48)).astype(np.int32)
        level = np.floor(logs * inverse[at] + shift[at])
        value = offset[at] - r[at] * level
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
        first = lowest[np.searchsorted(lowest, starts)]
        out[:, k] = mix(ids[first] ^ (level[first].astype(np.int64).astype(np.uint64) << np.uint64(44)))
    return out


def likely_from(number: int, threshold: float) -> int:
    """On how many samples texts of just the threshold's similarity agree in all but about 1 of 1000 cases."""
    return int(number * threshold - 3.1 * (number * threshold * (1 - threshold)) ** 0.5)


def signatures(texts: list[str], weights: np.ndarray) -> Iterator[tuple[list[int], bytes]]:
    """The bands of each text, and 16 bits of each sample; nothing for texts without words."""
    ids, worth, bounds = weighted(texts, weights)
    filled = np.diff(bounds) > 0
    if not len(ids):
        yield from [([], b"")] * len(texts)
        return
    drawn = samples(ids, worth, bounds)
    short = iter((drawn >> np.uint64(48)).astype(np.uint16))
    drawn = drawn.reshape(-1, BANDS, ROWS)
    bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(drawn), 1))
    for j in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, j])
    found = iter(bands.view(np.int64).tolist())
    yield from ((next(found), next(short).tobytes()) if has else ([], b"") for has in filled)


def similarities(left: list[str], right: list[str], weights: np.ndarray) -> Iterator[float]:
    """Weighted Jaccard similarity of each pair of texts."""
    for start in range(0, len(left), 64):
        pairs = [t for ab in zip(left[start:start + 64], right[start:start + 64], strict=True) for t in ab]
        ids, worth, bounds = weighted(pairs, weights)
        for i in range(0, len(pairs), 2):
            a, b, c = bounds[i:i + 3]
            _, x, y = np.intersect1d(ids[a:b], ids[b:c], assume_unique=True, return_indices=True)
            both = float(np.minimum(worth[a:b][x], worth[b:c][y]).sum())
            everything = float(worth[a:c].sum()) - both
            yield both / everything if everything else 0.0


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: its id, a key of its text, and the key of its group (``group``).

    Documents share a group if a chain of links joins their texts. Equal texts
    share a key.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    weights = spark.sparkContext.broadcast(rarity_weights(rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, block in blocks(batch["text"].to_pylist()) for x in signatures(block, weights.value)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array([b for b, _ in found], pa.list_(pa.int64())),
                 pa.array([s for _, s in found], pa.binary())], ["id", "key", "bands", "samples"])

    id_type = rows.schema["id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(sign, f"id {id_type}, key binary, bands array<bigint>, samples binary"), "bands")

    members = signed.select("key", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "band"), "members")
    first = signed.groupBy("key").agg(F.min("id").alias("id"), F.min("samples").alias("samples"))
    wanted = materialize(members.groupBy("key").agg(F.sum("n").alias("central")).join(first, "key"), "wanted")
    # equal texts are many rows of one key; joining on the id as well spreads them
    same = (F.col("d.key") == F.col("w.key")) & F.col("d.id").eqNullSafe(F.col("w.id"))
    texts = rows.alias("d").join(wanted.alias("w"), same).select("d.key", "d.text").dropDuplicates(["key"])
    texts = materialize(texts, "texts")

    links = _link(members.select("band", "key"), wanted.select("key", "central", "samples"), texts, weights, threshold)
    groups = components(links)
    joined = signed.select("id", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
    return joined.select("id", "key", F.coalesce("component", "key").alias("group"))


def _link(members: DataFrame, known: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links (a, b) that join all texts of a band that are alike, directly or in steps."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(list(similarities(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), weights.value)))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(found >= threshold))

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
        both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(both.mapInArrow(compare, "a binary, b binary"), "alike")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch["text"].to_pylist()):
                drawn = samples(*weighted(block, weights.value), FINE) >> np.uint64(48)
                found = [x.tobytes() for x in drawn.astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([batch["key"].slice(start, len(block)), pa.array(found, pa.binary())], ["key", "samples"])

    def likely(links: DataFrame, partners: int | None) -> DataFrame:
        groups = components(links).withColumnRenamed("node", "key")
        grouped = members.join(groups, "key", "left").select("band", "key", F.coalesce("component", "key").alias("group"))
        open_bands = grouped.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y")
        rest = grouped.join(open_bands.select("band"), "band")
        drawn = known.select("key", "samples")
        if partners is None:
            rest = materialize(rest, "apart")
            drawn = texts.join(rest.select("key").distinct(), "key").select("key", "text").mapInArrow(sample, "key binary, samples binary")
            drawn = materialize(drawn, "samples")
        return in_blocks(rest.join(drawn, "key"), "band", "key").mapInArrow(_likely_partners(partners, threshold), "key binary, other binary")

    central = members.join(known.select("key", "central"), "key")
    leader = central.groupBy("band").agg(F.max(F.struct("central", "key")).alias("leader"))
    links = alike(members.join(leader.select("band", F.col("leader.key").alias("other")), "band").where("key <> other"))
    for partners in (PARTNERS, None):
        links = links.union(alike(likely(links, partners)))
    return links


def _likely_partners(most: int | None, threshold: float):
    """For each text of a block, the ``most`` texts of other groups (by default all) that agree with it on enough samples."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_block(batches):
            drawn = np.frombuffer(b"".join(block["samples"].to_pylist()), np.uint16).reshape(len(block), -1)
            _, group = np.unique(np.array(block["group"].to_pylist(), dtype=object), return_inverse=True)
            enough = likely_from(drawn.shape[1], threshold)
            agree = np.zeros((len(block), len(block)), np.uint16)
            elsewhere, searching = np.zeros(agree.shape, bool), True  # pairs that share an earlier band are compared there
            for k in range(drawn.shape[1]):
                same = drawn[:, k, None] == drawn[None, :, k]
                agree += same
                if searching:
                    band = same if k % ROWS == 0 else band & same
                    if k % ROWS == ROWS - 1:
                        searching = not band.all()  # all rows of a block share its own band
                        elsewhere |= band & searching
            agree[elsewhere | ~comparable(block["side"].to_numpy()) | (group[:, None] == group[None, :])] = 0
            if most is None:
                row, other = np.nonzero(np.triu(agree) >= enough)
            else:
                best = np.argsort(agree, axis=1)[:, -most:]
                row, place = np.nonzero(np.take_along_axis(agree, best, axis=1) >= enough)
                other = best[row, place]
            keys = block["key"].combine_chunks()
            for start in range(0, len(row), 10_000):
                part = slice(start, start + 10_000)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(row[part])), keys.take(pa.array(other[part]))], ["key", "other"])

    return find


def grouped_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document with ``group_id``, the smallest id in its group; ``kept`` marks that document."""
    found = materialize(near_duplicates(docs, id_col, text_col, threshold), "groups")
    first = found.groupBy("group").agg(F.min("id").alias("first"))
    return found.join(first, "group").select(
        F.col("id").alias(id_col), F.col("first").alias("group_id"), F.col("id").eqNullSafe(F.col("first")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id."""
    found = near_duplicates(docs, id_col, text_col, threshold)
    first = found.groupBy("group").agg(F.min(F.struct("id", "key")).alias("first")).select("first.*")
    first = materialize(first, "kept")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("key", F.unhex(F.md5(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")))))
    same = (F.col("d.key") == F.col("f.key")) & F.col(f"doc.{id_col}").eqNullSafe(F.col("f.id"))
    return rows.alias("d").join(first.alias("f"), same).select("d.*").dropDuplicates(["key"]).select("doc.*")
