"""Exact Jaccard similarity between sets, through a token-group matrix (Li, Yu and Koudas, 2021).

Sets of one family, which the caller expects to be similar, form a group; large families are
split. A group stores the union of its tokens and one bit per member and token. A set cannot share
more with any member of a group than with the group's union, so a group is opened only for the sets
that this bound lets through. Their exact overlaps with all its members are one matrix product.

Two groups meet only if the caller's keys say that they may hold a similar pair. Texts made wholly
of stock sentences share keys without being similar, so a meeting first compares sketches of about
two bits a token, and fetches the matrices only if those leave a pair possible. It reports one row
per linked set, never one per pair, and its work is bounded by the size of a group.

Counting the links within a cluster of n near copies takes (n / group size) ** 2 / 2 meetings. If
only components are wanted, such a cluster is found first, by a chain of meetings between its
groups. Those then need not meet again, and the work is linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.llm.components import connected_components, find_component_roots
from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup
from wordvote.ragged import Ragged, run_start_mask
from wordvote.tasks import Batches, Columns, map_groups, map_partitions, n_parts

# What `link_sets` takes. ``tokens`` may leave out those that no other set has, which ``size`` still
# counts. ``weight`` is the number of links that a link to this set counts for. Two sets are
# compared at least when one of the ``probes`` of one is among the ``marks`` of the other. All three
# hold 64-bit hashes. The choice of ``family`` changes only the speed.
SETS = "set_id long, size long, weight long, family long, tokens binary, probes binary, marks binary"

GROUP_SIZE = 512

_TOKENS_PER_MEMBER = 512
_TOKENS_PER_TASK = 2**20
_LINKS_PER_TASK = 2**20
_TOKENS_AT_ONCE = 2**12
_PARITIES_PER_TOKEN = 1.5
_GROUPS = (
    "group_id long, family long, part long, cluster long, n_members long, "
    "members binary, tokens binary, bits binary, extents binary, parities binary, "
    "probes array<long>, marks array<long>"
)


def link_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    group_size: int = GROUP_SIZE,
    count_links: bool = True,
) -> DataFrame:
    """For the `SETS` that are similar to another: set_id, component_id and weighted n_links.

    A group has about ``group_size`` members at most, and fewer if they are large. Without
    ``count_links`` the components are just as exact, and n_links is null.
    """
    sets, total = measure(sets, n_tokens=F.sum(count_tokens()))
    n_tasks = n_parts(sets.sparkSession, total["n_tokens"], _TOKENS_PER_TASK)
    crowded = _find_oversized_families(sets, group_size)
    if count_links or not crowded.n_rows:
        groups = _build_groups(crowded.join(sets, "left"), n_tasks)
        links = _compare(
            groups, _find_pairs_sharing_key(groups, F.col("group_id")), threshold
        )
    else:
        groups = _build_groups(crowded.join(sets), n_tasks)
        chained = _compare(groups, _build_chain_pairs(groups), threshold)
        sets = _assign_clusters(chained).join_unskewed(sets, "left")
        sets = sets.withColumn("family", F.coalesce("cluster", "family"))
        groups = _build_groups(
            _find_oversized_families(sets, group_size).join(sets, "left"), n_tasks
        )
        links = _compare(
            groups, _find_cross_cluster_pairs(groups), threshold
        ).unionByName(chained)

    n_links = F.sum("n_links") if count_links else F.lit(None).cast("long")
    return (
        links.drop("other")
        .unionByName(connected_components(links), allowMissingColumns=True)
        .groupBy(F.col("node").alias("set_id"))
        .agg(
            F.min(F.nvl("component_id", "node")).alias("component_id"),
            n_links.alias("n_links"),
        )
    )


def count_tokens() -> Column:
    """How many hashes the column ``tokens`` holds."""
    return (F.octet_length("tokens") / 8).cast("long")


def as_fraction(threshold: float) -> Fraction:
    """A similarity threshold as the exact fraction that its digits stand for."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Whether overlap / union reaches the threshold, in integers; for arrays and for columns."""
    union = size + other_size - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


@dataclass(frozen=True)
class SetGroup:
    """Some sets: the sorted union of their ``tokens``, and per token one bit for each member."""

    ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, sets: Ragged) -> SetGroup:
        """From three rows (ids, sizes and weights) and the tokens of each member."""
        tokens, places = np.unique(sets.values, return_inverse=True)
        bits = np.zeros((len(tokens), (len(sets) + 7) // 8), np.uint8)
        byte, bit = np.divmod(sets.rows, 8)
        np.add.at(
            bits.ravel(), places * bits.shape[1] + byte, (1 << bit).astype(np.uint8)
        )
        return cls(*members, tokens, bits)

    @classmethod
    def load(cls, members: bytes, tokens: bytes, bits: bytes) -> SetGroup:
        """From the columns of a stored group."""
        union = np.frombuffer(tokens, np.uint64)
        matrix = np.frombuffer(bits, np.uint8).reshape(len(union), -1)
        return cls(*np.frombuffer(members, np.int64).reshape(3, -1), union, matrix)

    def incidence(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """Which members have the tokens at some places of the union, a slab of tokens at a time."""
        for start in range(0, len(places), _TOKENS_AT_ONCE):
            bits = self.bits[places[start : start + _TOKENS_AT_ONCE]]
            yield np.unpackbits(bits, axis=1, count=len(self.ids), bitorder="little")


@dataclass(frozen=True)
class ParitySketch:
    """Per member of a group: its size and its number of tokens as ``extents``, and ``parities``.

    Tokens are hashed to a power of two of bits, and each flips its own. So two sets differ in at
    least as many tokens as their parities do in bits (Sandes, Teodoro and Melo, 2020).
    """

    extents: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, sets: Ragged) -> ParitySketch:
        """From the size and the tokens of each member."""
        n_bits = max(
            64, 2 ** int(_PARITIES_PER_TOKEN * sets.lengths.mean()).bit_length()
        )
        places = sets.rows * n_bits + (sets.values % n_bits).view(np.int64)
        is_odd = np.bincount(places, minlength=len(sets) * n_bits) % 2 == 1
        return cls(
            np.stack([sizes, sets.lengths]), np.packbits(is_odd).reshape(len(sets), -1)
        )

    @classmethod
    def load(cls, extents: bytes, parities: bytes) -> ParitySketch:
        """From the columns of a stored group."""
        numbers = np.frombuffer(extents, np.int64).reshape(2, -1)
        return cls(
            numbers, np.frombuffer(parities, np.uint8).reshape(numbers.shape[1], -1)
        )

    def may_link(self, other: ParitySketch, threshold: Fraction) -> bool:
        """False only if no member is similar to a member of the other group."""
        n_bytes = min(self.parities.shape[1], other.parities.shape[1])
        n_different = 4 * n_bytes - self._signs(n_bytes) @ other._signs(n_bytes).T / 2
        (sizes, counts), (other_sizes, other_counts) = (
            self.extents[..., None],
            other.extents,
        )
        bounds = (
            counts + other_counts - np.maximum(n_different, abs(counts - other_counts))
        ) / 2
        return bool(is_similar(bounds, sizes, other_sizes, threshold).any())

    def _signs(self, n_bytes: int) -> np.ndarray:
        """The parities as 1 and -1, folded to the width of a narrower sketch."""
        layers = self.parities.reshape(len(self.parities), -1, n_bytes)
        return 1 - np.float32(2) * np.unpackbits(
            np.bitwise_xor.reduce(layers, axis=1), axis=1
        )


def similar_pairs(
    asking: SetGroup, asked: SetGroup, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """The member numbers, in each of two groups, of all similar pairs between them."""
    _, here, there = np.intersect1d(
        asking.tokens, asked.tokens, True, return_indices=True
    )
    bounds = sum(slab.sum(axis=0, dtype=np.int64) for slab in asking.incidence(here))
    smallest = np.maximum(bounds, asked.sizes.min())
    queries = np.flatnonzero(is_similar(bounds, asking.sizes, smallest, threshold))
    if not len(queries):
        return queries, queries
    overlaps = sum(
        (mine[:, queries].T.astype(np.float32) @ theirs.astype(np.float32)).astype(
            np.int64
        )
        for mine, theirs in zip(asking.incidence(here), asked.incidence(there))
    )
    similar = is_similar(overlaps, asking.sizes[queries, None], asked.sizes, threshold)
    rows, members = similar.nonzero()
    return queries[rows], members


def _find_oversized_families(sets: DataFrame, group_size: int) -> Lookup:
    """The families that need several groups, with their ``n_groups``."""
    places = F.greatest(count_tokens() / _TOKENS_PER_MEMBER, F.lit(1))
    families = sets.groupBy("family").agg(
        F.ceil(F.sum(places) / group_size).alias("n_groups")
    )
    return Lookup.of(families.where(F.col("n_groups") > 1), "family")


def _build_groups(sets: DataFrame, n_tasks: int) -> DataFrame:
    """One row per ``part`` of a family. A group lies wholly within one ``cluster``, or in none."""
    if "cluster" not in sets.columns:
        sets = sets.withColumn("cluster", F.lit(None).cast("long"))
    dealt = (
        sets.withColumn("part", F.zeroifnull(F.pmod(F.xxhash64("set_id"), "n_groups")))
        .withColumn("group", F.xxhash64("family", "part", "cluster"))
        .withColumn("task", F.pmod("group", n_tasks))
    )
    # The groups are read several times, and at most one partition per task holds any.
    return materialize(
        map_groups(dealt, ["task"], _serialize_groups, _GROUPS)
    ).coalesce(n_tasks)


def _serialize_groups(rows: pa.Table) -> Columns:
    members = np.stack([rows[name].to_numpy() for name in ("set_id", "size", "weight")])
    keys = rows["group"].to_numpy()
    order = np.lexsort((members[0], keys))
    parts = np.split(order, np.flatnonzero(run_start_mask(keys[order]))[1:])
    leaders = order[run_start_mask(keys[order])]
    tokens = Ragged.from_binary(rows["tokens"], np.uint64)
    groups = [SetGroup.of(members[:, part], tokens.take(part)) for part in parts]
    sketches = [ParitySketch.of(members[1, part], tokens.take(part)) for part in parts]

    def united(name: str) -> pa.Array:
        hashes = Ragged.from_binary(rows[name], np.int64).take(order)
        bounds = np.append(
            hashes.offsets[:-1][run_start_mask(keys[order])], len(hashes.values)
        )
        return Ragged(hashes.values, bounds).distinct().to_lists()

    return {
        "group_id": [group.ids[0] for group in groups],
        **{name: rows[name].take(leaders) for name in ("family", "part", "cluster")},
        "n_members": list(map(len, parts)),
        "members": [members[:, part].tobytes() for part in parts],
        "tokens": [group.tokens.tobytes() for group in groups],
        "bits": [group.bits.tobytes() for group in groups],
        "extents": [sketch.extents.tobytes() for sketch in sketches],
        "parities": [sketch.parities.tobytes() for sketch in sketches],
        "probes": united("probes"),
        "marks": united("marks"),
    }


def _find_pairs_sharing_key(groups: DataFrame, owner: Column) -> DataFrame:
    """The pairs of owners, ``low`` and ``high``, in which a probe of one is a mark of the other.

    The owners of a mark are kept as bits, 64 to a row. They are numbered by how many marks they
    have, so that those which share common keys also share rows.
    """
    keyed = groups.select(owner.alias("owner"), "probes", "marks")
    sized = keyed.groupBy("owner").agg(F.sum(F.size("marks")).alias("n_marks"))
    number = F.monotonically_increasing_id().alias("number")
    numbers = Lookup.of(
        sized.orderBy("n_marks", "owner").select("owner", number), "owner"
    )

    marks = (
        numbers.join(keyed.drop("probes"))
        .select(F.explode("marks").alias("key"), "number")
        .groupBy("key", (F.col("number") - F.col("number") % 64).alias("first"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("owners"))
    )
    probes = keyed.select(
        F.col("owner").alias("probing"), F.explode("probes").alias("key")
    )
    hits = probes.distinct().join(marks, "key").groupBy("probing", "first")
    places = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda at: F.getbit("owners", at) == 1
    )
    pairs = (
        hits.agg(F.bit_or("owners").alias("owners"))
        .withColumn("place", F.explode(places))
        .join(numbers.frame, F.col("number") == F.col("first") + F.col("place"))
        .where(F.col("probing") != F.col("owner"))
    )
    low = F.least("probing", "owner")
    high = F.greatest("probing", "owner")
    return pairs.select(low.alias("low"), high.alias("high")).distinct()


def _build_chain_pairs(groups: DataFrame) -> DataFrame:
    """Each group with the next one of its family, and the families' first ones with each other."""
    firsts = _find_pairs_sharing_key(
        groups.where(F.col("part") == 0), F.col("group_id")
    )
    these = groups.select("family", "part", F.col("group_id").alias("low"))
    those = groups.select("family", F.col("part") - 1, "group_id").toDF(
        "family", "part", "high"
    )
    return (
        these.join(those, ["family", "part"]).select("low", "high").unionByName(firsts)
    )


def _assign_clusters(links: DataFrame) -> Lookup:
    """The ``cluster`` of every linked set, including the smallest one, after which it is named.

    Left out, that set could lend its id to a group outside, which would then pass for the cluster.
    """
    both = F.explode(F.array("node", "component_id"))
    members = connected_components(links).select(both, "component_id").distinct()
    return Lookup.of(members.toDF("set_id", "cluster"), "set_id")


def _find_cross_cluster_pairs(groups: DataFrame) -> DataFrame:
    """Like `_sharing_a_key`, where all the groups of a cluster act as one."""
    units = groups.withColumn("unit", F.coalesce("cluster", "group_id"))
    pairs = _find_pairs_sharing_key(units, F.col("unit")).toDF("one", "other")
    members = units.select("unit", "group_id")
    pairs = pairs.join(members.toDF("one", "low"), "one")
    return pairs.join(members.toDF("other", "high"), "other").select("low", "high")


def _join_pair_groups(
    meetings: DataFrame, groups: DataFrame, *columns: str
) -> DataFrame:
    """Add some columns of the groups ``low`` and ``high``, as ``asking`` and ``asked``."""
    stored = groups.select("group_id", F.struct(*columns))
    with_asking = meetings.join(stored.toDF("low", "asking"), "low")
    return with_asking.join(stored.toDF("high", "asked"), "high")


def _promising(
    groups: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """The meetings that the groups' sketches cannot rule out."""

    def screen(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            sides = (batch[name].to_pylist() for name in ("asking", "asked"))
            kept = [
                ParitySketch.load(**a).may_link(ParitySketch.load(**b), threshold)
                for a, b in zip(*sides)
            ]
            yield {name: batch[name].filter(kept) for name in ("low", "high")}

    sketched = _join_pair_groups(meetings, groups, "extents", "parities")
    return materialize(map_partitions(sketched, screen, "low long, high long"))


def _compare(groups: DataFrame, meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """The links within each group and in each meeting: node, other and n_links."""
    promising = _promising(groups, meetings, threshold)
    across = _join_pair_groups(promising, groups, "members", "tokens", "bits").select(
        "asking", "asked"
    )
    within = groups.where(F.col("n_members") > 1).select(
        F.struct("members", "tokens", "bits")
    )
    pairs = across.unionByName(within.toDF("asking"), allowMissingColumns=True)
    meet = partial(_compare_group_pairs, threshold=threshold)
    links = map_partitions(pairs, meet, "node long, other long, n_links long")
    links, found = measure(links, n_rows=F.count("*"))
    return links.coalesce(
        n_parts(groups.sparkSession, found["n_rows"], _LINKS_PER_TASK)
    )


def _compare_group_pairs(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    for batch in filter(len, batches):
        meetings = zip(batch["asking"], batch["asked"])
        found = [
            _compute_links(asking.as_py(), asked.as_py(), threshold)
            for asking, asked in meetings
        ]
        yield dict(zip(("node", "other", "n_links"), np.hstack(found)))


def _compute_links(first: dict, second: dict | None, threshold: Fraction) -> np.ndarray:
    """Three rows: each linked set, a set that stands for its component here, and its links.

    Without a second group, these are the links within the first.
    """
    asking = SetGroup.load(**first)
    asked = SetGroup.load(**(second or first))
    ids = np.append(asking.ids, asked.ids)
    weights = np.append(asking.weights, asked.weights)
    these, those = similar_pairs(asking, asked, threshold)
    if second:
        those = those + len(asking.ids)
    else:
        these, those = these[these < those], those[these < those]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, np.append(these, those), weights[np.append(those, these)])
    roots = ids[find_component_roots(len(ids), these, those)]
    return np.stack([ids, roots, n_links])[:, n_links > 0]
