"""Group near-duplicate documents by min-max hashing.

A document's set is its distinct five-word shingles.  Each permutation of the
hashes gives two signature values, the smallest and the largest, so half the
usual number of permutations is needed.  Five values make a band; documents
that agree in a band are candidates.  With 46 bands a pair at the threshold of
0.75 is missed about 4 times in a million.  Candidates are confirmed on their
full sets.

Documents with equal sets are one class and enter once.  A band shared by many
classes is not turned into all its pairs.  The member that agrees with the
others in most bands leads and is compared with them; most near copies are
linked then.  Where a band still holds unlinked members, all that have the same
leader are dealt to blocks of bounded size, and a task counts the common
shingles of two whole blocks at once, so a set is sent once for each block and
not once for each pair.  No link is lost, and the number of steps does not
depend on how many edited copies a text has.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import settled, stored
from loanbook.llm.words import slices

WORDS = 5  # in a shingle
ROWS, BANDS = 5, 46  # values in a band, bands
PERMUTATIONS = ROWS * BANDS // 2
CHUNK = 1 << 10  # shingles permuted at once
BYTES = 1 << 15  # of text hashed at once; a longer word is hashed whole
FEW = 1 << 11  # sets in a block; BLOCK shingles, unless one set has more
BLOCK = 1 << 20
REST = 1 / 128  # shingles in more than this share of two blocks' pairs are counted by matrix product, the rest pair by pair


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of their distinct shingles' hashes.

    A word's hash is the sum, over its bytes, of a random number for the byte
    times one for its place, so all words of many texts are hashed together.
    """

    def __init__(self) -> None:
        self.random = np.random.default_rng(21)
        self.of_byte = self.random.integers(1, 2**63, 256, dtype=np.uint64)
        self.of_byte[ord("A") : ord("Z") + 1] = self.of_byte[ord("a") : ord("z") + 1]
        self.is_space = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
        self.of_byte[self.is_space] = 0
        self.of_place = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("").cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        starts, hashes = self._words(data, ends)
        shingles = _shingled(hashes, WORDS)
        sets = []
        for a, b in itertools.pairwise(np.searchsorted(starts, ends).tolist()):
            own = np.sort(shingles[a : b - WORDS + 1]) if b - a >= WORDS else _shingled(hashes[a:b], b - a)
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
        return sets

    def _words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and its hash."""
        space = self.is_space[data]
        first = ~space
        first[1:] &= space[:-1]
        begins = ends[ends < len(data)]
        first[begins] = ~space[begins]
        starts = np.flatnonzero(first)
        hashes = np.empty(len(starts), np.uint64)
        cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(data), BYTES))).tolist(), len(starts)]
        for a, b in itertools.pairwise(cuts):
            if a == b:
                continue
            begin, end = starts[a], starts[b] if b < len(starts) else len(data)
            own = starts[a:b] - begin
            sizes = np.diff(own, append=end - begin)
            while len(self.of_place) < sizes.max():
                self.of_place = np.concatenate([self.of_place, self.random.integers(0, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)])
            place = np.arange(end - begin) - np.repeat(own, sizes)
            hashes[a:b] = np.add.reduceat(self.of_byte[data[begin:end]] * self.of_place[place], own)
        return starts, _mix(hashes)


def _shingled(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` words."""
    n = len(words) - size + 1
    if n < 1 or not size:
        return words[:0]
    shingles = words[:n]
    for i in range(1, size):
        shingles = _mix(shingles) + words[i : i + n]
    return _mix(shingles)


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    numbers = random.integers(0, 2**31, (2, PERMUTATIONS, 1), dtype=np.uint32)
    return numbers[0] * np.uint32(2) + np.uint32(1), numbers[1]


def bands(sets: list[np.ndarray], permutations: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row for each set with one number per band: equal in two sets if the band's signature values are.

    The upper halves of the hashes are permuted.  Sets that agree in a band by
    chance are told apart when their shingles are compared.
    """
    factor, flip = permutations
    values = np.empty((len(sets), 2, PERMUTATIONS), np.uint32)
    for (low, high), shingles in zip(values, sets):
        low[:], high[:] = 2**32 - 1, 0
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), CHUNK):
            mixed = (short[i : i + CHUNK] ^ flip) * factor
            np.minimum(low, mixed.min(axis=1), out=low)
            np.maximum(high, mixed.max(axis=1), out=high)
    rows = values.reshape(len(sets), BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = _mix(key + np.uint64(1)) + rows[:, :, i]
    return _mix(key).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of longs."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *(r.view(np.int64) for r in rows)]))


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, permutations = Shingler(), _permutations()
        for batch in slices(batches, "text"):
            sets = shingler(batch.column("text"))
            found = bands(sets, permutations)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 _lists([row if len(s) else row[:0] for row, s in zip(found, sets)])],
                names=["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def full_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(shingler(batch.column("text")))], names=["doc_id", "shingles"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, from links ``a``, ``b``.

    Each step joins every node with its smallest neighbour and goes on with
    the links between what is left, so the number of nodes at least halves.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    all_nodes = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).withColumn("up", F.least("node", "up"))
        parent = stored(_to_roots(stored(parent, "parents")), "roots")
        all_nodes = parent if all_nodes is None else stored(
            all_nodes.join(parent.select(F.col("node").alias("up"), F.col("up").alias("top")), "up", "left")
            .select("node", F.coalesce("top", "up").alias("up")).union(
                parent.join(all_nodes.select("node"), "node", "left_anti").select("node", "up")), "components")
        a, b = (parent.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in ("a", "b"))
        links = stored(links.join(a, "a").join(b, "b").where("a_up != b_up")
                       .select(F.col("a_up").alias("a"), F.col("b_up").alias("b")).distinct(), "links")
    if all_nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return all_nodes.select("node", F.col("up").alias("component"))


def _to_roots(parent: DataFrame) -> DataFrame:
    """Follow ``up`` to its end, twice as far in each step."""
    while True:
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        further = stored(parent.join(above, "up").select("node", F.col("top").alias("new"), "up"), "parents")
        done = further.where("new != up").isEmpty()
        parent = further.select("node", F.col("new").alias("up"))
        if done:
            return parent


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked key, itself included) and ``kept`` (is it its own?).

    Two documents are linked if their sets' intersection holds at least
    ``percent`` per cent of their union.  A text with fewer than five words is
    one shingle; null texts and texts without words have none and are linked
    with nothing.  Keys must be unique and not null.
    """
    signed = stored(signatures(docs, key, text), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    # component: the smallest document known to be linked.
    entries = classes.select(F.explode("bands").alias("part"), "doc", "n", F.col("doc").alias("component"))
    members = stored(_undecided(entries), "members")
    sets = stored(full_sets(docs.join(members.select(F.col("doc").alias(key)).distinct(), key, "left_semi"), key, text), "sets")

    led = stored(_led(members), "led")
    links = stored(_confirmed(_to_compare(led, percent), sets, percent), "confirmed")
    joined = components(links)
    rest = led.join(joined.withColumnRenamed("node", "doc").withColumnRenamed("component", "joined"), "doc", "left")
    rest = _undecided(rest.withColumn("component", F.coalesce("joined", "component")))
    heads = joined.select(F.col("node").alias("lead"), F.col("component").alias("head"))
    rest = (rest.select(F.col("leader.doc").alias("lead"), "doc", "n", "component").distinct().join(heads, "lead", "left")
            .select("lead", "doc", "n", F.coalesce(F.col("component") == F.col("head"), F.lit(False)).alias("linked")))
    found = stored(_links_in_blocks(stored(rest, "rest"), sets, percent), "found")
    if not found.isEmpty():
        joined = components(links.union(found))

    classes = classes.join(joined.select(F.col("node").alias("doc"), F.col("component").alias("joined")), "doc", "left")
    component = F.coalesce("joined", "doc")
    named = classes.select("set_id", component.alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _undecided(members: DataFrame) -> DataFrame:
    """The members of those parts that hold more than one component."""
    ends = members.groupBy("part").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    return members.join(ends.where("first < last").select("part"), "part", "left_semi")


def _led(members: DataFrame) -> DataFrame:
    """Members with their part's leader and smallest size; leaders themselves go.

    A part is led by the set that meets most others, among all parts that its
    members are in: the parts of one text overlap, so one leader serves most.
    """
    sizes = members.groupBy("part").agg(F.count("*").alias("size"))
    met = members.join(sizes, "part").groupBy("doc").agg(F.sum("size").alias("met"))
    leaders = members.join(met, "doc").groupBy("part").agg(
        F.max(F.struct("met", "doc", "n", "component")).alias("leader"), F.min("n").alias("least"))
    near = stored(members.join(leaders, "part"), "near")
    wider = near.groupBy("doc").agg(F.max("leader").alias("wider"))
    common = near.select("part", "doc").join(wider, "doc").groupBy("part").agg(F.max("wider").alias("leader"))
    return near.drop("leader").join(common, "part").where("doc != leader.doc")


def _to_compare(led: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member and its leader, unless they are linked already or differ too much in size."""
    small, large = F.least("n", "leader.n"), F.greatest("n", "leader.n")
    return (led.where("component != leader.component").where(small * 100 >= large * percent)
            .select(F.least("doc", "leader.doc").alias("a"), F.greatest("doc", "leader.doc").alias("b")).distinct())


def _links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked sets with the same leader, ``lead``.

    Sets that are ``linked`` with the leader have blocks of their own, which are
    not compared with each other.
    """
    def blocks(linked: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(linked) / FEW, F.coalesce(F.sum(F.when(linked, F.col("n"))), F.lit(0)) / BLOCK))

    numbers = members.groupBy("lead").agg(blocks(F.col("linked")).alias("near"), blocks(~F.col("linked")).alias("far")).where("far > 0")
    deal = lambda number: F.pmod(F.xxhash64("doc"), F.greatest(F.col(number), F.lit(1)))
    dealt = members.join(numbers, "lead").select(
        "lead", "doc", F.when(F.col("linked"), deal("near")).otherwise(F.col("near") + deal("far")).alias("block"),
        F.sequence(F.when(F.col("linked"), F.col("near")).otherwise(F.lit(0)), F.col("near") + F.col("far") - 1).alias("others"))
    pairs = (dealt.join(sets.withColumnRenamed("doc_id", "doc"), "doc").withColumn("other", F.explode("others"))
             .select("lead", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") > F.col("other")).alias("second"), "doc", "shingles"))

    def run(group: pa.Table) -> pa.Table:
        docs, second = group.column("doc").to_numpy(), group.column("second").to_numpy()
        shingles = group.column("shingles").combine_chunks()
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        numbers = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
        # A block paired with itself has one side only.
        sides = [~second, second] if second.any() and not second.all() else [np.ones(len(docs), bool)] * 2
        common = common_shingles(*((sizes[side], numbers[np.repeat(side, sizes)]) for side in sides))
        a, b = sides
        enough = -(-(sizes[a][:, None] + sizes[b]) * percent // (100 + percent))
        return pa.table(dict(zip("ab", _stars(common >= enough, docs[a], docs[b]))))

    return pairs.groupBy("lead", "low", "high").applyInArrow(run, "a long, b long")


def common_shingles(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``.

    Both are given as the sizes of their sets and the numbers of all their
    shingles, set by set.
    """
    (size_a, of_a), (size_b, of_b) = a, b
    row_a, row_b = np.repeat(np.arange(len(size_a)), size_a), np.repeat(np.arange(len(size_b)), size_b)
    n = max(of_a.max(), of_b.max()) + 1
    in_a, in_b = np.bincount(of_a, minlength=n), np.bincount(of_b, minlength=n)
    frequent = in_a * in_b > REST * len(size_a) * len(size_b)
    common = np.zeros((len(size_a), len(size_b)), np.float32)

    chosen = np.flatnonzero(frequent)
    for i in range(0, len(chosen), CHUNK):
        place = np.full(n, -1)
        place[chosen[i : i + CHUNK]] = np.arange(len(chosen[i : i + CHUNK]))
        has = []
        for size, row, of in ((len(size_a), row_a, of_a), (len(size_b), row_b, of_b)):
            at = place[of]
            has.append(np.zeros((size, CHUNK), np.float32))
            has[-1][row[at >= 0], at[at >= 0]] = 1
        common += has[0] @ has[1].T

    rare = ~frequent[of_a] & (in_b[of_a] > 0)
    row_a, of_a = row_a[rare], of_a[rare]
    row_b, starts = row_b[np.argsort(of_b, kind="stable")], np.cumsum(in_b) - in_b
    ends = np.cumsum(in_b[of_a])
    cuts = [*np.unique(np.searchsorted(ends, np.arange(0, ends[-1], BLOCK))).tolist(), len(ends)] if len(ends) else []
    for x, y in itertools.pairwise(cuts):
        times = in_b[of_a[x:y]]
        before = np.cumsum(times) - times
        partner = row_b[np.arange(times.sum()) + np.repeat(starts[of_a[x:y]] - before, times)]
        np.add.at(common, (np.repeat(row_a[x:y], times), partner), 1)
    return common


def _stars(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links between ``a`` and ``b``, as few as connect the same documents: each with the first of its group."""
    roots, members = [a[:0]], [a[:0]]
    left = linked.any(axis=1)
    while left.any():
        new = np.zeros(len(a), bool)
        new[left.argmax()] = True
        root, rows, columns = a[left.argmax()], new.copy(), np.zeros(len(b), bool)
        while new.any():
            reached = linked[new].any(axis=0) & ~columns
            columns |= reached
            new = linked[:, reached].any(axis=1) & ~rows
            rows |= new
        members += [a[rows], b[columns]]
        roots.append(np.full(rows.sum() + columns.sum(), root))
        left &= ~rows
    return np.concatenate(roots), np.concatenate(members)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    a, b = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(b, "b").join(a, "a").where(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent).select("a", "b")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near duplicates the one with the smallest key.

    Rows with a null key all stay and are not compared.
    """
    with_key = docs.where(F.col(key).isNotNull())
    kept = settled(docs.sparkSession, lambda: near_duplicates(with_key, key, text, percent).where("kept").select(F.col("doc_id").alias(key)), "kept")
    return with_key.join(kept, key, "left_semi").select(docs.columns).union(docs.where(F.col(key).isNull()))
