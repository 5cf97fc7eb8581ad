"""Exact repeated passages across documents, by suffix arrays.

Every string of ``LENGTH`` bytes is filed under the smallest hash of the grams inside it, so equal strings
meet in the same shard wherever they stand. Texts are handled in batches. A batch first sends the distinct hashes
of its strings, packed, and learns which of them other texts have too. Only strings under those travel, each once
a batch. A shard sorts the suffixes of its strings; neighbours that share ``LENGTH`` bytes are the same string. Each
batch gets the smallest holders back in the order in which it sent the strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.packed_numbers import pack, unpack
from nextword.llm.suffix_arrays import STOP, common_prefixes, suffix_array
from nextword.session import work_dir

LENGTH = 50
GRAM_BYTES = 16
#: Texts of about so many bytes share a batch; a longer text is a batch by itself.
BATCH_BYTES = 4_000_000
#: Suffixes are sorted in blocks of so many bytes; longer lists under one hash are merged by binary search.
BLOCK_BYTES = 1_000_000
#: So many blocks travel together as one shard.
BLOCKS_TOGETHER = 8
#: Grams of so many places are hashed at once, which keeps the arrays short.
HASHED_AT_ONCE = 1 << 18
#: Hashes of texts of about so many bytes are compared in one group.
COMPARED_BYTES = 32_000_000
_PLACE_BITS = np.uint64(31)
_MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: Strings are filed by the first 48 bits of a gram's hash; more would only take space.
_UNUSED_BITS = np.uint64(16)

_BATCH = "holders array<bigint>, sizes array<bigint>, texts binary"
_ASKED = "batch bigint, part bigint, keys binary, several binary"
_SHARED = "batch bigint, part bigint, shared binary, amount bigint, found bigint"
_SENT = "batch bigint, shard bigint, blocks binary, sizes binary, holders binary, strings binary"
_HELD = "batch bigint, shard bigint, changes binary, places binary, holders binary"


def _least_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(key, place)`` of the gram with the smallest hash in each string of ``length`` bytes."""
    keys = data.astype(np.uint64) + np.uint64(1)
    for i, multiplier in enumerate(_MULTIPLIERS):  # grams of 2, 4, 8 and 16 bytes
        keys = keys[: -(1 << i)] * multiplier + keys[1 << i :]
    keys = (keys ^ (keys >> np.uint64(32))) * _MULTIPLIERS[0]
    least = (keys >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(keys), dtype=np.uint64)
    window, width = length - GRAM_BYTES + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    chosen = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return keys[chosen], chosen


def filed_strings(data: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``(key, start, end, text)``: runs of string starts in ``data`` that are filed under the same gram.

    Texts of ``sizes`` bytes begin at ``firsts``, with at least one other byte after each. No string leaves its text.
    """
    behind = firsts + np.maximum(sizes - length + 1, 0)
    borders = np.unique(np.concatenate((firsts, behind)))
    found = []
    for low in range(0, len(data) - length + 1, HASHED_AT_ONCE):
        keys, chosen = _least_grams(data[low : low + HASHED_AT_ONCE + length - 1], length)
        cut = np.concatenate(([True], chosen[1:] != chosen[:-1]))
        cut[borders[slice(*np.searchsorted(borders, (low, low + len(cut))))] - low] = True
        starts = np.flatnonzero(cut)
        # The smallest hashes crowd at the low end; mixed once more, they fill the range of keys evenly.
        found.append((keys[starts] * _MULTIPLIERS[1] >> _UNUSED_BITS, starts + low, np.append(starts[1:], len(cut)) + low))
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    keys, starts, ends = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(firsts, starts, "right") - 1
    inside = starts < behind[text]
    return keys[inside], starts[inside], ends[inside], text[inside]


def first_holders(strings: list[bytes], holders: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each place in each string, the smallest holder of the ``length`` bytes that start there.

    ``holders[i]`` is the smallest document with ``strings[i]``. The strings are cut into blocks with a suffix
    array each. A block's distinct pieces come out sorted, and every other block looks its own up in them.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    block = np.cumsum(sizes) // BLOCK_BYTES
    tables, found = [], [None] * len(strings)
    for number in np.unique(block):
        chosen = np.flatnonzero(block == number)
        data = np.frombuffer(b"".join(strings[i] + bytes([STOP]) for i in chosen), np.uint8)
        starts = np.concatenate(([0], np.cumsum(sizes[chosen])[:-1]))
        order, rank = suffix_array(data)
        common = common_prefixes(data, order, rank, starts, length)
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        whole = np.arange(len(data)) + length < (starts + sizes[chosen])[owner]
        # Suffixes that equal the one before in all bytes have its group; parts of strings have none.
        group = np.cumsum(common < length) - 1
        least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group[whole[order]], holders[chosen][owner[order[whole[order]]]])
        sample = np.full(len(least), -1)
        sample[group[whole[order]]] = order[whole[order]]
        used = np.flatnonzero(sample >= 0)
        tables.append([data, sample[used], least, used, chosen, starts, group[rank]])
    if len(tables) > 1:
        pieces = [np.lib.stride_tricks.sliding_window_view(t[0], length)[t[1]].copy().view(f"S{length}").ravel() for t in tables]
        merged = [t[2].copy() for t in tables]
        for i, mine in enumerate(pieces):
            for j, theirs in enumerate(pieces):
                if i != j and len(theirs) and len(mine):
                    at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
                    same = theirs[at] == mine
                    own, other = tables[i][3][same], tables[j][3][at[same]]
                    merged[i][own] = np.minimum(merged[i][own], tables[j][2][other])
        for table, least in zip(tables, merged):
            table[2] = least
    for _, _, least, _, chosen, starts, group in tables:
        for i, start in zip(chosen, starts):
            found[i] = least[group[start : start + len(strings[i]) - length + 1]]
    return found


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sizes = pc.binary_length(rows.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if start == end:
                continue
            part = rows.slice(start, end - start)
            stop = bytes([STOP])
            data = stop.join(part.column("text").cast(pa.binary()).to_pylist()) + stop
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [
                    whole(part.column("doc_id")), whole(part.column("holder")), whole(pa.array(sizes[start:end])),
                    pa.array([zstandard.compress(data)], pa.binary()),
                ],
                names=["ids", "holders", "sizes", "texts"],
            )


def _scaled(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal parts of the range of keys holds each key."""
    return ((keys >> _UNUSED_BITS) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _pieces(numbers: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of each run of equal values in the ascending ``numbers``."""
    starts = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(numbers)]))


def _listed(firsts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Places of the entries of the lists ``which``, one list after the other; list i has ``sizes[i]`` from ``firsts[i]``."""
    own = sizes[which]
    return np.arange(own.sum()) + np.repeat(firsts[which] - np.cumsum(own) + own, own)


class _Batch:
    """One stored batch: its texts with a stop after each, and the runs of strings filed under each key, in their order."""

    def __init__(self, columns: dict[str, pa.Array]):
        self.number = columns["batch"][0].as_py()
        self.sizes = columns["sizes"].flatten().to_numpy()
        self.firsts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.bytes = zstandard.decompress(columns["texts"][0].as_py())
        self.data = np.frombuffer(self.bytes, np.uint8)
        holders = columns["holders"].flatten()
        named = holders.is_valid().to_numpy(zero_copy_only=False)
        runs = filed_strings(self.data, self.firsts, self.sizes)
        runs = [x[named[runs[3]]] for x in runs]
        order = np.argsort(runs[0], kind="stable")
        self.keys, self.starts, self.ends, self.text = (x[order] for x in runs)
        self.holders = holders.fill_null(0).to_numpy()[self.text]
        self.fresh = np.diff(self.keys, prepend=np.uint64(1 << 63)) != 0

    def share(self, answers: list[dict] | None) -> None:
        """Keep only runs whose key other texts have too, and number their different strings in ``which``."""
        answers = sorted(answers or [], key=lambda x: x["part"])
        bits = [np.unpackbits(np.frombuffer(x["shared"], np.uint8), count=x["amount"]) for x in answers]
        shared = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)[np.cumsum(self.fresh) - 1]
        self.keys, self.starts, self.ends, self.holders = (x[shared] for x in (self.keys, self.starts, self.ends, self.holders))
        numbers: dict[bytes, int] = {}
        ends = (self.ends + LENGTH - 1).tolist()
        found = [numbers.setdefault(self.bytes[a:b], len(numbers)) for a, b in zip(self.starts.tolist(), ends)]
        self.strings, self.which = list(numbers), np.array(found, np.int64)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], _Batch]]:
    """Stored batches one by one, as their columns and unpacked."""
    for several in batches:
        for i in range(len(several)):
            columns = dict(zip(several.schema.names, several.slice(i, 1).columns))
            yield columns, _Batch(columns)


def _keys(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's distinct keys by parts of their range, and which of them several of its texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _each(batches):
            firsts = np.flatnonzero(batch.fresh)
            lasts = np.append(firsts[1:], len(batch.keys))[: len(firsts)] - 1
            keys, several = batch.keys[firsts], batch.text[firsts] != batch.text[lasts]
            part = _scaled(keys, parts)
            rows = [
                (batch.number, int(part[a]), pack(np.diff(keys[a:b], prepend=np.uint64(0))), np.packbits(several[a:b]).tobytes())
                for a, b in _pieces(part)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["batch", "part", "keys", "several"])

    return run


def _shared(asked: pa.Table) -> pa.Table:
    """For each batch's keys, whether more than one text has them."""
    keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in asked.column("keys").to_pylist()]
    sizes = [len(x) for x in keys]
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(asked.column("several").to_pylist(), sizes)]
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    shared = (np.bincount(inverse, 1 + np.concatenate(bits)) > 1)[inverse]
    own = [shared[end - size : end] for end, size in zip(np.cumsum(sizes), sizes)]
    packed, found = pa.array([np.packbits(x).tobytes() for x in own], pa.binary()), pa.array([int(x.sum()) for x in own], pa.int64())
    columns = [asked.column("batch"), asked.column("part"), packed, pa.array(sizes, pa.int64()), found]
    return pa.table(columns, names=["batch", "part", "shared", "amount", "found"])


def _strings(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's different strings under shared keys by shard, with the smallest document that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, batch in _each(batches):
            batch.share(columns["answers"][0].as_py())
            holders = np.full(len(batch.strings), np.iinfo(np.int64).max)
            np.minimum.at(holders, batch.which, batch.holders)
            block = np.zeros(len(batch.strings), np.int64)
            block[batch.which] = _scaled(batch.keys, blocks)
            sizes = np.array([len(x) for x in batch.strings], np.uint32)
            for a, b in _pieces(block // BLOCKS_TOGETHER):
                packed = [pack((block[a:b] % BLOCKS_TOGETHER).astype(np.uint8)), pack(sizes[a:b]), pack(holders[a:b])]
                packed.append(zstandard.compress(b"".join(batch.strings[a:b])))
                row = [batch.number, int(block[a]) // BLOCKS_TOGETHER, *packed]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in row], names=["batch", "shard", "blocks", "sizes", "holders", "strings"]
                )

    return run


def _shard(sent: pa.Table) -> pa.Table:
    """For each batch's strings, the places in them where the smallest holder changes, and to which."""
    numbers: dict[bytes, int] = {}
    which, holders, blocks = [], [], []
    for row in sent.select(["blocks", "sizes", "holders", "strings"]).to_pylist():
        ends = np.cumsum(unpack(row["sizes"], np.uint32), dtype=np.int64).tolist()
        data = zstandard.decompress(row["strings"])
        which.append(np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip([0, *ends], ends)]))
        holders.append(unpack(row["holders"], np.int64))
        blocks.append(unpack(row["blocks"], np.uint8))
    strings, every = list(numbers), np.concatenate(which)
    least = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(least, every, np.concatenate(holders))
    block = np.zeros(len(strings), np.int64)
    block[every] = np.concatenate(blocks)
    found = [np.zeros(0, np.int64)] * len(strings)
    for number in np.unique(block):
        chosen = np.flatnonzero(block == number).tolist()
        for i, own in zip(chosen, first_holders([strings[i] for i in chosen], least[chosen])):
            found[i] = own
    sizes = np.array([len(x) for x in found])
    firsts = np.cumsum(sizes) - sizes
    flat = np.concatenate(found)
    changed = np.concatenate(([True], flat[1:] != flat[:-1]))
    changed[firsts] = True
    places = (np.arange(len(flat)) - np.repeat(firsts, sizes))[changed].astype(np.uint32)
    changes, flat = np.add.reduceat(changed, firsts, dtype=np.int64), flat[changed]
    firsts = np.cumsum(changes) - changes
    rows = []
    for own in which:
        listed = _listed(firsts, changes, own)
        rows.append((pack(changes[own].astype(np.uint32)), pack(places[listed]), pack(flat[listed])))
    columns = [sent.column("batch"), sent.column("shard"), *(pa.array(x, pa.binary()) for x in zip(*rows))]
    return pa.table(columns, names=["batch", "shard", "changes", "places", "holders"])


def _removed(batch: _Batch, held: list[dict]) -> np.ndarray:
    """Which bytes of a batch lie in a string that an earlier document has."""
    held = sorted(held, key=lambda x: x["shard"])
    column = lambda name, kind: np.concatenate([np.zeros(0, kind), *(unpack(x[name], kind) for x in held)]).astype(np.int64)
    changes, places, holders = column("changes", np.uint32), column("places", np.uint32), column("holders", np.int64)
    firsts = np.cumsum(changes) - changes
    until = np.append(places[1:], 0)
    until[firsts + changes - 1] = np.iinfo(np.int64).max  # the last holder's part goes on to the end of the run
    listed = _listed(firsts, changes, batch.which)
    run = np.repeat(np.arange(len(batch.which)), changes[batch.which])
    earlier = holders[listed] < batch.holders[run]
    listed, run = listed[earlier], run[earlier]
    begins = batch.starts[run] + places[listed]
    ends = np.minimum(until[listed], (batch.ends - batch.starts)[run]) + batch.starts[run] + LENGTH - 1
    edges = np.zeros(len(batch.data) + 1, np.int32)
    np.add.at(edges, begins, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges, dtype=np.int32)[:-1] > 0


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns, batch in _each(batches):
        batch.share(columns["answers"][0].as_py())
        gone = _removed(batch, columns["held"][0].as_py() or [])
        begun = gone & ~np.concatenate(([False], gone[:-1]))
        removed, spans = (np.add.reduceat(x, batch.firsts, dtype=np.int64) for x in (gone, begun))
        texts = zip(batch.firsts.tolist(), (batch.firsts + batch.sizes).tolist())
        kept = [batch.data[a:b][~gone[a:b]].tobytes() for a, b in texts]
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        yield pa.RecordBatch.from_arrays(
            [columns["ids"].flatten(), *map(pa.array, (batch.sizes, removed, spans)), pa.array(digests), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` without bytes that lie in a string of LENGTH bytes of a smaller ``doc_id``.

    Texts are UTF-8 bytes, and strings are judged on the whole input, not on what is left. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256, kept``: the size, the bytes and unbroken runs removed, and the rest with its digest.
    Null texts are empty. Rows with the same ``doc_id`` do not remove from each other; rows with a null one
    stay whole and remove nothing.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("doc_id").cast("bigint").alias("holder"), F.coalesce("text", F.lit("")).alias("text"))
    made = rows.mapInArrow(_batches, f"ids array<{kind}>, {_BATCH}").withColumn("batch", F.monotonically_increasing_id())
    # Few batches to a row group, so that readers hold few at a time.
    made.write.option("compression", "zstd").option("parquet.block.row.count.limit", 2).parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    size = batches.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.lit(0))).first()[0]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(2 * tasks, size // COMPARED_BYTES)
    asked = batches.drop("ids").mapInArrow(_keys(parts), _ASKED)
    asked.groupBy("part").applyInArrow(_shared, _SHARED).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # A string with its neighbours under the same key takes about LENGTH and half as many bytes.
    strings = shared.agg(F.coalesce(F.sum("found"), F.lit(0))).first()[0]
    blocks = 1 + strings * LENGTH * 3 // 2 // shard_bytes
    answers = shared.groupBy("batch").agg(F.collect_list(F.struct("part", "shared", "amount")).alias("answers"))
    # Both uses of this join read the same two shuffles.
    known = batches.join(answers, "batch", "left")
    # A named number of tasks is kept: packed strings look too small for the work that they make.
    sent = known.drop("ids").mapInArrow(_strings(blocks), _SENT).repartition(tasks, "shard")
    held = sent.groupBy("shard").applyInArrow(_shard, _HELD)
    held = held.groupBy("batch").agg(F.collect_list(F.struct("shard", "changes", "places", "holders")).alias("held"))
    return known.join(held, "batch", "left").mapInArrow(
        _kept, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
