"""Members' items in tiers, ranked, straight from a catalogue held by the task.

A member's recommendations are a large part of the catalogue, so all members'
together are far more rows than any input has. Each task therefore gets the
items of one buying level followed by some members of that level, and puts out
members already in order: these rows are never shuffled, sorted or kept.

Members of like taste get much the same items. They are put out together, a
short run of ranks of each in turn, so that the runs repeat each other and
columnar files of the result stay small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Task code of this module is shipped to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIERS = ["P0", "P1", "P2", "P3", "P4", "P5", "P6"]
ROWS_AT_ONCE = 1 << 20
RUN = 64
RANKED = "dt string, id_code long, tier int, ahead int, spu_ids array<long>, spu_names array<string>, scores array<long>, hot array<boolean>"


def tier_rules(c, b, k, h, n, y) -> list:
    """Whether an item is in each of ``TIERS`` by its flags: category ``c``, brand ``b``, cart ``k``, hot ``h``, normal ``n``,
    older purchase ``y``. The flags are columns or boolean arrays."""
    return [b & c & k, b & c & ~k, c & h & ~b, b & h & ~c, c & n & ~b, b & n & ~c, y & ~b & ~c]


# An item's flags as one number, and the tiers that each such number stands for. A recent purchase rules out all.
C, B, K, H, N, Y, R = (1 << i for i in range(7))
_STATES = np.arange(128)
IN_TIER = np.array(tier_rules(*(_STATES & flag > 0 for flag in (C, B, K, H, N, Y)))) & (_STATES & R == 0)


class Shop(NamedTuple):
    """The items of one batch date and level by ascending id, and where those of each category and brand stand."""

    dt: str
    ids: np.ndarray
    names: pa.Array
    flags: np.ndarray
    places: dict[str, np.ndarray]


def open_shop(rows: pa.Table) -> Shop:
    keys = rows["keys"].combine_chunks()
    held, codes = pc.list_parent_indices(keys).to_numpy(), pc.list_flatten(keys).dictionary_encode()
    order = np.argsort(codes.indices.to_numpy(), kind="stable")
    ends = np.cumsum(np.bincount(codes.indices.to_numpy(), minlength=len(codes.dictionary)))
    flags = (rows["h"].to_numpy() * H + rows["n"].to_numpy() * N).astype(np.uint8)
    places = dict(zip(codes.dictionary.to_pylist(), np.split(held[order], ends[:-1])))
    return Shop(rows["dt"][0].as_py(), rows["spu_id"].to_numpy(), rows["spu_name"].combine_chunks(), flags, places)


def ranked_items(shop: Shop, likes: list[dict], seen: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One member's items by tier and rank: their places in the shop, their scores, and the number of items in each tier."""
    scores, flags = np.zeros(len(shop.ids), np.int64), np.zeros(len(shop.ids), np.uint8)
    for like in likes:
        if (at := shop.places.get(like["key"])) is not None:
            scores[at] += like["score"]
            flags[at] |= B if like["key"].startswith("brand") else C
    for item in seen:
        at = np.searchsorted(shop.ids, item["spu_id"])
        if at < len(shop.ids) and shop.ids[at] == item["spu_id"]:
            flags[at] |= item["cart"] * K | item["recent"] * R | item["older"] * Y
    found = np.flatnonzero(flags != 0)
    states = flags[found] | shop.flags[found]
    kept = IN_TIER.any(axis=0)[states]
    tiers, at = IN_TIER.take(states[kept], axis=1).nonzero()
    at = found[kept][at]
    # Tier, score and hot flag as one small number: a stable sort by it leaves equal items by ascending id.
    known = np.unique(scores[at])
    place = (tiers + 1) * len(known) - np.searchsorted(known, scores[at])
    order = np.argsort((place * 2 - (shop.flags[at] & H > 0)).astype(np.min_scalar_type(2 * len(TIERS) * len(known))), kind="stable")
    at = at[order]
    return at, scores[at], np.bincount(tiers, minlength=len(TIERS))


def runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts lists of ``sizes``, ``len(TIERS)`` for each member, into runs of up to ``RUN`` ranks, ordered by tier, rank and member.

    Gives each run's list, the ranks ahead of it, its length, and where its rows stand in the lists laid end to end.
    """
    cuts = -(-sizes // RUN)
    held = np.repeat(np.arange(len(sizes)), cuts)
    ahead = (np.arange(len(held)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * RUN
    order = np.lexsort((held, ahead, held % len(TIERS)))
    held, ahead = held[order], ahead[order]
    lengths = np.minimum(sizes[held] - ahead, RUN)
    starts = (np.cumsum(sizes) - sizes)[held] + ahead
    rows = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    return held, ahead, lengths, rows


def _batch(shop: Shop, members: list[int], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    at, scores, sizes = (np.concatenate(x) for x in zip(*found))
    held, ahead, lengths, rows = runs(sizes)
    at, scores = at[rows], scores[rows]
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    lists = (pa.array(shop.ids[at]), shop.names.take(pa.array(at)), pa.array(scores), pa.array(shop.flags[at] & H > 0))
    return pa.RecordBatch.from_arrays([
        pa.repeat(pa.scalar(shop.dt), len(held)), pa.array(np.array(members)[held // len(TIERS)]), pa.array((held % len(TIERS)).astype(np.int32)),
        pa.array(ahead.astype(np.int32)), *(pa.ListArray.from_arrays(ends, x) for x in lists),
    ], ["dt", "id_code", "tier", "ahead", "spu_ids", "spu_names", "scores", "hot"])


def rank_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``RANKED``, each a run of items by rank in one tier of a member, ``ahead`` of which are the tier's better ones.

    The input has groups of items, by id, each followed by its members; ``place`` counts the rows of a group from 1.
    """
    items, shop = [], None
    for batch in batches:
        is_item = batch["id_code"].is_null().to_numpy(zero_copy_only=False)
        starts = batch["place"].to_numpy() == 1
        cuts = np.flatnonzero(starts[1:] | (is_item[1:] != is_item[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.slice(start, end - start)
            if starts[start]:
                items, shop = [], None
            if is_item[start]:
                items.append(part)
                continue
            if shop is None:
                if not items:
                    continue
                shop, items = open_shop(pa.Table.from_batches(items)), []
            members, found, rows = [], [], 0
            for member, likes, seen in zip(*(part[x].to_pylist() for x in ("id_code", "likes", "seen"))):
                members.append(member)
                found.append(ranked_items(shop, likes, seen or []))
                rows += len(found[-1][0])
                if rows >= ROWS_AT_ONCE:
                    yield _batch(shop, members, found)
                    members, found, rows = [], [], 0
            if rows:
                yield _batch(shop, members, found)
