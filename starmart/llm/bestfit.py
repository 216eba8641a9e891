"""Pack tokenised texts into as few training sequences as possible by swapping texts between them.

Texts are first packed best fit, longest first.  Then texts are exchanged between
sequences that have room left: one moves over, or trades places with one or two others, or
two with one.  Each exchange makes the fuller sequence fuller still, so the sum of squared
fills grows until sequences come out empty, or nothing more can be exchanged.

Sequences that hold the same lengths are handled at once, as a pack with a count.  So the
search depends on the sequence length and not on the number of texts, and each text finds
its place by its rank among those of its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.packing import packed, token_pieces
from starmart.llm.stored import stored

Pack = tuple[int, ...]  # the lengths in one sequence, in ascending order


def best_fit(histogram: dict[int, int], capacity: int) -> Counter[Pack]:
    """Packs with their counts: each length, longest first, goes where it leaves the least room."""
    by_room: dict[int, Counter[Pack]] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((room for room, packs in by_room.items() if packs and room >= length), default=None)
            pack, packs = by_room[room].popitem() if room is not None else ((), left)
            each = min((capacity if room is None else room) // length, left)
            used = min(packs, left // each)
            if room is not None and packs > used:
                by_room[room][pack] += packs - used
            left -= used * each
            by_room[(capacity if room is None else room) - each * length][(length,) * each + pack] += used
    return sum(by_room.values(), Counter())


def _parts(pack: Pack) -> Iterator[tuple[int, Pack]]:
    """What can leave a sequence: nothing, one text or two, with their total length."""
    yield 0, ()
    for text in set(pack):
        yield text, (text,)
    for pair in set(combinations(pack, 2)):
        yield sum(pair), pair


def _without(pack: Pack, part: Pack) -> Pack:
    left = list(pack)
    for text in part:
        left.remove(text)
    return tuple(left)


class Search:
    """Packs with room left, found by the total length of one or two of their texts."""

    def __init__(self, packs: Counter[Pack], capacity: int):
        self.capacity, self.packs = capacity, Counter()
        self.holders: tuple[dict[int, dict[Pack, Pack]], ...] = ({}, defaultdict(dict), defaultdict(dict))
        self.sizes = [0, 0, 0]  # bit n of the first: one text of length n can be had; of the second: two texts of that total
        for pack, count in packs.items():
            self.change(pack, count)

    def change(self, pack: Pack, by: int) -> None:
        """Add sequences with this content, or take some away."""
        before = self.packs[pack]
        self.packs[pack] += by
        if not self.packs[pack]:
            del self.packs[pack]
        if sum(pack) == self.capacity or bool(before) == bool(before + by):
            return
        for total, part in _parts(pack):
            held = self.holders[len(part)]
            if not part:
                continue
            if not before:
                held[total][pack] = part
                self.sizes[len(part)] |= 1 << total
            else:
                held[total].pop(pack, None)
                if not held[total]:
                    self.sizes[len(part)] &= ~(1 << total)

    def improve(self, pack: Pack) -> Pack | None:
        """Fill this sequence up as far as one exchange with emptier ones can; returns its new content."""
        fill = sum(pack)
        room, best = self.capacity - fill, (0,)
        for out, part in _parts(pack):
            for texts in ((1,), (1, 2), (1,))[len(part)]:
                offered = self.sizes[texts] >> out + 1 & (1 << room) - 1
                while offered and (gain := offered.bit_length()) > best[0]:
                    givers = [(sum(p), p) for p in self.holders[texts][out + gain] if sum(p) <= fill and (p != pack or self.packs[p] > 1)]
                    if givers:
                        giver = min(givers)[1]
                        best = (gain, part, giver, self.holders[texts][out + gain][giver])
                        break
                    offered ^= 1 << gain - 1
        if not best[0]:
            return None
        _, part, giver, taken = best
        times = self.packs[pack] // 2 if giver == pack else min(self.packs[pack], self.packs[giver])
        fuller, emptier = (tuple(sorted(_without(a, x) + y)) for a, x, y in ((pack, part, taken), (giver, taken, part)))
        self.change(pack, -times)
        self.change(giver, -times)
        self.change(fuller, times)
        if emptier:
            self.change(emptier, times)
        return fuller


def swapped(histogram: dict[int, int], capacity: int) -> Counter[Pack]:
    """Packs with their counts after the search, which also ends once no packing could have fewer sequences."""
    search = Search(best_fit(histogram, capacity), capacity)
    fewest = -(-sum(length * count for length, count in histogram.items()) // capacity)
    improved = True
    while improved and search.packs.total() > fewest:
        improved = False
        for pack in sorted(search.packs, key=sum, reverse=True):
            while search.packs[pack] and sum(pack) < capacity and search.packs.total() > fewest and search.improve(pack):
                improved = True
    return search.packs


def patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """The packs as (sequences, ((length, texts of that length), ...))."""
    return [(count, tuple(Counter(pack).items())) for pack, count in swapped(histogram, capacity).items()]


def pack_whole_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                         end_id: int = 0, tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Tokenise, end with `end_id`, and pack: one row per piece with its sequence and offset.

    Only texts longer than a sequence are cut; their first piece takes what is left over
    from full ones.  `piece` counts the pieces of a text from 0.  A null text is empty, a row
    without an id is packed like any other, and repeated rows get places of their own.
    """
    pieces = token_pieces(docs, id_col, text_col, length, end_id, tokenizer_dir, keep_ids, short_first=True)
    placed = packed(stored(pieces, "pieces"), length, patterns)
    return placed.withColumn("piece", F.ceil(F.col("start") / length).cast("int"))
