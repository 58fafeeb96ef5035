"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length decides how sequences are filled, so
the packing is solved on that table of at most ``capacity`` rows, however many
documents there are. First the dominance reduction of Martello and Toth fixes
sequences that some best packing must contain (up to exchange); the remaining
lengths are packed best-fit decreasing. Spark then deals the pieces of each
length to the places made for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagpulse.llm.tables import number_in_group, stored
from tagpulse.llm.tokenizing import slices, word_tokenizer

#: Text encoded at once and words whose ids are kept. Packing runs beside other steps in one worker, so both are small.
TEXT_BYTES, CACHED_WORDS = 1 << 20, 500_000
#: Sequences of one kind: how many, and the lengths of the pieces in each.
Filling = tuple[int, tuple[int, ...]]


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut documents longer than ``capacity`` tokens.

    A document ends with ``end_id``, so a null or empty text is one piece of
    one token. All pieces of a cut document but the first are full. Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file, CACHED_WORDS)
        for batch in batches:
            for part in slices(batch, TEXT_BYTES):
                ids, ends = tokenizer.encode(part["text"], end_id)
                sizes = np.diff(ends, prepend=0)
                n_pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                # Counted from the end of the document, all pieces but the last one found, its first, are full.
                stop = sizes[doc] - (n_pieces[doc] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                shift = (ends - sizes)[doc]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(shift + start, shift + stop, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(stop - start),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def fix_dominating(counts: Counter[int], capacity: int) -> list[Filling]:
    """Take out of ``counts`` the sets that dominate every other set with their longest piece.

    For the longest piece free, let ``room`` be what it leaves. If nothing
    fits, it stays alone. A piece of exactly ``room`` takes the place of any
    other filling, and if no two pieces fit together, so does the longest one
    that fits: in any packing the two can swap places with what is there, at
    no cost. A length for which none of this holds is left for best fit.
    """
    fixed: list[Filling] = []
    free = sorted(length for length, n in counts.items() if n)
    for length in reversed(free.copy()):
        while counts[length]:
            room = capacity - length
            fitting = [x for x in free[: bisect_right(free, room)] if counts[x] > (x == length)]
            if not fitting:
                fixed.append((counts[length], (length,)))
                counts[length] = 0
                break
            partner, least = fitting[-1], fitting[0]
            second = least if counts[least] - (least == length) > 1 else next(iter(fitting[1:]), capacity)
            if partner != room and least + second <= room:
                break
            n = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            fixed.append((n, (length, partner)))
            counts[length] -= n
            counts[partner] -= n
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[Filling]:
    """Best-fit decreasing over lengths, many equal sequences at a time.

    Each piece goes to the fullest sequence that has room. That sequence then
    stays the fullest one with room for the next piece of the same length, so
    it takes as many as fit before another is used.
    """
    by_room: defaultdict[int, list[Filling]] = defaultdict(list)
    rooms: list[int] = []

    def put(n: int, lengths: tuple[int, ...], room: int) -> None:
        if n:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append((n, lengths))

    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):
                room, (n, lengths) = capacity, (left, ())
            else:
                room = rooms[at]
                n, lengths = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            each = min(room // length, left)
            used = min(n, left // each)
            put(used, lengths + (length,) * each, room - each * length)
            if lengths:
                put(n - used, lengths, room)
            left -= used * each
    return [filling for group in by_room.values() for filling in group]


def solve(counts: Counter[int], capacity: int) -> list[Filling]:
    """How to fill sequences of ``capacity`` with ``counts[length]`` pieces of each length."""
    left = Counter(counts)
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def pack(cut: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Takes rows with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns pass through. Offsets in a sequence have no gaps. An empty
    table gives an empty one.
    """
    cut = stored(cut, "pieces")
    # At most one row per length, so at most `capacity` rows.
    counts = Counter({row["length"]: row["count"] for row in cut.groupBy("length").count().collect()})
    places: list[tuple[int, int, int, int]] = []  # length, first piece of that length, first sequence, offset
    dealt: Counter[int] = Counter()
    sequences = 0
    for n, lengths in solve(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, dealt[length], sequences, offset))
            dealt[length] += n
            offset += length
        sequences += n
    places.sort()
    table = np.array(places, "i8").reshape(-1, 4)
    firsts = (table[:, 0] << 48) + table[:, 1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = table[np.searchsorted(firsts, (batch["length"].to_numpy() << 48) + number, "right") - 1]
            kept = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                [*kept, "sequence_id", "offset"],
            )

    numbered = number_in_group(cut, ["length"], ["doc_id", "piece"], "number")
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return numbered.mapInArrow(deal, T.StructType([*cut.schema.fields, *added]))
