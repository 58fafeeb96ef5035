"""How likely a corpus makes each of its texts: a word-pair model with Katz backoff.

A pair seen in training has its count, discounted after Good and Turing; what
the discounts free goes to the words not seen after the first one, in
proportion to their own probability. Words are discounted in the same way, and
what that frees is the probability of a word that training lacks. All such
words count as one event, so the probabilities after any word add up to 1.

Pairs are counted once per block of documents before they leave it. Blocks send
them to the owners of the first word, as compressed columns, and get the
counts back, so no step handles one row per token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored
from tagpulse.llm.tokenizing import slices

BLOCK_TOKENS = 3 << 19
OWNER_TOKENS = 4 << 20
#: Pairs seen more often than this keep their count.
TRUSTED = 5
#: Stands for the end of a text; words never hold white space.
END = b"\n"

BLOCKS = "block long, docs array<long>, sizes array<long>, learned array<boolean>, words array<long>, times array<long>, tokens binary"
WORDS = "owner long, block long, n long, words binary, times binary"
FOUND_WORDS = "owner long, block long, n long, words binary, ids binary, counts binary, often array<long>"
PAIRS = "owner long, block long, n long, first binary, second binary, times binary, counts binary"
FOUND_PAIRS = "owner long, block long, n long, times binary, first binary, second binary, counts binary, often array<long>"
FIRST_WORDS = "owner long, block long, n long, ids binary, counts binary, base binary, backoff binary"
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers by the place of their bytes; most have few that matter."""
    planes = np.ascontiguousarray(values.astype(values.dtype.newbyteorder("<")).view("u1").reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, dtype: str = "<i8") -> np.ndarray:
    """The ``n`` numbers that ``pack`` compressed."""
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd", asbytes=True), "u1").reshape(8, n)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def discounts(often: list[int]) -> np.ndarray:
    """What is left of counts 0, 1, 2, ... where ``often[r]`` things were seen ``r`` times; the last holds for all above.

    Good and Turing's estimate for small counts, scaled so that together they
    free what things seen once make up. Counts up to ``TRUSTED`` take part, or
    fewer where the figures fall too unevenly to give discounts; at worst none.
    """
    left = np.ones(TRUSTED + 2)
    for top in range(TRUSTED, 1, -1):
        if all(often[1 : top + 2]):
            r = np.arange(1, top + 1)
            n = np.array(often, "f8")
            beyond = (top + 1) * n[top + 1] / n[1]
            found = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else np.zeros(top)
            if ((found > 0) & (found < 1)).all():
                left[r] = found
                break
    return left


def kept(counts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Counts after their discount."""
    return counts * left[np.minimum(counts, TRUSTED + 1)]


def shares(total: np.ndarray, freed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What discounted counts are divided by, and the probability left for things not seen.

    Where no discount freed anything, one more thing counts as seen.
    """
    spare = freed <= 0
    return total + spare, np.where(spare, 1, freed) / (total + spare)


def _block(number: int, texts: list[tuple]) -> pa.RecordBatch:
    """One row for a block of ``(doc_id, words, learned)``: its words' hashes and each token's place among them."""
    docs, words, learned = zip(*texts, strict=True)
    sizes = np.array([len(w) for w in words])
    coded = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], "u8").view("i8")
    places = coded.indices.to_numpy().astype("i8")
    times = np.bincount(places[np.repeat(np.array(learned), sizes)], minlength=len(hashes))
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number]), pa.array([docs], longs), pa.array([sizes], longs), pa.array([learned], pa.list_(pa.bool_())),
            pa.array([hashes], longs), pa.array([times], longs), pa.array([pack(places)], pa.binary()),
        ],
        ["block", "docs", "sizes", "learned", "words", "times", "tokens"],
    )


def _blocks(docs: DataFrame, learn: Column, size: int) -> DataFrame:
    """Documents in blocks of ``size`` tokens, or one text where it has more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, n_tokens, number = [], 0, None
        for part in (part for batch in batches for part in slices(batch)):
            number = part["part"][0].as_py() << 32 if number is None else number
            for doc, text, learned in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "learn")), strict=True):
                words = [*(text or "").encode().lower().split(), END]
                texts.append((doc, words, learned))
                n_tokens += len(words)
                if n_tokens >= size:
                    yield _block(number, texts)
                    texts, n_tokens, number = [], 0, number + 1
        if texts:
            yield _block(number, texts)

    learn = F.coalesce(learn, F.lit(False)).alias("learn")
    return stored(docs.select("doc_id", "text", learn, F.spark_partition_id().alias("part")).mapInArrow(cut, BLOCKS), "blocks")


def _runs(owner: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each owner in a sorted array with its stretch there."""
    at = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    for a, b in zip(at[:-1], at[1:], strict=True):
        yield int(owner[a]), slice(int(a), int(b))


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 0, 1, 2, ..., as far as discounts need to know."""
    return np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)[: TRUSTED + 2].tolist()


def _answers(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    """What a block's rows from all owners say, in the order in which it asked them."""
    rows = sorted(rows.to_pylist(), key=itemgetter("owner"))
    types = {"base": "<i8", "backoff": "<f8"}
    return [np.concatenate([np.zeros(0, types.get(c, "<i8")), *(unpack(r[c], r["n"], types.get(c, "<i8")) for r in rows)]) for c in columns]


def _by_owner(words: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a block's words in the order in which owners are asked, and each one's owner."""
    owner = (words.view("u8") % np.uint64(owners)).astype("i8")
    order = np.argsort(owner, kind="stable")
    return order, owner[order]


def _find_words(blocks: DataFrame, owners: int) -> DataFrame:
    """For every block's words their number and count in the training texts, and the table of words.

    A word that training lacks has the number -1. Numbers ascend from each
    owner's most frequent word, so that they compress well. The rows of the
    table have no ``block``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, times = np.array(row["words"], "i8"), np.array(row["times"], "i8")
            order, owner = _by_owner(words, owners)
            rows = [
                {"owner": k, "block": row["block"], "n": len(order[at]), "words": pack(words[order[at]]), "times": pack(times[order[at]])}
                for k, at in _runs(owner)
            ]
            yield from _table(rows, WORDS).to_batches()

    def count(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        words, times = (np.concatenate([unpack(r[c], r["n"]) for r in rows]) for c in ("words", "times"))
        distinct, which = np.unique(words, return_inverse=True)
        counts = np.bincount(which, weights=times).astype("i8")
        order = np.argsort(-counts, kind="stable")
        ids = np.empty_like(order)
        ids[order] = np.arange(len(order)) * owners + rows[0]["owner"]
        ids[counts == 0] = -1
        found, end = [], 0
        for r in rows:
            at, end = which[end : end + r["n"]], end + r["n"]
            found.append({"owner": r["owner"], "block": r["block"], "n": r["n"], "ids": pack(ids[at]), "counts": pack(counts[at])})
        known = distinct[counts > 0]
        table = {"owner": rows[0]["owner"], "n": len(known), "words": pack(known), "counts": pack(counts[counts > 0])}
        return _table([*found, table | {"often": [*_frequencies(counts), int(counts.sum())]}], FOUND_WORDS)

    asked = blocks.select("block", "words", "times").mapInArrow(ask, WORDS)
    return stored(asked.groupBy("owner").applyInArrow(count, FOUND_WORDS), "words")


class _Pairs:
    """The distinct pairs of neighbouring known words in a block, in the order in which owners are asked.

    Takes the numbers and counts of the block's words. Words are renumbered by
    ``rank``, their place in the order of those numbers.
    """

    def __init__(self, block: dict, ids: np.ndarray, counts: np.ndarray, owners: int, owner_tokens: int):
        self.order = np.argsort(ids)
        rank = np.empty_like(self.order)
        rank[self.order] = np.arange(len(ids))
        ids, counts = ids[self.order], counts[self.order]
        self.sizes = np.array(block["sizes"])
        self.second = rank[unpack(block["tokens"], self.sizes.sum())]
        # The word before a text's first one is the end of another text.
        self.first = np.roll(self.second, 1)
        self.known = (ids[self.first] >= 0) & (ids[self.second] >= 0)
        cells = self.first[self.known] * len(ids) + self.second[self.known]
        cells, self.which = np.unique(cells, return_inverse=True)
        first, second = np.divmod(cells, len(ids))
        # A very frequent first word has several owners, each for some of the words after it.
        owner = (ids[first] + ids[second] % (1 + counts[first] // owner_tokens)) % owners
        order = np.argsort(owner, kind="stable")
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self.owner = owner[order]
        self.first_id, self.second_id, self.second_count = ids[first[order]], ids[second[order]], counts[second[order]]


def _table(rows: list[dict], columns: str) -> pa.Table:
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(name, types[of]) for name, of in map(str.split, columns.split(","))]))


def _find_pairs(blocks: DataFrame, words: DataFrame, owners: int, owner_tokens: int) -> DataFrame:
    """The count in all training texts of every block's pairs, and the table of pairs in rows without a ``block``."""

    def ask(block: pa.Table, words: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        ids, counts = _known(row, words, owners, "ids", "counts")
        pairs = _Pairs(row, ids, counts, owners, owner_tokens)
        learned = np.repeat(np.array(row["learned"]), pairs.sizes)[pairs.known]
        times = np.bincount(pairs.place[pairs.which[learned]], minlength=len(pairs.owner))
        rows = [
            {
                "owner": owner, "block": row["block"], "n": at.stop - at.start,
                "first": pack(np.diff(pairs.first_id[at], prepend=0)), "second": pack(pairs.second_id[at]),
                "times": pack(times[at]), "counts": pack(pairs.second_count[at]),
            }
            for owner, at in _runs(pairs.owner)
        ]
        return _table(rows, PAIRS)

    def count(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        first = np.concatenate([np.cumsum(unpack(r["first"], r["n"])) for r in rows])
        second, times, counts = (np.concatenate([unpack(r[c], r["n"]) for r in rows]) for c in ("second", "times", "counts"))
        order = np.lexsort((second, first))
        new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(second[order], prepend=-1) != 0)
        group = np.cumsum(new) - 1
        totals = np.bincount(group, weights=times[order]).astype("i8")
        back = np.empty_like(times)
        back[order] = totals[group]
        found, end = [], 0
        for r in rows:
            found.append({"owner": r["owner"], "block": r["block"], "n": r["n"], "times": pack(back[end : end + r["n"]])})
            end += r["n"]
        one, totals = order[new][totals > 0], totals[totals > 0]
        table = {
            "owner": rows[0]["owner"], "n": len(one), "first": pack(np.diff(first[one], prepend=0)), "second": pack(second[one]),
            "times": pack(totals), "counts": pack(counts[one]), "often": _frequencies(totals),
        }
        return _table([*found, table], FOUND_PAIRS)

    asked = blocks.groupBy("block").cogroup(words.where("block IS NOT NULL").groupBy("block")).applyInArrow(ask, PAIRS)
    return stored(asked.groupBy("owner").applyInArrow(count, FOUND_PAIRS), "pairs")


def _known(block: dict, answers: pa.Table, owners: int, *columns: str) -> list[np.ndarray]:
    """What owners of words answered, in the order of the block's words."""
    order, _ = _by_owner(np.array(block["words"], "i8"), owners)
    found = _answers(answers, *columns)
    for k, values in enumerate(found):
        found[k] = np.empty_like(values)
        found[k][order] = values
    return found


def _first_words(
    words: DataFrame, pairs: DataFrame, word_share: Callable[[np.ndarray], np.ndarray], left: np.ndarray, owners: int
) -> DataFrame:
    """``words`` with what follows each: the ``base`` that pairs' counts are divided by, and the ``backoff`` weight."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist() if row["n"]):
            first = np.cumsum(unpack(row["first"], row["n"]))
            times, counts = unpack(row["times"], row["n"]), unpack(row["counts"], row["n"])
            at = np.flatnonzero(np.diff(first, prepend=-1))
            freed, seen = np.add.reduceat(times - kept(times, left), at), np.add.reduceat(word_share(counts), at)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (first[at], freed, seen)], ["id", "freed", "seen"])

    def answer(asked: pa.Table, sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("id")
        known, freed, seen = (sums[c].to_numpy() for c in ("id", "freed", "seen"))
        found = []
        for row in asked.select(["owner", "block", "n", "ids", "counts"]).to_pylist():
            ids, counts = unpack(row["ids"], row["n"]), unpack(row["counts"], row["n"])
            base, backoff = np.ones_like(ids), np.ones(len(ids))
            at = np.searchsorted(known, ids[ids >= 0])
            base[ids >= 0], rest = shares(counts[ids >= 0], freed[at])
            backoff[ids >= 0] = rest / (1 - seen[at])
            found.append(row | {"base": pack(base), "backoff": pack(backoff)})
        return _table(found, FIRST_WORDS)

    sums = pairs.where("block IS NULL").mapInArrow(add, "id long, freed double, seen double").groupBy("id").agg(
        F.sum("freed").alias("freed"), F.sum("seen").alias("seen")
    )
    by_owner = sums.withColumn("owner", F.col("id") % owners).groupBy("owner")
    return words.where("block IS NOT NULL").groupBy("owner").cogroup(by_owner).applyInArrow(answer, FIRST_WORDS)


def score_texts(
    docs: DataFrame, learn: Column, block_tokens: int = BLOCK_TOKENS, owner_tokens: int = OWNER_TOKENS
) -> DataFrame:
    """The log10 probability of every text under a model of those where ``learn`` is true.

    Takes ``doc_id`` and ``text``. Words are parted by ASCII white space, with
    A-Z in lower case; the end of a text is one more token, so a null or empty
    text has one. Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens that training has), ``train_tokens``, ``score`` and, to compare it
    with, ``base_score``: single words, each counted once more than seen.
    Without any training text every score is 0. Rows that share an id are
    scored each for itself. Words are told apart by 64-bit hashes.

    ``block_tokens`` sizes the blocks that documents are read in and
    ``owner_tokens`` the shares of the tables of words and pairs; each task
    holds one.
    """
    blocks = _blocks(docs, learn, block_tokens)
    all_tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), all_tokens // owner_tokens)
    words, blocks = _find_words(blocks, owners), blocks.drop("times")
    *often, n_tokens = _sums(words, TRUSTED + 3)
    n_words = words.where("block IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    word_left = discounts(often)
    r = np.arange(TRUSTED + 2)
    total, unknown = shares(np.array(n_tokens), (np.array(often) * (r - kept(r, word_left))).sum())

    def word_share(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, kept(counts, word_left) / total, unknown)

    pairs = _find_pairs(blocks, words, owners, owner_tokens)
    pair_left = discounts(_sums(pairs, TRUSTED + 2))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        of_pair = answers["times"].is_valid()
        ids, counts, base, backoff = _known(
            row, answers.filter(pc.invert(of_pair)), owners, "ids", "counts", "base", "backoff"
        )
        own = _Pairs(row, ids, counts, owners, owner_tokens)
        times, = _answers(answers.filter(of_pair), "times")
        counts, base, backoff = counts[own.order], base[own.order], backoff[own.order]
        share = backoff[own.first] * word_share(counts)[own.second]
        together = np.zeros(len(share), "i8")
        together[own.known] = times[own.place[own.which]]
        share = np.where(together > 0, kept(together, pair_left) / base[own.first], share)
        plain = np.log10((counts + 1) / (n_tokens + n_words + 1))[own.second]
        starts = np.cumsum(own.sizes) - own.sizes
        sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype("i8")[own.second], plain, np.log10(share))]
        columns = [pa.array(row["docs"], pa.int64()), pa.array(row["learned"]), pa.array(own.sizes), *map(pa.array, sums)]
        return pa.table(columns, names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    answers = _first_words(words, pairs, word_share, pair_left, owners).unionByName(
        pairs.where("block IS NOT NULL").select("owner", "block", "n", "times"), allowMissingColumns=True
    )
    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
    return scores.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def _sums(tables: DataFrame, n: int) -> list[int]:
    """The sums of the ``n`` places of ``often`` over all owners."""
    places = [F.coalesce(F.sum(F.col("often")[k]), F.lit(0)) for k in range(n)]
    return list(tables.where("block IS NULL").agg(*places).first())
