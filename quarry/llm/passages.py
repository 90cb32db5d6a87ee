"""Passages that repeat across documents, also where some words differ.

Short runs of words are the seeds. Every run with a small hash is taken, whatever
stands around it, so changed words do not alter the choice among the others; and of
every window of neighbouring runs the smallest, so two documents that share a long
enough passage always take some of the same. Each seed leads from every document that has it to
the first one; a common passage thus costs one match per document, not one per pair.
The first one may only quote a part, though. So seeds that no passage found covers
then lead to all earlier places. There two seeds some way apart make one key: a long
passage has many such pairs, and a common phrase or line that is too short has none.
The matches of two documents are chained in order, with a cost for gaps, by means of
a Fenwick tree. Each chain is then aligned word by word and extended both ways.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .shingles import _fold, mix, text_bytes, word_hashes, word_spans

# Words of a seed, and runs of which one is taken at least. A shared passage of at least
# SEED + WINDOW - 1 words has a seed in common for certain. One run in OFTEN is taken
# anywhere: with every tenth word changed, 99.9% of passages of 60 words share a seed.
SEED = 6
WINDOW = 32
OFTEN = 4
# How many words apart the two seeds of a pair are: from NEAR to less than FAR.
NEAR = 24
FAR = 48
# What a skipped word costs a chain, and how far an alignment looks past a difference.
GAP = 0.05
SKIP = 6
# Words that must agree again after a difference.
AGAIN = 3
# Up to how many matches two documents are first compared around these alone.
FEW = 8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours (a power of two), by doubling."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def seeds(words: np.ndarray) -> np.ndarray:
    """Where the text's seeds start: all runs with a small hash, and the smallest of each window.

    Where a text goes round in circles of at most ``WINDOW`` words, only the first
    round has seeds; the alignment finds the others. A passage that comes twice with
    more between has seeds at both places.
    """
    runs = _fold(words, SEED) if len(words) >= SEED else words[:0]
    if not len(runs):
        return np.zeros(0, np.int64)
    taken = runs < np.uint64(2**64 // OFTEN)
    if len(runs) <= WINDOW:
        taken[runs.argmin()] = True
    else:
        # A run is the smallest of some window if it is the largest of the minima around it.
        edge = np.zeros(WINDOW - 1, np.uint64)
        minima = np.concatenate([edge, _least(runs, WINDOW), edge])
        taken |= ~_least(~minima, WINDOW) == runs
    places = np.flatnonzero(taken)
    order = np.lexsort((places, runs[places]))
    at, same = places[order], runs[places[order]]
    again = (same[1:] == same[:-1]) & (at[1:] - at[:-1] <= WINDOW)
    return np.sort(np.concatenate([at[:1], at[1:][~again]]))


def seed_pairs(rows: np.ndarray, places: np.ndarray, values: np.ndarray,
               covers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of seeds of one text: the index of either, the pair's hash, and whether no passage covers one of them.

    Seeds are sorted by text (``rows``) and place; ``covers`` has (text, start, end) of passages.
    """
    at = (rows << 32) + places
    low, high = np.searchsorted(at, at + NEAR), np.searchsorted(at, at + FAR)
    count = high - low
    first = np.repeat(np.arange(len(at)), count)
    second = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    keys = mix(mix(values[first].view(np.uint64)) + values[second].view(np.uint64)).view(np.int64)
    covers = covers[np.lexsort((covers[:, 1], covers[:, 0]))]
    # How far the passages that start up to each place reach.
    reach = np.concatenate([[-1], np.maximum.accumulate((covers[:, 0] << 32) + covers[:, 2])])
    start = np.searchsorted((covers[:, 0] << 32) + covers[:, 1], at, "right")
    new = at >= reach[start]
    return first, second, keys, new[first] | new[second]


def chains(here: list[int], there: list[int]) -> list[list[int]]:
    """Matches (ascending by ``here``) grouped into chains that ascend on both sides.

    A chain's value is its number of matches less ``GAP`` for every word between
    them on either side. As the cost adds up from place to place, the best
    predecessor is a maximum over all earlier places, which the tree keeps.
    """
    places = sorted(set(there))
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    back, value, waiting = [-1] * len(here), [1.0] * len(here), []
    for m in range(len(here)):
        # Only matches that start earlier in this document may come before.
        while waiting and here[waiting[0]] < here[m]:
            done = waiting.pop(0)
            entry, at = (value[done] + GAP * (here[done] + there[done]), done), bisect_left(places, there[done]) + 1
            while at <= len(places):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (float("-inf"), -1), bisect_left(places, there[m])
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP * (here[m] + there[m])
        if gain > 0:
            value[m], back[m] = 1 + gain, best[1]
        waiting.append(m)
    out, used = [], [False] * len(here)
    for m in sorted(range(len(here)), key=lambda k: -value[k]):
        chain = []
        while m >= 0 and not used[m]:
            used[m] = True
            chain.append(m)
            m = back[m]
        if chain:
            out.append(chain[::-1])
    return out


def extend(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int, int]:
    """Align ``a`` from i and ``b`` from j onwards: both ends, and the words that agree.

    After a difference the alignment goes on where ``AGAIN`` words agree within
    ``SKIP`` words, the nearest such place first; else it ends.
    """
    same = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        step = 256
        run = 0
        while run < n:
            unlike = np.flatnonzero(a[i + run:i + min(run + step, n)] != b[j + run:j + min(run + step, n)])
            if len(unlike):
                run += int(unlike[0])
                break
            run = min(run + step, n)
        i, j, same = i + run, j + run, same + run
        for total in range(1, 2 * SKIP + 1):
            found = next(((x, total - x) for x in sorted(range(max(0, total - SKIP), min(SKIP, total) + 1), key=lambda x: abs(2 * x - total))
                          if i + x + AGAIN <= len(a) and j + total - x + AGAIN <= len(b)
                          and (a[i + x:i + x + AGAIN] == b[j + total - x:j + total - x + AGAIN]).all()), None)
            if found:
                i, j = i + found[0], j + found[1]
                break
        else:
            return i, j, same


def shared_passages(a: np.ndarray, b: np.ndarray, here: list[int], there: list[int], least: int) -> list[tuple[int, ...]]:
    """(start, end, start there, end there, words that agree) of passages of at least ``least`` agreeing words."""
    found: list[tuple[int, ...]] = []
    for chain in chains(here, there):
        i, j = here[chain[0]], there[chain[0]]
        if any(s <= i < e and t <= j < f for s, e, t, f, _ in found):
            continue
        back_i, back_j, before = extend(a[:i][::-1], b[:j][::-1], 0, 0)
        end, other_end, same = extend(a, b, i, j)
        for m in chain[1:]:  # where the alignment stopped within a chain, it goes on at the next match
            if here[m] >= end and there[m] >= other_end and here[m] - end <= 1 / GAP:
                end, other_end, more = extend(a, b, here[m], there[m])
                same += more
        if before + same >= least:
            found.append((i - back_i, end, j - back_j, other_end, before + same))
    return sorted(found)


# Where an alignment may go on after a difference, as words to skip on either side, in the order that ``extend`` tries them.
_JUMPS = np.array([(x, total - x) for total in range(1, 2 * SKIP + 1)
                   for x in sorted(range(max(0, total - SKIP), min(SKIP, total) + 1), key=lambda x: abs(2 * x - total))]).T


def words_reached(a: np.ndarray, i: np.ndarray, stop: np.ndarray, b: np.ndarray, j: np.ndarray, other_stop: np.ndarray,
                  way: int, enough: int) -> np.ndarray:
    """How many words agree in the alignments that ``extend`` makes from many places at once.

    ``way`` is 1 onwards and -1 backwards, where texts end before ``stop``. An alignment with ``enough`` words goes no further.
    """
    i, j, same, live = i.copy(), j.copy(), np.zeros(len(i), np.int64), np.arange(len(i))
    ahead = np.arange(SKIP + AGAIN)

    def look(words: np.ndarray, at: np.ndarray, end: np.ndarray, none: int) -> np.ndarray:
        there = at[:, None] + way * ahead
        return np.where(way * there < way * end[:, None], words[np.clip(there, 0, len(words) - 1)].astype(np.int32), none)

    while len(live):
        like = look(a, i[live], stop[live], -1) == look(b, j[live], other_stop[live], -2)
        whole = like.all(axis=1)
        run = np.where(whole, len(ahead), like.argmin(axis=1))
        same[live] += run
        i[live] += way * run
        j[live] += way * run
        open_, broken = same[live] < enough, live[~whole & (same[live] < enough)]
        like = look(a, i[broken], stop[broken], -1)[:, :, None] == look(b, j[broken], other_stop[broken], -2)[:, None, :]
        again = np.logical_and.reduce([like[:, k:k + SKIP + 1, k:k + SKIP + 1] for k in range(AGAIN)])[:, _JUMPS[0], _JUMPS[1]]
        on, jump = again.any(axis=1), again.argmax(axis=1)
        i[broken[on]] += way * _JUMPS[0][jump[on]]
        j[broken[on]] += way * _JUMPS[1][jump[on]]
        live = np.concatenate([live[whole & open_], broken[on]])
    return same


def may_share(codes: pa.Array, others: pa.Array, matches: pa.Array, start: np.ndarray, least: int) -> np.ndarray:
    """Rows whose texts may share a passage of ``least`` words: all of which ``shared_passages`` finds one, and few more.

    ``start`` is the place of each row's first code in its text. A passage has at most the words before one of its
    matches and those after all of them. Of matches in one run of equal words the first counts for all.
    """
    if not len(matches):
        return np.zeros(0, bool)
    counts = np.diff(matches.offsets.to_numpy())
    row, pairs = np.repeat(np.arange(len(counts)), counts), matches.flatten()
    here, there = pairs.field("place").to_numpy().astype(np.int64) - start[row], pairs.field("other").to_numpy().astype(np.int64)
    order = np.lexsort((here, here - there, row))
    row, here, there = row[order], here[order], there[order]
    follows = np.zeros(len(row), bool)
    follows[1:] = (row[1:] == row[:-1]) & (np.diff(here - there) == 0) & (np.diff(here) <= SEED)
    chosen = ~follows & (counts[row] <= FEW)
    row, here, there = row[chosen], here[chosen], there[chosen]
    (a, first), (b, other_first) = _all_codes(codes), _all_codes(others)
    i, j = first[row] + here, other_first[row] + there
    after = words_reached(a, i, first[row + 1], b, j, other_first[row + 1], 1, least)
    before = words_reached(a, i - 1, first[row] - 1, b, j - 1, other_first[row] - 1, -1, least)
    most = np.zeros(len(counts), np.int64)
    np.maximum.at(most, row, before)
    return (most + np.bincount(row, after, len(counts)) >= least) | (counts > FEW)


def _all_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all rows in one array, and the n + 1 bounds between them."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], "<u2", bounds[-1] // 2), bounds // 2


def word_codes(texts: pa.Array) -> pa.Array:
    """Two bytes for every word of each text, of its hash."""
    words, bounds = word_hashes(texts)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((2 * bounds).astype(np.int32)),
                                                           pa.py_buffer(words.astype("<u2"))])


def _codes(column: pa.Array, row: int) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), "<u2")


def repeated_passages(docs: DataFrame, least: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``least`` words that an earlier document (by id) has too.

    One row per passage: ``doc_id``, start and stop (code points of the text),
    source_id (the document that has it already), source_start, source_stop, n_words
    (words that agree). Words are runs of non-blanks, A to Z lower-cased. Null and
    short texts have none; documents without repeats do not appear; a passage is
    reported for each source that leads to it. Other columns are ignored. Rows that
    repeat an id count as one document, with the same one of their texts in every run.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text")).where("id is not null")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), word_codes(part.column(2))], ["id", "print", "codes"])

    coded = texts.mapInArrow(encode, f"id {kind}, print bigint, codes binary")
    coded = stored(coded.groupBy("id").agg(F.max(F.struct("print", "codes")).alias("text")).select("id", "text.*")
                        .where(F.octet_length("codes") >= 2 * least), "codes")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, values, places = [], [], []
                for row in range(part.num_rows):
                    words = _codes(part.column(1), row).astype(np.uint64)
                    at = seeds(words)
                    rows.append(np.full(len(at), row))
                    places.append(at)
                    values.append(_fold(words, SEED)[at])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(values).view(np.int64)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["id", "seed", "place"])

    # Brought together by seed once, for the first places and for the join with them.
    found = coded.select("id", "codes").mapInArrow(find, f"id {kind}, seed bigint, place int").repartition("seed")
    firsts = (found.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last"))
              .where("first.id < last").select("seed", "first"))
    repeated = stored(found.join(firsts, "seed"), "repeated")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, passages = [], []
            for row in np.flatnonzero(may_share(batch.column(3), batch.column(4), batch.column(2), np.zeros(batch.num_rows, np.int64), least)).tolist():
                pairs = batch.column(2)[row].values
                got = shared_passages(_codes(batch.column(3), row), _codes(batch.column(4), row),
                                      pairs.field("place").to_pylist(), pairs.field("other").to_pylist(), least)
                rows += [row] * len(got)
                passages += got
            row, table = pa.array(rows, pa.int64()), np.array(passages, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, table.T.copy())],
                                             ["id", "source", "first", "end", "other_first", "other_end", "n_words"])

    # A passage has half its words on one side of some match. An alignment takes AGAIN words of SKIP + AGAIN at least,
    # so that half shows within these many words of the match.
    half = (least + 1) // 2
    around = (SKIP + AGAIN) * (half // AGAIN + 2)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in np.flatnonzero(may_share(batch.column(4), batch.column(5), batch.column(2), batch.column(3).to_numpy(), half)).tolist():
                pairs, start = batch.column(2)[row].values, batch.column(3)[row].as_py()
                here = [place - start for place in pairs.field("place").to_pylist()]
                if shared_passages(_codes(batch.column(4), row), _codes(batch.column(5), row), here, pairs.field("other").to_pylist(), half):
                    rows.append(row)
            yield batch.select([0, 1, 2]).take(pa.array(rows, pa.int64()))

    def compare(places: DataFrame) -> DataFrame:
        """Passages of documents (id, place) and sources (source, other) that have the same at these places.

        Most documents with few matches share no more than a phrase. Of these only the words around the matches
        move at first, and the rest where half a passage shows there.
        """
        matches = stored(places.groupBy("id", "source").agg(F.sort_array(F.collect_set(F.struct("place", "other"))).alias("matches")), "matches")
        codes = coded.select("id", "codes").repartition("id")  # moved once, for documents and sources
        sources = codes.toDF("source", "other")
        few = F.size("matches") <= FEW
        start = F.greatest(F.lit(0), F.get("matches", F.lit(0))["place"] - around)
        length = F.element_at("matches", -1)["place"] + around - start
        near = (matches.where(few).join(codes, "id")
                .select("id", "source", "matches", start.alias("start"), F.substring("codes", 2 * start + 1, 2 * length).alias("codes"))
                .join(sources, "source").select("id", "source", "matches", "start", "codes", "other")
                .mapInArrow(promising, matches.schema))
        pairs = stored(near, "promising").unionByName(matches.where(~few))
        return stored(pairs.join(codes, "id").join(sources, "source")
                           .select("id", "source", "matches", "codes", "other")
                           .mapInArrow(align, f"id {kind}, source {kind}, first bigint, end bigint, other_first bigint,"
                                              " other_end bigint, n_words bigint"), "passages")

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """For some documents at a time: row, place and value of their seeds, then what ``seed_pairs`` gives; and their ids."""
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                lists = [part.column(c) for c in (1, 2)]
                rows = [np.repeat(np.arange(part.num_rows), np.diff(x.offsets.to_numpy())) for x in lists]
                seen, covers = (x.flatten() for x in lists)
                places, values = seen.field("place").to_numpy().astype(np.int64), seen.field("seed").to_numpy()
                yield part.column(0), rows[0], places, values, *seed_pairs(rows[0], places, values, np.stack(
                    [rows[1], *(covers.field(c).to_numpy() for c in ("first", "end"))], axis=1))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, values, first, second, _, new in paired(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(values[np.concatenate([first[new], second[new]])]))], ["seed"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, places, _, first, _, keys, new in paired(batches):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[first])), pa.array(keys), pa.array(places[first].astype(np.int32)),
                                              pa.array(new)], ["id", "pair", "place", "new"])

    def keys_left(seen: DataFrame, passages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Pairs of seeds with their first place, where a later document has them and no passage covers them there; and their seeds.

        A document that has a pair later than another is the first one with neither seed. Such pairs are few, and only
        their seeds are paired in all documents.
        """
        covers = passages.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("covers"))
        none = F.expr("cast(array() as array<struct<first: bigint, end: bigint>>)")

        def by_document(seeds: DataFrame) -> DataFrame:
            return (seeds.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("place", "seed"))).alias("seeds"))
                    .join(covers, "id", "left").select("id", "seeds", F.coalesce("covers", none).alias("covers")))

        sought = by_document(seen.where("id != first.id")).mapInArrow(seek, "seed bigint").distinct()
        seen = stored(seen.join(sought, "seed", "left_semi"), "sought")
        pairs = by_document(seen).mapInArrow(pair, f"id {kind}, pair bigint, place int, new boolean")
        left = stored(pairs.groupBy("pair").agg(F.min(F.struct("id", "place")).alias("least"), F.max(F.when(F.col("new"), F.col("id"))).alias("last"))
                           .where("least.id < last").select("pair", "least"), "keys")
        return stored(pairs.join(left, "pair"), "left"), seen

    led = compare(repeated.where("id != first.id").select("id", F.col("first.id").alias("source"), "place", F.col("first.place").alias("other")))
    left, seen = keys_left(repeated, led)
    led = led.unionByName(compare(left.where("new and id != least.id").select(
        "id", F.col("least.id").alias("source"), "place", F.col("least.place").alias("other"))))
    left, _ = keys_left(seen, led)  # more passages leave no pairs that were not left before
    others = left.where("id != least.id").select("pair", F.col("id").alias("source"), F.col("place").alias("other"))
    led = led.unionByName(compare(left.where("new").join(others, "pair").where("source < id").select("id", "source", "place", "other")))
    return _in_characters(stored(led.distinct(), "all"), texts.join(coded.select("id", "print"), ["id", "print"], "left_semi"), kind).withColumnRenamed("id", doc_id)


def _in_characters(passages: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """Passages with code points for the places of their words. Each text is read once, for all of its passages."""
    names = {"start": ("id", "first"), "stop": ("id", "end"), "source_start": ("source", "other_first"), "source_stop": ("source", "other_end")}
    ends = F.array(*(F.struct(F.lit(name).alias("name"), F.col(doc).alias("doc"), (F.col(at) - int(at.endswith("end"))).alias("word"))
                     for name, (doc, at) in names.items()))
    ends = passages.select(F.struct(*passages.columns).alias("passage"), F.explode(ends).alias("at")).select("passage", "at.*")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                words = part.column(1)
                row, word = np.repeat(np.arange(part.num_rows), np.diff(words.offsets.to_numpy())), words.flatten().to_numpy()
                first, stop = _characters(part.column(2), row, word, word + 1)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *map(pa.array, (word, first, stop))],
                                                 ["doc", "word", "from", "to"])

    # A text has no more places than words, so these lists are bounded by it.
    wanted = ends.groupBy(F.col("doc").alias("id")).agg(F.collect_set("word").alias("words"))
    found = texts.join(wanted, "id").select("id", "words", "text").mapInArrow(locate, f"doc {kind}, word bigint, from bigint, to bigint")
    places = ends.join(found, ["doc", "word"])
    value = [F.max(F.when(F.col("name") == name, F.col("to" if name.endswith("stop") else "from"))).alias(name) for name in names]
    return places.groupBy("passage").agg(*value).select(
        "passage.id", "start", "stop", F.col("passage.source").alias("source_id"), "source_start", "source_stop", "passage.n_words")


def _characters(texts: pa.Array, row: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points at which word ``first`` starts and the word before ``end`` stops, in the texts at ``row``."""
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = before[bounds[row]]
    return before[starts[words[row] + first]] - base, before[ends[words[row] + end - 1]] - base
