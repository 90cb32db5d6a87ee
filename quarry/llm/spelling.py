"""Spelling variants: words of a corpus that are one edit apart, and the form each belongs to.

A sorted list of words is searched for all neighbours of a word at once. The edit
matrix between the word and the list needs one row per letter, and words with a
common beginning have the same first rows, so each row is computed once for all of
them. Only the three cells next to the diagonal can be at most one. As soon as
all three exceed it, every word that begins alike is skipped.

Two words that are one edit apart share their first half or their second half. So
each word goes, once as it is and once reversed, to lists of words with the same half,
and no task needs the whole vocabulary.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
# Words searched in one task; a half that more words share is searched in pairs of blocks.
BLOCK = 50_000


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text; none for null."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Text with A to Z in lower case and all else as it is."""
    # lower() is much faster, but lowers other letters too.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """How often (n) each word of enough letters occurs in all texts, if often enough."""
    words = docs.select(F.explode(letter_runs(F.col(text))).alias("word")).where(F.char_length("word") >= least_length)
    return (words.select(lower_ascii(F.col("word")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= least_count))


def _shared(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Letters that each word's beginning shares with the word before it; -1 for the first of a scope."""
    shared = np.zeros(len(starts), np.int64)
    left = np.flatnonzero(np.diff(scope) == 0) + 1
    depth = 0
    while len(left):
        left = left[(lengths[left] > depth) & (lengths[left - 1] > depth)]
        left = left[codes[starts[left] + depth] == codes[starts[left - 1] + depth]]
        depth += 1
        shared[left] = depth
    shared[np.flatnonzero(np.diff(scope, prepend=-1))] = -1
    return shared


def one_edit_pairs(words: list[str], scope: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked word, word one edit away) as positions, within each scope.

    ``words`` are distinct and sorted by code points within their scope, and scopes are
    numbered from 0 in rising order.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    shared = _shared(codes, starts, lengths, scope)
    query = np.flatnonzero(asked)
    node, nodes = scope[query], np.flatnonzero(shared < 0)
    # Edits between the words' first letters so far and one letter less, as many, and one more of the query.
    band = np.tile(np.array([2, 0, 1], np.uint8), (len(query), 1))
    alive, depth, found = np.arange(len(words)), 0, [(query[:0], query[:0])]
    while len(query):
        depth += 1
        alive = alive[lengths[alive] >= depth]
        branches = alive[shared[alive] < depth]
        parents = np.searchsorted(nodes, branches, "right") - 1
        bounds = np.searchsorted(parents, np.arange(len(nodes) + 1))
        fan = np.diff(bounds)[node]
        item = np.repeat(np.arange(len(query)), fan)
        node = np.repeat(bounds[node] - (np.cumsum(fan) - fan), fan) + np.arange(len(item))
        query, band, nodes = query[item], band[item], branches
        letter, size = codes[starts[nodes[node]] + depth - 1], lengths[query]
        row = np.full((len(query), 3), 2, np.uint8)
        for cell in range(3):
            at = depth + cell - 1  # letters of the query
            inside = (at >= 1) & (at <= size)
            differs = codes[starts[query] + np.where(inside, at - 1, 0)] != letter
            best = band[:, cell] + np.where(inside, differs, 2).astype(np.uint8)
            if cell < 2:
                best = np.minimum(best, band[:, cell + 1] + 1)
            if cell > 0:
                best = np.minimum(best, row[:, cell - 1] + 1)
            row[:, cell] = np.where(at <= size, np.minimum(best, 2), 2)
        end = size - depth + 1
        last = (lengths[nodes[node]] == depth) & (end >= 0) & (end <= 2)
        last[last] = row[last, end[last]] == 1
        found.append((query[last], nodes[node[last]]))
        near = row.min(axis=1) <= 1
        query, node, band = query[near], node[near], row[near]
    return tuple(np.concatenate(side) for side in zip(*found))


def _search(rows: pa.Table) -> pa.Table:
    """All (word, near word) pairs of the lists in one bucket."""
    rows = rows.sort_by([("half", "ascending"), ("low", "ascending"), ("high", "ascending"), ("text", "ascending")]).combine_chunks()
    size, low, high, block, n = (rows.column(c).to_numpy() for c in ("size", "low", "high", "block", "n"))
    half = rows.column("half").combine_chunks().dictionary_encode().indices.to_numpy()
    new = (np.diff(half, prepend=-1) != 0) | (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0)
    words = rows.column("text")
    i, j = one_edit_pairs(words.to_pylist(), np.cumsum(new) - 1, pc.utf8_length(words).to_numpy() == size)
    apart = (low[i] == high[i]) | (block[i] != block[j])
    i, j = i[apart], j[apart]
    # A longer word asks nothing itself, so its pairs are turned round.
    longer = pc.utf8_length(words).to_numpy()[j] > size[j]
    i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
    turned = rows.column("turned").take(pa.array(i))
    text, near = (pc.if_else(turned, pc.utf8_reverse(words.take(pa.array(k))), words.take(pa.array(k))) for k in (i, j))
    return pa.table({"word": text, "n": pa.array(n[i]), "near": near, "near_n": pa.array(n[j]),
                     "size": pa.array(size[i]), "turned": turned})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words and their counts n. Each pair comes once from either side.
    """
    # Pairs are listed under the shorter word's length: a word meets longer ones there, and shorter ones one below.
    text, length = F.col("word"), F.char_length("word")
    lists = []
    for less in (0, 1):
        size = length - less
        middle = F.floor(size / 2).cast("int")
        lists += [F.struct(size.alias("size"), F.lit(False).alias("turned"), text.alias("text"),
                           F.concat_ws(" ", size, F.lit("first"), F.substring(text, F.lit(1), middle)).alias("half")),
                  F.struct(size.alias("size"), F.lit(True).alias("turned"), F.reverse(text).alias("text"),
                           F.concat_ws(" ", size, F.lit("last"), F.substring(F.reverse(text), F.lit(1), size - middle)).alias("half"))]
    entries = words.select("n", F.explode(F.array(*lists)).alias("at")).select("n", "at.*")
    # Lists without a word that asks, or with one word only, have no pairs.
    counts = stored(entries.groupBy("half").agg(F.count(F.lit(1)).alias("count"), F.max(F.expr("char_length(text) = size")).alias("asked"))
                           .where("asked and count > 1").select("half", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"), "count"), "lists")
    buckets = max(1, (counts.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) // BLOCK)
    units = (entries.join(counts, "half")
                    .withColumn("block", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
                    .withColumn("bucket", F.pmod(F.xxhash64("half", "low", "high"), F.lit(buckets))))
    pairs = units.select("bucket", "half", "low", "high", "block", "size", "turned", "text", "n").groupBy("bucket").applyInArrow(
        _search, "word string, n bigint, near string, near_n bigint, size int, turned boolean")
    # Words that share both halves, as 'ball' and 'balll', were found in both lists.
    again = F.expr("turned and left(word, size div 2) = left(near, size div 2)")
    return pairs.where(~again).select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where following forms ends, per word that has one: every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """For every frequent word of the texts, the commoner spelling it belongs to.

    Columns: word; form, the word's commonest neighbour (ties: the first in code-point
    order) if that occurs at least ``times`` as often, else null; root, the last word
    that following forms leads to; n, occurrences; n_near, number of neighbours; form_n,
    the form's occurrences. ``times`` must exceed 1, so that no forms lead in a circle.
    Null and empty texts have no words, repeated rows count again, and other columns are ignored.
    """
    if times <= 1:
        raise ValueError("times must be more than 1")
    words = stored(word_counts(docs, text, least_length, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    roots = _last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
