"""Ranked word search for many queries at once, sharing the sums they have in common.

A document's score for a query adds up one whole number per query term, so queries
that share terms share parts of their sums. The terms of every query are put in order
of how many queries use them, and pairs of neighbours that several queries share are
replaced by a new node, over and over. The result is a graph: a node is the sum of two
earlier ones, and a query the sum of the few nodes that are left of it. For each group
of documents every node is added up once, for all documents at a time.

All documents are scored against all queries, and each task keeps the best of every
query, so only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.batches import slices
from tidepool.llm.words import word_hashes
from tidepool.sources.tables import read_table

TOP = 10
# Letters and digits; every byte of a character beyond ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
# Queries are taken in blocks of about this many terms, one pass over the documents each.
BLOCK_TERMS = 200_000
# Bytes for the sums of one group of documents.
SUM_BYTES = 32 << 20


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, A-Z as a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))


def share_sums(queries: list[np.ndarray], n_terms: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Nodes that several queries have in common, and each query as a list of nodes.

    ``queries`` hold distinct terms below ``n_terms``. Row i of the first result names
    the two nodes whose sum is node ``n_terms + i``.
    """
    owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    nodes = np.concatenate([*queries, np.zeros(0, np.int64)]).astype(np.int64)
    uses = np.bincount(nodes, minlength=n_terms)
    nodes = nodes[np.lexsort((nodes, -uses[nodes], owner))]
    pairs, top = [np.zeros((0, 2), np.int64)], n_terms
    while True:
        together = np.flatnonzero(owner[1:] == owner[:-1])
        _, kind, count = np.unique(nodes[together] << 32 | nodes[together + 1], return_inverse=True, return_counts=True)
        # Neighbouring pairs overlap in a node: the one that more queries share goes first.
        rank = np.zeros(len(nodes) + 1, np.int64)
        rank[together + 1] = np.where(count[kind] > 1, count[kind] * (len(count) + 1) + kind, 0)
        chosen = np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:])) if len(nodes) > 1 else []
        if not len(chosen):
            break
        made, name = np.unique(nodes[chosen] << 32 | nodes[chosen + 1], return_inverse=True)
        pairs.append(np.stack([made >> 32, made & 0xFFFFFFFF], 1))
        nodes[chosen] = top + name
        top += len(made)
        kept = np.ones(len(nodes), bool)
        kept[chosen + 1] = False
        nodes, owner = nodes[kept], owner[kept]
    return np.concatenate(pairs), np.split(nodes, np.searchsorted(owner, np.arange(1, len(queries))))


@dataclass
class QueryBlock:
    """Queries that are scored together, and the statistics that weigh their terms."""

    ids: list
    terms: np.ndarray  # hashes, ascending
    queries: list[np.ndarray]  # places in ``terms``
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, rows: list) -> QueryBlock:
        words = sorted({t for r in rows for t in r.terms})
        hashes = word_hashes(pa.array(words, pa.string()), of_words=TERM_BYTES)[0]
        order = np.argsort(hashes)
        place = dict(zip((words[i] for i in order), range(len(words)), strict=True))
        return cls([r.item_id for r in rows], hashes[order],
                   [np.array([place[t] for t in r.terms], np.int64) for r in rows])

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(number of terms of each text), and (text, term, occurrences) of the queries' terms."""
        hashes, at = word_hashes(texts, lower=True, of_words=TERM_BYTES)
        place = np.searchsorted(self.terms, hashes)
        place[place == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[place] == hashes)
        row = np.searchsorted(at, known, side="right") - 1
        both, times = np.unique(row * len(self.terms) + place[known], return_counts=True)
        return np.diff(at), both // len(self.terms), both % len(self.terms), times


def query_blocks(items: DataFrame) -> Iterator[QueryBlock]:
    """The queries in blocks of about ``BLOCK_TERMS`` terms; those without a term are left out."""
    rows, size = [], 0
    listed = items.where("item_id is not null").select("item_id", terms_of(F.col("text")).alias("terms"))
    for row in listed.where(F.size("terms") > 0).toLocalIterator():
        rows.append(row)
        size += len(row.terms)
        if size >= BLOCK_TERMS:
            yield QueryBlock.of(rows)
            rows, size = [], 0
    if rows:
        yield QueryBlock.of(rows)


def weigh_terms(block: QueryBlock, docs: DataFrame) -> None:
    """Count documents, their terms and the documents holding each query term, and set the weights."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, documents, length = shared.value, 0, 0
        holding = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                n, _, term, _ = block.found(part.column(0).fill_null(""))
                documents, length = documents + int((n > 0).sum()), length + int(n.sum())
                holding += np.bincount(term, minlength=len(holding))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-1, -2], some])), pa.array(np.concatenate([[documents, length], holding[some]]))],
            ["term", "n"])

    counts = dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    block.documents, block.length = counts.pop(-1, 0), counts.pop(-2, 0)
    most = 2 * block.documents + 2
    block.weights = np.array([math.floor(1000 * math.log(most / (2 * counts.get(t, 0) + 1)))
                              for t in range(len(block.terms))], np.int64)


class BestOf:
    """The highest scores of each query so far; equal scores by ascending document id."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per query and a column per document."""
        query, column = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        query, doc = np.concatenate([self.query, query]), np.concatenate([self.doc, ids[column]])
        score = np.concatenate([self.score, scores[query[len(self.query):], column]])
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.top], place[place < self.top]
        self.query, self.doc, self.score = query[order], doc[order], score[order]
        full = place == self.top - 1
        self.least[self.query[full]] = self.score[full]


def score_block(block: QueryBlock, docs: DataFrame, top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each query from every task."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        n_terms, best = len(block.terms), BestOf(len(block.ids), top)
        pairs, queries = share_sums(block.queries, n_terms)
        # Nodes whose parts are all known by then are added up in one step.
        depth = np.zeros(n_terms + len(pairs), np.int64)
        for i, (a, b) in enumerate(pairs.tolist()):
            depth[n_terms + i] = 1 + max(depth[a], depth[b])
        steps = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
        starts = np.cumsum([0] + [len(q) for q in queries[:-1]])
        parts = np.concatenate(queries)
        group = max(1, SUM_BYTES // (8 * (len(depth) + len(parts))))
        for batch in batches:
            for part in slices(batch, 1):
                ids = part.column(0).to_numpy()
                n, row, term, times = block.found(part.column(1).fill_null(""))
                damping = 10 + 90 * n * block.documents // max(1, block.length)
                value = block.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[row]))
                for first in range(0, len(ids), group):
                    a, b = np.searchsorted(row, [first, first + group])
                    sums = np.zeros((len(depth), min(group, len(ids) - first)), np.int64)
                    sums[term[a:b], row[a:b] - first] = value[a:b]
                    for nodes in steps:
                        one, other = pairs[nodes - n_terms].T
                        sums[nodes] = sums[one] + sums[other]
                    best.add(np.add.reduceat(sums[parts], starts), ids[first: first + group])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc), pa.array(best.score)], ["query", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(run, "query long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), "query long, item_id long")
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top) \
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item: item_id, rank, doc_id, score.

    Takes documents (doc_id, text) and items (item_id, text); other columns are ignored.
    An item's query is the set of its terms. Only documents with a score above 0 count;
    equal scores are ranked by doc_id. Null texts have no terms, items without terms no
    results. Rows with a null id are left out, and rows that repeat an id are ranked one
    by one. The statistics cover all documents that are ranked.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(items.select(F.col("item_id").cast("long"), "text")):
        weigh_terms(block, docs)
        found = found.unionByName(score_block(block, docs, top))
    return found


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
