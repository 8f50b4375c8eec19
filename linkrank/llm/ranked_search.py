"""The best documents for every query by weighted terms, found without scoring them all.

Documents are indexed in blocks. A block holds one posting list for each term that some query has,
in document order, with the impact of the term on each document's score. A sparse table over each
list gives the largest impact within any interval of documents at once; summed over a query's terms
it bounds the score of every document there. The search takes the interval with the highest bound,
splits it at the document with the largest single impact, and stops when no bound reaches the
k-th score found so far. That score is carried from block to block.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.text_runs import TermHasher, short_slices
from linkrank.session import ensure_checkpoint_dir

#: ASCII characters other than letters and digits; all others belong to terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Documents in one index, and in an interval whose documents are simply all scored.
BLOCK, SHORT = 8192, 64
#: Bytes of query texts that are searched for at once.
QUERY_BYTES = 8 << 20


def _terms(texts: pa.Array, hasher: TermHasher) -> Iterator[np.ndarray]:
    """Hashes of every text's terms; a null text has none."""
    for start, stop in short_slices(texts):
        parts = [(text or "").encode() for text in texts[start:stop].to_pylist()]
        starts, words = hasher.words(np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8))
        yield from np.split(words, np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts])[:-1]))


def _postings(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's length, and the query terms in it with their counts."""
    hasher = TermHasher(SEPARATORS)
    for batch in batches:
        lengths, terms, counts = [], [], []
        for words in _terms(batch["text"], hasher):
            at = np.searchsorted(wanted, words)
            at[at == len(wanted)] = 0
            found, times = np.unique(at[wanted[at] == words], return_counts=True)
            lengths.append(len(words))
            terms.append(found.astype(np.int32))
            counts.append(times)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                          pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])


class ImpactIndex:
    """Posting lists of a block of documents, one behind the other, under one sparse table."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.places = terms[order].astype(np.int64) * n_docs + self.docs
        self.table = [np.arange(len(order), dtype=np.int32)]  # where the largest of 2^i impacts from here on is
        longest = int(np.bincount(terms).max(initial=0))
        while 2 << (len(self.table) - 1) <= longest:
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            left, right = last[:-half], last[half:]
            self.table.append(np.where(self.impacts[left] >= self.impacts[right], left, right))

    def bounds(self, terms: np.ndarray, times: np.ndarray, starts: list[int], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the summed largest impacts, and the document with the largest single one."""
        base = terms * self.n_docs
        first = np.searchsorted(self.places, base + np.array(starts)[:, None])
        last = np.searchsorted(self.places, base + np.array(ends)[:, None])
        size = last - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        value, where = np.zeros(size.shape, np.int64), np.zeros(size.shape, np.int64)
        for i in np.unique(level[size > 0]).tolist():
            here = (level == i) & (size > 0)
            left, right = self.table[i][first[here]], self.table[i][last[here] - (1 << i)]
            best = np.where(self.impacts[left] >= self.impacts[right], left, right)
            value[here], where[here] = self.impacts[best], best
        value *= times
        top = np.argmax(value, axis=1)
        return value.sum(axis=1), self.docs[where[np.arange(len(top)), top]]

    def scores(self, terms: np.ndarray, times: np.ndarray, start: int, end: int) -> np.ndarray:
        """The scores of all documents of an interval."""
        first = np.searchsorted(self.places, terms * self.n_docs + start)
        size = np.searchsorted(self.places, terms * self.n_docs + end) - first
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.zeros(end - start, np.int64)
        np.add.at(total, self.docs[at] - start, self.impacts[at] * np.repeat(times, size))
        return total


def best_first(index: ImpactIndex, ids: list, terms: np.ndarray, times: np.ndarray, best: list[tuple], k: int) -> None:
    """Bring the k best (score, -id) up to date with a block, whose documents are in order of their ids."""

    def offer(score: int, doc: int) -> None:
        if score > 0:
            entry = (score, ids[doc])
            if len(best) < k:
                heapq.heappush(best, entry)
            elif entry > best[0]:
                heapq.heapreplace(best, entry)

    bound, split = index.bounds(terms, times, [0], [index.n_docs])
    open_ = [(-int(bound[0]), 0, index.n_docs, int(split[0]))]
    while open_:
        bound, start, end, split = heapq.heappop(open_)
        if not bound or len(best) == k and -bound < best[0][0]:
            break
        if len(best) == k and (-bound, ids[start]) < best[0]:
            continue  # could only tie with the last one, which has a smaller id
        if end - start <= SHORT:
            scores = index.scores(terms, times, start, end)
            least = best[0][0] if len(best) == k else 1
            for at in np.flatnonzero(scores >= least).tolist():
                offer(int(scores[at]), start + at)
            continue
        middle = (start + end) // 2  # lopsided splits get one more cut
        cuts = sorted({start, split, split + 1, end} | ({middle} if min(split - start, end - split) * 8 < end - start else set()))
        bounds, splits = index.bounds(terms, times, cuts[:-1], cuts[1:])
        for low, high, most, at in zip(cuts, cuts[1:], bounds.tolist(), splits.tolist(), strict=False):
            if low == split:
                offer(most, split)
            elif most:
                heapq.heappush(open_, (-most, low, high, at))


def _searched(batches: Iterator[pa.RecordBatch], queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray,
              k: int, size: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of this task for every query."""
    best: dict[int, list[tuple]] = {number: [] for number, _, _ in queries}
    for batch in batches:
        for start in range(0, len(batch), size):
            block = batch.slice(start, size)
            block = block.take(pa.compute.sort_indices(block["id"], null_placement="at_start"))
            sizes = pa.compute.list_value_length(block["terms"]).to_numpy()
            terms, tf = (pa.compute.list_flatten(block[name]).to_numpy() for name in ("terms", "counts"))
            docs = np.repeat(np.arange(len(block)), sizes)
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * block["m"].to_numpy()[docs]))
            useful = impacts > 0
            index = ImpactIndex(docs[useful], terms[useful], impacts[useful], len(block))
            ids = [math.inf if i is None else -i for i in block["id"].to_pylist()]
            for number, own, times in queries:
                if len(index.docs):
                    best_first(index, ids, own, times, best[number], k)
    rows = [(number, score, None if i == math.inf else -i) for number, found in best.items() for score, i in found]
    if rows:
        number, scores, ids = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                                         ["number", "id", "score"])


def _block_of_queries(docs: DataFrame, queries: DataFrame, k: int, size: int) -> DataFrame:
    """Search for a block of numbered queries, small enough for every task to hold."""
    hasher, texts = TermHasher(SEPARATORS), queries.toArrow()
    counted = [Counter(words.tolist()) for words in _terms(texts["text"].combine_chunks(), hasher)]
    wanted = np.array(sorted({word for words in counted for word in words}), dtype=np.uint64)
    own = [(number, np.searchsorted(wanted, np.array(list(words), np.uint64)), np.array(list(words.values()), np.int64))
           for number, words in zip(texts["number"].to_pylist(), counted, strict=True) if words]
    if not own:
        return docs.sparkSession.createDataFrame([], "number long, id long, score long")
    postings = docs.mapInArrow(partial(_postings, wanted=wanted), "id long, n long, terms array<int>, counts array<long>").checkpoint()
    n_docs, n_terms = postings.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(wanted), np.int64)
    for term, df in zip(held["term"].to_pylist(), held["count"].to_pylist(), strict=True):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shares = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(25 * n_docs).cast("decimal(18,0)"),
                             F.lit(n_terms).cast("decimal(20,0)"))
    lengths = postings.filter("n > 0").select("id", "terms", "counts", (75 + shares).alias("m"))
    return lengths.mapInArrow(partial(_searched, queries=own, weights=weights, k=k, size=size), "number long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text",
                   block: int = BLOCK) -> DataFrame:
    """The k highest-scoring documents of every query; `block` documents share an index.

    Terms are runs of ASCII letters and digits and of all other characters outside ASCII, with A-Z
    as a-z. A query term that `df` of the N documents with terms hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; it adds that times
    ``1e9 * tf div (1000 * tf + 12 * m)`` to a document with `tf` occurrences, where `m` is 100 for
    a document of average length. Repeated query terms count repeatedly.

    Returns the query's id, `rank` (from 1), the document's id (an integer) and `score`; equal
    scores are in order of the ids, null before all others. Scores of 0 aren't listed, so queries or
    documents with null or empty texts have no rows. Equal query rows count once; different texts
    under one id are ranked together, each document with its best score. Repeated documents are listed
    repeatedly.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = (queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).cast("string").alias("text"))
             .filter("text <> ''").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint())
    blocks = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / QUERY_BYTES)
    found = reduce(DataFrame.unionByName, [
        _block_of_queries(texts, asked.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == part).select("number", "text"), k, block)
        for part in range(blocks)])
    hits = found.join(asked.select("number", "query"), "number")
    if asked.groupBy("query").count().filter("count > 1").count():  # ids with several texts
        order = Window.partitionBy("query", "id").orderBy(F.desc("score"), "number")
        hits = hits.withColumn("best", F.first("number").over(order)).filter("number = best").drop("best")
    position = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (hits.withColumn("rank", position).filter(F.col("rank") <= k)
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
