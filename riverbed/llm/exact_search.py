"""Exact top-k search by inner product over sparse rows of whole numbers.

Rows are cut into blocks. A block of stored rows is turned into postings: for
each term, the rows that hold it and their weights. Every query of a block of
queries goes through its own terms one after the other and adds the weighted
postings to a dense array with a score for each stored row. Terms that at
least half of the rows hold are kept as full columns, and a query's are added
up in one product of doubles, which are exact for such numbers. A partition of
that array yields the block's best rows, and the best of all blocks are merged
for each query. Nothing is skipped, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.parts import map_groups
from riverbed.operators.keys import top_k_per_group
from riverbed.sources.tables import read_table

BLOCK_WEIGHTS = 1 << 22  # weights of a block, so that a task holds some 100 MB
LEAST_BLOCK_ROWS = 1 << 10
BLOCKS = 32  # that smaller tables are cut into, for parallel work

_LOWEST = np.iinfo(np.int64).min
_EXACT = 2.0**52  # doubles hold all whole numbers up to here


class Postings:
    """Rows and weights by term, for rows sorted by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        self.ids = ids
        rows = np.repeat(np.arange(len(ids)), lengths)
        order = np.argsort(terms, kind="stable")
        found, firsts = np.unique(terms[order], return_index=True)
        bounds = [*firsts.tolist(), len(order)]
        self._largest = max(float(weights.max(initial=0)), -float(weights.min(initial=0)))
        often = (2 * np.diff(bounds) >= len(ids)) & (self._largest < _EXACT)
        self._common = {term: column for column, term in enumerate(found[often].tolist())}
        self._columns = np.zeros((len(self._common), len(ids)))
        self._by_term = {}
        for term, a, b in zip(found.tolist(), bounds, bounds[1:]):
            held, posted = rows[order[a:b]], weights[order[a:b]]
            if term in self._common:
                self._columns[self._common[term], held] = posted
            else:
                self._by_term[term] = held, posted

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """The inner product of one query with every row."""
        scores = np.zeros(len(self.ids), np.int64)
        asked = np.zeros(len(self._columns), np.int64)
        for term, weight in zip(terms, weights):
            if term in self._common:
                asked[self._common[term]] += weight
            elif term in self._by_term:
                rows, posted = self._by_term[term]
                scores[rows] += weight * posted
        if np.abs(asked.astype(float)).sum() * self._largest < _EXACT:
            return scores + (asked @ self._columns).astype(np.int64)
        for weight, column in zip(asked.tolist(), self._columns):
            scores += weight * column.astype(np.int64)
        return scores

    def best(self, query_id: int, scores: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` rows with the highest scores, ties to the smaller id, without the query's own."""
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        scores[own] = _LOWEST
        k = min(k, len(scores) - (own.stop - own.start))
        if k <= 0:
            return np.zeros(0, np.int64)
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, level[: k - len(above)]])


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of terms, and all terms and weights end to end."""
    terms, weights = (rows[name].combine_chunks() for name in ("terms", "weights"))
    lengths = np.diff(terms.offsets.to_numpy())
    return rows["id"].to_numpy(), lengths, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """For every query, the ``k`` rows with the greatest inner product, ties going to the smaller id.

    Both tables need ``id``, ``terms`` (each at most once in a row) and
    ``weights`` (whole numbers, one for each term); other columns are ignored.
    Terms that one side lacks count 0. Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``. Rows that share the query's id are left out, so a
    table can be searched with its own rows. If there are fewer rows than
    ``k``, all are returned. Rows with a null in a needed column take no part;
    a row without terms scores 0. Repeated rows are found each.
    """
    queries, rows = (
        side.select(F.col("id").cast("long").alias("id"), F.col("terms").cast("array<int>").alias("terms"),
                    F.col("weights").cast("array<bigint>").alias("weights")).dropna()
        for side in (queries, rows)
    )
    blocks, query_blocks = _blocks(rows), _blocks(queries, least=BLOCK_WEIGHTS)
    mine = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("*", F.lit(False).alias("asks"), mine(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asking = queries.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), mine(query_blocks).alias("query_block"))

    def found(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        stored = group.filter(pa.array(~asks)).sort_by("id")
        postings = Postings(*_columns(stored))
        out = [[np.zeros(0, np.int64)] * 3]
        asking = group.filter(pa.array(asks))
        ids, lengths, terms, weights = _columns(asking)
        ends = np.cumsum(lengths)
        for query_id, start, end in zip(ids.tolist(), ends - lengths, ends):
            scores = postings.scores(terms[start:end].tolist(), weights[start:end].tolist())
            best = postings.best(query_id, scores, k)
            out.append([np.full(len(best), query_id), postings.ids[best], scores[best]])
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    best = map_groups(stored.union(asking), ["block", "query_block"], found, "query_id bigint, id bigint, score bigint")
    best = top_k_per_group(best, ["query_id"], [F.desc("score"), F.asc("id")], k)
    return best.select("query_id", "rank", "id", "score")


def _blocks(rows: DataFrame, least: int = LEAST_BLOCK_ROWS) -> int:
    """How many blocks keep a block's weights within ``BLOCK_WEIGHTS``; more for parallel work if rows suffice."""
    n, weights = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("terms") + 1), F.lit(0))).first()
    return max(1, -(-weights // BLOCK_WEIGHTS), min(BLOCKS, n // least))


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors as sparse rows: each component times ``scale``, rounded down to a whole number.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x, i: F.struct(i.alias("term"), F.floor(x.cast("double") * scale).alias("weight")))
    rows = vectors.where(finite).select(F.col("vec_id").alias("id"), F.filter(scaled, lambda x: x["weight"] != 0).alias("held"))
    return rows.select("id", F.col("held.term").alias("terms"), F.col("held.weight").alias("weights"))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding."""
    rows = whole_number_vectors(read_table(spark, root, "embeddings"))
    found = search(rows.where("id % 50 = 0"), rows, k=5)
    return found.withColumnRenamed("id", "vec_id")
