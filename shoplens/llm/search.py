"""Exact top-k search by BM25 over inverted indexes, for queries as long as documents.

Documents are dealt into shards, and each shard runs all queries on its part.
For blocks of documents the index knows the most that each word can add to a
score. A query passes over every block whose sum of these stays below the score
of its worst result so far. A shard therefore starts with documents of all
kinds, to find fair results early, and then goes through one kind after another.

The documents that remain are scored for many queries at once: words that many
of them have as a product of matrices, the rarer ones by their postings. Both
together tell each score up to rounding, and only the documents that can be
among the best are then scored exactly. Scores use counts over all documents, so
the best of the shards' results are the best of all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import run_dir

K1, B = 1.2, 0.75
#: Terms that at least this share of the documents has are scored for many queries at once; as many at most.
COMMON_SHARE, COMMON_TERMS = 0.06, 512
#: Documents of a block.
BLOCK = 512
#: Each shard starts with one in so many documents, whatever their kind.
FIRST_PART = 10
#: Scores that are held at once, words of the queries that they are for, and terms of pairs that are scored exactly at once.
BLOCK_SCORES, STEP_WORDS, PAIR_TERMS = 300_000, 60_000, 500_000
#: Postings that a task indexes at once, and queries and words of queries that it holds: what bounds its memory.
SEGMENT_POSTINGS = 900_000
BATCH_QUERIES, BATCH_WORDS = 400_000, 6_000_000


def _term_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's different words as hashes, how often each occurs, and all its words."""
    for batch in batches:
        terms, tf, words = [], [], []
        for text in batch["text"]:
            bag = Counter((text or "").lower().split())  # not kept, as it takes many times the room of the arrays
            terms.append(np.array([xxhash.xxh3_64_intdigest(w) for w in bag], np.uint64).view(np.int64))
            tf.append(np.fromiter(bag.values(), np.int32, len(bag)))
            words.append(bag.total())
        yield pd.DataFrame({"id": batch["id"], "kind": batch["kind"], "terms": terms, "tf": tf, "words": words})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _slack(sizes: np.ndarray) -> np.ndarray:
    """The part of itself by which rounding can move a score of so many terms."""
    return (sizes + 8) * 2.0 ** -22


class Index:
    """Inverted index of some documents for the terms 0 to ``terms`` - 1.

    ``term``, ``doc`` and ``score`` describe the postings; documents are numbered from 0.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, score: np.ndarray, terms: int, docs: int):
        self.docs = docs
        order = np.argsort(term, kind="stable")
        term, doc, score = term[order], doc[order].astype(np.int64), score[order]
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])[:len(term)])
        # Terms that these documents have are numbered from 1; 0 is for all others.
        self.place = np.zeros(terms, np.int32)
        self.place[term[starts]] = np.arange(1, len(starts) + 1)
        held = np.append(0, np.diff(np.append(starts, len(term))))
        term = np.repeat(np.arange(len(held)), held)

        common = np.flatnonzero(held >= max(COMMON_SHARE * docs, 1))
        common = common[np.argsort(-held[common], kind="stable")[:COMMON_TERMS]]
        self.row = np.full(len(held), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((docs, len(common)))
        rows = self.row[term]
        self.common[doc[rows >= 0], rows[rows >= 0]] = score[rows >= 0]
        self.rounded = np.ascontiguousarray(self.common.T, np.float32)
        self.rare_doc, self.rare_score = doc[rows < 0], score[rows < 0]
        self.rare_size = np.where(self.row < 0, held, 0)
        self.rare_start = np.cumsum(self.rare_size) - self.rare_size
        self.most = np.zeros((len(held), -(-docs // BLOCK)), np.float32)
        np.maximum.at(self.most, (term, doc // BLOCK), score.astype(np.float32))

    def open_blocks(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each query, the blocks in which a document can reach its floor."""
        most = self.most[self.place[terms]] * weights.astype(np.float32)[:, None]
        bounds = np.add.reduceat(most, np.cumsum(sizes) - sizes)
        return bounds * (1 + _slack(sizes)[:, None]) >= np.maximum(floors, 1e-30)[:, None]

    def matches(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int,
                floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of all that can be among the ``k`` best of a query and reach its floor.

        The queries' terms and weights follow one another, as many for each as ``sizes`` tells.
        """
        terms = self.place[terms]
        query, rows = np.repeat(np.arange(len(sizes)), sizes), self.row[terms]
        asked = np.zeros((len(sizes), len(self.rounded)), np.float32)
        asked[query[rows >= 0], rows[rows >= 0]] = weights[rows >= 0]
        rare = np.flatnonzero(self.rare_size[terms])
        held = self.rare_size[terms[rare]]
        postings = _ranges(self.rare_start[terms[rare]], held)
        scores = self.rare_score[postings]
        scores *= np.repeat(weights[rare], held)
        cells = self.rare_doc[postings]
        cells += np.repeat(query[rare] * self.docs, held)
        about = (asked @ self.rounded).ravel()
        about += np.bincount(cells, scores, len(about))
        near = self._near(about.reshape(len(sizes), self.docs), sizes, k, floors).ravel()

        # A pair's exact score is the sum over all terms of the query in their order, so equal documents get equal scores.
        pairs = np.flatnonzero(near)
        chosen = np.flatnonzero(near[cells])
        pair, scores = np.searchsorted(pairs, cells[chosen]), scores[chosen]
        nth = np.repeat(rare, held)[chosen]
        order = np.argsort(pair, kind="stable")
        pair, scores, nth = pair[order], scores[order], nth[order]
        query, doc = np.divmod(pairs, self.docs)
        starts, ends = np.cumsum(sizes) - sizes, np.append(0, np.cumsum(sizes[query]))
        found, first = np.zeros(len(pairs)), 0
        while first < len(pairs):
            last = max(int(np.searchsorted(ends, ends[first] + PAIR_TERMS, "right")) - 1, first + 1)
            mine, size = query[first:last], sizes[query[first:last]]
            at = _ranges(starts[mine], size)
            common = np.flatnonzero(rows[at] >= 0)
            added = np.zeros(len(at))
            added[common] = self.common[np.repeat(doc[first:last], size)[common], rows[at[common]]] * weights[at[common]]
            a, b = np.searchsorted(pair, [first, last])
            added[ends[pair[a:b]] - ends[first] + nth[a:b] - starts[query[pair[a:b]]]] = scores[a:b]
            found[first:last] = np.add.reduceat(added, ends[first:last] - ends[first])
            first = last
        kept = (found >= floors[query]) & (found > 0)
        return query[kept], doc[kept], found[kept]

    def _near(self, about: np.ndarray, sizes: np.ndarray, k: int, floors: np.ndarray) -> np.ndarray:
        """Which documents can be among the ``k`` best of each query, given their scores up to rounding."""
        # No term lowers a score, so rounding moves it by a small part of itself at most.
        near = about >= np.maximum(floors * (1 - _slack(sizes)), 1e-30).astype(np.float32)[:, None]
        many = np.flatnonzero(np.count_nonzero(near, axis=1) > k)
        if len(many):
            least = np.partition(about[many], -k, axis=1)[:, -k] * (1 - 2 * _slack(sizes[many]))
            near[many] &= about[many] >= least.astype(np.float32)[:, None]
        return near

    def top_k(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``floor`` or more, and their scores; of equal ones the first."""
        _, doc, scores = self.matches(terms, weights, np.array([len(terms)]), k, np.array([floor]))
        best = np.argsort(-scores, kind="stable")[:k]
        return doc[best], scores[best]


def _lists(rows: list[pa.RecordBatch], column: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and how many each row has."""
    lists = [batch.column(column) for batch in rows]
    return (np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in lists]),
            np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists]).astype(np.int64))


def _column(rows: list[pa.RecordBatch], column: str) -> np.ndarray:
    return np.concatenate([batch.column(column).to_numpy(zero_copy_only=False) for batch in rows])


class Queries:
    """Queries with their terms as numbers in a common vocabulary; a term weighs the same in all of them."""

    def __init__(self, queries: list[pa.RecordBatch]):
        self.ids = _column(queries, "id")
        self.ends = np.append(0, np.cumsum(_lists(queries, "terms")[1]))
        terms = pa.chunked_array([batch.column("terms").flatten() for batch in queries]).combine_chunks().dictionary_encode()
        vocabulary, numbers = terms.dictionary.to_numpy(), terms.indices.to_numpy()
        weights = np.zeros(len(vocabulary))
        weights[numbers] = _lists(queries, "weights")[0]
        order = np.argsort(vocabulary)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.vocabulary, self.weights, self.terms = vocabulary[order], weights[order], place[numbers]


class Results:
    """The queries of a shard and the best documents found for each so far."""

    def __init__(self, queries: Queries | list[pa.RecordBatch], k: int):
        self.queries, self.k = queries if isinstance(queries, Queries) else Queries(queries), k
        self.ids = self.queries.ids
        self.scores, self.found = np.zeros((len(self.ids), k)), np.zeros((len(self.ids), k), np.int64)
        self.blocks, self.passed_over = 0, 0

    def index(self, docs: list[pa.RecordBatch], mean: float) -> tuple[np.ndarray, Index]:
        """The ids of ``docs`` in ascending order, and their index in that order."""
        vocabulary = self.queries.vocabulary
        ids, words = _column(docs, "id"), _column(docs, "words")
        (terms, sizes), tf = _lists(docs, "terms"), _lists(docs, "weights")[0]
        by_id = np.argsort(ids, kind="stable")  # the smaller one of equal documents comes first
        place = np.empty(len(ids), np.int32)
        place[by_id] = np.arange(len(ids))
        order = np.argsort(terms)  # terms in order are looked up much faster
        terms = terms[order]
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        asked = vocabulary[at] == terms
        order, at = order[asked], at[asked]
        doc, tf = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order], tf[order]
        long = K1 * (1 - B + B * words / mean)
        return ids[by_id], Index(at, place[doc], tf * (K1 + 1) / (tf + long[doc]), len(vocabulary), len(ids))

    def search(self, docs: list[pa.RecordBatch], mean: float) -> None:
        """Index ``docs`` and run all queries on them."""
        ids, index = self.index(docs, mean)
        all_terms, all_weights, ends = self.queries.terms, self.queries.weights, self.queries.ends
        first = 0
        while first < len(self.ids):
            last = int(np.searchsorted(ends, ends[first] + STEP_WORDS, "right")) - 1
            last = max(min(last, first + BLOCK_SCORES // len(ids), len(self.ids)), first + 1)
            asked, sizes = np.arange(first, last), np.diff(ends[first:last + 1])
            terms = all_terms[ends[first]:ends[last]]
            first = last
            opened = index.open_blocks(terms, all_weights[terms], sizes, self.scores[asked, -1])
            self.blocks, self.passed_over = self.blocks + opened.size, self.passed_over + opened.size - opened.sum()
            opened = opened.any(1)
            if opened.any():
                asked, terms, sizes = asked[opened], terms[np.repeat(opened, sizes)], sizes[opened]
                query, doc, scores = index.matches(terms, all_weights[terms], sizes, self.k, self.scores[asked, -1])
                self._add(asked[query], ids[doc], scores)

    def _add(self, query: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best of the results so far and these; of equal ones those with the smaller id."""
        changed = np.unique(query)
        query = np.append(np.repeat(changed, self.k), query)
        found, scores = np.append(self.found[changed], found), np.append(self.scores[changed], scores)
        order = np.lexsort((found, -scores, query))
        query = query[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, nth = order[nth < self.k], query[nth < self.k], nth[nth < self.k]
        self.scores[query, nth], self.found[query, nth] = scores[order], found[order]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.ids), 10_000):
            scores, found = self.scores[at:at + 10_000], self.found[at:at + 10_000]
            query, nth = np.nonzero(scores)
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[at + query]), pa.array(found[query, nth]), pa.array(scores[query, nth])],
                                             ["query_id", "doc_id", "score"])


def _search_shard(k: int, mean: float, sent: Broadcast | None = None):
    """Runs queries on the documents that follow them, or those that were ``sent`` to all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, docs, postings, last, kind = [], [], 0, None, None
        results = Results(sent.value, k) if sent and sent.value else None
        for batch in batches:
            asked = int(np.searchsorted(batch.column("is_doc").to_numpy(zero_copy_only=False), True))
            if asked:
                queries.append(batch.slice(0, asked))
            batch = batch.slice(asked)
            if not (queries or results) or not batch.num_rows:
                continue
            results = results or Results(queries, k)
            ids = batch.column("id").to_numpy()
            batch = batch.filter(pa.array(np.append(ids[:1] != last if last is not None else True, ids[1:] != ids[:-1])))
            last = ids[-1]
            kinds = batch.column("kind").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1).tolist(), len(kinds)]
            for start, stop in zip(bounds, bounds[1:]):
                # A segment of one kind can be passed over as a whole; very small ones aren't worth it.
                if postings >= SEGMENT_POSTINGS or postings >= SEGMENT_POSTINGS // 8 and kinds[start] != kind:
                    results.search(docs, mean)
                    docs, postings = [], 0
                docs.append(batch.slice(start, stop - start))
                postings, kind = postings + len(docs[-1].column("terms").flatten()), kinds[start]
        if docs:
            results.search(docs, mean)
        if results:
            yield from results.rows()
    return run


def search_similar(docs: DataFrame, is_query, k: int = 10, terms: int | None = None, shards: int = 24,
                   id_col: str = "doc_id", text_col: str = "text", kind: Column | None = None) -> DataFrame:
    """For each document that ``is_query`` holds for, the ``k`` documents that match it best.

    The query is made of all different words of the document. Where ``terms``
    is given, only that many of its most telling words are used, by frequency
    there and rarity elsewhere, out of those that another document has too.
    Results are exact for the query and include the document itself. Returns ``query_id``, ``rank``,
    ``doc_id`` and ``score``; of equal scores the smaller id comes first.
    Null and empty texts match nothing. Of rows with one id the longest is
    searched; other columns are ignored. An empty table gives no rows.

    ``kind`` is something that documents with many words in common share, such
    as their language. It changes no result, but lets queries pass over more
    documents.

    ``shards`` is the most tasks that share the documents; each reads its
    part in segments of bounded size and keeps the best results from one to
    the next, so results to merge grow with the queries only. All queries are
    sent to every task. More than ``BATCH_QUERIES`` queries, or
    ``BATCH_WORDS`` words in them, are searched batch after batch.
    """
    spark = docs.sparkSession
    path, asked_path, found_path = (run_dir(spark, f"search-{part}") for part in ("documents", "queries", "results"))
    early = F.pmod(F.xxhash64(id_col), F.lit(FIRST_PART)) == 0
    # Kinds are numbers; 0 comes first and has some documents of each.
    number = F.when(early, 0).otherwise(F.pmod(F.xxhash64(F.lit("") if kind is None else kind.cast("string")), F.lit(1 << 20)) + 1).cast("int")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), number.alias("kind")).filter("id is not null")
    longest = Window.partitionBy("id").orderBy(F.desc("words"))
    (texts.mapInPandas(_term_vectors, "id long, kind int, terms array<long>, tf array<int>, words long").repartition(shards, "id")
     .withColumn("nth", F.row_number().over(longest)).filter("nth = 1").drop("nth").sortWithinPartitions("kind", "id").write.parquet(path))
    vectors = spark.read.parquet(path)
    chosen = is_query(F.col("id"))
    size = vectors.agg(F.count(F.lit(1)).alias("docs"), F.sum("words").alias("words"), F.count_if(chosen).alias("queries"),
                       F.sum(F.when(chosen, F.size("terms"))).alias("asked")).first()
    total, mean = size["docs"], max((size["words"] or 0) / max(size["docs"], 1), 1)
    asked_words = min(size["asked"] or 0, size["queries"] * terms) if terms else size["asked"] or 0
    batches = max(size["queries"] // BATCH_QUERIES, asked_words // BATCH_WORDS) + 1

    known = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    df = F.coalesce("df", F.lit(1))
    idf = F.log1p((F.lit(total) - df + 0.5) / (df + 0.5))
    asked = vectors.filter(chosen).select("id", F.explode(F.arrays_zip("terms", "tf")).alias("t")).select("id", F.col("t.terms").alias("term"), "t.tf")
    if terms:
        telling = Window.partitionBy("id").orderBy(F.desc(F.col("tf") * idf), "term")
        used = asked.join(known, "term").withColumn("nth", F.row_number().over(telling)).filter(F.col("nth") <= terms)
    else:
        used = asked.join(known, "term", "left")
    (used.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term", idf.alias("idf")))).alias("q"))
     .select(F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), F.lit(False).alias("is_doc"), "id", F.lit(0).alias("kind"), F.col("q.term").alias("terms"),
             F.col("q.idf").alias("weights"), F.lit(0).cast("long").alias("words")).write.parquet(asked_path))

    dealt = vectors.select(F.lit(True).alias("is_doc"), "id", "kind", "terms", F.col("tf").cast("array<double>").alias("weights"), "words").coalesce(shards)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    for batch in range(batches):
        queries = spark.read.parquet(asked_path).filter(F.col("batch") == batch).select("id", "terms", "weights").toArrow()
        sent = spark.sparkContext.broadcast(Queries(queries.to_batches()) if queries.num_rows else None)
        (dealt.mapInArrow(_search_shard(k, mean, sent), "query_id long, doc_id long, score double")
         .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
         .select("query_id", "rank", "doc_id", "score").write.parquet(f"{found_path}/batch={batch}"))
        sent.unpersist()
    return spark.read.parquet(found_path).drop("batch")
