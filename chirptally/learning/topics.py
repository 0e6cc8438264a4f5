"""Unsupervised topic modelling for short texts.

A short post usually covers one subject, so each text belongs to a single topic. Each of its terms
is drawn either from that topic or from a shared background distribution, which absorbs stop words
in any language. The model is fitted by expectation-maximisation (EM): the E-step computes each
text's topic probabilities, and the M-step re-estimates the topics from the weighted term counts.

The model is a DataFrame with one row per term, and is neither collected nor broadcast. Texts are
hashed into blocks of bounded size, whose partitioning is fixed for the whole fit. A join gives each
task the model rows for the terms in its blocks, and the task pre-aggregates their counts before the
shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat, desc, get, lit

from chirptally.functions.text import extract_content_terms, normalize_for_matching
from chirptally.functions.times import arrival_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.plans.columns import with_column_once
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import top_per_group
from chirptally.plans.shipping import ship_package
from chirptally.plans.staging import StagedResult, cached, stage, staging_scope

# Topic ID for texts that share no term with any topic; real topics are numbered from 1.
NO_TOPIC = 0

# Entity value for the rows that count all tweets, regardless of the entities they mention.
ALL_ENTITIES = "*"

_BACKGROUND_SHARE = 0.5

# Initialised with only the requested number of topics, EM tends to split large topics and combine
# small ones. The fit therefore starts with extra topics and merges them after convergence.
_SEEDS_PER_TOPIC = 3

# Merge topics when the cosine similarity of their deviations from the background reaches this.
_TOPIC_SIMILARITY_THRESHOLD = 0.5

# EM has converged when the relative improvement in the log-likelihood ratio is at most this.
_TOLERANCE = 0.02

_BLOCK_BYTES = 4 << 20

# Once all cores are busy, a task processes up to this many blocks, since they share many terms.
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class _Blocks:
    """Distinct ``texts`` as ``(task, block, terms)`` rows, and their ``(task, term)`` pairs."""

    texts: DataFrame
    needs: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Blocks":
        ship_package(df.sparkSession)
        distinct = stage(df.select("terms").distinct())
        num_blocks = distinct.size // _BLOCK_BYTES + 1
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_blocks,
            num_cores * math.ceil(num_blocks / (num_cores * _BLOCKS_PER_TASK)),
        )
        block_id = F.expr(f"pmod(xxhash64(terms), {num_blocks}) AS block")
        texts = distinct.frame.filter("terms != ' '").select(block_id, "terms")
        texts = texts.selectExpr(f"int(block % {num_tasks}) AS task", "*")
        task_terms = texts.selectExpr(
            "task", "explode(split(terms, ' ')) AS term"
        ).distinct()
        partitioned = texts.repartitionById(num_tasks, "task").sortWithinPartitions(
            "task"
        )
        return cls(partitioned, stage(task_terms).frame, num_tasks)


class _DocumentTermBlock:
    """A block's sparse document-term matrix, stored as text and ``vocabulary`` indices."""

    def __init__(self, texts: pa.Table) -> None:
        self.texts = texts["terms"].combine_chunks()
        terms = pc.split_pattern(self.texts, " ")
        encoded = terms.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self._term_of = encoded.indices.to_numpy()
        self._text_of = terms.value_parent_indices().to_numpy()

    def scores(
        self, model: pa.Table, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's topic-to-background log-odds, and whether any term is informative."""
        rows = model.take(pc.index_in(self.vocabulary, model["term"]))
        lists = rows["telling"].combine_chunks()
        counts = np.zeros((len(rows), len(shares)))
        counts[lists.is_valid().to_numpy(False)] = np.reshape(
            lists.flatten(), (-1, len(shares))
        )
        totals = np.maximum(rows["total"].fill_null(0).to_numpy(), 1)[:, None]
        lift = (counts / shares - counts.sum(axis=1, keepdims=True)) / totals
        log_odds = np.log1p((1 - _BACKGROUND_SHARE) * lift)
        log_odds[0], counts[0] = np.log(counts[0] / totals[0] + 1e-12), 0
        summed = _sum_rows_by_group(
            np.c_[log_odds, counts.any(axis=1)], self._term_of, self._text_of
        )
        return summed[:, :-1], summed[:, -1] > 0

    def counts(self, weights: np.ndarray, log_likelihood: float = 0.0) -> pa.Table:
        """Return the block's partial term counts, given each text's topic weights."""
        counts = _sum_rows_by_group(weights, self._text_of, self._term_of)
        lists = pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * counts.shape[1], counts.ravel()
        )
        log_likelihoods = np.r_[log_likelihood, np.zeros(len(counts) - 1)]
        return pa.table(
            {"term": self.vocabulary, "uses": lists, "explained": log_likelihoods}
        )


_COUNTS_SCHEMA = "term STRING, uses ARRAY<DOUBLE>, explained DOUBLE"
_TOTAL_USES_EXPR = "aggregate(uses, 0D, (a, b) -> a + b)"


@dataclass(frozen=True)
class TopicModel:
    """A topic model whose ``counts`` hold each ``term`` and its expected count per topic (``uses``).

    Every text begins with the empty term, so that term's counts are the topic sizes.
    """

    counts: StagedResult

    @classmethod
    def of(cls, partial_counts: DataFrame, groups: list[list[int]]) -> "TopicModel":
        """Aggregate partial counts into a model, merging each group of topics into one."""

        def sum_counts(
            topic_groups: list[list[int]], condition: str = "true"
        ) -> Column:
            exprs = (
                " + ".join(f"uses[{topic}]" for topic in group)
                for group in topic_groups
            )
            return F.expr(
                f"array({', '.join(f'sum(IF({condition}, {expr}, 0))' for expr in exprs)})"
            )

        summed = partial_counts.groupBy("term").agg(
            sum_counts(groups), F.sum("explained")
        )
        return cls(
            stage(
                summed.toDF("term", "uses", "explained"),
                sizes=sum_counts(_apart(len(groups)), "term = ''"),
                volumes=sum_counts(_apart(len(groups)), "term != ''"),
                explained=F.expr("coalesce(sum(explained), 0)"),
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        """The expected number of texts in each topic."""
        return np.array([size or 0 for size in self.counts.metrics["sizes"]]) + 1e-9

    @property
    def shares(self) -> np.ndarray:
        """Each topic's share of all term occurrences."""
        volumes = (
            np.array([volume or 0 for volume in self.counts.metrics["volumes"]]) + 1e-9
        )
        return volumes / volumes.sum()

    def describe(self, terms: int) -> list[str]:
        """Return each topic's most distinctive terms relative to the background."""
        score_expr = "own * ln(greatest(own / share / total, 1))"
        scored = self._by_topic(score_expr).selectExpr("term", "posexplode(values)")
        top_terms = top_per_group(
            scored.filter("col > 0"), ["pos"], [desc("col"), "term"], terms
        )
        rows = sorted(top_terms.select("pos", "rank", "term").collect())
        return [
            " ".join(row.term for row in rows if row.pos == n)
            for n in range(len(self.sizes))
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the most probable ``topic`` of each row's ``text``. Duplicates are scored once."""
        shares = self.shares

        def predict_topics(texts: pa.Table, model: pa.Table) -> pa.Table:
            scores, has_evidence = _DocumentTermBlock(texts).scores(model, shares)
            topic_ids = np.where(has_evidence, scores.argmax(axis=1) + 1, NO_TOPIC)
            return pa.table({"terms": texts["terms"], "topic": topic_ids})

        keyed = stage(df.withColumn("terms", _concat_terms())).frame
        with staging_scope() as keep:
            predictions = self._meet(
                _Blocks.of(keyed), predict_topics, "terms STRING, topic BIGINT"
            )
            topics = keep(stage(predictions))
        assigned = join_lookup(keyed, topics.frame, ["terms"], topics.size, "left")
        return assigned.select(
            *df.columns, coalesce("topic", lit(NO_TOPIC)).alias("topic")
        )

    def refitted(self, blocks: _Blocks) -> "TopicModel":
        """Run one EM iteration and return the updated model. Releases this model."""
        shares = self.shares

        def compute_expected_counts(texts: pa.Table, model: pa.Table) -> pa.Table:
            block = _DocumentTermBlock(texts)
            scores, _ = block.scores(model, shares)
            max_scores = scores.max(axis=1, keepdims=True)
            odds = np.exp(scores - max_scores)
            totals = odds.sum(axis=1, keepdims=True)
            return block.counts(odds / totals, (max_scores + np.log(totals)).sum())

        return self._replaced(
            self._meet(blocks, compute_expected_counts, _COUNTS_SCHEMA),
            _apart(len(shares)),
        )

    def merged(self, max_topics: int) -> "TopicModel":
        """Merge to at most ``max_topics`` dissimilar topics, largest first. Releases this model."""
        sizes = self.sizes
        gram = self._products()
        groups = _apart(len(self.sizes))
        while len(groups) > 1:
            weights = np.array(
                [np.isin(np.arange(len(sizes)), group) * sizes for group in groups]
            )
            group_sizes = weights.sum(axis=1)
            group_gram = weights @ gram @ weights.T / np.outer(group_sizes, group_sizes)
            i, j = np.triu_indices(len(groups), 1)
            sq_norms_i = group_gram[i, i]
            sq_norms_j = group_gram[j, j]
            dots = group_gram[i, j]
            cosines = dots / np.sqrt(sq_norms_i * sq_norms_j + 1e-30)
            costs = (sq_norms_i + sq_norms_j - 2 * dots) / (
                1 / group_sizes[i] + 1 / group_sizes[j]
            )
            if (
                cosines.max() < _TOPIC_SIMILARITY_THRESHOLD
                and len(groups) <= max_topics
                and group_sizes.min() >= 1
            ):
                break
            pair = (
                cosines.argmax()
                if cosines.max() >= _TOPIC_SIMILARITY_THRESHOLD
                else costs.argmin()
            )
            groups[i[pair]] += groups.pop(j[pair])
        return self._replaced(
            self.counts.frame, sorted(groups, key=lambda g: -sizes[g].sum())
        )

    def _replaced(
        self, partial_counts: DataFrame, groups: list[list[int]]
    ) -> "TopicModel":
        new_model = TopicModel.of(partial_counts, groups)
        self.counts.release()
        return new_model

    def _meet(
        self,
        blocks: _Blocks,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup texts with the model rows for their terms, and apply ``func`` to each block."""
        model_rows = blocks.needs.join(self._evidence().hint("shuffle_hash"), "term")
        model_by_task = model_rows.repartitionById(blocks.tasks, "task").groupBy("task")
        cogrouped = blocks.texts.groupBy("task").cogroup(model_by_task)
        return cogrouped.applyInArrow(
            lambda texts, model: _apply_per_block(func, texts, model), schema
        )

    def _evidence(self) -> DataFrame:
        """Return each informative ``term``, its discounted counts (``telling``) and its ``total``.

        One occurrence of a term in each topic is redistributed across all topics; otherwise a
        text's own rare terms would pin it to its initial topic. This zeroes most counts and drops
        most terms entirely. The empty term is not discounted, as it holds the topic sizes.
        """
        return self.counts.frame.filter("term = '' OR array_max(uses) > 1").selectExpr(
            "term",
            "IF(term = '', uses, transform(uses, own -> greatest(own - 1, 0))) AS telling",
            f"{_TOTAL_USES_EXPR} AS total",
        )

    def _products(self) -> np.ndarray:
        """Return the Gram matrix of the topics' deviations from the background."""
        profiles = self._by_topic("greatest(sqrt(own / share) - sqrt(total), 0)")
        by_topic = profiles.selectExpr("values", "posexplode(values)").filter("col > 0")
        gram = np.zeros((len(self.sizes),) * 2)
        sums = ", ".join(f"sum(col * values[{topic}])" for topic in range(len(gram)))
        for topic, row in (
            by_topic.groupBy("pos").agg(F.expr(f"array({sums})")).collect()
        ):
            gram[topic] = row
        return gram

    def _by_topic(self, value_expr: str) -> DataFrame:
        """Add per-topic ``values`` from SQL over ``own`` (term count), ``total`` and ``share``."""
        terms = self.counts.frame.filter("term != ''").withColumn(
            "shares", lit(self.shares)
        )
        terms = with_column_once(terms, "total", F.expr(_TOTAL_USES_EXPR))
        values = F.expr(f"zip_with(uses, shares, (own, share) -> {value_expr})")
        return with_column_once(terms, "values", values)


def fit_topics(tweets: DataFrame, topics: int) -> TopicModel:
    """Fit at most ``topics`` topics, largest first, using every term of every distinct text.

    Texts are deduplicated, so a viral post has no more weight than any other.
    """
    num_seeds = _SEEDS_PER_TOPIC * topics

    def compute_initial_counts(texts: pa.Table) -> pa.Table:
        return _DocumentTermBlock(texts).counts(
            np.eye(num_seeds)[texts["seed"].to_numpy()]
        )

    # Seed topics by MinHash, so that similar texts tend to start in the same topic.
    minhash = "array_min(transform(split(ltrim(terms), ' '), term -> xxhash64(term)))"
    with staging_scope() as keep:
        blocks = _Blocks.of(tweets.select(_concat_terms().alias("terms")))
        seeded = blocks.texts.selectExpr(
            "*", f"pmod({minhash}, {num_seeds}) AS seed"
        ).groupBy("task")
        partial_counts = seeded.applyInArrow(
            lambda texts: _apply_per_block(compute_initial_counts, texts),
            _COUNTS_SCHEMA,
        )
        with cached(blocks.texts):
            model, prev_num_topics = TopicModel.of(partial_counts, _apart(num_seeds)), 0
            while len(model.sizes) != prev_num_topics:
                model, prev_num_topics = _fit_until_converged(model, blocks).merged(
                    topics
                ), len(model.sizes)
        return TopicModel(keep(model.counts))


def _fit_until_converged(model: TopicModel, blocks: _Blocks) -> TopicModel:
    prev_log_likelihood = -np.inf
    while True:
        model = model.refitted(blocks)
        log_likelihood = model.counts.metrics["explained"]
        if log_likelihood - prev_log_likelihood <= _TOLERANCE * max(
            abs(log_likelihood), 1
        ):
            return model
        prev_log_likelihood = log_likelihood


def _apply_per_block(
    func: Callable[..., pa.Table], texts: pa.Table, *args: pa.Table
) -> pa.Table:
    """Apply ``func`` to a task's texts one block at a time to bound memory usage."""
    blocks = (
        texts.filter(pc.equal(texts["block"], block))
        for block in pc.unique(texts["block"])
    )
    return pa.concat_tables(func(block, *args) for block in blocks)


def _apart(topics: int) -> list[list[int]]:
    return [[topic] for topic in range(topics)]


def _concat_terms() -> Column:
    return concat(lit(" "), array_join(extract_content_terms("text"), " "))


def _sum_rows_by_group(
    matrix: np.ndarray, rows: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Sum the selected ``rows`` of ``matrix`` by group."""
    columns, rows, groups = (
        np.ascontiguousarray(matrix.T),
        rows.astype(int),
        groups.astype(int),
    )
    return np.column_stack([np.bincount(groups, column[rows]) for column in columns])


def compute_topic_volumes(
    tweets: DataFrame,
    model: TopicModel,
    dictionary: EntityDictionary,
    window_seconds: int,
) -> DataFrame:
    """Count tweets per topic and window, both overall and for each mentioned entity."""
    texts = tweets.filter("text IS NOT NULL").select(
        arrival_window(window_seconds), "text"
    )
    assigned = model.assign(texts).withColumn("form", normalize_for_matching("text"))
    volumes = (
        dictionary.find_and_keep(assigned, "form")
        .fillna({"entity": ALL_ENTITIES})
        .groupBy("topic", "window_start", "entity")
        .agg(F.expr("count(1) AS n_tweets"))
    )
    terms = get(lit(["", *model.describe(terms=8)]), F.expr("int(topic)"))
    return volumes.select(
        "topic", terms.alias("terms"), "window_start", "entity", "n_tweets"
    )
