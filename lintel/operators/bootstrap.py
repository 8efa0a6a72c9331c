"""Paired bootstrap confidence interval for the difference between two ROC AUCs.

Uses the Poisson bootstrap: instead of sampling rows, each row gets a Poisson(1) weight per resample (Oza and
Russell, 2001). Weights are derived from the row key, so both models see the same resamples without a join.
Rows are sorted once per model rather than once per resample, and each range partition is reduced to at most
three summaries per resample before any further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.functions.draws import SEED, RandomSource
from lintel.functions.missing import finite
from lintel.functions.sql import literal, named, quote
from lintel.operators.roc import AREA, combine_ranges
from lintel.sources.scratch import checkpoint
from lintel.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RESAMPLES = 500
ROWS_PER_TASK = (10_000, 2_000_000)

_ROWS_PER_STEP = 1024
_SUMMARY_SCHEMA = "resample bigint, score double, pos double, neg double, lead double"


def bootstrap_auc_difference(
    df: DataFrame,
    key: str,
    label: str,
    score_a: str,
    score_b: str,
    resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with AUC(``score_a``) minus AUC(``score_b``), its bootstrap mean and its confidence interval.

    Rows need a unique ``key``, a label of 0 or 1, and both scores. Single-class resamples
    are skipped and excluded from ``n_resamples``.
    """
    input_cols = named(
        positive=f"{quote(label)} = 1", a=finite(score_a), b=finite(score_b)
    )
    labelled_df = df.filter(f"{quote(label)} IN (0, 1)")
    valid_df = checkpoint(
        labelled_df.select(
            RandomSource(key, "bootstrap", seed).bits().alias("draw"), *input_cols
        ).dropna()
    )
    n_rows = valid_df.count()
    min_rows, max_rows = ROWS_PER_TASK
    n_partitions = max(
        1,
        n_rows // max_rows,
        min(n_rows // min_rows, df.sparkSession.sparkContext.defaultParallelism),
    )

    def summarise_model(model: str) -> DataFrame:
        scored_df = valid_df.selectExpr(f"{model} AS score", "draw", "positive")
        # The random draw acts as a salt, spreading a skewed score across several partitions.
        sorted_df = scored_df.repartitionByRange(
            n_partitions, "score", "draw"
        ).sortWithinPartitions("score")
        summary_df = sorted_df.mapInArrow(
            partial(_summarise_partition, resamples=resamples), _SUMMARY_SCHEMA
        )
        return summary_df.selectExpr("*", f"'{model}' AS model")

    auc_stats_df = combine_ranges(
        summarise_model("a").unionByName(summarise_model("b")),
        ["resample", "model"],
        "score",
    )
    diff_df = auc_stats_df.groupBy("resample").agg(
        *named(diff=f"sum(IF(model = 'a', 1, -1) * ({AREA}))")
    )
    resampled_diff = "IF(resample > 0, diff, NULL)"
    tail_prob = (1 - confidence) / 2
    interval_df = diff_df.agg(
        *named(
            n_rows=literal(n_rows),
            observed_diff="max(IF(resample = 0, diff, NULL))",
            n_resamples=f"int(count({resampled_diff}))",
            mean_diff=f"double(avg(CAST({resampled_diff} AS decimal(24, 20))))",
            ci_low=f"percentile({resampled_diff}, {literal(tail_prob)})",
            ci_high=f"percentile({resampled_diff}, {literal(1 - tail_prob)})",
        )
    )
    return interval_df.selectExpr("*", "ci_low > 0 OR ci_high < 0 AS excludes_zero")


class _RangeSummary(NamedTuple):
    """Per-resample statistics for a contiguous range of sorted rows starting at ``score``.

    ``pos`` and ``neg`` are the total weights per class; ``lead`` is weighted concordant minus discordant pairs.
    """

    score: float
    pos: np.ndarray
    neg: np.ndarray
    lead: np.ndarray


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition to summaries of its lowest score, its highest score, and the range in between.

    The boundary scores are kept separate because ties may span adjacent partitions.
    """
    poisson_table = _poisson_table()
    summaries: list[_RangeSummary] = []
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_STEP):
            scores, row_seeds, is_positive = (
                c.to_numpy(zero_copy_only=False)
                for c in batch.slice(start, _ROWS_PER_STEP)
            )
            weights = _resample_weights(row_seeds, resamples, poisson_table)
            boundaries = {
                0,
                scores.searchsorted(scores[0], "right"),
                scores.searchsorted(scores[-1]),
                len(scores),
            }
            for low, high in pairwise(sorted(boundaries)):
                summaries.append(
                    _summarise_range(
                        scores[low:high], is_positive[low:high], weights[low:high]
                    )
                )
                if len(summaries) > 1 and summaries[-2].score == summaries[-1].score:
                    summaries[-2:] = [_merge_summaries(*summaries[-2:])]
                if len(summaries) > 3:
                    summaries[1:3] = [_merge_summaries(*summaries[1:3])]
    for score, pos, neg, lead in summaries:
        columns = [
            np.arange(resamples + 1),
            np.full(resamples + 1, score),
            pos,
            neg,
            lead,
        ]
        yield pa.record_batch(
            columns, names=["resample", "score", "pos", "neg", "lead"]
        )


def _summarise_range(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> _RangeSummary:
    neg_scores = scores[~is_positive]
    pos_scores = scores[is_positive]
    cum_neg_weights = np.zeros((len(neg_scores) + 1, weights.shape[1]), np.int32)
    np.cumsum(weights[~is_positive], axis=0, dtype=np.int32, out=cum_neg_weights[1:])
    neg_below = cum_neg_weights[neg_scores.searchsorted(pos_scores, "left")]
    neg_above = (
        cum_neg_weights[-1]
        - cum_neg_weights[neg_scores.searchsorted(pos_scores, "right")]
    )
    pos_weights = weights[is_positive]
    lead = (pos_weights * (neg_below - neg_above)).sum(axis=0, dtype=float)
    return _RangeSummary(
        scores[0],
        pos_weights.sum(axis=0, dtype=float),
        cum_neg_weights[-1].astype(float),
        lead,
    )


def _merge_summaries(lower: _RangeSummary, upper: _RangeSummary) -> _RangeSummary:
    cross_term = (
        0
        if lower.score == upper.score
        else upper.pos * lower.neg - lower.pos * upper.neg
    )
    return _RangeSummary(
        lower.score,
        lower.pos + upper.pos,
        lower.neg + upper.neg,
        lower.lead + upper.lead + cross_term,
    )


def _resample_weights(
    row_seeds: np.ndarray, resamples: int, poisson_table: np.ndarray
) -> np.ndarray:
    """Generate one row of bootstrap weights per seed. Resample 0 is the observed data, so its weights are all 1."""
    # Expand each seed with SplitMix64 (Steele, Lea and Flood, 2014); each 64-bit output yields four weights.
    increments = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = row_seeds.view(np.uint64)[:, None] + increments
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    weights = poisson_table.take(
        (bits ^ (bits >> np.uint64(31))).view(np.uint16)[:, : resamples + 1]
    )
    weights[:, 0] = 1
    return weights


def _poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table mapping each 16-bit integer to a Poisson(1) weight."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
