"""Interpretable quality rules, learned as a decision list by sequential covering.

A rule is a conjunction of threshold conditions that rejects a document. It is grown on two thirds of
the labelled rows, one condition at a time by information gain, and pruned on the held-out third.
Covered rows are then removed and the next rule is learned (Fürnkranz and Widmer, 1994; Cohen,
1995). Each step is one aggregation over all labelled rows, and no Python runs on the executors.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from hazemill.llm.labels import get_valid_labels
from hazemill.llm.text_statistics import RATIOS
from hazemill.storage.files import Location
from hazemill.storage.scratch import checkpoint, checkpoint_and_count

FEATURES = ("n_words", *RATIOS)
# Documents that are too short or mostly repetition are rejected regardless of the learned rules.
MIN_WORDS = 50
BASE_RULE = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words"
# Candidate thresholds lie between log-scale bins about 4% wide, so histogram size is bounded by the
# range of a double rather than by the row count.
_BIN_SQL = "signum(value) * ceil(24 * log1p(1e4 * abs(value)))"
# Cost of rejecting a good document relative to keeping a bad one, used when growing a rule.
_GOOD_WEIGHT = 10
# Safety margin: rows within this many bins (a factor of two) of a matching row are near matches.
_MARGIN_BINS = 16
_EXAMPLES_PER_TASK = 50_000


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def sql(self) -> str:
        return f"`{self.feature}` {self.comparison} {self.threshold!r}D"


def _conjunction_sql(conditions: Sequence[Condition]) -> str:
    return " AND ".join(condition.sql() for condition in conditions) or "true"


@dataclass(frozen=True)
class Rule:
    """Conditions, with counts of the ``bad`` and ``good`` rows that match them but no earlier rule."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a Spark SQL expression for the 1-based index of the first matching rule, or null."""
        cases = [
            f"WHEN {_conjunction_sql(r.conditions)} THEN {n}"
            for n, r in enumerate(self.rules, 1)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS INT)"

    def save(self, folder: Location) -> None:
        (folder / "rules.json").write_json(asdict(self) | {"sql": self.sql()})

    @classmethod
    def load(cls, folder: Location) -> "DecisionList":
        def parse_rule(conditions: list, bad: int, good: int) -> Rule:
            return Rule(tuple(map(Condition._make, conditions)), bad, good)

        return cls(
            tuple(
                parse_rule(**saved)
                for saved in (folder / "rules.json").require_json()["rules"]
            )
        )


class _Split(NamedTuple):
    """A candidate condition. ``safe_gain`` also counts good rows within the margin as rejected."""

    safe_gain: float
    gain: float
    gap: float
    condition: Condition
    is_pure: bool


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the interval's middle half."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _generate_candidate_splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits with positive FOIL gain between adjacent bins of one feature's histogram."""
    total_bad = sum(b.bad for b in bins)
    total_good = sum(b.good for b in bins)

    def foil_gain(bad: int, good: int) -> float:
        if not bad:
            return 0.0
        before, after = (
            1 + _GOOD_WEIGHT * odds for odds in (total_good / total_bad, good / bad)
        )
        return max(bad * math.log(before / after), 0.0)

    bins = sorted((b for b in bins if b.bin is not None), key=lambda b: b.bin)
    bin_ids = [b.bin for b in bins]
    bad_cumsum, good_cumsum = (
        [0, *accumulate(b[label] for b in bins)] for label in ("bad", "good")
    )
    for split_index, (lower, upper) in enumerate(pairwise(bins), 1):
        good_below_with_margin = good_cumsum[
            bisect_right(bin_ids, lower.bin + _MARGIN_BINS)
        ]
        good_above_with_margin = (
            good_cumsum[-1]
            - good_cumsum[bisect_left(bin_ids, upper.bin - _MARGIN_BINS)]
        )
        below = (
            "<=",
            bad_cumsum[split_index],
            good_cumsum[split_index],
            good_below_with_margin,
        )
        above = (
            ">",
            bad_cumsum[-1] - bad_cumsum[split_index],
            good_cumsum[-1] - good_cumsum[split_index],
            good_above_with_margin,
        )
        threshold = _round_between(lower.most, upper.least)
        gap = upper.bin - lower.bin
        for comparison, bad, good, good_with_margin in (below, above):
            if foil_gain(bad, good):
                condition = Condition(lower.feature, comparison, threshold)
                yield _Split(
                    foil_gain(bad, good_with_margin),
                    foil_gain(bad, good),
                    gap,
                    condition,
                    good == 0,
                )


def _find_best_split(histogram: list[Row]) -> _Split | None:
    """Find each feature's highest-gain split, then return the one with the highest ``safe_gain``."""
    by_feature = groupby(
        sorted(histogram, key=lambda b: b.feature), key=lambda b: b.feature
    )
    best_splits = (
        max(
            _generate_candidate_splits(list(bins)),
            key=lambda split: (split.gain, split.gap),
            default=None,
        )
        for _, bins in by_feature
    )
    return max(filter(None, best_splits), default=None)


def _grow_rule(
    examples_df: DataFrame, features: Sequence[str], max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        histogram = (
            examples_df.filter(_conjunction_sql(conditions))
            .unpivot(["bad", "good"], list(features), "feature", "value")
            .groupBy("feature", expr(_BIN_SQL).alias("bin"))
            .agg(
                *(F.sum(label).alias(label) for label in ("bad", "good")),
                F.min("value").alias("least"),
                F.max("value").alias("most"),
            )
            .collect()
        )
        if best := _find_best_split(histogram):
            conditions.append(best.condition)
        if not best or best.is_pure:
            break
    return conditions


def _prune_rule(
    examples_df: DataFrame, conditions: list[Condition], min_precision: float
) -> Rule | None:
    """Prune the conditions to the prefix that scores best on the held-out pruning set.

    The score is the number of covered bad rows in excess of what ``min_precision`` requires. Returns
    None if the best prefix has a negative score on either the pruning set or all examples.
    """
    prefixes = [tuple(conditions[:length]) for length in range(1, len(conditions) + 1)]
    prefix_matches = posexplode(
        array(*(expr(_conjunction_sql(prefix)) for prefix in prefixes))
    ).alias("head", "met")
    prefix_counts = (
        examples_df.select("grows", "bad", "good", prefix_matches)
        .filter("met")
        .groupBy("head")
        .agg(
            *(F.sum(label).alias(label) for label in ("bad", "good")),
            *(
                expr(f"sum(if(grows, 0, {label})) as new_{label}")
                for label in ("bad", "good")
            ),
        )
        .collect()
    )

    def score(bad: int, good: int) -> float:
        return bad - min_precision * (bad + good)

    best = max(
        prefix_counts,
        key=lambda row: (
            score(row.new_bad, row.new_good),
            score(row.bad, row.good),
            -row.head,
        ),
    )
    meets_precision = (
        min(score(best.new_bad, best.new_good), score(best.bad, best.good)) >= 0
    )
    return Rule(prefixes[best.head], best.bad, best.good) if meets_precision else None


def learn_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: Sequence[str] = FEATURES,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, using text statistics and any other features.

    Learning stops at the first rule that covers fewer than ``min_support`` bad rows or has precision
    below ``min_precision``. Null and conflicting labels are ignored, and the list is empty unless
    both classes are present. A null feature matches no condition, and duplicate rows count once.
    Texts shorter than :data:`MIN_WORDS` are excluded from training: the base rule already rejects
    them, and their ratios are noisy.
    """
    feature_cols = (col(name).cast("double") for name in features)
    features_df = (
        stats_df.filter(col("n_words") >= MIN_WORDS)
        .select("doc_id", *feature_cols)
        .distinct()
    )
    examples_df, num_examples = checkpoint_and_count(
        features_df.join(get_valid_labels(labels, label_col), "doc_id").select(
            *features,
            expr("1 - label as bad"),
            expr("label as good"),
            expr("pmod(xxhash64(doc_id), 3) > 0 as grows"),
        )
    )
    # Many short jobs follow, so scale the partition count to the data to limit task overhead.
    examples_df = checkpoint(
        examples_df.repartition(num_examples // _EXAMPLES_PER_TASK + 1)
    )
    decision_list = DecisionList()
    while len(decision_list.rules) < max_rules:
        uncovered_df = examples_df.filter(expr(decision_list.sql()).isNull())
        conditions = _grow_rule(uncovered_df.filter("grows"), features, max_conditions)
        rule = (
            _prune_rule(uncovered_df, conditions, min_precision) if conditions else None
        )
        if not rule or rule.bad < min_support:
            break
        decision_list = DecisionList((*decision_list.rules, rule))
    return decision_list


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first matching learned rule, or null) and ``kept``.

    ``stats_df`` is the output of :func:`~hazemill.llm.text_statistics.with_statistics`. A row is kept
    if neither the base rule nor a learned rule rejects it. Null or empty text fails the base rule.
    """
    flagged_df = stats_df.withColumns(
        {"base_failed": expr(BASE_RULE), "rule": expr(rules.sql())}
    )
    return flagged_df.withColumn("kept", expr("not base_failed and rule is null"))
