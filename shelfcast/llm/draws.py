"""Random variates as SQL expressions.

Each variate is a deterministic function of its seed columns, so task retries yield the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*seeds: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def hypergeometric(
    successes: Column, failures: Column, sample_size: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``sample_size`` draws without replacement.

    Uses weighted reservoir sampling over the possible outcomes in order. Each weight is derived
    from the exact probability ratio of consecutive outcomes, and each outcome replaces the current
    choice with probability ``weight / cumulative weight``. Outcomes more than ten standard
    deviations from the mean have negligible probability at double precision.
    """
    population = F.greatest(successes + failures, F.lit(1)).cast("double")
    mean = sample_size * (successes / population)
    max_deviation = (
        10 * F.sqrt(mean * (failures / population) * (1 - sample_size / population))
        + 12
    )
    lower_bound = F.greatest(
        F.lit(0), sample_size - failures, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, sample_size, F.ceil(mean + max_deviation))

    def build_state(weight: Column, total: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        weight = acc["weight"]
        total = acc["total"] + acc["weight"]
        should_replace = uniform(seed, outcome) * total < weight
        choice = F.when(should_replace, outcome).otherwise(acc["choice"])
        ratio = (successes - outcome) / (outcome + 1) * (sample_size - outcome)
        return build_state(
            weight * ratio / (failures - sample_size + outcome + 1), total, choice
        )

    initial_state = build_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["choice"]
