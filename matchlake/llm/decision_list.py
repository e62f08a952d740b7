"""Decision lists learned by sequential covering, as Spark expressions.

Rules are conjunctions of thresholds on named numbers. Each rule is grown one
condition at a time on two thirds of the labelled rows, pruned on the rest, and
the rows that it covers are set aside for the next rule. All counting is done
by Spark on binned values; one small histogram per step reaches the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import checkpointed


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, limit = F.col(self.name), F.lit(self.threshold)
        return value > limit if self.above else value <= limit

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that matches, counted from 1, or 0."""
    out = F
    for number, rule in enumerate(rules, 1):
        out = out.when(matches(rule), F.lit(number))
    return out.otherwise(F.lit(0)) if rules else F.lit(0)


def _gain(hits: int, misses: int, all_hits: int, all_misses: int) -> float:
    """Positive rows kept, times the information that the condition adds."""
    if not hits:
        return 0.0
    return hits * (log2(hits / (hits + misses)) - log2(all_hits / (all_hits + all_misses)))


def _best(rows: DataFrame, cuts: dict[str, list[float]], least: int) -> Condition | None:
    """The condition with the greatest gain over ``rows``."""
    names = list(cuts)
    bins = F.array(*(F.struct(F.lit(k).alias("name"), sum(
        ((F.col(name) > c).cast("int") for c in cuts[name]), F.lit(0)).alias("bin"))
        for k, name in enumerate(names)))
    counted = (rows.select("positive", F.explode(bins).alias("x")).groupBy("x.name", "x.bin")
               .agg(F.sum("positive").alias("hits"), F.count(F.lit(1)).alias("rows")).collect())
    best, found = 0.0, None
    for k, name in enumerate(names):
        own = sorted((r["bin"], r["hits"], r["rows"] - r["hits"]) for r in counted if r["name"] == k)
        hits, misses = sum(r[1] for r in own), sum(r[2] for r in own)
        for at, cut in enumerate(cuts[name]):
            low = [sum(r[i] for r in own if r[0] <= at) for i in (1, 2)]
            for above, (p, n) in ((False, low), (True, [hits - low[0], misses - low[1]])):
                gain = _gain(p, n, hits, misses) if p >= least else 0.0
                if gain > best + 1e-9:
                    best, found = gain, Condition(name, above, cut)
    return found


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of the rule with the best balance on rows it was not
    grown on, with its positive and other rows there."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.coalesce(F.sum((matches(r) & (F.col("positive") == want)).cast("int")),
                                   F.lit(0)) for r in starts for want in (1, 0))).first()
    scored = [((counts[2 * k] + 1) / (counts[2 * k] + counts[2 * k + 1] + 2), -k, r)
              for k, r in enumerate(starts)]
    _, k, best = max(scored, key=lambda x: x[:2])
    return best, counts[-2 * k], counts[-2 * k + 1]


def learn(rows: DataFrame, features: list[str], *, precision: float = 0.95, max_rules: int = 12,
          max_conditions: int = 4, least: int = 5, cuts: int = 32) -> list[Rule]:
    """Rules for the rows whose ``positive`` is 1, against those with 0.

    A rule must cover at least ``least`` positive rows while growing and reach
    ``precision`` on the pruning rows. Learning stops at the first rule that
    does not. Without rows, or without rows of both kinds, there are no rules.
    """
    shares = [k / cuts for k in range(1, cuts)]
    spread = F.percentile_approx
    rows = checkpointed(rows.select("positive", *features, (F.pmod(
        F.xxhash64("positive", *features, F.lit(1)), F.lit(3)) > 0).alias("growing")))
    found = [{r["positive"]: r for r in rows.groupBy("positive").agg(
        *(spread(F.col(f).cast("double"), shares, 10_000).alias(f) for f in features)).collect()}][0]
    if set(found) != {0, 1}:
        return []
    seen = {f: sorted({float(x) for r in found.values() for x in r[f] or ()}) for f in features}
    steps = {f: [(a + b) / 2 for a, b in zip(x, x[1:])] for f, x in seen.items()}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(verdict(rules) == 0)
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition = _best(left.where(F.col("growing") & matches(rule)), steps, least)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        rule, hits, misses = _pruned(left.where(~F.col("growing")), rule)
        if not hits or hits < precision * (hits + misses):
            break
        rules.append(rule)
    return rules
