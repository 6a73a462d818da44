"""Declarative business rules: named conditions combined into rules that accept or reject a row."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchguard.functions.sqltext import identifier, literal, literals

# The outcome name used when no rule matches.
FALLBACK_REASON = "residual"


@dataclass(frozen=True)
class Rule:
    """A rule that matches when all ``needs`` conditions are true and all ``excludes`` are false; null is neither."""

    name: str
    needs: tuple[str, ...]
    excludes: tuple[str, ...] = ()
    reason: str = ""


@dataclass(frozen=True)
class RuleSet:
    """Named Spark SQL conditions and the validation rules built from them.

    A row is valid if any rule in ``valid`` matches, regardless of other rules. Otherwise its rejection
    reason comes from the first matching rule in ``invalid``, or defaults to ``fallback_reason``.
    """

    conditions: Mapping[str, str]
    valid: tuple[Rule, ...]
    invalid: tuple[Rule, ...]
    fallback_reason: str

    def __post_init__(self) -> None:
        for rule in self.rules:
            if unknown := {*rule.needs, *rule.excludes}.difference(self.conditions):
                raise ValueError(
                    f"Rule {rule.name} names unknown conditions: {', '.join(sorted(unknown))}"
                )

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The ``valid`` rules in declaration order, followed by the ``invalid`` rules sorted by name."""
        return (*self.valid, *sorted(self.invalid, key=lambda rule: rule.name))

    def _holds(self, rule: Rule) -> str:
        predicates = [f"({self.conditions[name]})" for name in rule.needs]
        predicates += [f"NOT ({self.conditions[name]})" for name in rule.excludes]
        return f"coalesce({' AND '.join(predicates)}, false)"

    def _any_valid(self) -> str:
        return " OR ".join(map(self._holds, self.valid)) or "false"

    def flags(self) -> list[Column]:
        """Return one non-null boolean column per rule, named after the rule."""
        return [F.expr(self._holds(rule)).alias(rule.name) for rule in self.rules]

    def is_valid(self) -> Column:
        """Return a non-null boolean column that is true for valid rows."""
        return F.expr(self._any_valid())

    def reason(self) -> Column:
        """Return the highest-priority rejection reason, which is null if and only if the row is valid."""
        branches = " ".join(
            f"WHEN {self._holds(rule)} THEN {literal(rule.reason)}"
            for rule in self.invalid
        )
        return F.expr(
            f"CASE WHEN {self._any_valid()} THEN NULL {branches} ELSE {literal(self.fallback_reason)} END"
        )

    def unmet_needs(self, df: DataFrame, rule: Rule, key: str) -> DataFrame:
        """Return one row per ``key`` and required condition (``cause``) that is false or null (``is_unknown``)."""
        stack_args = ", ".join(
            f"{literal(name)}, {self.conditions[name]}" for name in rule.needs
        )
        evaluated = df.select(
            key, F.expr(f"stack({len(rule.needs)}, {stack_args}) AS (cause, is_met)")
        )
        return evaluated.filter("is_met IS NOT TRUE").select(
            key, "cause", F.isnull("is_met").alias("is_unknown")
        )

    def tally(self, df: DataFrame) -> DataFrame:
        """Count the rows each ``rule`` or the fallback ``matches``, and those it matches first (``decides``)."""
        rule_names = [rule.name for rule in (*self.valid, *self.invalid)]
        branches = " ".join(
            f"WHEN {identifier(name)} THEN {literal(name)}" for name in rule_names
        )
        first_match = f"CASE {branches} ELSE {literal(FALLBACK_REASON)} END"
        predicates = {name: identifier(name) for name in rule_names} | {
            FALLBACK_REASON: f"{first_match} = {literal(FALLBACK_REASON)}"
        }
        count_structs = (
            f"struct({literal(name)}, count_if({predicate}), count_if({first_match} = {literal(name)}))"
            for name, predicate in predicates.items()
        )
        counts = df.select(self.flags()).selectExpr(
            f"array({', '.join(count_structs)}) AS cells"
        )
        return counts.selectExpr("inline(cells) AS (rule, matches, decides)")

    def overlap(self, df: DataFrame) -> DataFrame:
        """For each ordered pair of rules, count the rows matching both and their share of the first rule's matches."""

        def overlap_sql(rule_a: str, rule_b: str) -> str:
            return (
                f"count_if({' AND '.join(map(identifier, sorted({rule_a, rule_b})))})"
            )

        pair_structs = [
            f"struct({literals([a, b])}, {overlap_sql(a, b)}, try_divide({overlap_sql(a, b)}, {overlap_sql(a, a)}))"
            for a, b in product([rule.name for rule in self.rules], repeat=2)
        ]
        matrix = df.select(self.flags()).selectExpr(
            f"array({', '.join(pair_structs)}) AS cells"
        )
        return matrix.selectExpr(
            "inline(cells) AS (rule_a, rule_b, both_count, share_of_a)"
        )
