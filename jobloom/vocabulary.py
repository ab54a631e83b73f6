"""Ordered matching rules for classification, location mapping, filtering and skill tagging."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import ConfigurationError
from jobloom.schemas import MATCH_RULES

MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """A literal lowercase term and the label it maps to.

    `match_mode` only applies to skills: `word` requires a word boundary on both sides, `prefix` only at the start,
    and `joined` behaves like `word` but lets each space in the term match zero or more whitespace characters.
    """

    term: str
    maps_to: str
    match_mode: str = "substring"


def build_substring_rules(
    terms_by_label: Mapping[str, Iterable[str]],
) -> tuple[Rule, ...]:
    """Build substring rules from a mapping of labels to terms, preserving order."""
    return tuple(
        Rule(term, label) for label, terms in terms_by_label.items() for term in terms
    )


@dataclass(frozen=True)
class Vocabulary:
    """The rule sets for one job market. Within a set, earlier rules take precedence."""

    category: tuple[Rule, ...] = ()
    place: tuple[Rule, ...] = ()
    skill: tuple[Rule, ...] = ()
    location_deny: tuple[Rule, ...] = ()
    location_allow: tuple[Rule, ...] = ()

    @property
    def skill_names(self) -> list[str]:
        """The distinct skill names, in order of first appearance in the rules."""
        return list(dict.fromkeys(rule.maps_to for rule in self.skill))

    @classmethod
    def from_table(
        cls, match_rules: DataFrame, max_rules: int = MAX_RULES
    ) -> Vocabulary:
        """Load a `match_rules` table. Rules are compiled into expressions, so exceeding `max_rules` raises an error."""
        rows = match_rules.limit(max_rules + 1).collect()
        if len(rows) > max_rules:
            raise ConfigurationError(
                f"The table has more than {max_rules} rules; raise max_rules to load them"
            )
        rule_sets: dict[str, list[Rule]] = {field.name: [] for field in fields(cls)}
        for row in sorted(rows, key=lambda row: row.rule_id):
            if row.rule_set in rule_sets:
                rule_sets[row.rule_set].append(
                    Rule(row.term.lower(), row.maps_to, row.match_mode)
                )
        return cls(**{name: tuple(rules) for name, rules in rule_sets.items()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the vocabulary to a `match_rules` DataFrame that can be stored and edited."""
        rules = [
            (field.name, rule)
            for field in fields(self)
            for rule in getattr(self, field.name)
        ]
        rows = [
            (rule_id, rule_set, rule.maps_to, rule.term, rule.match_mode)
            for rule_id, (rule_set, rule) in enumerate(rules, start=1)
        ]
        return spark.createDataFrame(rows, MATCH_RULES)
