"""Rule packs: editable regex rules turned into Column expressions.

A rule is a row ``(rule_id, profile, family, priority, label, pattern)``. Two
builders serve every rule-driven step: ``any_match`` (does some pattern of a
family occur in the text) and ``first_match`` (label of the first matching rule
by priority). Each family's patterns are fused into one alternation, so a row is
scanned once per family instead of once per pattern.

The pack is configuration, not data: it is read once on the driver and compiled into
the plan, whatever the number of rules.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    profile: str
    family: str
    priority: int
    label: str
    pattern: str


def lower_pattern(pattern: str) -> str:
    """The pattern in lower case and NFC, like the texts it is matched against; escaped
    characters stay."""
    parts = re.findall(r"\\.|[^\\]+", unicodedata.normalize("NFC", pattern), re.DOTALL)
    return "".join(p if p.startswith("\\") else p.lower() for p in parts)


class RulePack:
    """A rule pack compiled to Spark regular expressions (Java syntax).

    Patterns are written in the portable subset (literals, classes, groups,
    alternation, quantifiers, ^ and $), which Java reads the same way. They are
    lower-cased and NFC-normalised like the text they are matched against.
    """

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda r: (r.profile, r.family, r.priority, r.rule_id))

    @classmethod
    def from_df(cls, df: DataFrame) -> "RulePack":
        rows = df.select("rule_id", "profile", "family", "priority", "label", "pattern").collect()
        return cls(
            [
                Rule(
                    int(r.rule_id),
                    r.profile,
                    r.family,
                    int(r.priority),
                    r.label or "",
                    lower_pattern(r.pattern),
                )
                for r in rows
            ]
        )

    def family(self, profile: str, family: str) -> list[Rule]:
        return [r for r in self.rules if r.profile == profile and r.family == family]

    def profile(self, profile: str) -> list[Rule]:
        return [r for r in self.rules if r.profile == profile]

    @staticmethod
    def regex(rule_patterns: list[str], anchored: bool = False) -> str:
        body = "|".join(f"(?:{p})" for p in rule_patterns)
        return f"^(?:{body})" if anchored else body

    def any_match(self, text: Column, profile: str, family: str, anchored: bool = False) -> Column:
        """True when some pattern of the family is found in text (never null for
        non-null text). Anchored families must match from the first character."""
        pats = [r.pattern for r in self.family(profile, family)]
        if not pats:
            return F.lit(False)
        return text.rlike(self.regex(pats, anchored))

    def first_match(self, text: Column, profile: str, family: str) -> Column:
        """Label of the first rule, by ascending priority, found in text; else null.

        Rules are searched by halves: one fused scan tells whether any rule of the first
        half occurs. A text that no rule fits is scanned once, and any other one a number
        of times that grows with the logarithm of the rules."""
        runs: list[tuple[str, list[str]]] = []  # neighbouring rules with the same label
        for r in self.family(profile, family):
            if not runs or runs[-1][0] != r.label:
                runs.append((r.label, []))
            runs[-1][1].append(r.pattern)

        def found(some: list[tuple[str, list[str]]]) -> Column:
            return text.rlike(self.regex([p for _, patterns in some for p in patterns]))

        def pick(some: list[tuple[str, list[str]]]) -> Column:
            half = len(some) // 2
            return F.when(found(some[:half]), pick(some[:half])).otherwise(pick(some[half:])) if half else F.lit(some[0][0])

        return F.when(found(runs), pick(runs)) if runs else F.lit(None).cast("string")
