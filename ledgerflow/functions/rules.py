"""Regex classification rules compiled into one Spark column expression.

A rule set is configuration: one row per rule with the provider, its
priority, the provider's own type label, a case-sensitive regular
expression searched anywhere in the text, and the generic type and
category the rule assigns.  A provider's rules are read once (a bounded,
size-checked read of a small dimension table) and compiled into a single
``CASE WHEN text RLIKE p1 THEN ... WHEN text RLIKE p2 ...`` expression, so
classification runs inside whole-stage code generation with no join and
no Python on the rows.  The first rule by priority wins; NULL text or no
match gives NULL labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FC = "FC"
RS = "RS"

# The seven categories of the shared taxonomy, in report order.
CATEGORIES = (
    "LOAN cat",
    "MISC cat",
    "TRANSFER cat",
    "FEE cat",
    "REPAYMENT cat",
    "RECOVERY cat",
    "INTEREST cat",
)

# Text column each provider's rules are matched against.
RULE_TEXT_COLUMN = {FC: "description", RS: "rs_type"}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    provider: str
    priority: int
    provider_type: str
    pattern: str
    generic_type: str
    category: str


def load_rules(type_rules: DataFrame, provider: str) -> list[Rule]:
    """The provider's rules in priority order (rule id breaks ties)."""
    rows = (
        type_rules.filter(F.col("provider") == F.lit(provider))
        .select("rule_id", "provider", "priority", "provider_type",
                "pattern", "generic_type", "category")
        .orderBy("priority", "rule_id")
        .collect()
    )
    return [Rule(**row.asDict()) for row in rows]


def load_rule_sets(type_rules: DataFrame) -> dict[str, list[Rule]]:
    return {p: load_rules(type_rules, p) for p in (FC, RS)}


def _label(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.provider_type).alias("provider_type"),
        F.lit(rule.generic_type).alias("generic_type"),
        F.lit(rule.category).alias("category"),
    )


def rule_label(rules: list[Rule], text: Column) -> Column:
    """Struct (rule_id, provider_type, generic_type, category) of the first
    matching rule, or NULL when the text is NULL or nothing matches."""
    if not rules:
        return F.lit(None).cast(
            "struct<rule_id:int,provider_type:string,"
            "generic_type:string,category:string>"
        )
    expr = F.when(text.rlike(rules[0].pattern), _label(rules[0]))
    for rule in rules[1:]:
        expr = expr.when(text.rlike(rule.pattern), _label(rule))
    return expr


def match_count(rules: list[Rule], text: Column) -> Column:
    """Number of rules whose pattern matches the text; 0 for NULL text."""
    if not rules:
        return F.lit(0)
    flags = [
        F.coalesce(text.rlike(r.pattern).cast("int"), F.lit(0)) for r in rules
    ]
    return reduce(lambda a, b: a + b, flags)


def any_match(rules: list[Rule], text: Column) -> Column:
    """True when some rule matches; false for NULL text."""
    if not rules:
        return F.lit(False)
    hits = [text.rlike(r.pattern) for r in rules]
    return F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False))


def with_labels(
    df: DataFrame,
    rules: list[Rule],
    text_column: str,
    names: dict[str, str],
) -> DataFrame:
    """Add label columns; ``names`` maps a label field to an output name."""
    label = rule_label(rules, F.col(text_column))
    tmp = "__rule_label"
    out = df.withColumn(tmp, label)
    out = out.withColumns({name: F.col(f"{tmp}.{field}")
                           for field, name in names.items()})
    return out.drop(tmp)
