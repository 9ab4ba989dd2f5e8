"""Classification, normalisation and rule-coverage audit of statements.

Every function keeps one output row per input row (repeats included)
unless it says otherwise; labels come from the compiled rule expression
of ``ledgerflow.functions.rules``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import calendar_parts, fc_amount
from ledgerflow.functions.rules import (
    FC,
    RULE_TEXT_COLUMN,
    Rule,
    match_count,
    rule_label,
    with_labels,
)

LABEL_FIELDS = ("provider_type", "generic_type", "category")


def classify(df: DataFrame, rules: list[Rule], provider: str) -> DataFrame:
    """Add provider_type, generic_type and category of the first matching
    rule of the provider, matched against its text column."""
    text = RULE_TEXT_COLUMN[provider]
    return with_labels(df, rules, text, {f: f for f in LABEL_FIELDS})


def normalise_fc(fc: DataFrame, rules: list[Rule]) -> DataFrame:
    """FC rows with fc_type, type, cat, signed amount, year and month."""
    out = with_labels(
        fc, rules, "description",
        {"provider_type": "fc_type", "generic_type": "type", "category": "cat"},
    )
    return out.withColumns(
        {"amount": fc_amount(), **calendar_parts(F.col("txn_date"))}
    )


def normalise_rs(rs: DataFrame, rules: list[Rule]) -> DataFrame:
    """RS rows with type, cat, year and month; amount is unchanged."""
    out = with_labels(
        rs, rules, "rs_type", {"generic_type": "type", "category": "cat"}
    )
    return out.withColumns(calendar_parts(F.col("txn_date")))


def categorised(df: DataFrame, rules: list[Rule], provider: str) -> DataFrame:
    """Rows with ``cat`` and a single signed ``amount`` for either provider."""
    text = RULE_TEXT_COLUMN[provider]
    out = df.withColumn("cat", rule_label(rules, F.col(text))["category"])
    if provider == FC:
        out = out.withColumn("amount", fc_amount())
    return out


def classification_audit(
    ledgers: dict[str, DataFrame], rule_sets: dict[str, list[Rule]]
) -> DataFrame:
    """Rule coverage (see ``rule_coverage``) of statement rows as they are.

    One scan and one global aggregate per provider: the per-row match count
    is a sum of regex flags, so no per-rule pass is needed.
    """
    return rule_coverage({
        provider: with_match_count(df, rule_sets[provider], provider)
        for provider, df in ledgers.items()})


def with_match_count(df: DataFrame, rules: list[Rule], provider: str) -> DataFrame:
    """Rows with ``n_rules``, the number of the provider's rules that match."""
    return df.withColumn("n_rules", match_count(rules, F.col(RULE_TEXT_COLUMN[provider])))


def rule_coverage(counted: dict[str, DataFrame]) -> DataFrame:
    """Per provider: rows, total rule matches, unmatched and ambiguous rows,
    whether matches equal rows, and whether every row has exactly one rule,
    from rows that carry their match count ``n_rules``."""
    parts = []
    for provider, df in counted.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum("n_rules"), F.lit(0)).cast("bigint").alias("n_matches"),
                F.count_if(F.col("n_rules") == 0).alias("n_unmatched"),
                F.count_if(F.col("n_rules") >= 2).alias("n_ambiguous"),
            )
            .withColumn("provider", F.lit(provider))
        )
    audit = reduce(DataFrame.unionByName, parts)
    return audit.select(
        "provider", "n_rows", "n_matches", "n_unmatched", "n_ambiguous",
        (F.col("n_matches") == F.col("n_rows")).alias("counts_match"),
        ((F.col("n_unmatched") == 0) & (F.col("n_ambiguous") == 0)).alias("is_valid"),
    )


def unclassified_rows(
    df: DataFrame, rules: list[Rule], provider: str, columns: list[str]
) -> DataFrame:
    """Distinct rows no rule matches, over the given statement columns,
    sorted by the date ascending with NULL dates first."""
    return uncovered_rows(with_match_count(df, rules, provider), columns)


def uncovered_rows(counted: DataFrame, columns: list[str]) -> DataFrame:
    """The same from rows that carry their match count ``n_rules``."""
    return (
        counted.filter(F.col("n_rules") == 0)
        .select(*columns)
        .distinct()
        .orderBy(F.col(columns[0]).asc_nulls_first())
    )


def rule_usage(
    type_rules: DataFrame,
    ledgers: dict[str, DataFrame],
    rule_sets: dict[str, list[Rule]],
) -> DataFrame:
    """Every rule with its taxonomy and the number of rows it labels.

    Each ledger is reduced to one count per rule id before touching the
    rule table, so the join that keeps unused rules sees at most one row
    per rule.
    """
    counts = []
    for provider, df in ledgers.items():
        label = rule_label(rule_sets[provider], F.col(RULE_TEXT_COLUMN[provider]))
        counts.append(
            df.select(label["rule_id"].alias("rule_id"))
            .filter(F.col("rule_id").isNotNull())
            .groupBy("rule_id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    per_rule = reduce(DataFrame.unionByName, counts)
    return (
        type_rules.join(per_rule, "rule_id", "left")
        .select(
            "provider", "provider_type", "pattern", "generic_type", "category",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def rule_conflicts(df: DataFrame, rules: list[Rule], provider: str) -> DataFrame:
    """Rows whose text matches two or more rules, counted per set of
    matching rules (as the provider types in priority order), with the
    rule that wins.  The match set is built per row from the compiled
    patterns, so this is one scan and one small aggregate."""
    text = F.col(RULE_TEXT_COLUMN[provider])
    hits = F.filter(
        F.array(*[F.when(text.rlike(r.pattern), F.lit(r.provider_type)) for r in rules]),
        lambda x: x.isNotNull())
    matched = df.select(hits.alias("matched_types"),
                        rule_label(rules, text)["provider_type"].alias("winning_type"))
    return (matched.filter(F.size("matched_types") >= 2)
            .groupBy("matched_types", "winning_type")
            .agg(F.count(F.lit(1)).alias("n_rows")))
