"""Explainable rules: each is a (flag name, count column, reason sentence) triple that Catalyst
sees through as ordinary Column expressions.  A rule fires when its count is above zero."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    count_column: str
    reason_format: str

    def hit(self, df: DataFrame) -> Column:
        """True when the count is above 0; a missing column never fires."""
        if self.count_column not in df.columns:
            return F.lit(False)
        return F.coalesce(F.col(self.count_column) > 0, F.lit(False))

    def flag(self, df: DataFrame) -> Column:
        return F.when(self.hit(df), F.lit(self.name))

    def reason(self, df: DataFrame) -> Column:
        if self.count_column not in df.columns:
            return F.lit(None).cast("string")
        return F.when(self.hit(df), F.format_string(self.reason_format, F.col(self.count_column)))


# The five rules in their reporting order; reasons use cautious wording ("apparent", "potential").
RULE_INSIDE = Rule("effort_inside_mpa", "events_inside", "Apparent activity inside a protected area: %d event(s).")
RULE_GAP = Rule("gap_near_mpa", "gap_event_count", "Potential AIS transponder gaps: %d gap event(s) recorded.")
RULE_DARK = Rule(
    "dark_then_reappear",
    "dark_then_reappear_count",
    "Potential silence at a protected area: %d gap(s), each followed by activity at the same area.",
)
RULE_ENCOUNTER = Rule(
    "encounter_inside_mpa", "encounter_count_inside", "Potential encounter(s) with other vessels inside a protected area: %d."
)
RULE_LOITERING = Rule(
    "loitering_inside_mpa", "loitering_count_inside", "Apparent loitering inside a protected area: %d episode(s)."
)
ALL_RULES = (RULE_INSIDE, RULE_GAP, RULE_DARK, RULE_ENCOUNTER, RULE_LOITERING)


def rule_result(features: DataFrame, rule: Rule) -> DataFrame:
    """One row per feature row: the rule's flag and reason, both null without a hit."""
    return features.select("region", "vessel_id", rule.flag(features).alias("flag"), rule.reason(features).alias("reason"))


def apply_rules(features: DataFrame, rules=ALL_RULES) -> DataFrame:
    """Parallel lists of flag names and reasons in rule order; empty lists, never null."""
    return features.select(
        "region",
        "vessel_id",
        F.array_compact(F.array(*[r.flag(features) for r in rules])).alias("flags"),
        F.array_compact(F.array(*[r.reason(features) for r in rules])).alias("reasons"),
    )


# Reference SQL (DuckDB) for the rules, built on the brute-force features of the marts.
def _flag_sql(rule: Rule) -> str:
    return f"case when {rule.count_column} > 0 then '{rule.name}' end"


def _reason_sql(rule: Rule) -> str:
    return f"case when {rule.count_column} > 0 then printf('{rule.reason_format}', {rule.count_column}) end"


def _rules_sql(select: str) -> str:
    from vesselrisk.operators.marts import _mart_sql

    return _mart_sql(select)


APPLY_RULES_SQL = _rules_sql(
    "select region, vessel_id, "
    + "list_filter([" + ", ".join(_flag_sql(r) for r in ALL_RULES) + "], lambda x: x is not null) as flags, "
    + "list_filter([" + ", ".join(_reason_sql(r) for r in ALL_RULES) + "], lambda x: x is not null) as reasons "
    + "from features"
)
RULE_INSIDE_SQL = _rules_sql(f"select region, vessel_id, {_flag_sql(RULE_INSIDE)} as flag, "
                             f"{_reason_sql(RULE_INSIDE)} as reason from features")
RULE_GAP_SQL = _rules_sql(f"select region, vessel_id, {_flag_sql(RULE_GAP)} as flag, "
                          f"{_reason_sql(RULE_GAP)} as reason from features")
RULE_DARK_SQL = _rules_sql(f"select region, vessel_id, {_flag_sql(RULE_DARK)} as flag, "
                           f"{_reason_sql(RULE_DARK)} as reason from features")
RULE_ENCOUNTER_SQL = _rules_sql(f"select region, vessel_id, {_flag_sql(RULE_ENCOUNTER)} as flag, "
                                f"{_reason_sql(RULE_ENCOUNTER)} as reason from features")
RULE_LOITERING_SQL = _rules_sql(f"select region, vessel_id, {_flag_sql(RULE_LOITERING)} as flag, "
                                f"{_reason_sql(RULE_LOITERING)} as reason from features")
