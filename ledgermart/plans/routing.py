"""Apply charge rules to billable transactions to produce cost and revenue lines.

Transactions are scanned at most twice, regardless of the number of rules. Rules that need no
operational details are evaluated in one pass without a shuffle, and the rest share a single join.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermart import codes
from ledgermart.functions.money import cents, finite
from ledgermart.operators.joins import lookup
from ledgermart.plans.charge_inputs import DetailSource, FeeSchedule
from ledgermart.sources.catalog import Sources
from ledgermart.sources.transactions import has_type, is_billable

TOTALS = {"before_vat": "double", "after_vat": "double"}

_DETAIL_KEYS = ("reference", "details_no")


@dataclass(frozen=True)
class Ledger:
    """A category of charge lines: its name and the SQL type of each measure, excluding totals."""

    name: str
    measures: Mapping[str, str]


@dataclass(frozen=True)
class ChargeRule:
    """A rule that defines the charges for billable transactions of the given types.

    Conditions and amounts are SQL expressions over the columns of ``prepare_rule_inputs``,
    ``schedule`` and ``details``. Schedule and detail columns are null when there is no match.

    Attributes:
        before_vat: the line total excluding VAT.
        after_vat: the line total including VAT; defaults to ``before_vat``.
        measures: the ledger's other measures. Numeric measures default to 0 and strings to null.
        where: an additional filter that a transaction must pass to produce a line.
        schedule: the fee schedule to look up. Each matching entry produces a line.
        details: the operational records to join. Each produces a line, and identical lines are
            deduplicated.
    """

    name: str
    ledger: Ledger
    types: tuple[str, ...]
    before_vat: str
    after_vat: str | None = None
    measures: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"
    schedule: FeeSchedule | None = None
    details: DetailSource | None = None

    def __post_init__(self) -> None:
        if unknown := self.measures.keys() - self.ledger.measures.keys():
            raise ValueError(
                f"{self.name}: no such {self.ledger.name} measures: {sorted(unknown)}"
            )

    @property
    def applies(self) -> str:
        """SQL predicate for the billable transactions that this rule applies to."""
        return f"(txntype IN ({_comma_separated(map(repr, self.types))}) AND ({self.where}))"

    def mentions(self, column: str) -> bool:
        """Return whether ``column`` appears in any of the rule's SQL expressions."""
        exprs = (
            self.before_vat,
            self.after_vat or "",
            self.where,
            *self.measures.values(),
        )
        return any(re.search(rf"\b{column}\b", sql, re.IGNORECASE) for sql in exprs)

    def value(self, column: str, dtype: str) -> str:
        """Return the SQL expression for a total or measure, cast to ``dtype``."""
        totals = {
            "before_vat": self.before_vat,
            "after_vat": self.after_vat or self.before_vat,
        }
        exprs = {**totals, **self.measures}
        return f"CAST({exprs.get(column, 'NULL' if dtype == 'string' else '0')} AS {dtype})"


def prepare_rule_inputs(txns: DataFrame) -> DataFrame:
    """Filter to billable transactions, null out NaN and infinite amounts, and add helper columns."""
    return txns.filter(is_billable()).withColumns(
        {
            **{
                name: finite(name)
                for name in ("amount", "service_fees", "interchange_amount")
            },
            "interchange_cents": cents("interchange_amount"),
            "pays_interchange": expr("lower(interchangeaction) = 'debit'"),
            "earns_interchange": expr("lower(interchangeaction) = 'credit'"),
            "off_us": expr(f"transactiondomain = '{codes.OFF_US}'"),
        }
    )


def charge_lines(
    sources: Sources,
    rules: Sequence[ChargeRule],
    clock: datetime,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Apply ``rules`` to every transaction version and return the resulting charge lines.

    Columns: txn_key, txndetailsid, rule_name, ledger, the ``measures``, before_vat and after_vat.
    """
    column_types = {
        name: dtype for rule in rules for name, dtype in rule.ledger.measures.items()
    } | TOTALS
    output_types = {name: column_types[name] for name in (*measures, *TOTALS)}
    billable = prepare_rule_inputs(sources["txn_dim"])
    line_dfs = []
    if direct_rules := [rule for rule in rules if not rule.details]:
        lines = _evaluate_rules(
            _filter_by_rule_types(billable, direct_rules),
            sources,
            direct_rules,
            clock,
            output_types,
        )
        line_dfs.append(_with_rule_labels(lines, direct_rules, output_types))
    if detail_rules := [rule for rule in rules if rule.details]:
        df = _with_details(
            _filter_by_rule_types(billable, detail_rules), sources, detail_rules
        )
        # Deduplicate on all measures, not just the requested ones. Including the join keys lets
        # distinct() reuse the join's partitioning.
        lines = _evaluate_rules(
            df, sources, detail_rules, clock, column_types, *_DETAIL_KEYS
        ).distinct()
        line_dfs.append(_with_rule_labels(lines, detail_rules, output_types))
    return reduce(DataFrame.union, line_dfs)


def _filter_by_rule_types(
    billable: DataFrame, rules: Sequence[ChargeRule]
) -> DataFrame:
    """Filter to the transaction types in ``rules``, adding matching rule indices as ``rule_nos``."""
    indices_by_type: dict[str, list[int]] = {}
    for idx, rule in enumerate(rules):
        for txn_type in rule.types:
            indices_by_type.setdefault(txn_type, []).append(idx)
    map_entries = _comma_separated(
        f"{txn_type!r}, array({_comma_separated(indices)})"
        for txn_type, indices in indices_by_type.items()
    )
    return billable.filter(has_type(*indices_by_type)).selectExpr(
        "*", f"map({map_entries})[txntype] AS rule_nos"
    )


def _with_details(
    txns: DataFrame, sources: Sources, rules: Sequence[ChargeRule]
) -> DataFrame:
    """Join each transaction to its detail records, deduplicated on the fees that ``rules`` use."""
    tables = list(dict.fromkeys(rule.details for rule in rules))
    type_table_pairs = {
        (txn_type, tables.index(rule.details))
        for rule in rules
        for txn_type in rule.types
    }
    if len(type_table_pairs) > len(dict(type_table_pairs)):
        raise ValueError("all rules of a transaction type must read the same details")
    map_entries = _comma_separated(
        f"{txn_type!r}, {idx}" for txn_type, idx in sorted(type_table_pairs)
    )
    keyed_txns = txns.selectExpr(
        "*",
        f"map({map_entries})[txntype] AS details_no",
        f"{_choice_expr('details_no', (table.key for table in tables))} AS reference",
    )
    detail_dfs = []
    for idx, table in enumerate(tables):
        records = table.records(sources)
        fee_cols = (name for name in records.columns if name != "reference")
        used_cols = (
            fee_col
            for fee_col in fee_cols
            if any(rule.mentions(fee_col) for rule in rules)
        )
        detail_dfs.append(
            records.selectExpr("reference", f"{idx} AS details_no", *used_cols)
        )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), detail_dfs
    )
    return lookup(
        keyed_txns, sources.stage(records.distinct()), _DETAIL_KEYS, identity=["id"]
    )


def _evaluate_rules(
    txns: DataFrame,
    sources: Sources,
    rules: Sequence[ChargeRule],
    clock: datetime,
    column_types: Mapping[str, str],
    *passthrough_cols: str,
) -> DataFrame:
    df = txns.selectExpr("*", "explode(rule_nos) AS rule_no")
    for schedule in dict.fromkeys(rule.schedule for rule in rules if rule.schedule):
        rule_indices = _comma_separated(
            idx for idx, rule in enumerate(rules) if rule.schedule == schedule
        )
        join_condition = f"rule_no IN ({rule_indices}) AND {schedule.in_force}"
        entries = schedule.entries(sources, clock)
        df = lookup(df, entries, schedule.keys, where=join_condition, identity=["id"])
    conditions = (
        f"(rule_no <> {idx} OR ({rule.where}))" for idx, rule in enumerate(rules)
    )
    value_exprs = (
        f"{_choice_expr('rule_no', (rule.value(name, dtype) for rule in rules))} AS {name}"
        for name, dtype in column_types.items()
    )
    return df.filter(" AND ".join(conditions)).selectExpr(
        "id", "txndetailsid", "rule_no", *passthrough_cols, *value_exprs
    )


def _with_rule_labels(
    lines: DataFrame, rules: Sequence[ChargeRule], columns: Iterable[str]
) -> DataFrame:
    return lines.selectExpr(
        "id AS txn_key",
        "txndetailsid",
        f"{_choice_expr('rule_no', (repr(rule.name) for rule in rules))} AS rule_name",
        f"{_choice_expr('rule_no', (repr(rule.ledger.name) for rule in rules))} AS ledger",
        *columns,
    )


def _choice_expr(index_col: str, options: Iterable[str]) -> str:
    """Build SQL to pick an option by ``index_col``, merging duplicates to keep the plan small."""
    indices: dict[str, list[int]] = {}
    for idx, option in enumerate(options):
        indices.setdefault(option, []).append(idx)
    *branches, default = sorted(indices, key=lambda option: len(indices[option]))
    when_clauses = (
        f"WHEN {index_col} IN ({_comma_separated(indices[option])}) THEN {option}"
        for option in branches
    )
    return f"CASE {' '.join(when_clauses)} ELSE {default} END" if branches else default


def _comma_separated(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))
