"""Statement jobs over a warehouse folder: classification and reports.

Each job takes a session and the folder holding the ledger tables, reads
what it needs, and returns a DataFrame.  The SQL constants state the same
results in plain SQL over views named like the tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import fc_amount
from ledgerflow.functions.rules import FC, RS, load_rule_sets, load_rules
from ledgerflow.operators import classify as cl
from ledgerflow.operators import reports
from ledgerflow.operators.merge import newest_per_key
from ledgerflow.session import work_path
from ledgerflow.sinks import files
from ledgerflow.sources import statements as st
from ledgerflow.sources import tables as t

# Date range of the flagship FC report, both bounds exclusive.
FLAGSHIP_START = "2015-03-31"
FLAGSHIP_END = "2016-04-01"
# Date range of the whole-statement reports, both bounds exclusive.
FULL_START = "2012-12-31"
FULL_END = "2020-01-01"
# Date range of the report on delivered files, both bounds exclusive.
FILES_START = "2018-03-31"
FILES_END = "2019-04-01"
# Last delivery day that the as-of report knows.
REPORT_AS_OF = "2017-06-30"


def _fc_rules(spark: SparkSession, tables_dir: str):
    return load_rules(t.type_rules(spark, tables_dir), FC)


def _rs_rules(spark: SparkSession, tables_dir: str):
    return load_rules(t.type_rules(spark, tables_dir), RS)


def fc_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FC rows with ``cat`` and signed ``amount``."""
    fc = t.fc_statements(spark, tables_dir)
    return cl.categorised(fc, _fc_rules(spark, tables_dir), FC)


def rs_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RS rows with ``cat``; ``amount`` is the provider's signed amount."""
    rs = t.rs_statements(spark, tables_dir)
    return cl.categorised(rs, _rs_rules(spark, tables_dir), RS)


# --- classification ---------------------------------------------------------

def fc_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    out = cl.classify(fc, _fc_rules(spark, tables_dir), FC)
    return out.select("source_file", "line_no", *cl.LABEL_FIELDS)


def rs_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    out = cl.classify(rs, _rs_rules(spark, tables_dir), RS)
    return out.select("source_file", "line_no", *cl.LABEL_FIELDS)


def normalise_fc(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    return cl.normalise_fc(fc, _fc_rules(spark, tables_dir))


def normalise_rs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return cl.normalise_rs(rs, _rs_rules(spark, tables_dir))


def classification_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rule_sets = load_rule_sets(t.type_rules(spark, tables_dir))
    ledgers = {FC: t.fc_statements(spark, tables_dir),
               RS: t.rs_statements(spark, tables_dir)}
    return cl.classification_audit(ledgers, rule_sets)


def unclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    return cl.unclassified_rows(
        fc, _fc_rules(spark, tables_dir), FC,
        ["txn_date", "description", "paid_in", "paid_out"],
    )


def taxonomy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = t.type_rules(spark, tables_dir)
    rule_sets = load_rule_sets(rules)
    ledgers = {FC: t.fc_statements(spark, tables_dir),
               RS: t.rs_statements(spark, tables_dir)}
    return cl.rule_usage(rules, ledgers, rule_sets)


# --- reports ----------------------------------------------------------------

def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship FC report over the fixed date range."""
    return reports.category_report(
        fc_ledger(spark, tables_dir), FLAGSHIP_START, FLAGSHIP_END
    )


def rs_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_report(
        rs_ledger(spark, tables_dir), FULL_START, FULL_END
    )


def account_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_report(
        fc_ledger(spark, tables_dir), FULL_START, FULL_END, by=("account_id",)
    )


# What a statement line says, per provider.
STATEMENT_COLUMNS = {
    FC: ["txn_date", "description", "paid_in", "paid_out"],
    RS: ["txn_date", "market", "rs_type", "item", "amount", "capital", "interest", "fee"],
}


def report_on_statements(
    fc: DataFrame, rs: DataFrame, type_rules: DataFrame, folder: str, start: str, end: str
) -> DataFrame:
    """Run the whole statement job on both providers' lines.

    Writes, under ``folder``: each provider's normalised ledger (labels,
    signed amount, year, month, number of matching rules), the rule-coverage
    audit, and the distinct lines no rule matches.  Then reports monthly
    transfers, interest, fees and recoveries with running totals per
    provider, between ``start`` and ``end`` (both exclusive).  Everything
    after the ledgers is derived from them, so each source is read once and
    the regular expressions run in that one pass.
    """
    spark = fc.sparkSession
    rule_sets = load_rule_sets(type_rules)
    ledgers = {}
    for provider, lines, normalise in ((FC, fc, cl.normalise_fc), (RS, rs, cl.normalise_rs)):
        rules, path = rule_sets[provider], f"{folder}/ledger_{provider.lower()}"
        files.write_new_parquet(
            cl.with_match_count(normalise(lines, rules), rules, provider), path)
        ledgers[provider] = spark.read.parquet(path)
        files.write_new_parquet(
            cl.uncovered_rows(ledgers[provider], STATEMENT_COLUMNS[provider]),
            f"{folder}/unclassified_{provider.lower()}")
    files.write_new_parquet(cl.rule_coverage(ledgers), f"{folder}/audit")
    both = [ledger.select(F.lit(provider).alias("provider"), "txn_date", "cat", "amount")
            for provider, ledger in ledgers.items()]
    return reports.category_report(both[0].unionByName(both[1]), start, end, by=("provider",))


def statement_category_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole statement job over the statement tables."""
    return report_on_statements(
        t.fc_statements(spark, tables_dir), t.rs_statements(spark, tables_dir),
        t.type_rules(spark, tables_dir), work_path(spark, "statement-job"),
        FULL_START, FULL_END)


def report_on_files(delivered: DataFrame, type_rules: DataFrame, folder: str,
                    start: str, end: str) -> DataFrame:
    """The whole statement job over delivered statement files.

    Also writes ``files`` under ``folder``: every file of either provider
    with the reason for its rejection, or NULL if it was read.
    """
    seen = [
        st.checked_files(delivered, fmt).select(F.lit(provider).alias("provider"), "file_name", "reason")
        for provider, fmt in ((FC, st.FC_FORMAT), (RS, st.RS_FORMAT))
    ]
    files.write_new_parquet(seen[0].unionByName(seen[1]), f"{folder}/files")
    return report_on_statements(
        st.load_fc_files(delivered).withColumnRenamed("date", "txn_date"),
        st.load_rs_files(delivered).withColumnRenamed("date", "txn_date"),
        type_rules, folder, start, end)


def statement_files_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the files of the landing folders to the monthly report."""
    return report_on_files(
        t.statement_files(spark, tables_dir), t.type_rules(spark, tables_dir),
        work_path(spark, "statement-files-job"), FILES_START, FILES_END)


def account_category_report_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report per account as it was known at the end of one day: later
    deliveries, re-exports among them, change nothing."""
    known = t.fc_statements(spark, tables_dir).filter(
        F.col("loaded_at") < F.date_add(F.lit(REPORT_AS_OF).cast("date"), 1).cast("timestamp_ntz"))
    dated = known.withColumn("period", F.split_part("source_file", F.lit("_"), F.lit(2)))
    ledger = newest_per_key(dated, ("account_id", "period", "line_no"), ("loaded_at", "source_file"),
                            known.columns + ["period"])
    return reports.category_report(
        cl.categorised(ledger, _fc_rules(spark, tables_dir), FC),
        FULL_START, FULL_END, by=("account_id",))


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship report as one headed CSV file sorted by month and
    return the file read back."""
    report = category_report(spark, tables_dir)
    target = work_path(spark, "category-report-csv")
    files.write_report_csv(report, target, ["year", "month"])
    return files.read_report_csv(spark, target, report.schema)


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir).withColumn("amount", fc_amount())
    return reports.monthly_net(fc, by=("account_id",))


def rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FC descriptions matching several rules, per set of matching rules."""
    fc = t.fc_statements(spark, tables_dir)
    return cl.rule_conflicts(fc, _fc_rules(spark, tables_dir), FC)


def daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net FC amount per account and the account's running balance."""
    fc = t.fc_statements(spark, tables_dir).withColumn("amount", fc_amount())
    return reports.daily_balance(fc)


# SQL statements of the same results, over views named like the tables.

FC_CATEGORY_SQL = """
    select t.*,
      (select r.category from type_rules r
        where r.provider = 'FC' and regexp_matches(t.description, r.pattern)
        order by r.priority limit 1) as cat,
      coalesce(-t.paid_out, t.paid_in) as amount
    from fc_transactions t
"""

RS_CATEGORY_SQL = """
    select t.*,
      (select r.category from type_rules r
        where r.provider = 'RS' and regexp_matches(t.rs_type, r.pattern)
        order by r.priority limit 1) as cat
    from rs_transactions t
"""

_REPORT_SELECT = """
    select {keys} year, month, transfer_cat,
      sum(transfer_cat) over w as cum_bt, interest_cat,
      sum(interest_cat) over w as cum_interest, fee_cat,
      sum(fee_cat) over w as cum_fee, recovery_cat,
      sum(recovery_cat) over w as cum_recovery,
      sum(interest_cat) over w + sum(fee_cat) over w as sum_return
    from (
      select {keys} year(txn_date) as year, month(txn_date) as month,
        sum(case when cat = 'TRANSFER cat' then amount end) as transfer_cat,
        sum(case when cat = 'INTEREST cat' then amount end) as interest_cat,
        sum(case when cat = 'FEE cat' then amount end) as fee_cat,
        sum(case when cat = 'RECOVERY cat' then amount end) as recovery_cat
      from ledger
      where txn_date > date '{start}' and txn_date < date '{end}'
      group by all
    )
    window w as ({partition} order by year, month
                 rows between unbounded preceding and current row)
"""


def _report_sql(ledger_sql: str, start: str, end: str, keys: str = "") -> str:
    partition = f"partition by {keys}" if keys else ""
    body = _REPORT_SELECT.format(
        keys=f"{keys}," if keys else "", start=start, end=end,
        partition=partition)
    return f"with ledger as ({ledger_sql}) {body}"


CATEGORY_REPORT_SQL = _report_sql(FC_CATEGORY_SQL, FLAGSHIP_START, FLAGSHIP_END)
RS_CATEGORY_REPORT_SQL = _report_sql(RS_CATEGORY_SQL, FULL_START, FULL_END)
ACCOUNT_CATEGORY_REPORT_SQL = _report_sql(
    FC_CATEGORY_SQL, FULL_START, FULL_END, "account_id")
REPORT_CSV_EXPORT_SQL = CATEGORY_REPORT_SQL + " order by year, month"
STATEMENT_CATEGORY_REPORT_SQL = _report_sql(
    f"select 'FC' as provider, txn_date, cat, amount from ({FC_CATEGORY_SQL}) "
    f"union all select 'RS', txn_date, cat, amount from ({RS_CATEGORY_SQL})",
    FULL_START, FULL_END, "provider")

ACCOUNT_CATEGORY_REPORT_AS_OF_SQL = _report_sql(
    FC_CATEGORY_SQL.replace("from fc_transactions t", f"""from (
      select * from fc_transactions where loaded_at < date '{REPORT_AS_OF}' + 1
      qualify row_number() over (
        partition by account_id, split_part(source_file, '_', 2), line_no
        order by loaded_at desc, source_file desc) = 1) t"""),
    FULL_START, FULL_END, "account_id")

RUNNING_TOTAL_SQL = """
    select account_id, year, month, net,
      sum(net) over (partition by account_id order by year, month
                     rows between unbounded preceding and current row) as cum_net
    from (select account_id, year(txn_date) as year, month(txn_date) as month,
            sum(coalesce(-paid_out, paid_in)) as net
          from fc_transactions where txn_date is not null group by all)
"""

_FIRST_RULE = """
    (select r.{field} from type_rules r
      where r.provider = '{provider}' and regexp_matches(t.{text}, r.pattern)
      order by r.priority limit 1)
"""


def _first_rule(field: str, provider: str, text: str) -> str:
    return _FIRST_RULE.format(field=field, provider=provider, text=text)


FC_CLASSIFY_SQL = f"""
    select source_file, line_no,
      {_first_rule('provider_type', 'FC', 'description')} as provider_type,
      {_first_rule('generic_type', 'FC', 'description')} as generic_type,
      {_first_rule('category', 'FC', 'description')} as category
    from fc_transactions t
"""

RS_CLASSIFY_SQL = f"""
    select source_file, line_no,
      {_first_rule('provider_type', 'RS', 'rs_type')} as provider_type,
      {_first_rule('generic_type', 'RS', 'rs_type')} as generic_type,
      {_first_rule('category', 'RS', 'rs_type')} as category
    from rs_transactions t
"""

NORMALISE_FC_SQL = f"""
    select t.*,
      {_first_rule('provider_type', 'FC', 'description')} as fc_type,
      {_first_rule('generic_type', 'FC', 'description')} as type,
      {_first_rule('category', 'FC', 'description')} as cat,
      coalesce(-paid_out, paid_in) as amount,
      year(txn_date) as year, month(txn_date) as month
    from fc_transactions t
"""

NORMALISE_RS_SQL = f"""
    select t.*,
      {_first_rule('generic_type', 'RS', 'rs_type')} as type,
      {_first_rule('category', 'RS', 'rs_type')} as cat,
      year(txn_date) as year, month(txn_date) as month
    from rs_transactions t
"""

CLASSIFICATION_AUDIT_SQL = """
    with hits as (
      select 'FC' as provider,
        (select count(*) from type_rules r where r.provider = 'FC'
           and regexp_matches(t.description, r.pattern)) as n
      from fc_transactions t
      union all
      select 'RS',
        (select count(*) from type_rules r where r.provider = 'RS'
           and regexp_matches(t.rs_type, r.pattern))
      from rs_transactions t
    )
    select provider, count(*) as n_rows, sum(n) as n_matches,
      count(*) filter (where n = 0) as n_unmatched,
      count(*) filter (where n >= 2) as n_ambiguous,
      sum(n) = count(*) as counts_match,
      count(*) filter (where n = 0) = 0 and count(*) filter (where n >= 2) = 0 as is_valid
    from hits group by provider
"""

UNCLASSIFIED_ROWS_SQL = """
    select distinct txn_date, description, paid_in, paid_out
    from fc_transactions t
    where not exists (select 1 from type_rules r where r.provider = 'FC'
                      and regexp_matches(t.description, r.pattern))
    order by txn_date nulls first
"""

TAXONOMY_LOOKUP_SQL = f"""
    with labelled as (
      select 'FC' as provider, {_first_rule('rule_id', 'FC', 'description')} as rule_id
      from fc_transactions t
      union all
      select 'RS', {_first_rule('rule_id', 'RS', 'rs_type')} from rs_transactions t
    )
    select r.provider, r.provider_type, r.pattern, r.generic_type, r.category,
      (select count(*) from labelled l where l.rule_id = r.rule_id) as n_rows
    from type_rules r
"""

RULE_CONFLICTS_SQL = """
    with m as (
      select t.rid, r.priority, r.provider_type
      from (select row_number() over () as rid, description from fc_transactions) t
      join type_rules r on r.provider = 'FC' and regexp_matches(t.description, r.pattern))
    select list(provider_type order by priority) as matched_types,
      arg_min(provider_type, priority) as winning_type, 1 as n
    from m group by rid having count(*) >= 2
"""

RULE_CONFLICTS_SQL = f"""
    select matched_types, winning_type, count(*) as n_rows
    from ({RULE_CONFLICTS_SQL}) group by all
"""

DAILY_BALANCE_SQL = """
    select account_id, txn_date as date, net,
      sum(net) over (partition by account_id order by txn_date
                     rows between unbounded preceding and current row) as balance
    from (select account_id, txn_date, sum(coalesce(-paid_out, paid_in)) as net
          from fc_transactions where txn_date is not null group by all)
"""
