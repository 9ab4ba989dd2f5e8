"""Quality, account and sketch jobs over the statement ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.loans import loan_part_id
from ledgerflow.functions.rules import FC, RS, load_rules
from ledgerflow.operators import accounts, cohorts, merge, profiles, quality, returns, sketches, textmodel
from ledgerflow.operators import classify as cl
from ledgerflow.session import work_path
from ledgerflow.sinks import files
from ledgerflow.sources import tables as t

# Seed and fraction of the review sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
# Day on which accounts are valued for their yearly return.
VALUED_ON = "2019-12-31"
# Least share of the non-NULL descriptions a frequent shape holds.
FREQUENT_SHARE = 0.01

LEDGER_KEY = ("account_id", "period", "line_no")
LEDGER_ORDER = ("loaded_at", "source_file")
LEDGER_COLUMNS = ("account_id", "period", "line_no", "source_file", "txn_date",
                  "description", "paid_in", "paid_out", "loaded_at")


def _fc(spark, tables_dir):
    return t.fc_statements(spark, tables_dir)


def _fc_rules(spark, tables_dir):
    return load_rules(t.type_rules(spark, tables_dir), FC)


def _ledger(spark, tables_dir):
    rules = t.type_rules(spark, tables_dir)
    return accounts.unified_ledger(
        _fc(spark, tables_dir), t.rs_statements(spark, tables_dir),
        load_rules(rules, FC), load_rules(rules, RS))


def statement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows go to the ledger table and the rest, with their reason,
    to the quarantine table; returns both tables read back."""
    checked = quality.with_quarantine_reason(_fc(spark, tables_dir),
                                             _fc_rules(spark, tables_dir))
    base = work_path(spark, "quarantine")
    files.write_new_parquet(checked.filter(F.col("reason").isNull()).drop("reason"),
                            f"{base}/ledger")
    files.write_new_parquet(checked.filter(F.col("reason").isNotNull()),
                            f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/ledger").withColumn(
        "reason", F.lit(None).cast("string"))
    held = spark.read.parquet(f"{base}/quarantine")
    return clean.unionByName(held)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_lines(_fc(spark, tables_dir))


def statement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.statement_gaps(_fc(spark, tables_dir))


def unmatched_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_shapes(_fc(spark, tables_dir), _fc_rules(spark, tables_dir))


def reexport_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reexport_conflicts(_fc(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_deliveries(_fc(spark, tables_dir))


def ledger_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered FC lines into a keyed ledger, newest export
    wins, as two runs (deliveries up to the middle of the delivery times,
    then those that the first run did not merge), and return the current
    ledger."""
    lines = quality.with_line_key(_fc(spark, tables_dir)).select(*LEDGER_COLUMNS)
    path = work_path(spark, "fc-ledger")
    first, last = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is not None:
        first_run = lines.filter(F.col("loaded_at") <= F.lit(first + (last - first) / 2))
        merge.merge_pending(spark, first_run, path, LEDGER_KEY, LEDGER_ORDER, ["period"])
        merge.merge_pending(spark, lines, path, LEDGER_KEY, LEDGER_ORDER, ["period"])
    ledger = merge.current_ledger(spark, path, LEDGER_KEY, LEDGER_ORDER, LEDGER_COLUMNS)
    if ledger is None:
        return lines.limit(0)
    return ledger


def portfolio_monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.monthly_cashflow(_ledger(spark, tables_dir))


def account_return_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.return_summary(_ledger(spark, tables_dir))


def account_annual_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money-weighted yearly return of each account with each provider."""
    return returns.annual_returns(_ledger(spark, tables_dir), VALUED_ON)


def loan_cohort_repayment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What came back of the principal lent in each month, by age."""
    return cohorts.cohort_repayment(cl.categorised(_fc(spark, tables_dir), _fc_rules(spark, tables_dir), FC))


def loan_part_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.loan_part_ledger(_fc(spark, tables_dir), _fc_rules(spark, tables_dir))


def provider_month_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.provider_month_comparison(_ledger(spark, tables_dir))


def approx_distinct_loan_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = _fc(spark, tables_dir).withColumn("loan_part", loan_part_id(F.col("description")))
    return sketches.approx_distinct_per_month(fc, "loan_part")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = cl.categorised(_fc(spark, tables_dir), _fc_rules(spark, tables_dir), FC)
    return sketches.approx_quantiles(fc.withColumnRenamed("cat", "category"),
                                     "category", "amount")


def approx_frequent_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.frequent_shapes(_fc(spark, tables_dir), "description", FREQUENT_SHARE)


def statement_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.bernoulli_sample(_fc(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# SQL statements of the same results, over views named like the tables.

_FC_MATCH = """exists (select 1 from type_rules r where r.provider = 'FC'
                  and regexp_matches(t.description, r.pattern))"""

STATEMENT_QUARANTINE_SQL = f"""
    select t.*, case when txn_date is null then 'no_date'
                     when paid_in is null and paid_out is null then 'no_amount'
                     when description is null or not {_FC_MATCH} then 'unclassified' end as reason
    from fc_transactions t
"""

_KEYED = """(select *, split_part(source_file, '_', 2) as period from fc_transactions)"""

DUPLICATE_LINES_SQL = f"""
    with k as {_KEYED},
    multi as (select account_id, period, line_no from k
              group by all having count(distinct source_file) >= 2)
    select source_file, count(*) as n_rows, count(*) - count(distinct line_no) as n_repeated,
      (select count(distinct k2.line_no) from k k2 join multi m using (account_id, period, line_no)
        where k2.source_file = k.source_file) as n_reexported
    from k group by source_file
"""

STATEMENT_GAPS_SQL = """
    with m as (select distinct account_id, date_trunc('month', txn_date)::date as m
               from fc_transactions where txn_date is not null),
    s as (select account_id, min(m) as f, max(m) as l from m group by account_id),
    cal as (select account_id, unnest(generate_series(f, l, interval 1 month))::date as m from s)
    select account_id, year(m) as year, month(m) as month from cal
    where not exists (select 1 from m where m.account_id = cal.account_id and m.m = cal.m)
"""

UNMATCHED_SHAPES_SQL = f"""
    select regexp_replace(description, '[0-9]+', '#', 'g') as shape, count(*) as n_rows,
      min(txn_date) as first_date, max(txn_date) as last_date
    from fc_transactions t where description is null or not {_FC_MATCH}
    group by all
"""

REEXPORT_CONFLICTS_SQL = f"""
    select account_id, period, line_no,
      count(distinct (txn_date, description, paid_in, paid_out)) as n_versions,
      count(distinct source_file) as n_files
    from {_KEYED} group by all having count(distinct (txn_date, description, paid_in, paid_out)) >= 2
"""

LATE_DELIVERY_REPORT_SQL = """
    select year(txn_date) as year, month(txn_date) as month, count(*) as n_rows,
      count(*) filter (where lateness > 30) as n_late, max(lateness)::int as max_lateness
    from (select txn_date, loaded_at::date - (date_trunc('month', txn_date) + interval 1 month)::date
                 as lateness
          from fc_transactions where txn_date is not null)
    group by all
"""

LEDGER_INCREMENTAL_INGEST_SQL = f"""
    select account_id, period, line_no, source_file, txn_date, description, paid_in,
      paid_out, loaded_at
    from (select *, row_number() over (partition by account_id, period, line_no
                                       order by loaded_at desc, source_file desc) as rn
          from {_KEYED})
    where rn = 1
"""

_LEDGER = """
    select 'FC' as provider, account_id, txn_date, coalesce(-paid_out, paid_in) as amount,
      (select r.category from type_rules r where r.provider = 'FC'
        and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as cat
    from fc_transactions t
    union all
    select 'RS', account_id, txn_date, amount,
      (select r.category from type_rules r where r.provider = 'RS'
        and regexp_matches(t.rs_type, r.pattern) order by r.priority limit 1)
    from rs_transactions t
"""

PORTFOLIO_MONTHLY_CASHFLOW_SQL = f"""
    with m as (
      select account_id, year(txn_date) as year, month(txn_date) as month,
        sum(amount) filter (where provider = 'FC') as fc_net,
        sum(amount) filter (where provider = 'RS') as rs_net
      from ({_LEDGER}) where txn_date is not null group by all)
    select *, sum(net) over (partition by account_id order by year, month
                             rows between unbounded preceding and current row) as cum_net
    from (select *, case when fc_net is null and rs_net is null then null
                         else coalesce(fc_net, 0) + coalesce(rs_net, 0) end as net from m)
"""

ACCOUNT_RETURN_SUMMARY_SQL = f"""
    select provider, account_id,
      coalesce(sum(amount) filter (where cat = 'INTEREST cat'), 0) as interest,
      coalesce(sum(amount) filter (where cat = 'FEE cat'), 0) as fees,
      coalesce(sum(amount) filter (where cat = 'RECOVERY cat'), 0) as recoveries,
      coalesce(sum(amount) filter (where cat = 'TRANSFER cat'), 0) as transfers,
      coalesce(sum(amount) filter (where cat = 'INTEREST cat'), 0)
        + coalesce(sum(amount) filter (where cat = 'FEE cat'), 0) as net_return,
      count(*) filter (where cat is null) as n_unclassified
    from ({_LEDGER}) group by all
"""

LOAN_PART_LEDGER_SQL = """
    with p as (
      select account_id,
        coalesce(nullif(regexp_extract(description, 'Loan Part ID ([0-9]+)', 1), ''),
                 nullif(regexp_extract(description, 'loan part ([0-9]+)', 1), '')) as loan_part,
        (select r.provider_type from type_rules r where r.provider = 'FC'
          and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as ty,
        coalesce(paid_out, paid_in, 0) as flow
      from fc_transactions t)
    select account_id, loan_part,
      coalesce(sum(flow) filter (where ty = 'Loan Part'), 0) as lent,
      coalesce(sum(flow) filter (where ty in ('Principal repayment', 'Early principal repayment')), 0) as repaid,
      coalesce(sum(flow) filter (where ty = 'Principal recovery'), 0) as recovered,
      coalesce(sum(flow) filter (where ty in ('Interest repayment', 'Early interest repayment')), 0) as interest,
      coalesce(sum(flow) filter (where ty in ('Servicing fee', 'Servicing fee final')), 0) as fees,
      coalesce(sum(flow) filter (where ty = 'Loan Part'), 0)
        - coalesce(sum(flow) filter (where ty in ('Principal repayment', 'Early principal repayment')), 0)
        - coalesce(sum(flow) filter (where ty = 'Principal recovery'), 0) as outstanding
    from p where loan_part is not null group by all
"""

PROVIDER_MONTH_COMPARISON_SQL = f"""
    select year(txn_date) as year, month(txn_date) as month, cat as category,
      sum(amount) filter (where provider = 'FC') as fc_total,
      sum(amount) filter (where provider = 'RS') as rs_total
    from ({_LEDGER}) where txn_date is not null group by all
"""


def category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories proposed by a text model for FC descriptions no rule
    matches, trained on the rule-labelled rows."""
    fc = cl.categorised(_fc(spark, tables_dir), _fc_rules(spark, tables_dir), FC)
    labelled = fc.select("description", F.col("cat").alias("category"))
    return textmodel.categorise_unlabelled(labelled)


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = cl.categorised(_fc(spark, tables_dir), _fc_rules(spark, tables_dir), FC)
    return profiles.amount_anomalies(fc).select(
        "source_file", "line_no", "account_id", "txn_date", F.col("cat").alias("category"),
        "amount", "n_group", "log_median", "log_mad", "score", "reason")


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.account_segments(_ledger(spark, tables_dir))

LOAN_COHORT_REPAYMENT_SQL = """
    with lines as (
      select account_id, date_trunc('month', txn_date)::date as month,
        coalesce(nullif(regexp_extract(description, 'Loan Part ID ([0-9]+)', 1), ''),
                 nullif(regexp_extract(description, 'loan part ([0-9]+)', 1), '')) as part,
        (select r.category from type_rules r where r.provider = 'FC'
          and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as cat,
        coalesce(-paid_out, paid_in, 0) as amount
      from fc_transactions t where txn_date is not null),
    parts as (
      select account_id, part, min(month) as cohort, -sum(amount) as lent
      from lines where part is not null and cat = 'LOAN cat' group by all),
    cohorts as (select cohort, count(*) as n_parts, sum(lent) as lent from parts group by all),
    paid as (
      select cohort, month, sum(amount) as repaid
      from lines join parts using (account_id, part)
      where cat in ('REPAYMENT cat', 'RECOVERY cat') and month >= cohort group by all),
    grid as (
      select c.*, unnest(generate_series(0, date_diff('month', cohort, (select max(month) from lines))))::int as age
      from cohorts c),
    filled as (
      select g.*, coalesce(p.repaid, 0) as repaid
      from grid g left join paid p on p.cohort = g.cohort and p.month = g.cohort + to_months(g.age)),
    summed as (select *, sum(repaid) over (partition by cohort order by age) as cum_repaid from filled)
    select cohort, age, n_parts, lent, repaid, cum_repaid,
      case when lent <> 0 then cum_repaid::double / lent::double end as repaid_share
    from summed
"""
