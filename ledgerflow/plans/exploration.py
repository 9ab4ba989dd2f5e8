"""Ledger exploration jobs: grouped sums, pivots, buckets, series, SQL,
set operations, listings and the ledger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.loans import loan_part_fields as loan_fields
from ledgerflow.functions.money import calendar_parts, fc_amount
from ledgerflow.functions.rules import CATEGORIES, FC, RS, load_rules
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators import classify as cl
from ledgerflow.operators import ordering, reports, setops
from ledgerflow.session import work_path
from ledgerflow.sinks import files
from ledgerflow.sources import tables as t

# Year kept by the monthly type totals.
TOTALS_YEAR = 2017
# Pattern of the description search.
SEARCH_PATTERN = "Principal (recovery )?repayment for loan part"
# File-name marks of the two RS export years compared by the set difference.
EXCEPT_LEFT_MARK = "_2017-01-01_"
EXCEPT_RIGHT_MARK = "_2018-01-01_"
EXCEPT_COLUMNS = ("account_id", "market", "rs_type", "item",
                  "amount", "capital", "interest", "fee")

# Output names of the fixed category pivot, in taxonomy order.
CATEGORY_PIVOT = tuple(
    (label.split(" ")[0].lower() + "_cat", label) for label in CATEGORIES
)


def monthly_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    year_start = F.make_date(F.lit(TOTALS_YEAR), F.lit(1), F.lit(1))
    year_end = F.make_date(F.lit(TOTALS_YEAR + 1), F.lit(1), F.lit(1))
    kept = rs.filter((F.col("txn_date") >= year_start) & (F.col("txn_date") < year_end))
    return agg.grouped_totals(
        kept, [*agg.calendar_keys(), "rs_type"], t.RS_MONEY)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return rs.groupBy(*agg.calendar_keys()).agg(F.sum("amount").alias("net_amount"))


def grouped_numeric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return agg.grouped_totals(rs, ["rs_type", *agg.calendar_keys()],
                              agg.money_columns(rs))


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return agg.grand_totals(rs, agg.money_columns(rs))


def interest_total_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total interest through Spark SQL over the view ``transaction``."""
    t.rs_statements(spark, tables_dir).createOrReplaceTempView("transaction")
    return spark.sql("SELECT sum(interest) AS total_interest FROM `transaction`")


def pivot_discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return agg.pivot_discovered(rs, "rs_type")


def pivot_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    ledger = cl.categorised(fc, load_rules(t.type_rules(spark, tables_dir), FC), FC)
    return agg.pivot_fixed(ledger, "cat", CATEGORY_PIVOT)


def tumbling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return agg.tumbling_totals(rs, "rs_type", t.RS_MONEY, days=31)


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir).withColumn("amount", fc_amount())
    return agg.distinct_days(fc, "amount")


def daily_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir).withColumn("amount", fc_amount())
    return agg.daily_last_value(
        fc, ["account_id"], "txn_date", "amount",
        ["loaded_at", "source_file", "line_no"])


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.series_bounds(t.fc_statements(spark, tables_dir), "account_id")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.file_row_counts(t.fc_statements(spark, tables_dir), FC).unionByName(
        agg.file_row_counts(t.rs_statements(spark, tables_dir), RS))


def signed_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    return fc.select("source_file", "line_no", fc_amount().alias("amount"))


def description_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    return fc.filter(F.col("description").rlike(SEARCH_PATTERN))


def loan_part_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = t.fc_statements(spark, tables_dir)
    return fc.select("source_file", "line_no", "description",
                     *[c.alias(n) for n, c in loan_fields(F.col("description")).items()])


def statement_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.statement_order(t.fc_statements(spark, tables_dir))


def largest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.largest_payments(t.fc_statements(spark, tables_dir), 50)


def except_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    left = rs.filter(F.col("source_file").contains(EXCEPT_LEFT_MARK))
    right = rs.filter(F.col("source_file").contains(EXCEPT_RIGHT_MARK))
    return setops.except_distinct(left.select(*EXCEPT_COLUMNS),
                                  right.select(*EXCEPT_COLUMNS))


ALIGNED_COLUMNS = (
    "provider", "account_id", "source_file", "line_no", "txn_date", "amount",
    "type", "cat", "description", "paid_in", "paid_out", "market", "rs_type",
    "item", "capital", "interest", "fee",
)


def aligned_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = t.type_rules(spark, tables_dir)
    fc = cl.normalise_fc(t.fc_statements(spark, tables_dir), load_rules(rules, FC))
    rs = cl.normalise_rs(t.rs_statements(spark, tables_dir), load_rules(rules, RS))
    fc_part = fc.select(F.lit(FC).alias("provider"), "account_id", "source_file",
                        "line_no", "txn_date", "amount", "type", "cat",
                        "description", "paid_in", "paid_out")
    rs_part = rs.select(F.lit(RS).alias("provider"), "account_id", "source_file",
                        "line_no", "txn_date", "amount", "type", "cat", "market",
                        "rs_type", "item", "capital", "interest", "fee")
    return setops.aligned_union([fc_part, rs_part], ALIGNED_COLUMNS)


# --- exports -----------------------------------------------------------------

EXPORT_COLUMNS = ("account_id", "txn_date", "rs_type", "amount", "capital",
                  "interest", "fee", "type", "cat", "year", "month")
APPEND_KEYS = ("year", "month", "rs_type")


def normalised_rs_export(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the normalised RS ledger to ``target`` once and read it back."""
    rs = cl.normalise_rs(t.rs_statements(spark, tables_dir),
                         load_rules(t.type_rules(spark, tables_dir), RS))
    ledger = rs.select(*EXPORT_COLUMNS)
    files.write_new_parquet(ledger, target)
    return spark.read.schema(ledger.schema).parquet(target)


def ledger_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalised_rs_export(spark, tables_dir, work_path(spark, "rs-ledger"))


def rs_partitioned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    rs = t.rs_statements(spark, tables_dir)
    return rs.withColumns(calendar_parts(F.col("txn_date"))).select(
        "account_id", "txn_date", "market", "item", *t.RS_MONEY, *APPEND_KEYS)


def append_rs_ledger(spark: SparkSession, ledger: DataFrame, target: str) -> DataFrame:
    """Append the ledger partitioned by year, month and raw type; return the
    folder read back with partition values in their original types."""
    files.append_partitioned(ledger, target, APPEND_KEYS)
    return files.read_partitioned(spark, target, ledger.schema)


def ledger_partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = rs_partitioned_ledger(spark, tables_dir)
    return append_rs_ledger(spark, ledger, work_path(spark, "rs-appended"))


def ledger_exploration_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole exploration job: the monthly report of three raw RS types with
    running totals, the ledger written once as Parquet, the report written
    as one sorted CSV file, and the ledger appended partitioned."""
    rs = t.rs_statements(spark, tables_dir)
    report = reports.type_report(rs)
    base = work_path(spark, "exploration")
    ledger = rs.withColumns(calendar_parts(F.col("txn_date")))
    files.write_new_parquet(ledger, f"{base}/ledger")
    files.write_report_csv(report, f"{base}/report", ["year", "month"])
    files.append_partitioned(ledger, f"{base}/ledger_by_type", APPEND_KEYS)
    return files.read_report_csv(spark, f"{base}/report", report.schema)


# SQL statements of the same results, over views named like the tables.

MONTHLY_TYPE_TOTALS_SQL = f"""
    select year(txn_date) as year, month(txn_date) as month, rs_type,
      sum(amount) as sum_amount, sum(capital) as sum_capital,
      sum(interest) as sum_interest, sum(fee) as sum_fee
    from rs_transactions where year(txn_date) = {TOTALS_YEAR}
    group by all
"""

MONTHLY_TOTALS_SQL = """
    select year(txn_date) as year, month(txn_date) as month, sum(amount) as net_amount
    from rs_transactions group by all
"""

GROUPED_NUMERIC_TOTALS_SQL = """
    select rs_type, year(txn_date) as year, month(txn_date) as month,
      sum(amount) as sum_amount, sum(capital) as sum_capital,
      sum(interest) as sum_interest, sum(fee) as sum_fee
    from rs_transactions group by all
"""

GRAND_TOTALS_SQL = """
    select sum(amount) as sum_amount, sum(capital) as sum_capital,
      sum(interest) as sum_interest, sum(fee) as sum_fee, count(*) as n_rows
    from rs_transactions
"""

INTEREST_TOTAL_SQL = """
    select sum(interest) as total_interest from rs_transactions
"""

PIVOT_FIXED_SQL = """
    with ledger as (
      select t.txn_date, coalesce(-t.paid_out, t.paid_in) as amount,
        (select r.category from type_rules r
          where r.provider = 'FC' and regexp_matches(t.description, r.pattern)
          order by r.priority limit 1) as cat
      from fc_transactions t where t.txn_date is not null)
    select year(txn_date) as year, month(txn_date) as month,
      sum(case when cat = 'LOAN cat' then amount end) as loan_cat,
      sum(case when cat = 'MISC cat' then amount end) as misc_cat,
      sum(case when cat = 'TRANSFER cat' then amount end) as transfer_cat,
      sum(case when cat = 'FEE cat' then amount end) as fee_cat,
      sum(case when cat = 'REPAYMENT cat' then amount end) as repayment_cat,
      sum(case when cat = 'RECOVERY cat' then amount end) as recovery_cat,
      sum(case when cat = 'INTEREST cat' then amount end) as interest_cat
    from ledger group by all
"""

TUMBLING_TOTALS_SQL = """
    with b as (
      select *, floor((txn_date - date '1970-01-01') / 31)::bigint * 31 as start_day
      from rs_transactions where txn_date is not null)
    select rs_type, date '1970-01-01' + start_day::int as window_start,
      date '1970-01-01' + (start_day + 31)::int as window_end,
      sum(amount) as sum_amount, sum(capital) as sum_capital,
      sum(interest) as sum_interest, sum(fee) as sum_fee
    from b group by all
"""

DISTINCT_DAYS_SQL = """
    select distinct year(txn_date) as year, month(txn_date) as month,
      day(txn_date) as day, coalesce(-paid_out, paid_in) as amount
    from fc_transactions where txn_date is not null
"""

DAILY_LAST_VALUE_SQL = """
    select account_id, txn_date as date,
      arg_max_null(coalesce(-paid_out, paid_in), (loaded_at, source_file, line_no)) as value
    from fc_transactions where txn_date is not null group by all
"""

SERIES_BOUNDS_SQL = """
    select account_id, min(txn_date) as first_date, max(txn_date) as last_date,
      count(distinct txn_date) as n_days
    from fc_transactions where txn_date is not null group by all
"""

ROW_COUNTS_SQL = """
    select 'FC' as provider, source_file, count(*) as n_rows,
      (select count(*) from (select distinct * from fc_transactions d
        where d.source_file = f.source_file)) as n_distinct
    from fc_transactions f group by source_file
    union all
    select 'RS', source_file, count(*),
      (select count(*) from (select distinct * from rs_transactions d
        where d.source_file = f.source_file))
    from rs_transactions f group by source_file
"""

SIGNED_AMOUNT_SQL = """
    select source_file, line_no, coalesce(-paid_out, paid_in) as amount
    from fc_transactions
"""

DESCRIPTION_SEARCH_SQL = f"""
    select * from fc_transactions
    where regexp_matches(description, '{SEARCH_PATTERN}')
"""

LOAN_PART_FIELDS_SQL = """
    select source_file, line_no, description,
      case when m then regexp_extract(description, p, 1) end as loan_part_id,
      case when m then regexp_extract(description, p, 2) end as principal,
      case when m then regexp_extract(description, p, 3) end as interest,
      case when m then regexp_extract(description, p, 4) end as delta,
      case when m then regexp_extract(description, p, 5) end as fee
    from (select *, 'Loan Part ID (.+) : Principal (.+), Interest (.+), Delta (.+), Fee (.+)' as p,
            regexp_matches(description, 'Loan Part ID (.+) : Principal (.+), Interest (.+), Delta (.+), Fee (.+)') as m
          from fc_transactions)
"""

STATEMENT_ORDER_SQL = """
    select * from fc_transactions order by txn_date asc nulls first, paid_in desc nulls last
"""

LARGEST_PAYMENTS_SQL = """
    select row_number() over (order by paid_out desc, txn_date asc nulls last,
                                       source_file, line_no)::int as rank, *
    from fc_transactions where paid_out is not null
    order by rank limit 50
"""

EXCEPT_DISTINCT_SQL = f"""
    select account_id, market, rs_type, item, amount, capital, interest, fee
    from rs_transactions where contains(source_file, '{EXCEPT_LEFT_MARK}')
    except
    select account_id, market, rs_type, item, amount, capital, interest, fee
    from rs_transactions where contains(source_file, '{EXCEPT_RIGHT_MARK}')
"""

_FC_FIRST = """(select r.{f} from type_rules r where r.provider = 'FC'
    and regexp_matches(t.description, r.pattern) order by r.priority limit 1)"""
_RS_FIRST = """(select r.{f} from type_rules r where r.provider = 'RS'
    and regexp_matches(t.rs_type, r.pattern) order by r.priority limit 1)"""

ALIGNED_UNION_SQL = f"""
    select 'FC' as provider, account_id, source_file, line_no, txn_date,
      coalesce(-paid_out, paid_in) as amount,
      {_FC_FIRST.format(f='generic_type')} as type,
      {_FC_FIRST.format(f='category')} as cat,
      description, paid_in, paid_out, null::varchar as market,
      null::varchar as rs_type, null::varchar as item,
      null::decimal(15,2) as capital, null::decimal(15,2) as interest,
      null::decimal(15,2) as fee
    from fc_transactions t
    union all
    select 'RS', account_id, source_file, line_no, txn_date, amount,
      {_RS_FIRST.format(f='generic_type')}, {_RS_FIRST.format(f='category')},
      null, null, null, market, rs_type, item, capital, interest, fee
    from rs_transactions t
"""

LEDGER_PARQUET_EXPORT_SQL = f"""
    select account_id, txn_date, rs_type, amount, capital, interest, fee,
      {_RS_FIRST.format(f='generic_type')} as type,
      {_RS_FIRST.format(f='category')} as cat,
      year(txn_date) as year, month(txn_date) as month
    from rs_transactions t
"""

LEDGER_PARTITIONED_APPEND_SQL = """
    select account_id, txn_date, market, item, amount, capital, interest, fee,
      year(txn_date) as year, month(txn_date) as month, rs_type
    from rs_transactions
"""

LEDGER_EXPLORATION_RUN_SQL = """
    select year, month, bank_transfer,
      sum(bank_transfer) over w as cum_bt, interest,
      sum(interest) over w as cum_interest, lender_fee,
      sum(lender_fee) over w as cum_fee
    from (select year(txn_date) as year, month(txn_date) as month,
            sum(case when rs_type = 'Bank transfer' then amount end) as bank_transfer,
            sum(case when rs_type = 'Interest' then amount end) as interest,
            sum(case when rs_type = 'RateSetter lender fee' then amount end) as lender_fee
          from rs_transactions where txn_date is not null group by all)
    window w as (order by year, month rows between unbounded preceding and current row)
    order by year, month
"""
