"""Jobs over both providers' ledgers that look back in time: closes, tax
returns, yields, merged exports and exposure to borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.rules import FC, RS, load_rules
from ledgerflow.operators import accounts, exports, mentions, valuations, versions
from ledgerflow.session import work_path
from ledgerflow.sources import tables as t


def _sources(spark: SparkSession, tables_dir: str) -> tuple:
    rules = t.type_rules(spark, tables_dir)
    return (t.fc_statements(spark, tables_dir), t.rs_statements(spark, tables_dir),
            load_rules(rules, FC), load_rules(rules, RS))


def tax_return_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's yearly tax figures, as filed and as known now, to find
    returns that need correcting."""
    return versions.tax_returns(versions.line_versions(*_sources(spark, tables_dir)))


def report_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report changes of every monthly close, so that any report
    can be shown as it was published; returns the history."""
    lines = versions.line_versions(*_sources(spark, tables_dir))
    return versions.publish_reports(spark, lines, work_path(spark, "report-history"))


def account_monthly_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly yield of each account, on its opening value as known then and
    as corrected since."""
    return valuations.monthly_yields(accounts.unified_ledger(*_sources(spark, tables_dir)),
                                     t.series_snapshots(spark, tables_dir))


def rs_export_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One RS ledger from exports whose date ranges overlap."""
    columns = ("source_file", "line_no", *[c for c in t.RS_COLUMNS if c not in ("source_file", "line_no")])
    return exports.merged_exports(t.rs_statements(spark, tables_dir).select(*columns))


def borrower_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each account's lending offers went to each borrower."""
    return mentions.borrower_exposure(t.fc_statements(spark, tables_dir))


_LINES = """
    select 'FC' as provider, account_id, split_part(source_file, '_', 2) as line_group, line_no, source_file,
      txn_date, loaded_at, coalesce(-paid_out, paid_in) as amount,
      (select r.category from type_rules r where r.provider = 'FC'
        and regexp_matches(t.description, r.pattern) order by r.priority limit 1) as cat
    from fc_transactions t
    union all
    select 'RS', account_id, source_file, line_no, source_file, txn_date, loaded_at, amount,
      (select r.category from type_rules r where r.provider = 'RS'
        and regexp_matches(t.rs_type, r.pattern) order by r.priority limit 1)
    from rs_transactions t
"""

TAX_RETURN_SQL = f"""
    with lines as materialized ({_LINES}),
    years as (select distinct year(txn_date - interval 3 months) as tax_year from lines where txn_date is not null),
    moments as (
      select tax_year, false as filed, timestamp '9999-01-01' as until from years
      union all select tax_year, true, make_date(tax_year + 2, 2, 1)::timestamp from years),
    known as (
      select * from moments join lines on loaded_at < until
      qualify row_number() over (partition by tax_year, filed, provider, account_id, line_group, line_no
                                 order by loaded_at desc, source_file desc) = 1),
    figures as (
      select account_id, tax_year,
        coalesce(sum(amount) filter (where not filed and cat = 'INTEREST cat'), 0) as interest,
        coalesce(sum(amount) filter (where not filed and cat = 'FEE cat'), 0) as fees,
        coalesce(sum(amount) filter (where not filed and cat = 'RECOVERY cat'), 0) as recoveries,
        coalesce(sum(amount) filter (where filed and cat = 'INTEREST cat'), 0) as filed_interest,
        coalesce(sum(amount) filter (where filed and cat = 'FEE cat'), 0) as filed_fees,
        coalesce(sum(amount) filter (where filed and cat = 'RECOVERY cat'), 0) as filed_recoveries
      from known
      where txn_date between make_date(tax_year, 4, 1) and make_date(tax_year + 1, 3, 31) group by all)
    select *, (interest, fees, recoveries) <> (filed_interest, filed_fees, filed_recoveries) as needs_correction
    from figures
"""

REPORT_HISTORY_SQL = f"""
    with lines as materialized ({_LINES}),
    closes as (select distinct last_day(loaded_at::date) as published_on from lines),
    known as (
      select * from closes join lines on last_day(loaded_at::date) <= published_on
      qualify row_number() over (partition by published_on, provider, account_id, line_group, line_no
                                 order by loaded_at desc, source_file desc) = 1),
    reports as (
      select provider, year(txn_date) as year, month(txn_date) as month, published_on,
        sum(amount) filter (where cat = 'TRANSFER cat') as transfer_cat,
        sum(amount) filter (where cat = 'INTEREST cat') as interest_cat,
        sum(amount) filter (where cat = 'FEE cat') as fee_cat,
        sum(amount) filter (where cat = 'RECOVERY cat') as recovery_cat
      from known where txn_date is not null group by all),
    started as (select provider, year, month, min(published_on) as since from reports group by all),
    filled as (
      select s.provider, s.year, s.month, r.transfer_cat, r.interest_cat, r.fee_cat, r.recovery_cat, c.published_on,
        c.published_on = s.since as is_new
      from started s join closes c on c.published_on >= s.since
      left join reports r on r.provider = s.provider and r.year = s.year and r.month = s.month
        and r.published_on = c.published_on)
    select * exclude (is_new) from filled
    qualify is_new or row(transfer_cat, interest_cat, fee_cat, recovery_cat) is distinct from
      lag(row(transfer_cat, interest_cat, fee_cat, recovery_cat)) over (
        partition by provider, year, month order by published_on)
"""

ACCOUNT_MONTHLY_YIELD_SQL = f"""
    with months as (
      select account_id, date_trunc('month', txn_date)::date as month,
        coalesce(sum(amount) filter (where cat in ('INTEREST cat', 'FEE cat')), 0) as net_return
      from ({_LINES}) where txn_date is not null group by all),
    valued as (
      select m.*,
        (select s.value from series_snapshots s
          where s.series_id = m.account_id and s.obs_date < m.month and s.extract_date < m.month
          order by s.obs_date desc, s.extract_date desc limit 1) as value_then,
        (select s.value from series_snapshots s where s.series_id = m.account_id and s.obs_date < m.month
          order by s.obs_date desc, s.extract_date desc limit 1) as value_now
      from months m)
    select *, case when value_then <> 0 then net_return::double / value_then::double end as yield_then,
      case when value_now <> 0 then net_return::double / value_now::double end as yield_now
    from valued
"""

RS_EXPORT_MERGE_SQL = """
    with exports as (
      select distinct account_id, source_file, loaded_at,
        try_cast(regexp_extract(source_file, '_([0-9-]{10})_([0-9-]{10})[.]csv$', 1) as date) as since,
        try_cast(regexp_extract(source_file, '_([0-9-]{10})_([0-9-]{10})[.]csv$', 2) as date) as until
      from rs_transactions)
    select distinct on (source_file, line_no) source_file, line_no, account_id, txn_date, market, rs_type, item,
      amount, capital, interest, fee, loaded_at
    from rs_transactions t
    where not exists (
      select 1 from exports e where e.account_id = t.account_id and t.txn_date between e.since and e.until
        and (e.loaded_at > t.loaded_at or e.loaded_at = t.loaded_at and e.source_file > t.source_file))
"""

BORROWER_EXPOSURE_SQL = """
    with lines as (
      select account_id, description, paid_out, regexp_extract(description, 'Loan offer on (.+) - (.+)', 1) as offered_to
      from fc_transactions),
    names as (select distinct offered_to as name from lines where offered_to <> ''),
    named as (
      select description, name from (select distinct description from lines) d join names on contains(description, name)
      qualify row_number() over (partition by description order by length(name) desc, name) = 1),
    exposure as (
      select account_id, name as borrower, count(*) as n_lines,
        coalesce(sum(paid_out) filter (where offered_to <> ''), 0) as offered
      from lines join named using (description) group by all)
    select *, case when sum(offered) over (partition by account_id) <> 0
      then offered::double / (sum(offered) over (partition by account_id))::double end as share
    from exposure
"""
