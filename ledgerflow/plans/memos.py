"""Word-count jobs over the memo lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import words
from ledgerflow.sources import tables as t


def tokenise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tokenise(t.memo_lines(spark, tables_dir))


def word_count_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_counts(t.memo_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(t.memo_lines(spark, tables_dir), 20)


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.file_word_counts(t.memo_lines(spark, tables_dir))


# SQL statements of the same results, over views named like the tables.
# A line of only spaces gives no tokens; otherwise the right-trimmed line
# is split at every single space.

_TOKENS = """
    select file_name, line_no, unnest(toks) as token,
      unnest(generate_series(1, len(toks)))::int as pos
    from (select file_name, line_no,
            case when length(line) > 0 and length(rtrim(line, ' ')) = 0 then []::varchar[]
                 else string_split(rtrim(line, ' '), ' ') end as toks
          from text_lines)
"""

TOKENISE_SQL = f"select file_name, line_no, pos, token from ({_TOKENS})"

WORD_COUNT_RUN_SQL = f"select token as word, count(*) as count from ({_TOKENS}) group by token"

TOP_WORDS_SQL = f"""
    select row_number() over (order by count(*) desc, token asc)::int as rank,
      token as word, count(*) as count
    from ({_TOKENS}) where token <> '' group by token
    order by rank limit 20
"""

FILE_WORD_COUNTS_SQL = f"""
    select l.file_name, l.n_lines, coalesce(k.n_tokens, 0) as n_tokens,
      coalesce(k.n_distinct, 0) as n_distinct
    from (select file_name, count(*) as n_lines from text_lines group by file_name) l
    left join (select file_name, count(*) as n_tokens,
                 count(distinct case when token <> '' then token end) as n_distinct
               from ({_TOKENS}) group by file_name) k using (file_name)
"""
