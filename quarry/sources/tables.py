"""Typed readers for the raw input tables.

Every table is read with an explicit schema, so no job depends on inference and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the delivered tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "purchase_log": "cust_id BIGINT, order_date INT, qty BIGINT, amt DOUBLE, loaded_at TIMESTAMP_NTZ",
    "purchase_text": "file_name STRING, line_no BIGINT, line STRING",
    "applicants": (
        "custid BIGINT, rec_no BIGINT, status INT, "
        "n_cards BIGINT, n_loans BIGINT, n_loans_closed BIGINT, n_queries_1m BIGINT, n_queries_6m BIGINT, "
        "max_overdue_days BIGINT, is_local BIGINT, tenure_months BIGINT, n_dependents BIGINT, const_flag BIGINT, "
        "n_addr_changes BIGINT, "
        "income_monthly DOUBLE, debt_ratio DOUBLE, util_rate DOUBLE, avg_trans_amt_3m DOUBLE, "
        "avg_trans_amt_6m DOUBLE, max_trans_amt_12m DOUBLE, trans_count_rate_3m DOUBLE, latest_loan_amt DOUBLE, "
        "loan_amt_total DOUBLE, repay_ratio DOUBLE, night_trans_share DOUBLE, online_share DOUBLE, "
        "card_age_years DOUBLE, credit_limit_total DOUBLE, credit_limit_used DOUBLE, avg_balance_1m DOUBLE, "
        "avg_balance_6m DOUBLE, first_loan_gap_days DOUBLE, hist_fail_rate DOUBLE, sparse_score DOUBLE, "
        "rate_jump DOUBLE, apply_hour_mean DOUBLE, score_ext DOUBLE, consfin_product_count DOUBLE, "
        "city STRING, employer_type STRING, education STRING, reg_channel STRING, phone_os STRING, "
        "first_trans_date STRING, latest_query_date STRING"
    ),
    "quotes": (
        "ticker STRING, trade_date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
    ),
    "index_levels": "trade_date TIMESTAMP_NTZ, level DOUBLE",
    "tips": (
        "bill_id BIGINT, total_bill DOUBLE, tip DOUBLE, smoker STRING, day STRING, time STRING, size INT"
    ),
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "macro_quarterly": (
        "year INT, quarter INT, realgdp DOUBLE, infl DOUBLE, unemp DOUBLE, cpi DOUBLE, m1 DOUBLE, tbilrate DOUBLE"
    ),
    "issue_payloads": "resp_id BIGINT, repo STRING, page INT, fetched_at TIMESTAMP_NTZ, payload STRING",
    "bank_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "indicator_feeds": "feed_id BIGINT, agency STRING, fetched_at TIMESTAMP_NTZ, xml STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
