"""Test that every query expressible in SQL returns the same rows as its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillsight.queries import (
    cleaning,
    cleaning_sql,
    customers,
    customers_sql,
    files,
    files_sql,
    profiling,
    profiling_sql,
    sales,
    sales_sql,
    sentiment,
    sentiment_sql,
    streams,
    text,
    text_sql,
)

REFERENCE_SQL = {
    profiling.bind_column_roles: profiling_sql.COLUMN_ROLES,
    profiling.detect_date_format: profiling_sql.DATE_FORMATS,
    profiling.table_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.preview_rows: profiling_sql.PREVIEW_ROWS,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.column_modes: profiling_sql.COLUMN_MODES,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.quality_report: profiling_sql.QUALITY_REPORT,
    profiling.duplicate_count: profiling_sql.DUPLICATE_COUNT,
    sales.explore_sales: sales_sql.SHOP_SUMMARY,
    sales.explore_sales_export: sales_sql.EXPORT_SUMMARY,
    sales.select_roles: sales_sql.LINES_BY_ROLE,
    sales.age_histogram: sales_sql.AGE_HISTOGRAM,
    sales.age_density_curve: sales_sql.AGE_DENSITY_CURVE,
    sales.gender_breakdown: sales_sql.GENDER_BREAKDOWN,
    sales.monthly_sales: sales_sql.MONTHLY_SALES,
    sales.quarterly_sales: sales_sql.QUARTERLY_SALES,
    sales.seasonal_sales_peaks: sales_sql.SEASONAL_SALES_PEAKS,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.top_products_per_category: sales_sql.TOP_PRODUCTS_PER_CATEGORY,
    sales.category_revenue: sales_sql.CATEGORY_REVENUE,
    sales.monthly_category_pivot: sales_sql.MONTHLY_CATEGORY_GRID,
    sales.revenue_by_age_and_gender: sales_sql.REVENUE_BY_AGE_AND_GENDER,
    sales.monthly_sales_after_cleaning: sales_sql.MONTHLY_SALES_AFTER_CLEANING,
    customers.valid_purchases: customers_sql.VALID_PURCHASES,
    customers.customer_rfm: customers_sql.CUSTOMER_RFM,
    customers.customer_rfm_undated: customers_sql.CUSTOMER_RFM_UNDATED,
    customers.rfm_summary: customers_sql.RFM_SUMMARY,
    customers.standardize_rfm: customers_sql.STANDARDIZED_RFM,
    customers.marketing_actions: customers_sql.MARKETING_ACTIONS,
    cleaning.clean_table: cleaning_sql.CLEANED_MEMBERS,
    cleaning.clean_csv_export: cleaning_sql.CLEANED_EXPORT,
    cleaning.drop_duplicate_rows: cleaning_sql.DEDUPLICATED_MEMBERS,
    cleaning.promote_dates: cleaning_sql.CONVERTED_DATES,
    cleaning.promote_numbers: cleaning_sql.CONVERTED_NUMBERS,
    cleaning.tidy_text_columns: cleaning_sql.TRIMMED_TEXT,
    cleaning.standardize_gender: cleaning_sql.STANDARDIZED_GENDERS,
    cleaning.fill_dates: cleaning_sql.FILLED_DATES,
    cleaning.impute_median: cleaning_sql.MEDIAN_FILLED,
    cleaning.impute_mode: cleaning_sql.MODE_FILLED,
    cleaning.cap_outliers: cleaning_sql.CAPPED_NUMBERS,
    cleaning.imputation_notes: cleaning_sql.IMPUTATION_NOTES,
    cleaning.outlier_notes: cleaning_sql.OUTLIER_NOTES,
    cleaning.cleaned_quality_report: cleaning_sql.CLEANED_QUALITY_REPORT,
    cleaning.cleaning_summary: cleaning_sql.CLEANING_SUMMARY,
    files.read_csv_lenient: files_sql.TYPED_EXPORT,
    files.infer_csv_schema: files_sql.INFERRED_SCHEMA,
    files.validate_csv_records: files_sql.RECORD_PROBLEMS,
    files.write_csv_round_trip: files_sql.POSTS_AFTER_ROUND_TRIP,
    text.parse_labelled_lines: text_sql.PARSED_REVIEWS,
    text.first_labelled_records: text_sql.FIRST_REVIEWS,
    text.load_labelled_posts: text_sql.LABELLED_POSTS,
    text.label_distribution: text_sql.LABEL_DISTRIBUTION,
    text.normalize_text: text_sql.NORMALIZED_POSTS,
    text.filter_tokens: text_sql.POST_TOKENS,
    text.lemmatize_tokens: text_sql.POST_LEMMAS,
    text.clean_documents: text_sql.CLEANED_REVIEWS,
    text.label_top_words: text_sql.TOP_WORDS,
    sentiment.tfidf_vocabulary: sentiment_sql.TFIDF_VOCABULARY,
    sentiment.tfidf_weights: sentiment_sql.TFIDF_WEIGHTS,
    sentiment.naive_bayes_predictions: sentiment_sql.NAIVE_BAYES_PREDICTIONS,
    sentiment.confusion_matrix: sentiment_sql.CONFUSION_MATRIX,
    sentiment.classification_report: sentiment_sql.CLASSIFICATION_REPORT,
    sentiment.product_revenue_and_sentiment: sentiment_sql.PRODUCT_REVENUE_AND_SENTIMENT,
    sentiment.unhappy_customer_value: sentiment_sql.UNHAPPY_CUSTOMER_VALUE,
    streams.upsert_customer_rfm: customers_sql.CUSTOMER_TOTALS,
    streams.stream_customer_rfm: customers_sql.CUSTOMER_RFM,
    streams.stream_monthly_category_revenue: sales_sql.MONTHLY_CATEGORY_REVENUE,
    streams.stream_daily_sentiment: sentiment_sql.DAILY_SENTIMENT,
    streams.stream_drop_duplicates: cleaning_sql.DISTINCT_RECEIPTS,
    streams.stream_negative_feedback_alerts: sentiment_sql.NEGATIVE_FEEDBACK_ALERTS,
}

ASSUME_PROMOTED_COLUMNS = (cleaning.outlier_notes, cleaning.cleaned_quality_report)


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, tables):
    """Run all comparisons for one dataset in a thread pool, since each mostly waits on queries."""

    def compare(query) -> None:
        assert_matches_sql(query(spark, tables), REFERENCE_SQL[query], tables)

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in REFERENCE_SQL}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, tables, empty_tables, query):
    if tables == empty_tables and query in ASSUME_PROMOTED_COLUMNS:
        pytest.skip(
            "the SQL assumes promoted columns; test_cleaning covers the empty table"
        )
    comparisons[query].result()
