"""Customer RFM (recency, frequency, monetary) analysis and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import ISO_TIME
from tillsight.operators import rfm, segments
from tillsight.operators.profile import describe_numeric
from tillsight.operators.roles import SEGMENTATION_ROLES, bind_roles
from tillsight.plans import segmentation
from tillsight.sources.tables import read_table
from tillsight.storage import new_temp_path

# Invoice lines arrive in quarterly batches.
_IS_FIRST_YEAR = "batch_no <= 4"


def invoice_purchases(invoice_lines: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame of invoice lines to valid purchases."""
    return rfm.valid_purchases(
        invoice_lines, bind_roles(invoice_lines, SEGMENTATION_ROLES), [ISO_TIME]
    )


def valid_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invoice lines that are purchases by known customers, with timestamp and amount."""
    return invoice_purchases(read_table(spark, sf_dir, "invoice_lines")).selectExpr(
        "invoice_no", "stock_code", "customer_id", "purchased_at", "total_amount"
    )


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RFM features and average purchase value for each online customer."""
    invoice_lines = read_table(spark, sf_dir, "invoice_lines")
    return segmentation.customer_features(invoice_lines, date_formats=[ISO_TIME])


def customer_rfm_undated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute frequency and spend per cardholder from undated till receipts with string totals."""
    return segmentation.customer_features(read_table(spark, sf_dir, "till_receipts"))


def rfm_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for the RFM features and average purchase value."""
    summary = describe_numeric(customer_rfm(spark, sf_dir).selectExpr(*rfm.MEASURES))
    return summary.withColumnRenamed("column_name", "feature")


def standardize_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's RFM features as z-scores."""
    scaled_df = segments.standardize(customer_rfm(spark, sf_dir), rfm.FEATURES)
    return scaled_df.drop(*rfm.MEASURES)


def marketing_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer a marketing action: reward, win back, upsell, onboard or none."""
    return rfm.marketing_actions(customer_rfm(spark, sf_dir)).drop(
        "average_purchase_value"
    )


def elbow_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute k-means inertia for k = 1 to 10, to help choose the number of segments."""
    return segments.elbow_curve(customer_rfm(spark, sf_dir), rfm.FEATURES)


def cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, mean RFM features and mean purchase value of each of the four segments."""
    return segments.cluster_profile(
        _segment_online_customers(spark, sf_dir), rfm.MEASURES
    )


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cardholders in each of the four segments derived from till receipts."""
    customers = customer_rfm_undated(spark, sf_dir)
    return segments.cluster_sizes(segments.kmeans_segments(customers, rfm.FEATURES))


def cluster_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recency vs. spend scatter plot data by segment, binned to limit the point count."""
    return segments.cluster_scatter(
        _segment_online_customers(spark, sf_dir), "recency", "monetary"
    )


def frequency_spend_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequency vs. spend scatter plot data by segment, binned to limit the point count."""
    return segments.cluster_scatter(
        _segment_online_customers(spark, sf_dir), "frequency", "monetary"
    )


def segment_customers(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all segmentation tables for online customers and return the cluster assignments."""
    tables = segmentation.segment_customers(
        spark,
        read_table(spark, sf_dir, "invoice_lines"),
        output_dir or new_temp_path(spark, "segments"),
        date_formats=[ISO_TIME],
    )
    return tables["customer_segments"]


def segment_customers_undated(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all segmentation tables for cardholders and return the cluster assignments."""
    tables = segmentation.segment_customers(
        spark,
        read_table(spark, sf_dir, "till_receipts"),
        output_dir or new_temp_path(spark, "segments"),
    )
    return tables["customer_segments"]


def segment_customers_after_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment online customers after deduplication and outlier capping, so no reseller dominates."""
    invoice_lines = read_table(spark, sf_dir, "invoice_lines")
    return segmentation.robust_segments(invoice_lines, date_formats=[ISO_TIME])


def plan_customer_campaigns(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segmentation tables for legacy billing customers, inferring the date format, and
    return each customer's cluster and marketing action."""
    tables = segmentation.segment_customers(
        spark,
        read_table(spark, sf_dir, "legacy_invoices"),
        output_dir or new_temp_path(spark, "segments"),
    )
    actions = tables["marketing_actions"].select("customer_id", "action")
    customer_segments = tables["customer_segments"].drop("average_purchase_value")
    return customer_segments.join(actions, "customer_id", "left")


def segment_migration(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each customer as new, lapsed, stayed or moved relative to the first year's segments."""
    invoice_lines = read_table(spark, sf_dir, "invoice_lines")
    earlier_features, later_features = (
        segmentation.customer_features(
            invoice_lines.filter(period_filter), date_formats=[ISO_TIME]
        )
        for period_filter in (_IS_FIRST_YEAR, f"NOT ({_IS_FIRST_YEAR})")
    )
    output_path = output_dir or new_temp_path(spark, "migration")
    return segmentation.segment_migration(
        earlier_features, later_features, "customer_id", output_path
    )


def _segment_online_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segments.kmeans_segments(customer_rfm(spark, sf_dir), rfm.FEATURES)
