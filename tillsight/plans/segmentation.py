"""Customer segmentation: from transaction lines to k-means clusters of RFM features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.sql import quoted
from tillsight.operators import rfm
from tillsight.operators.columns import drop_missing
from tillsight.operators.date_formats import DateColumn
from tillsight.operators.duplicates import distinct_rows
from tillsight.operators.outliers import cap_outliers
from tillsight.operators.profile import describe_numeric, table_overview
from tillsight.operators.roles import SEGMENTATION_ROLES, Binding, bind_roles
from tillsight.operators.segments import (
    CLUSTERS,
    ELBOW_CLUSTER_COUNTS,
    Segmentation,
    cluster_profile,
    cluster_scatter,
    cluster_sizes,
    kmeans_segments,
    assign_clusters,
)
from tillsight.sources.csv_output import Tables, run_and_write_analyses, write_report
from tillsight.sources.inputs import Location, open_input
from tillsight.storage import checkpoint, write_whole


def customer_features(
    transactions: DataFrame,
    roles: Binding | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Compute RFM features per customer from any transaction table. The result is cheap to reuse.

    Columns are matched to roles by name unless specified in ``roles``. A total column takes
    precedence over quantity times price. The date column is optional, and its format is inferred
    if ``date_formats`` is omitted.
    """
    binding = bind_roles(transactions, SEGMENTATION_ROLES, roles)
    return _compute_rfm_features(
        transactions,
        binding,
        DateColumn(transactions, binding["date"], date_formats).formats(),
    )


def segment_customers(
    spark: SparkSession,
    source: Location,
    output_dir: str,
    *,
    roles: Binding | None = None,
    date_formats: Sequence[str] | None = None,
    clusters: int = CLUSTERS,
) -> Tables:
    """Cluster customers and write the segments along with their summary tables.

    Each customer with a dated purchase is also assigned a marketing action. The ``date_formats``
    output table counts the dates that could not be parsed.
    """
    input_table = open_input(spark, source)
    binding = bind_roles(input_table.data, SEGMENTATION_ROLES, roles)
    date_column = DateColumn(input_table.data, binding["date"], date_formats)
    customers = _compute_rfm_features(input_table.data, binding, date_column.formats())
    return run_and_write_analyses(
        spark,
        output_dir,
        lambda: _build_segment_tables(customers, clusters),
        lambda: {"rfm_summary": describe_numeric(customers.selectExpr(*rfm.MEASURES))},
        lambda: {
            "overview": table_overview(input_table.data),
            "preview": input_table.preview(),
        },
        lambda: {"marketing_actions": rfm.marketing_actions(customers)},
        lambda: input_table.notes | {"date_formats": date_column.report()},
    )


def robust_segments(
    transactions: DataFrame,
    roles: Binding | None = None,
    date_formats: Sequence[str] | None = None,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Deduplicate rows and cap feature outliers before clustering, so no large account dominates."""
    features = customer_features(distinct_rows(transactions), roles, date_formats)
    customers = drop_missing(features, ["recency"]).drop("average_purchase_value")
    return kmeans_segments(
        cap_outliers(customers, rfm.FEATURES), rfm.FEATURES, clusters
    )


def segment_migration(
    earlier_features: DataFrame,
    later_features: DataFrame,
    customer_column: str,
    output_dir: str,
    clusters: int = CLUSTERS,
) -> DataFrame:
    """Fit segments on one period's ``customer_features`` and assign the next period's customers.

    The model is saved as ``segment_model`` and reloaded to score the later period. Each customer
    with a dated purchase in either period is labelled as new, lapsed, stayed or moved.
    """
    spark = earlier_features.sparkSession
    model_path = f"{output_dir}/segment_model"
    segmentation = Segmentation.fit(
        drop_missing(earlier_features, ["recency"]), rfm.FEATURES, [clusters]
    )
    write_whole(segmentation.model(clusters), model_path)
    earlier_segments = segmentation.segments(clusters).selectExpr(
        quoted(customer_column), "cluster AS cluster_before"
    )
    later_segments = assign_clusters(
        drop_missing(later_features, ["recency"]), spark.read.parquet(model_path)
    )
    movement_expr = """CASE WHEN cluster_before IS NULL THEN 'new' WHEN cluster IS NULL THEN 'lapsed'
        WHEN cluster = cluster_before THEN 'stayed' ELSE 'moved' END"""
    migration_df = earlier_segments.join(
        later_segments, customer_column, "full" if segmentation.clusterings else "inner"
    ).selectExpr(
        quoted(customer_column),
        "cluster_before",
        *rfm.FEATURES,
        "cluster AS cluster_after",
        "distance",
        f"{movement_expr} AS movement",
    )
    return write_report(spark, {"migration": checkpoint(migration_df)}, output_dir)[
        "migration"
    ]


def _compute_rfm_features(
    transactions: DataFrame, binding: Binding, date_formats: Sequence[str]
) -> DataFrame:
    purchases = rfm.valid_purchases(transactions, binding, date_formats)
    if binding["date"] is None:
        return checkpoint(rfm.rfm_undated(purchases, binding["customer"]))
    return rfm.rfm(purchases, binding["customer"])


def _build_segment_tables(customers: DataFrame, clusters: int) -> Tables:
    segmentation = Segmentation.fit(
        customers, rfm.FEATURES, [clusters], ELBOW_CLUSTER_COUNTS
    )
    segments = checkpoint(segmentation.segments(clusters))
    return {
        "customer_segments": segments,
        "elbow_curve": segmentation.elbow_curve(),
        "cluster_sizes": cluster_sizes(segments),
        "cluster_profile": cluster_profile(segments, rfm.MEASURES),
        "recency_vs_monetary": cluster_scatter(segments, "recency", "monetary"),
        "frequency_vs_monetary": cluster_scatter(segments, "frequency", "monetary"),
    }
