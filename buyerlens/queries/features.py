"""Diagnostics and preprocessing of the stored feature table."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import correlation, diagnostics, preprocessing, sketches
from buyerlens.plans import stages
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_scaler, save_scaler
from buyerlens.sources.scratch import new_scratch_path, new_scratch_paths


def prepare_clustering_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustering matrix of eight transformed, standardised features per customer."""
    output_path, artefacts_path = new_scratch_paths(spark, "matrix", "preprocessing")
    stages.preprocess(
        spark,
        DataFolder(spark, data_dir).customer_profiles(),
        output_path,
        artefacts_path,
    )
    return spark.read.parquet(output_path)


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler; return its parameters and statistics of the scaled training data."""
    profiles_df = DataFolder(spark, data_dir).customer_profiles()
    artefacts_path = new_scratch_path(spark, "preprocessing")
    save_scaler(spark, preprocessing.fit_scaler(profiles_df), artefacts_path)
    summary_df = preprocessing.summarize_scaling(
        profiles_df, load_scaler(spark, artefacts_path)
    )
    return summary_df.drop("scaled_min", "scaled_max")


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check integrity and count customers with zero tenure, repeat orders, postage or returns."""
    return diagnostics.audit_feature_table(
        DataFolder(spark, data_dir).customer_profiles()
    )


def feature_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric feature."""
    return diagnostics.summary_statistics(
        DataFolder(spark, data_dir).customer_profiles()
    )


def feature_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the zero inflation of each candidate feature."""
    return diagnostics.sparsity(DataFolder(spark, data_dir).customer_profiles())


def feature_skewness_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate feature's skewness before and after the log transform."""
    return diagnostics.compare_skewness(DataFolder(spark, data_dir).customer_profiles())


def feature_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers outside the IQR outlier bounds of each transformed candidate feature."""
    return diagnostics.iqr_outliers(DataFolder(spark, data_dir).customer_profiles())


def feature_upper_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each log-transformed volume feature's maximum with its upper percentiles."""
    return diagnostics.upper_tails(DataFolder(spark, data_dir).customer_profiles())


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric features."""
    return correlation.correlation_matrix(
        DataFolder(spark, data_dir).customer_profiles()
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated feature pairs, before and after transformation."""
    return correlation.redundant_pairs(DataFolder(spark, data_dir).customer_profiles())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of every numeric feature in a single pass."""
    return sketches.feature_quantiles(DataFolder(spark, data_dir).customer_profiles())
