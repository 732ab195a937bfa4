"""Scaling, feature selection and dimensionality reduction for the feature matrix.

Models are fitted on labelled rows only and applied to all rows.
"""

import logging

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from muster.functions.missing import nan_to_null_sql
from muster.passengers.recipes import N_COMPONENTS, NON_FEATURE_COLUMNS, matrix_stages
from muster.sources.sinks import write_report, write_table
from muster.sources.tables import FEATURE_MATRIX, ID, LABEL, MATRIX_FEATURES
from muster.stages.imputation import NumericConstantImputer
from muster.stages.isomap import DEFAULT_LANDMARKS, Isomap
from muster.stages.projection import PrincipalComponents, SingularDirections
from muster.stages.recipe import Recipe
from muster.stages.scaling import Standardiser
from muster.stages.selection import BestFeatureSelector
from muster.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_MAX_UNPROJECTED_FRACTION = 0.05


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every feature to z-scores using the population standard deviation."""
    matrix_df = FEATURE_MATRIX.read(spark, data_dir)
    return (
        Standardiser(NON_FEATURE_COLUMNS, population=True)
        .fit(_filter_labelled(matrix_df))
        .transform(matrix_df)
    )


def select_k_best(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Rank features by mutual information with the label and flag the top `k`.

    Writes the matrix with only those features to `selected`.
    """
    matrix_df = FEATURE_MATRIX.read(spark, data_dir)
    selector_model = BestFeatureSelector(LABEL, k, NON_FEATURE_COLUMNS).fit(matrix_df)
    job_dir = resolve_output_dir(spark, "select_k_best", output_dir)
    write_table(selector_model.transform(matrix_df), f"{job_dir}/selected")
    return selector_model.ranking(spark)


def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with -1 and project the rows onto 15 principal components.

    Saves the fitted pipeline to `model`.
    """
    job_dir = resolve_output_dir(spark, "pca_projection", output_dir)
    pca = PrincipalComponents(N_COMPONENTS, NON_FEATURE_COLUMNS)
    return _impute_and_project(FEATURE_MATRIX.read(spark, data_dir), pca, job_dir)


def svd_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with -1 and project the uncentred rows onto 15 singular vectors.

    Saves the fitted pipeline to `model`.
    """
    job_dir = resolve_output_dir(spark, "svd_projection", output_dir)
    svd = SingularDirections(N_COMPONENTS, NON_FEATURE_COLUMNS)
    return _impute_and_project(FEATURE_MATRIX.read(spark, data_dir), svd, job_dir)


def scale_select_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, impute, select the top 20 features and project them onto 15 components."""
    matrix_df = FEATURE_MATRIX.read(spark, data_dir)
    return (
        Recipe(matrix_stages())
        .fit(_filter_labelled(matrix_df))
        .transform(matrix_df)
        .drop(LABEL)
    )


def isomap_embedding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Embed complete rows in 15 dimensions with Isomap, preserving geodesic distances.

    Rows outside the neighbour graph's largest connected component get null coordinates. Writes
    `coordinates` and a report of the fraction of such rows, and logs a warning if it exceeds 5%.
    """
    job_dir = resolve_output_dir(spark, "isomap_embedding", output_dir)
    matrix_df = FEATURE_MATRIX.read(spark, data_dir)
    model = Isomap(N_COMPONENTS, ID, NON_FEATURE_COLUMNS, n_landmarks=n_landmarks).fit(
        _filter_labelled(matrix_df)
    )
    is_complete_sql = " AND ".join(
        f"{nan_to_null_sql(name)} IS NOT NULL" for name in MATRIX_FEATURES
    )
    embedded_df = model.transform(
        matrix_df.withColumn("is_complete", expr(is_complete_sql))
    ).drop(LABEL)
    coordinates_df = write_table(embedded_df, f"{job_dir}/coordinates")
    coverage_df = coordinates_df.where("is_complete").selectExpr(
        "count(*) AS n_complete", "zeroifnull(avg(int(c01 IS NULL))) AS unplaced_share"
    )
    unprojected_fraction = (
        write_report(coverage_df, job_dir, "coverage").first().unplaced_share
    )
    if unprojected_fraction > _MAX_UNPROJECTED_FRACTION:
        log.warning(
            "%.1f%% of the complete rows got no coordinates.",
            100 * unprojected_fraction,
        )
    return coordinates_df


def _filter_labelled(matrix_df: DataFrame) -> DataFrame:
    return matrix_df.where(col(LABEL).isNotNull())


def _impute_and_project(
    matrix_df: DataFrame, reducer: Estimator, job_dir: str
) -> DataFrame:
    model = Recipe([NumericConstantImputer(-1, NON_FEATURE_COLUMNS), reducer]).fit(
        _filter_labelled(matrix_df)
    )
    model.save(f"{job_dir}/model")
    return model.transform(matrix_df).drop(LABEL)
