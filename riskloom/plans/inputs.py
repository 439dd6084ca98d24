"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.applications import get_labelled_applications
from riskloom.features.matrix import get_applications
from riskloom.operators.blending import SCORE_COL, filter_valid_scores
from riskloom.operators.joins import join_many_to_one
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_TABLES, TARGET
from riskloom.sources.tables import read_sources, read_table


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, union and clean the train and test application tables."""
    return get_applications(read_sources(spark, data_dir, APPLICATION_TABLES))


def read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the training applications that have a non-null target."""
    return get_labelled_applications(read_table(spark, data_dir, "application_train"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and target of every labelled training applicant, without filtering on gender."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df.select(APPLICANT_ID, TARGET).filter(col(TARGET).isNotNull())


def read_labelled_scores(spark: SparkSession, data_dir: str, *groups: str) -> DataFrame:
    """Read the external models' valid holdout scores and `groups` columns, joined to the labels."""
    scores_df = filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores"), APPLICANT_ID
    )
    projected_df = scores_df.select(APPLICANT_ID, *groups, SCORE_COL)
    return join_many_to_one(projected_df, read_labels(spark, data_dir), APPLICANT_ID)
