"""Readers for the input tables, by name, from a folder of Parquet files.

Only the columns a job needs are selected by the jobs themselves; Parquet column
pruning and filter pushdown then reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ALPHA_GRID = "alpha_grid"
ARTWORK_FILES = "artwork_files"
RGBA_IMAGES = "rgba_images"
STYLE_VARIANTS = "style_variants"

# The root of the landing folder that artwork_files lists; image ids are paths below it.
LANDING_ROOT = "/landing/artwork/"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def alpha_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALPHA_GRID)


def artwork_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARTWORK_FILES)


def rgba_images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RGBA_IMAGES)


def style_variants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STYLE_VARIANTS)
