"""Named jobs that win back what gaps and misspellings in the inputs would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import features as ft
from agroclimate.operators import gaps as gp
from agroclimate.operators import reconcile as rc
from agroclimate.plans.cleaning import recover_yield, silver_climate_frame, silver_yield_frame
from agroclimate.session import scoped_dir
from agroclimate.sources import tables
from agroclimate.sources.sinks import write_table


def fill_climate_gaps_job(silver: DataFrame, shapes: DataFrame, target: str) -> DataFrame:
    """Write the silver climate without gaps to ``{target}/climate`` and its yearly features to ``{target}/features``."""
    spark = silver.sparkSession
    measured = spark.read.parquet(write_table(silver, f"{target}/measured"))
    filled = gp.fill_climate_gaps(measured, gp.department_positions(shapes))
    written = spark.read.parquet(write_table(filled, f"{target}/climate"))
    write_table(ft.gold_features(written), f"{target}/features", partition_by=["scenario"])
    return written


def rescue_yield_rows_job(recovered: DataFrame, silver_yields: DataFrame, gold: DataFrame, target: str) -> DataFrame:
    """Write the training rows, rescued harvests included, to ``{target}/training``; returns the rescued harvests."""
    spark = gold.sparkSession
    gold = spark.read.parquet(write_table(gold, f"{target}/features"))
    rescued = spark.read.parquet(write_table(rc.rescue_yields(recovered, gold), f"{target}/rescued"))
    both = silver_yields.select("nom_dep", "year", "yield").unionByName(rescued.select("nom_dep", "year", "yield"))
    write_table(ft.training_split(both, gold), f"{target}/training")
    return rescued


def fill_climate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silver climate whose missing readings are estimated from the nearest department, so that they don't count as zero."""
    target = scoped_dir(spark, "fill_climate_gaps", root)
    return fill_climate_gaps_job(silver_climate_frame(spark, root), tables.shapes(spark, root), target)


def rescue_yield_rows(spark: SparkSession, root: str) -> DataFrame:
    """Harvests that training would lose only because the climate feed spells their department differently."""
    gold = ft.gold_features(silver_climate_frame(spark, root))
    target = scoped_dir(spark, "rescue_yield_rows", root)
    return rescue_yield_rows_job(recover_yield(spark, root), silver_yield_frame(spark, root), gold, target)
