"""Merge primitives for silver and gold tables kept up to date incrementally.

Incremental silver keeps, next to each metric's mean, the sum and count of its readings, so a
new delivery for an existing day can be averaged with what came before (the mean over both
deliveries, not the last value). Tables are partitioned by (scenario, year): a change rewrites
only the year partitions it touches, never the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.config import METRIC_COLUMNS
from agroclimate.functions.numbers import is_present
from agroclimate.operators import features as ft
from agroclimate.operators.cleaning import SILVER_COLUMNS, SILVER_KEYS
from agroclimate.session import ensure_checkpoint_dir

METRICS = ("precip", "temp_max", "temp_mean")
DAY_KEYS = ("scenario", "nom_dep", "code_dep", "time")
YEAR_KEYS = ("scenario", "nom_dep", "year")
PARTITIONS = ("scenario", "year")
STATE_COLUMNS = tuple(f"{m}_{s}" for m in METRICS for s in ("sum", "n"))


def usable_readings(bronze: DataFrame) -> DataFrame:
    """Raw rows of a named metric with a real (non-null, non-NaN) value."""
    return bronze.filter(F.col("metric").isin(list(METRIC_COLUMNS)) & is_present(F.col("value")))


def partial_sums(bronze: DataFrame) -> DataFrame:
    """Per silver key: sum and count of each metric's readings (mergeable by addition)."""
    by_column = {c: m for m, c in METRIC_COLUMNS.items()}
    aggs = []
    for c in METRICS:
        picked = F.when(F.col("metric") == by_column[c], F.col("value"))
        aggs += [F.sum(picked).alias(f"{c}_sum"), F.count(picked).alias(f"{c}_n")]
    return usable_readings(bronze).groupBy(*SILVER_KEYS).agg(*aggs)


def finalize(partials: DataFrame) -> DataFrame:
    """Means from sums and counts, precipitation clipped at 0 after averaging; state columns kept."""
    cols = {}
    for c in METRICS:
        mean = F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n"))
        cols[c] = F.when(mean < 0, F.lit(0.0)).otherwise(mean) if c == "precip" else mean
    return partials.select(*SILVER_KEYS, *[cols[c].alias(c) for c in METRICS], *STATE_COLUMNS)


def add_partials(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Key-wise sum of two partial tables (full outer join on the silver key)."""
    b = base.select(*SILVER_KEYS, *[F.col(c).alias(f"_b_{c}") for c in STATE_COLUMNS])
    d = delta.select(*SILVER_KEYS, *[F.col(c).alias(f"_d_{c}") for c in STATE_COLUMNS])
    j = b.join(d, list(SILVER_KEYS), "full")
    out = []
    for c in STATE_COLUMNS:
        zero = F.lit(0) if c.endswith("_n") else F.lit(None).cast("double")
        if c.endswith("_n"):
            out.append((F.coalesce(F.col(f"_b_{c}"), zero) + F.coalesce(F.col(f"_d_{c}"), zero)).alias(c))
        else:
            out.append(
                F.when(F.col(f"_b_{c}").isNull(), F.col(f"_d_{c}"))
                .when(F.col(f"_d_{c}").isNull(), F.col(f"_b_{c}"))
                .otherwise(F.col(f"_b_{c}") + F.col(f"_d_{c}"))
                .alias(c)
            )
    return j.select(*SILVER_KEYS, *out)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of a single file, which change when it is replaced; empty for a folder that may grow."""
    if is_folder(spark, path):
        return ""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return f"-{status.getLen()}-{status.getModificationTime()}"


def _touched_filter(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of ``df`` in the (scenario, year) partitions listed in ``parts`` (pruned scan)."""
    listed = parts.select(*PARTITIONS).distinct().collect()
    scenarios = sorted({r["scenario"] for r in listed})
    years = sorted({r["year"] for r in listed})
    pruned = df.filter(F.col("scenario").isin(scenarios) & F.col("year").isin(years))
    return pruned.join(parts.select(*PARTITIONS).distinct(), list(PARTITIONS), "left_semi")


def read_touched(spark: SparkSession, path: str, parts: DataFrame, schema=None) -> DataFrame | None:
    """Rows of the touched partitions of the table at ``path``; None if there is no table yet.

    ``schema`` lets an empty table (written from an empty batch) be read back.
    """
    if not table_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return _touched_filter(reader.parquet(path), parts)


def clustered_for_write(df: DataFrame) -> DataFrame:
    """Group rows by (scenario, year) so that each partition folder gets few files.

    Adaptive execution splits a scenario-year that exceeds ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    over several tasks, each of which writes its own file.
    """
    return df.hint("rebalance", *map(F.col, PARTITIONS))


def overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace the (scenario, year) partitions that ``df`` has rows of; all others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path)


def replace_rows(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    replace_keys: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Upsert: in the partitions touched by ``replace_keys``, drop rows with those keys, add ``new_rows``.

    The merged partitions are checkpointed to the shared checkpoint folder before they overwrite
    their own source, then only those partitions are replaced (dynamic partition overwrite).
    """
    new_rows = new_rows.select(*columns)
    parts = replace_keys.select(*PARTITIONS).unionByName(new_rows.select(*PARTITIONS)).distinct()
    existing = read_touched(spark, path, parts, new_rows.schema)
    if existing is None:
        # first write: nothing is read back from the target, so no lineage needs cutting
        clustered_for_write(new_rows).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)
        return
    kept = existing.select(*columns).join(replace_keys.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(new_rows)
    ensure_checkpoint_dir(spark)
    overwrite_partitions(clustered_for_write(merged.checkpoint(eager=True)), path)


SILVER_STATE_COLUMNS = SILVER_COLUMNS + STATE_COLUMNS
GOLD_COLUMNS = YEAR_KEYS + ft.GOLD_FEATURES
RUN_COLUMNS = ("scenario", "nom_dep", "year", "first_day", "last_day", "days")


def silver_view(spark: SparkSession, path: str) -> DataFrame:
    """The silver climate columns of an incremental silver table."""
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


def upsert_silver(spark: SparkSession, path: str, finalized: DataFrame) -> None:
    """Replace the silver rows of every key in ``finalized`` (absolute sums and counts)."""
    replace_rows(spark, path, finalized, finalized.select(*SILVER_KEYS), SILVER_KEYS, SILVER_STATE_COLUMNS)


def merge_delivery(spark: SparkSession, path: str, delivery: DataFrame) -> DataFrame:
    """Merge raw climate rows into the incremental silver table; returns the touched department-years.

    Existing sums and counts of the keys in the delivery are added to the delivery's own, so
    the merged table equals cleaning all deliveries together.
    """
    ensure_checkpoint_dir(spark)
    touched = usable_readings(delivery).select(*YEAR_KEYS).distinct().checkpoint(eager=True)
    merged = partial_sums(delivery)
    existing = read_touched(spark, path, touched, finalize(merged).select(*SILVER_STATE_COLUMNS).schema)
    if existing is not None:
        merged = add_partials(existing, merged).checkpoint(eager=True)
    # the means follow from the sums and counts, so only these are shuffled
    overwrite_partitions(finalize(clustered_for_write(merged)).select(*SILVER_STATE_COLUMNS), path)
    return touched


def _shift(keys: DataFrame, years: int) -> DataFrame:
    return keys.select("scenario", "nom_dep", (F.col("year") + years).alias("year"))


def silver_for(spark: SparkSession, silver_path: str, year_keys: DataFrame) -> DataFrame:
    """Silver rows of the listed department-years."""
    rows = _touched_filter(silver_view(spark, silver_path), year_keys)
    return rows.join(year_keys.distinct(), list(YEAR_KEYS), "left_semi")


def refresh_gold(
    spark: SparkSession, silver_path: str, gold_path: str, touched: DataFrame, silver_rows: DataFrame | None = None
) -> None:
    """Recompute gold rows whose inputs changed: the touched years and the years after them.

    A year's winter total reads the previous autumn, so a change in year Y also refreshes Y+1;
    computing Y+1 needs Y's rows, which are read along. ``silver_rows`` may hand over rows that
    are already complete for those years (the first load of an empty table).
    """
    affected = touched.unionByName(_shift(touched, 1)).distinct()
    if silver_rows is None:
        needed = affected.unionByName(_shift(affected, -1)).distinct()
        silver_rows = silver_for(spark, silver_path, needed)
    gold = ft.gold_features(silver_rows).join(affected, list(YEAR_KEYS), "left_semi")
    replace_rows(spark, gold_path, gold, affected, YEAR_KEYS, GOLD_COLUMNS)


def refresh_runs(
    spark: SparkSession, silver_path: str, runs_path: str, touched: DataFrame, silver_rows: DataFrame | None = None
) -> None:
    """Recompute the dry-spell pieces of the touched department-years (runs never cross a year)."""
    rows = silver_rows if silver_rows is not None else silver_for(spark, silver_path, touched)
    # a row without dates marks each year as looked at, so that one whose last spell ended is replaced too
    runs = ft.dry_spell_runs(rows).unionByName(touched.select(*YEAR_KEYS).distinct(), allowMissingColumns=True)
    replace_rows(spark, runs_path, runs, touched, YEAR_KEYS, RUN_COLUMNS)
