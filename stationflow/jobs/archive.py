"""Jobs that write and repair the summary archive, and import from or export to a relational database."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationflow import schemas
from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import QUARTER_HOUR
from stationflow.operators.summary import (
    SUMMARY_KEY,
    UNROUNDED,
    merge_summaries,
    repair_derived,
    summarize,
)
from stationflow.sources.archives import Archive, NarrowArchive, with_sequential_ids
from stationflow.sources.database import DatabaseTable, InsertResult
from stationflow.sources.inputs import nullify_non_finite
from stationflow.sources.installation import InstallationArchive
from stationflow.sources.table import Load, Table
from stationflow.sources.warehouse import ArchiveTarget
from stationflow.sources.workspace import materialize


def run_summary(
    readings: DataFrame,
    archive: ArchiveTarget,
    as_of: datetime,
    interval: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Archive each device's ``interval`` ending at ``as_of``, and return all summaries from this scheduled run."""
    summaries = materialize(summarize(readings, interval, as_of), "summaries")
    archive.add(summaries, as_of, as_of)
    return summaries


def backfill(
    readings: DataFrame, archive: ArchiveTarget, interval: timedelta = QUARTER_HOUR
) -> Load | InsertResult:
    """Insert a summary for every device and tick in ``readings`` that is missing from the archive."""
    return archive.add(summarize(readings, interval))


def upsert_summaries(
    readings: DataFrame,
    archive: Archive,
    interval: timedelta = QUARTER_HOUR,
    deduplicate_all: bool = False,
) -> DataFrame:
    """Upsert recomputed summaries into the archive, so that late readings correct stale rows.

    Only the affected month partitions are read and overwritten. ``deduplicate_all`` also scans the keys of all other
    partitions and includes those with duplicates. Returns the full archive with each row's ``outcome`` and
    ``previous_id``.
    """
    summaries = materialize(summarize(readings, interval), "summaries")
    affected = summaries.select("ts")
    if deduplicate_all:
        affected = affected.union(
            archive.read().groupBy(SUMMARY_KEY).count().filter("count > 1").select("ts")
        )
    months = {
        row[0]
        for row in affected.select(archive.period.of_row().cast("string"))
        .distinct()
        .collect()
    }

    def update_existing(existing: DataFrame) -> DataFrame:
        return merge_summaries(existing, summaries).filter(
            col("weatherreport_id").isNotNull()
        )

    previous_rows = archive.overwrite(lambda month: month in months, update_existing)
    archive.append(
        with_sequential_ids(
            summaries.join(previous_rows, SUMMARY_KEY, "left_anti"), archive.last_id()
        )
    )

    merged = merge_summaries(previous_rows, summaries)
    unaffected = archive.read_periods(lambda month: month not in months).withColumn(
        "outcome", lit("kept")
    )
    return merged.union(unaffected.select(*merged.columns)).withColumnRenamed(
        "weatherreport_id", "previous_id"
    )


def repair_archive(source: DataFrame, target: Archive) -> DataFrame:
    """Correct the derived values in ``source``, write the rows to ``target``, and return them with a ``changed`` flag.

    To repair an archive in place, pass its own rows as the source.
    """
    repaired = repair_derived(source)
    target.replace(repaired)
    return repaired


def import_archive(source: InstallationArchive, target: Archive) -> Load:
    """Append an installation's rows that are missing from ``target``, tagged with this import's ``load_no``.

    New rows are found by an anti-join on id alone, since a database may commit ids out of order. Values are widened and
    rounded again, so that a stored 21.37 reads back as 21.37. Nothing is recomputed.
    """
    existing = target.read()
    new_rows = (
        source.read()
        .to(schemas.WEATHER_ARCHIVE)
        .join(existing, "weatherreport_id", "left_anti")
    )
    load_no = (existing.agg(F.max("load_no")).first()[0] or 0) + 1
    rows = round_doubles(nullify_non_finite(new_rows), keep=UNROUNDED)
    rows = rows.withColumns(
        {"load_no": lit(load_no), target.period.name: target.period.of_row()}
    )
    return target.append(rows.hint("rebalance", target.period.name))


def export_summaries(
    summaries: DataFrame, target: Archive | DatabaseTable, rejects_table: Table
) -> None:
    """Insert summaries missing from ``target``. A row with text too long for its column is rejected with an error."""
    NarrowArchive(target, rejects_table).add(summaries)
