"""Compact the small files that frequent runs leave in each device's folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from dnsferry.functions.lines import MAX_LINES_PER_FILE
from dnsferry.operators.routing import ROUTE_COLUMNS
from dnsferry.session import observe_metrics
from dnsferry.storage.deliveries import DeliveryStore
from dnsferry.storage.layouts import DELIVERIES
from dnsferry.storage.runs import Run
from dnsferry.storage.workspace import Workspace


def compact(
    store: DeliveryStore, day: date, lines_per_file: int = MAX_LINES_PER_FILE
) -> Run | None:
    """Rewrite each of a day's folders into as few files as possible. Return None if there is nothing to compact.

    The compaction run atomically replaces its source runs, so readers see either the old files or the new
    ones, even if it is interrupted. Runs that finish concurrently are unaffected.

    Line numbers within a folder are derived from per-file line counts, and output files are assigned to tasks
    round-robin. This spreads a large tenant's writes across tasks, with no single-task sort or count.
    """
    store.require_discard()
    previous_runs, run_name = store.series(f"compaction-{day}")
    source_runs = store.live_runs(DELIVERIES, day)
    if not source_runs or source_runs == previous_runs[-1:]:
        return None
    run = Run(run_name, day, {DELIVERIES: source_runs})
    lines = store.lines(source_runs, day).drop("run", "day")

    folder_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("file")
    file_stats = lines.groupBy(*ROUTE_COLUMNS, "file").agg(F.count("*").alias("size"))
    file_stats = file_stats.withColumn(
        "offset", F.sum("size").over(folder_window) - F.col("size")
    )
    file_stats, observation = observe_metrics(file_stats, lines=F.sum("size"))
    # Lines in a gzip file get consecutive ids, so the id modulo the line count is a unique position in the file.
    line_number = F.col("offset") + F.col("scan_id") % F.col("size")

    with Workspace(store.spark) as workspace, store.publishing([run]) as staging:
        # Materialise the run columns: Spark's writer drops the sort order when partition columns are constants.
        file_stats = workspace.save(run.claim(file_stats), "files")
        num_tasks = (
            store.spark.sparkContext.defaultParallelism
            + (observation.get["lines"] or 0) // lines_per_file
        )
        repartitioned_lines = (
            lines.withColumn("scan_id", F.monotonically_increasing_id())
            .join(file_stats, [*ROUTE_COLUMNS, "file"])
            .withColumn("new_file", F.floor(line_number / lines_per_file))
            .repartitionById(
                num_tasks,
                F.pmod(
                    F.hash(*ROUTE_COLUMNS) + F.col("new_file"), F.lit(num_tasks)
                ).cast("int"),
            )
        )
        staging.write_lines(
            repartitioned_lines, lines_per_file, order=["new_file", "offset", "scan_id"]
        )
    return run
