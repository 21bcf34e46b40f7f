"""What a new lineup run changes in each saved table compared with the last successful run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.operators.changes import row_changes
from touchline.plans import reports
from touchline.plans.appearances import starters_from_files
from touchline.plans.roster import current_roster
from touchline.plans.runs import LINEUP_JOB, resume_mark
from touchline.sinks import tables
from touchline.sources import landing
from touchline.workspace import Workspace, stored_once


def run_tables(player_info: DataFrame, match_files: DataFrame) -> dict[str, DataFrame]:
    """The four tables that a lineup run over these inputs saves, without saving them."""
    roster = stored_once(current_roster(player_info), "compared_roster")
    starters = starters_from_files(match_files, stored_as="compared_matches")
    counts = stored_once(lineups.appearance_counts(starters), "compared_counts")
    return {
        "players_only": roster,
        "all_starting_players": starters,
        "all_starting_players_agg_2": counts,
        "top10_most_played": stored_once(reports.most_played(roster, counts), "compared_top10"),
    }


def compare_tables(ws: Workspace, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table the rows before and after, and how many were added and removed.

    The added and removed rows themselves are saved in a table named after it, ending in ``_changes``.
    """
    lines = []
    for name, rows in after.items():
        changes = tables.publish(ws, row_changes(before[name], rows), f"{name}_changes")
        sizes = before[name].select(F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
            rows.select(F.lit(0).alias("old"), F.lit(1).alias("new"))
        )
        moved = changes.select(F.lit(0).alias("old"), F.lit(0).alias("new"), "added", "removed")
        total = {"old": "rows_before", "new": "rows_after", "added": "added", "removed": "removed"}
        every = sizes.unionByName(moved, allowMissingColumns=True)
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(as_name) for c, as_name in total.items()]
        lines.append(every.agg(*sums).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, lines)


def run_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare the tables of a run over everything delivered with those of the last succeeded run.

    That run saw the files modified and the records processed by the time it started.  Without
    such a run everything is new.
    """
    ws = Workspace.open(spark, scope="run_changes", source=root)
    started = resume_mark(landing.execution_logs(spark, root), LINEUP_JOB, "exec_started_timestamp").first()["mark"]
    player_info, match_files = landing.player_info(spark, root), landing.match_files(spark, root)

    def seen(column: str):
        return F.lit(False) if started is None else F.col(column) <= F.lit(started)

    before = run_tables(player_info.where(seen("event_processed_utc_time")), match_files.where(seen("modified_at")))
    return compare_tables(ws, before, run_tables(player_info, match_files))
