"""Top-n per window and readable leaderboard text.

Ranking uses ``row_number`` filtered to ``rank <= n``; Spark plans that as a
``WindowGroupLimit`` that keeps only the top n of each window in every map task
before the shuffle, so a window with millions of keys ships at most n rows per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_text


def top_n(counts: DataFrame, order: Sequence[Column], n: int = 5,
          by: str = "window_end", rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``by`` group in ``order``; adds an int ``rank``.

    Ranks are 1, 2, 3, ... without ties; ``order`` must make them deterministic.
    """
    win = Window.partitionBy(by).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(win)).where(F.col(rank) <= n)


def leaderboard_text(ranked: DataFrame, line: Column, by: str = "window_end",
                     rank: str = "rank", title: str = "window end: ") -> DataFrame:
    """One text block per window: a title line with the window end (UTC), then
    one line per rank in ascending order, joined by single newlines.

    ``line`` renders one ranked row. A group holds at most n rows, so the
    per-window list is small.
    """
    lines = (ranked.groupBy(by)
             .agg(F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l"))))
                  .alias("_lines")))
    body = F.array_join(F.transform(F.col("_lines"), lambda x: x["l"]), "\n")
    header = F.concat(F.lit(title), utc_text(by))
    return lines.select(F.col(by), F.concat_ws("\n", header, body).alias("report"))
