"""Progress of users through an ordered list of pages.

Folding clicks in arrival order looks sequential, but what a run of clicks does
depends only on the stage it starts from.  Clicks are therefore cut into blocks
of arrival ids; each block is folded once from every stage, and the blocks of a
user's window are then chained.  No task holds more than one block of a busy
user's clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.times import window_start

# Arrival ids per block, which bounds the clicks gathered in one list.
BLOCK_IDS = 100_000


def _progress(passes: Column, stage: Column) -> Column:
    return F.struct(passes.cast("bigint").alias("passes"), stage.cast("int").alias("stage"))


def funnel_progress(clicks: DataFrame, pages: tuple[str, ...], window_ms: int,
                    user: str = "user", url: str = "url", order: str = "line_id",
                    time: str = "ts_ms") -> DataFrame:
    """Complete passes through ``pages`` and the stage reached, per user and window.

    A click on the next page of the list raises the stage; the last page
    completes a pass and starts over; other clicks change nothing.  ``pages``
    are distinct.  Rows with equal ``order`` are copies of one click.  Returns
    ``user, w_start, passes, stage`` for every user and window with a click.
    """
    if not pages or len(set(pages)) < len(pages):
        raise ValueError("pages must be distinct, and at least one")
    last = len(pages) - 1
    placed = clicks.select(F.col(user).alias("user"), window_start(time, window_ms).alias("w_start"),
                           F.col(order).alias("at"), F.col(url).alias("url"))

    def step(now: Column, click: Column) -> Column:
        # With a single page each copy is a pass; otherwise a copy finds the stage moved on.
        done = click["copies"] if last == 0 else F.lit(1)
        return F.when(click["page"] != now["stage"], now).when(
            click["page"] == last, _progress(now["passes"] + done, F.lit(0))
        ).otherwise(_progress(now["passes"], now["stage"] + 1))

    page = F.array_position(F.array(*map(F.lit, pages)), F.col("url")) - 1
    wanted = (
        placed.filter(F.col("url").isin(*pages))
        .groupBy("user", "w_start", "at", page.cast("int").alias("page"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    block = F.floor(F.col("at") / BLOCK_IDS).alias("block")
    moves = F.array(*(F.aggregate("steps", _progress(F.lit(0), F.lit(stage)), step)
                      for stage in range(len(pages))))
    blocks = (
        wanted.groupBy("user", "w_start", block)
        .agg(F.sort_array(F.collect_list(F.struct("at", "page", "copies"))).alias("steps"))
        .select("user", "w_start", F.struct("block", moves.alias("moves")).alias("part"))
    )
    # Users without any click on the list have no blocks; lists leave nulls out.
    everyone = placed.select("user", "w_start").distinct().withColumn(
        "part", F.lit(None).cast(blocks.schema["part"].dataType))

    def chain(now: Column, part: Column) -> Column:
        move = F.get(part["moves"], now["stage"])
        return _progress(now["passes"] + move["passes"], move["stage"])

    return (
        blocks.unionByName(everyone).groupBy("user", "w_start")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select("user", "w_start", F.aggregate("parts", _progress(F.lit(0), F.lit(0)), chain).alias("end"))
        .select("user", "w_start", "end.passes", "end.stage")
    )
