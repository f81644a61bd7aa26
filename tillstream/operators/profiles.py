"""Per-device activity profiles that can be merged incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import day_text
from tillstream.schemas import POSITION_TYPE, to_struct_ddl

# Store all active days, because a late-arriving entry can merge two streaks. Size is bounded at one element per day.
PROFILE_SCHEMA = {
    "mid": "string",
    "days": "array<date>",
    "first_entry": to_struct_ddl(
        {"ts": "bigint", "position": POSITION_TYPE, "ch": "string"}
    ),
}


def build_profiles(entries: DataFrame) -> DataFrame:
    return entries.groupBy("mid").agg(
        F.sort_array(F.collect_set(F.to_date("dt"))).alias("days"),
        F.min(F.struct("ts", "position", "ch")).alias("first_entry"),
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge stored and newly loaded profiles into one profile per device."""
    return profiles.groupBy("mid").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
        F.min("first_entry").alias("first_entry"),
    )


def _compute_longest_streak(days: Column) -> Column:
    def update_streak(acc: Column, day: Column) -> Column:
        length = F.when(F.datediff(day, acc["day"]) == 1, acc["length"] + 1).otherwise(
            1
        )
        longest = F.greatest(length, acc["longest"])
        return F.struct(
            day.alias("day"), length.alias("length"), longest.alias("longest")
        )

    initial_state = F.lit(None).cast("struct<day:date,length:int,longest:int>")
    return F.aggregate(days, initial_state, update_streak)["longest"]


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "mid",
        day_text(F.array_min("days")).alias("first_dt"),
        day_text(F.array_max("days")).alias("last_dt"),
        F.size("days").alias("active_days"),
        _compute_longest_streak(F.col("days")).alias("longest_streak"),
        F.col("first_entry.ch").alias("first_ch"),
    )
