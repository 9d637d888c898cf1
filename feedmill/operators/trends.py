"""Words on the rise in post titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters, combining marks and decimal digits of any script.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"
PLACES = 20


def trending_words(stored: DataFrame, places: int = PLACES) -> DataFrame:
    """For each week, the words whose share of post titles grew most since the week before.

    Weeks start on Monday, UTC; a post counts once per word.  Weeks whose preceding week has no
    posts are left out.  Ties share a place and all stay.  Within a week the rise is compared
    as a whole number: shares a / n and b / m differ by (a m - b n) / (n m).
    """
    day = F.to_date("created_utc")
    titles = stored.where("created_utc is not null").select(F.date_sub(day, F.weekday(day)).alias("week"), "text")
    weeks = titles.groupBy("week").agg(F.count(F.lit(1)).alias("_all"))
    previous = weeks.select(F.date_add("week", 7).alias("week"), F.col("_all").alias("_all_before"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TITLE_WORD), F.lit(0))))
    counts = titles.select("week", words.alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("posts"))
    # Each count stands for its own week and, as the count before, for the next one.
    both = counts.select("week", "word", "posts", F.lit(0).alias("_before")).union(counts.select(F.date_add("week", 7), "word", F.lit(0), "posts"))
    both = both.groupBy("week", "word").agg(F.sum("posts").alias("posts"), F.sum("_before").alias("_before"))
    rise = F.col("posts").cast("decimal(19,0)") * F.col("_all_before") - F.col("_before").cast("decimal(19,0)") * F.col("_all")
    rising = both.join(weeks, "week").join(previous, "week").withColumn("_rise", rise).where("_rise > 0")
    ranked = rising.withColumn("place", F.rank().over(Window.partitionBy("week").orderBy(F.desc("_rise")))).where(F.col("place") <= places)
    share = (F.col("posts") / F.col("_all")).alias("share")
    return ranked.select("week", "word", F.col("place").cast("bigint").alias("place"), "posts", share, (F.col("_before") / F.col("_all_before")).alias("share_before"))
