"""Baby-name popularity: summaries, rankings, gender balance, winners and streaks.

Rows are used as landed: repeated rows count again and names compare exactly.
Every ranking states a total order; top-k per group runs as a window rank
filter, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import strip
from riverbed.operators.keys import top_k_per_group
from riverbed.sources.tables import read_table


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "names_by_year")


def names_summary(names: DataFrame, first: int = 2020, last: int = 2024) -> DataFrame:
    """Distinct years overall; first and last year, distinct names and births within a range."""
    inside = F.col("year").between(first, last)
    return names.agg(
        F.countDistinct("year").alias("year_count"),
        F.min(F.when(inside, F.col("year"))).alias("first_year"),
        F.max(F.when(inside, F.col("year"))).alias("last_year"),
        F.countDistinct(F.when(inside, F.col("name"))).alias("distinct_names"),
        F.sum(F.when(inside, F.col("occurences"))).cast("bigint").alias("total_births"),
    )


def enduring_names(names: DataFrame, min_years: int = 140, k: int = 10) -> DataFrame:
    """The k most frequent names among those seen in more than ``min_years`` distinct years."""
    per_name = names.groupBy("name").agg(
        F.countDistinct("year").alias("_years"), F.sum("occurences").cast("bigint").alias("baby_num")
    )
    return per_name.where(F.col("_years") > min_years).select("name", "baby_num").orderBy(
        F.desc("baby_num"), F.asc("name")
    ).limit(k)


def ranked_names_by_sex(names: DataFrame, k: int = 10) -> DataFrame:
    """All-time top k names per sex; equal totals share a rank."""
    totals = names.groupBy("sex", "name").agg(F.sum("occurences").cast("bigint").alias("total_births"))
    top = top_k_per_group(totals, ["sex"], [F.desc("total_births"), F.asc("name")], k, rank_col="_pos")
    rank = F.rank().over(Window.partitionBy("sex").orderBy(F.desc("total_births")))
    return top.select("sex", "name", "total_births", rank.cast("int").alias("rank"))


def gender_balance(names: DataFrame, k: int = 15, include_even: bool = False) -> DataFrame:
    """The k names whose female and male shares are closest.

    Shares are ``100.0 * sex sum / total``. Single-sex names drop out through
    null arithmetic; exactly even names are excluded unless ``include_even``.
    """
    per_name = names.groupBy("name").agg(
        F.sum("occurences").alias("_total"),
        F.sum(F.when(F.col("sex") == "F", F.col("occurences"))).alias("_f"),
        F.sum(F.when(F.col("sex") == "M", F.col("occurences"))).alias("_m"),
    )
    shares = per_name.select(
        "name",
        (F.lit(100.0) * F.col("_f") / F.col("_total")).alias("girl_name_perc"),
        (F.lit(100.0) * F.col("_m") / F.col("_total")).alias("boy_name_perc"),
    ).withColumn("_gap", F.abs(F.col("girl_name_perc") - F.col("boy_name_perc")))
    kept = shares.where(F.col("_gap").isNotNull() & ((F.col("_gap") != 0) | F.lit(include_even)))
    return kept.orderBy(F.asc("_gap"), F.asc("name")).limit(k).select("name", "girl_name_perc", "boy_name_perc")


def births_by_year(names: DataFrame, k: int = 10) -> DataFrame:
    """Total, female and male births for the k years with most births."""
    per_year = names.groupBy("year").agg(
        F.sum("occurences").cast("bigint").alias("total_births"),
        F.sum(F.when(F.col("sex") == "F", F.col("occurences"))).cast("bigint").alias("total_girl_births"),
        F.sum(F.when(F.col("sex") == "M", F.col("occurences"))).cast("bigint").alias("total_boy_births"),
    )
    return per_year.orderBy(F.desc("total_births"), F.asc("year")).limit(k)


def top_name_pivot(names: DataFrame) -> DataFrame:
    """One row per year with its top girl and boy name; a tie goes to the greatest name.

    ``max(struct(occurences, name))`` finds both the top count and the
    greatest tied name in one partial aggregation per (year, sex).
    """
    best = names.groupBy("year", "sex").agg(F.max(F.struct("occurences", "name")).alias("_best"))
    return best.groupBy("year").agg(
        F.max(F.when(F.col("sex") == "F", F.col("_best.name"))).alias("most_popular_girl_name"),
        F.max(F.when(F.col("sex") == "M", F.col("_best.name"))).alias("most_popular_boy_name"),
    )


def winner_rows(names: DataFrame) -> DataFrame:
    """Rows with the largest count of their (year, sex); ties and repeats all win."""
    top = names.groupBy("year", "sex").agg(F.max("occurences").alias("occurences"))
    return names.join(top, ["year", "sex", "occurences"], "left_semi")


def years_at_top(names: DataFrame, max_rank: int = 4) -> DataFrame:
    """Years each name ranked first for its sex, keeping ranks up to ``max_rank`` per sex."""
    counts = winner_rows(names).groupBy("name", "sex").agg(F.count(F.lit(1)).alias("num_year"))
    ranked = top_k_per_group(counts, ["sex"], [F.desc("num_year")], max_rank, rank_col="_rank", ties=True)
    return ranked.select("name", "sex", "num_year")


def longest_top_streak(names: DataFrame, max_rank: int = 4, consecutive: bool = False) -> DataFrame:
    """Winning streaks as gaps and islands, keeping ranks up to ``max_rank`` over both sexes.

    Winner rows are numbered 1.. by (year, name) within each sex (default) or
    within each (sex, name) with ``consecutive=True``; ``island = year - number``
    and each (name, island) group is a streak. The default numbers per sex
    only, which counts a name's total winning years when each year has one
    winner.

    Repeated winner rows are first collapsed to one row with a copy count, so
    the numbering window sees one row per (sex, year, name); the copies are
    expanded back to their consecutive numbers afterwards and grouped by
    island, which spreads a large group of copies over many keys.
    """
    copies = winner_rows(names).groupBy("sex", "year", "name").agg(F.count(F.lit(1)).alias("_copies"))
    part = ["sex", "name"] if consecutive else ["sex"]
    before = Window.partitionBy(*part).orderBy("year", "name").rowsBetween(Window.unboundedPreceding, -1)
    numbered = copies.withColumn("_offset", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    expanded = numbered.select(
        "sex", "year", "name", "_offset", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_j")
    )
    islands = expanded.withColumn("_island", F.col("year") - (F.col("_offset") + F.col("_j")))
    groups = islands.groupBy("name", "_island").agg(
        F.count(F.lit(1)).alias("num_consecutive_years"), F.max("sex").alias("sex")
    )
    from riverbed.operators.keys import rank_at_most

    return rank_at_most(groups, "num_consecutive_years", max_rank).select("name", "sex", "num_consecutive_years")


def top_names_per_year(names: DataFrame, n: int = 10) -> DataFrame:
    """Top n names per year and sex with unique ranks."""
    totals = names.groupBy("year", "sex", "name").agg(F.sum("occurences").cast("bigint").alias("total"))
    ranked = top_k_per_group(totals, ["year", "sex"], [F.desc("total"), F.asc("name")], n)
    return ranked.select("year", "sex", F.col("rank").cast("int").alias("rank"), "name", "total")


def top_names_in_range(names: DataFrame, first: int = 2020, last: int = 2024, n: int = 10) -> DataFrame:
    """Top n names per sex over a year range."""
    inside = names.where(F.col("year").between(first, last))
    totals = inside.groupBy("sex", "name").agg(F.sum("occurences").cast("bigint").alias("total_births"))
    ranked = top_k_per_group(totals, ["sex"], [F.desc("total_births"), F.asc("name")], n)
    return ranked.select("sex", "name", "total_births")


def enrichment_candidates(names: DataFrame, k: int = 1001) -> DataFrame:
    """The k most frequent names with stripped, lower-cased lookup keys."""
    totals = names.groupBy("name").agg(F.sum("occurences").cast("bigint").alias("total_births"))
    top = totals.orderBy(F.desc("total_births"), F.asc("name")).limit(k)
    return top.select("name", "total_births", F.lower(strip(F.col("name"))).alias("lookup_key"))


def rising_names(
    names: DataFrame, earlier: tuple[int, int] = (2015, 2019), later: tuple[int, int] = (2020, 2024), k: int = 10
) -> DataFrame:
    """Per sex, the k names whose births rose most from one year range to another.

    Both range totals come from one aggregation; a name absent from a range
    counts 0 there. Ties go to the name first in string order.
    """
    in_earlier = F.col("year").between(*earlier)
    in_later = F.col("year").between(*later)
    totals = names.where(in_earlier | in_later).groupBy("sex", "name").agg(
        F.coalesce(F.sum(F.when(in_earlier, F.col("occurences"))), F.lit(0)).cast("bigint").alias("earlier_births"),
        F.coalesce(F.sum(F.when(in_later, F.col("occurences"))), F.lit(0)).cast("bigint").alias("later_births"),
    ).withColumn("rise", F.col("later_births") - F.col("earlier_births"))
    ranked = top_k_per_group(totals, ["sex"], [F.desc("rise"), F.asc("name")], k)
    return ranked.select("sex", "name", "earlier_births", "later_births", "rise")


# ---------------------------------------------------------------- jobs


def names_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Year coverage and 2020-2024 summary."""
    return names_summary(_names(spark, root))


def enduring_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent names seen in more than 140 years."""
    return enduring_names(_names(spark, root))


def ranked_names_by_sex_job(spark: SparkSession, root: str) -> DataFrame:
    """All-time top ten per sex."""
    return ranked_names_by_sex(_names(spark, root))


def gender_neutral_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen most balanced names over all years."""
    return gender_balance(_names(spark, root))


def gender_neutral_names_in_year_job(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Fifteen most balanced names within one year."""
    return gender_balance(_names(spark, root).where(F.col("year") == year))


def births_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten years with most births."""
    return births_by_year(_names(spark, root))


def top_name_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Top girl and boy name per year."""
    return top_name_pivot(_names(spark, root))


def years_at_top_job(spark: SparkSession, root: str) -> DataFrame:
    """Years at the top per name and sex."""
    return years_at_top(_names(spark, root))


def longest_top_streak_job(spark: SparkSession, root: str) -> DataFrame:
    """Leading winner streaks."""
    return longest_top_streak(_names(spark, root))


def top_names_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten names per year and sex."""
    return top_names_per_year(_names(spark, root))


def top_names_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten names per sex over 2020-2024."""
    return top_names_in_range(_names(spark, root))


def rising_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten names per sex with the largest rise in births from 2015-2019 to 2020-2024."""
    return rising_names(_names(spark, root))


def enrichment_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """The 1,001 most frequent names as enrichment lookup keys."""
    return enrichment_candidates(_names(spark, root))


# ---------------------------------------------------------------- enrichment from landed payloads


def latest_searches(messages: DataFrame) -> DataFrame:
    """The newest people-search message per searched name."""
    from riverbed.operators.keys import latest_per_key

    searches = messages.where(F.col("source") == "people_search").select("msg_key", "value", "received_at", "msg_id")
    return latest_per_key(searches.where(F.col("msg_key").isNotNull()), ["msg_key"], ["received_at", "msg_id"])


ENRICHMENT_SCHEMA = (
    "name string, full_name string, title string, dob string, dod string, nationality string, status string"
)


def resume_enrichment(previous: DataFrame, requested: DataFrame, fresh: DataFrame) -> DataFrame:
    """Next version of the enrichment table.

    Names already marked ``filled`` are skipped; the other requested names
    lose their earlier (partial) rows and take the fresh ones.
    """
    filled = previous.where(F.col("status") == "filled").select("name").distinct()
    todo = requested.select("name").distinct().join(filled, "name", "left_anti")
    kept = previous.join(todo, "name", "left_anti")
    added = fresh.join(todo, "name", "left_semi")
    return kept.unionByName(added)


def figure_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Historical figures per searched name, written as a versioned enrichment table.

    The run is repeated once on the same table: the second pass finds every
    name filled and writes an identical version.
    """
    import os

    from riverbed.operators.extract import extract_figures
    from riverbed.session import scratch_path
    from riverbed.streaming.sinks import read_version, write_version

    messages = read_table(spark, root, "landed_messages")
    latest = latest_searches(messages)
    requested = latest.select(F.col("msg_key").alias("name"))
    fresh = extract_figures(latest)
    table = os.path.join(scratch_path(spark, "figures"), "table")
    for run in (1, 2):
        write_version(fresh, run, table, ENRICHMENT_SCHEMA, lambda prev, rows: resume_enrichment(prev, requested, rows))
    return read_version(spark, table, ENRICHMENT_SCHEMA)


def name_meaning_job(spark: SparkSession, root: str) -> DataFrame:
    """Meaning text per landed name page: the text of its first ``div.namedef``."""
    from riverbed.operators.extract import extract_html_text

    pages = read_table(spark, root, "landed_messages").where(F.col("source") == "name_meaning_page")
    found = extract_html_text(pages.withColumn("_html", F.col("value").cast("string")), "_html", "div", "namedef", "meaning")
    return found.select("msg_id", F.col("msg_key").alias("name"), "meaning")


# ---------------------------------------------------------------- profiles and states


def name_profiles(names: DataFrame, meanings: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per name, whatever its case and padding: births, active years, meaning and figures.

    The earliest received meaning counts. Names without a meaning or figures
    stay; meanings and figures of other names are left out.
    """
    births = F.col("occurences")
    years = names.groupBy(F.lower(strip(F.col("name"))).alias("name_key"), "year").agg(
        F.sum(births).alias("births"),
        F.sum(F.when(F.col("sex") == "F", births).otherwise(0)).alias("births_f"),
        F.sum(F.when(F.col("sex") == "M", births).otherwise(0)).alias("births_m"),
    )
    profiles = years.groupBy("name_key").agg(
        F.sum("births_f").alias("births_f"),
        F.sum("births_m").alias("births_m"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("year", F.struct(-F.col("births"), "year")).alias("peak_year"),
    )
    meaning = meanings.groupBy(F.col("name").alias("name_key")).agg(
        F.min_by("meaning", F.struct("received_at", "msg_id")).alias("meaning")
    )
    known = figures.groupBy(F.col("name").alias("name_key")).agg(F.sort_array(F.collect_list("full_name")).alias("figures"))
    joined = profiles.join(meaning, "name_key", "left").join(known, "name_key", "left")
    return joined.withColumn("figures", F.coalesce("figures", F.array().cast("array<string>")))


def name_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Name profiles, written as the table that a lookup service reads."""
    from riverbed.session import scratch_path

    received = read_table(spark, root, "landed_messages").select("msg_id", "received_at")
    meanings = name_meaning_job(spark, root).join(received, "msg_id")
    profiles = name_profiles(_names(spark, root), meanings, figure_enrichment_job(spark, root))
    table = scratch_path(spark, "name-profiles")
    profiles.write.parquet(table)
    return spark.read.schema(profiles.schema).parquet(table)


def merge_state_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Merge the headerless per-state name files of a folder into one Parquet table; PDF files are skipped."""
    from riverbed.sources.files import list_file_names, read_headerless

    paths = [f"{folder}/{name}" for name in list_file_names(spark, folder) if not name.lower().endswith(".pdf")]
    schema = "state string, sex string, year int, name string, occurences bigint"
    read_headerless(spark, paths, schema, encoding="ISO-8859-1").write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def top_names_by_state(names: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent names per state, year and sex with unique ranks; ties go by name."""
    totals = names.groupBy("state", "year", "sex", "name").agg(F.sum("occurences").alias("total"))
    order = Window.partitionBy("state", "year", "sex").orderBy(F.desc("total"), F.asc("name"))
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("state", "year", "sex", "rank", "name", "total")
