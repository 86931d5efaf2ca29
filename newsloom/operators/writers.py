"""Byline parsing and per-writer article, co-writer and category statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.expressions import has_text
from newsloom.operators import versions
from newsloom.session import materialise


def parse_byline(author: Column | str) -> Column:
    """Extract the distinct upper-cased names from a byline such as `By A B, C D and E F`."""
    byline = F.trim(F.upper(F.collate(author, "UNICODE")).cast("string"))
    names = F.split(F.regexp_replace(byline, r"\ABY ", ""), ",| AND ")
    return F.array_distinct(
        F.array_remove(F.transform(names, lambda name: F.trim(name)), "")
    )


def build_writer_profiles(documents: DataFrame) -> DataFrame:
    """Return each writer's top category and article, co-authorship and category counts.

    Only the latest version of each article is counted. Articles are pre-aggregated by author list
    and category to limit skew, so even a byline on a third of all articles reduces to a few rows.
    """
    articles = versions.deduplicate_articles(
        documents.select("doc_id", "link", "category", "author")
    )
    team = F.sort_array(parse_byline("author")).alias("team")
    team_counts = materialise(articles.groupBy(team, "category").count())
    writer_col = F.explode("team").alias("writer")

    per_category = (
        team_counts.select(
            writer_col, "category", "count", (F.size("team") > 1).alias("is_shared")
        )
        .groupBy("writer", "category")
        .agg(
            F.sum("count").alias("n"),
            F.expr("sum(if(is_shared, count, 0))").alias("n_shared"),
        )
    )
    has_category = has_text("category")
    top_category = F.min(F.when(has_category, F.struct(-F.col("n"), "category")))
    profiles = per_category.groupBy("writer").agg(
        F.sum("n").alias("n_articles"),
        F.sum("n_shared").alias("n_shared"),
        F.count_if(has_category).alias("n_categories"),
        top_category["category"].alias("main_category"),
        F.max(F.when(has_category, F.col("n")).otherwise(0)).alias("n_main"),
    )
    members = team_counts.select("team").distinct().select("team", writer_col)
    cowriters = members.select("writer", F.explode("team").alias("member")).groupBy(
        "writer"
    )
    cowriters = cowriters.agg((F.count_distinct("member") - 1).alias("n_cowriters"))
    return profiles.join(cowriters, "writer").select(
        "writer",
        "n_articles",
        "n_shared",
        "n_cowriters",
        "n_categories",
        "main_category",
        "n_main",
    )
