"""URL verdicts for a folder's pages: the rules in force there, and labelled URLs for all that no rule fits."""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession

from revmine.llm.textbatch import read_documents
from revmine.llm.url_filter import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The URLs that come with the library: gambling, pills, adult sites, trackers and scams are labelled 1, others 0."""
    with open(os.path.join(os.path.dirname(__file__), "labelled_urls.csv"), encoding="utf-8") as table:
        return spark.createDataFrame([(row["url"], int(row["blocked"])) for row in csv.DictReader(table)], "url string, blocked int")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of a folder."""
    return judge_urls(read_documents(spark, folder, "pages"), RULES, labelled_urls(spark))
