"""URL verdicts on held-out labels, and the edited texts against plain Python."""

import hashlib

from pyspark.sql import functions as F
from revmine.llm.url_filter import judge_urls
from revmine.llm.url_verdicts import labelled_urls, url_verdicts


def test_url_model_on_held_out_labels(spark):
    """Each fifth of the labelled URLs is judged by a model of the others."""
    urls, right = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(5))).persist(), 0
    for fold in range(5):
        judged = judge_urls(urls.filter(F.col("fold") == fold), [], urls.filter(F.col("fold") != fold), id="url")
        right += judged.join(urls, "url").filter((F.col("verdict") == "block") == (F.col("blocked") == 1)).count()
    assert right >= 0.67 * urls.count()


def test_undecided_urls(spark, tmp_path):
    """Made-up hosts that no rule fits: only those that look like spam are blocked, whatever the language of the page."""
    hosts = {"casino-win": "block", "free-bets": "block", "cheap-pills": "block", "ads-track": "block", "thornery": "allow", "ththing": "allow", "tionble": "allow"}
    pages = [(i, f"http://{h}.example.{end}/{lang}/12", v) for i, (h, v, end, lang) in enumerate((h, v, e, x) for h, v in hosts.items() for e in ("org", "net") for x in ("en", "de"))]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: (None, v) for i, _, v in pages}
