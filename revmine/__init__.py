"""revmine: data mining over review-site tables on Apache Spark.

Review statistics and rankings, frequent itemsets (SON and pattern growth), MinHash
LSH similarity joins, recommenders (ALS, user- and item-based collaborative
filtering) and community detection (Girvan-Newman), written as DataFrame jobs.
"""

__version__ = "0.1.0"
