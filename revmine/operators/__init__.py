"""DataFrame operators: reviews, itemsets, similarity, recommenders and graphs."""
