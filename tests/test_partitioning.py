from revmine.operators import recommend as C
from revmine.operators import similarity as S
from revmine.plans import recommend_jobs
from revmine.sources.ingest import clean_interactions
from revmine.sources.tables import read_interactions


def rows(df):
    return sorted((r.user_id, r.business_id, round(r.prediction, 9)) for r in df.collect())


def test_filtering_ignores_partitioning(spark, sf001):
    train, test = recommend_jobs._ratings(spark, sf001)
    for predict in (C.predict_user_cf, C.predict_item_cf):
        one = rows(predict(train.coalesce(1), test.coalesce(1)))
        many = rows(predict(train.repartition(7, "business_id"), test.repartition(5)))
        assert one == many


def test_similarity_ignores_partitioning(spark, sf001):
    pairs = clean_interactions(read_interactions(spark, sf001))

    def found(p):
        return sorted((r.business_id_1, r.business_id_2) for r in S.similar_items(p).collect())

    assert found(pairs.coalesce(1)) == found(pairs.repartition(9, "user_id"))
