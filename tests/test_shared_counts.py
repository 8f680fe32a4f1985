import numpy as np

from penprint.operators.featurizer import Featurizer
from penprint.operators.tfidf import SharedTermCounts, TermSettings
from penprint.sources.tables import read_table


def test_features_from_shared_term_counts_match_transform_for_each_vocabulary(
    spark, tiny, awkward
):
    regular_df, edge_case_df = (
        read_table(spark, data_dir, "train_texts") for data_dir in (tiny, awkward)
    )
    featurizers = [
        Featurizer(TermSettings(2, 60), ["the"], log_style=True).fit(df)
        for df in (regular_df, edge_case_df, edge_case_df.limit(0))
    ]
    shared_counts = SharedTermCounts(
        featurizer.vocabulary for featurizer in featurizers
    )
    passages_df = regular_df.union(edge_case_df)
    counts_df = shared_counts.count(featurizers[0].measure(passages_df))
    for featurizer in featurizers:
        actual, expected = (
            [row.features.toArray() for row in df.select("features").collect()]
            for df in (
                featurizer.weigh(counts_df, shared_counts),
                featurizer.transform(passages_df),
            )
        )
        np.testing.assert_allclose(actual, expected, atol=1e-15)
