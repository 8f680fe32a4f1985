"""Feature extraction queries: style features, tokens, n-grams, TF-IDF and LSA features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penprint.functions import text
from penprint.functions.probabilities import class_name_to_label
from penprint.operators import lsa, terms, tfidf
from penprint.operators.featurizer import (
    FittedFeaturizer,
    build_latent_featurizer,
    build_sparse_featurizer,
)
from penprint.operators.labels import class_sizes
from penprint.operators.stages import StyleFeatures, TextCleaner, Tfidf
from penprint.operators.style import STYLE_FEATURES, with_style
from penprint.operators.tfidf import BIGRAMS, TRIGRAMS, TermSettings, Vocabulary
from penprint.queries import shared_sql as sql
from penprint.runtime import scratch_folder, run_concurrently, union_all
from penprint.sources.corpus import union_splits, read_passages
from penprint.sources.outputs import VersionedOutput
from penprint.sources.tables import read_stop_words, read_table, read_texts


def _output(spark: SparkSession, name: str) -> VersionedOutput:
    return VersionedOutput(spark, scratch_folder(spark, "features"), name)


def _fit_vocabulary(
    spark: SparkSession, folder: str, settings: TermSettings
) -> Vocabulary:
    return Vocabulary.fit(read_texts(spark, folder), settings)


def _fit_latent_space(
    spark: SparkSession, folder: str
) -> tuple[Vocabulary, lsa.LatentSpace]:
    vocabulary = _fit_vocabulary(spark, folder, TRIGRAMS)
    return vocabulary, lsa.LatentSpace.fit(read_texts(spark, folder), vocabulary)


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ten style features for each passage."""
    return with_style(
        read_passages(spark, folder), read_stop_words(spark, folder)
    ).drop("text")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase each passage, strip ASCII punctuation and collapse whitespace."""
    return read_passages(spark, folder).select(
        "split", "id", text.cleaned("text").alias("cleaned")
    )


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each passage into the tokens used to build n-grams."""
    tokens_df = read_passages(spark, folder).select(
        "split", "id", text.tokenize("text").alias("tokens")
    )
    return tokens_df.withColumn("n_tokens", F.size("tokens"))


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each training passage."""
    return terms.passage_term_counts(read_texts(spark, folder), TRIGRAMS.max_words)


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's corpus frequency, document frequency and smoothed IDF, before vocabulary truncation."""
    passages = read_texts(spark, folder)
    return terms.with_idf(
        terms.corpus_term_counts(passages, TRIGRAMS.max_words), passages
    )


def tfidf_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish the two vocabularies used for training, with term indices and IDF."""
    passages = read_texts(spark, folder)
    base_vocab = Vocabulary.fit(
        passages, TermSettings(BIGRAMS.max_words, TRIGRAMS.max_terms)
    )
    vocabularies = {
        "bigrams": Vocabulary.from_table(base_vocab.table(spark), BIGRAMS),
        "trigrams": base_vocab.extended(passages),
    }
    combined_df = union_all(
        vocab.table(spark).select(F.lit(name).alias("setting"), "*")
        for name, vocab in vocabularies.items()
    )
    return _output(spark, "vocabularies").write_table(combined_df)


def tfidf_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's TF-IDF weights over 5,000 unigrams and bigrams."""
    return _fit_vocabulary(spark, folder, BIGRAMS).weights(
        read_passages(spark, folder), ["split", "id"]
    )


def tfidf_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weights used as LSA input, over 10,000 unigrams, bigrams and trigrams."""
    return _fit_vocabulary(spark, folder, TRIGRAMS).weights(
        read_passages(spark, folder), ["split", "id"]
    )


def tfidf_within_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold TF-IDF using the ensemble's fold assignments, to avoid leakage into validation."""
    folds = read_table(spark, folder, "oof_probs").filter("model = 'ensemble'")
    return tfidf.compute_out_of_fold_tfidf(
        tfidf.with_folds(read_table(spark, folder, "train_texts"), folds), BIGRAMS
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 10,000-term vocabulary's coverage of the training and test text, by n-gram length."""
    return _fit_vocabulary(spark, folder, TRIGRAMS).coverage(
        read_passages(spark, folder), ["train", "test"]
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct terms per author, to size a vocabulary before fitting it."""
    passages = read_texts(spark, folder).filter("author is not null")
    return terms.estimate_distinct_terms(passages, "author", TRIGRAMS.max_words)


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 10,000-term vocabulary without counting every rare term exactly."""
    return terms.estimate_top_terms(
        read_texts(spark, folder), TRIGRAMS.max_words, TRIGRAMS.max_terms
    )


def stats_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the baseline's sparse feature table, and return its non-zero entries."""
    train = read_texts(spark, folder)
    test = read_texts(spark, folder, "test_texts")
    featurizer, class_counts = run_concurrently(
        spark,
        lambda: build_sparse_featurizer(read_stop_words(spark, folder)).fit(train),
        lambda: class_sizes(train),
    )
    features = featurizer.transform(union_splits(train, test)).select(
        "split",
        "id",
        class_name_to_label("author", list(class_counts)).alias("label"),
        "features",
    )
    published_df = _output(spark, "features").write_table(
        features, {"classes": list(class_counts)}
    )
    return tfidf.explode_vector(
        published_df, ["split", "id"], "features", "feature_index", "value"
    )


def lsa_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spectrum of the 200 LSA components and the share of the TF-IDF matrix they capture."""
    return _fit_latent_space(spark, folder)[1].spectrum(spark)


def lsa_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all loadings, and return the 15 terms with the strongest loadings on each LSA component."""
    vocabulary, latent_space = _fit_latent_space(spark, folder)
    output = _output(spark, "loadings")
    return lsa.top_terms_by_loading(
        output.write_table(latent_space.loadings(spark, vocabulary))
    )


def lsa_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each passage onto the 200 LSA components fitted on the training passages."""
    vocabulary, latent_space = _fit_latent_space(spark, folder)
    return latent_space.transform(
        vocabulary.transform(read_passages(spark, folder))
    ).select("split", "id", "latent")


def stats_lsa_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tuned model's 210 features. Test passages use a saved and reloaded copy of the featurizer."""
    train = read_texts(spark, folder)
    test = read_texts(spark, folder, "test_texts")
    featurizer = build_latent_featurizer(read_stop_words(spark, folder)).fit(train)
    with _output(spark, "featurizer").publish() as version_path:
        featurizer.save(version_path)
    features = union_splits(
        featurizer.transform(train), FittedFeaturizer.load(version_path).transform(test)
    )
    n_features = F.lit(len(featurizer.feature_names)).alias("n_features")
    return features.select(
        "split", "id", n_features, vector_to_array("features").alias("features")
    )


def reusable_text_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the documents' style features, cleaned text and TF-IDF with a saved and reloaded three-stage pipeline."""
    documents = read_texts(spark, folder, "documents").withColumnRenamed("text", "body")
    stages = [
        StyleFeatures("body", read_stop_words(spark, folder)),
        TextCleaner("body", "cleaned"),
        Tfidf("cleaned"),
    ]
    with _output(spark, "stages").publish() as version_path:
        Pipeline(stages=stages).fit(documents).save(version_path)
    transformed_df = PipelineModel.load(version_path).transform(documents)
    vector = F.unwrap_udt("tfidf")
    term_columns = {"term_indexes": vector["indices"], "term_weights": vector["values"]}
    return transformed_df.withColumns(term_columns).drop("body", "tfidf")


def _frequencies_sql(max_words: int) -> str:
    return f"""
        SELECT term, count(*) AS occurrences, count(DISTINCT id) AS doc_freq,
            ln((1 + (SELECT count(*) FROM train_texts)) / (1 + doc_freq)) + 1 AS idf
        FROM {sql.terms("train_texts", max_words)} GROUP BY term"""


def _vocabulary_sql(settings: TermSettings) -> str:
    return f"""(
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, doc_freq, idf
        FROM ({_frequencies_sql(settings.max_words)} ORDER BY occurrences DESC, term LIMIT {settings.max_terms}))"""


def _weights_sql(settings: TermSettings) -> str:
    return f"""(
        SELECT split, id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, id)) AS weight
        FROM (SELECT split, id, term, term_index, count(*) * max(idf) AS raw
              FROM {sql.terms(sql.PASSAGES, settings.max_words)} JOIN {_vocabulary_sql(settings)} USING (term)
              GROUP BY ALL))"""


TEXT_STATS_SQL = f"SELECT * EXCLUDE (author, text) FROM {sql.STYLE}"

CLEAN_TEXT_SQL = f"""
    SELECT split, id, trim(regexp_replace({sql.UNPUNCTUATED}, '{sql.WHITE_SPACE}+', ' ', 'g'), ' ') AS cleaned
    FROM {sql.PASSAGES}"""

WORD_TOKENS_SQL = f"SELECT split, id, {sql.TOKENS} AS tokens, len(tokens)::INT AS n_tokens FROM {sql.PASSAGES}"

NGRAM_COUNTS_SQL = f"SELECT id, term, n_words, count(*) AS occurrences FROM {sql.terms('train_texts', 3)} GROUP BY ALL"

DOCUMENT_FREQUENCIES_SQL = _frequencies_sql(3)

TFIDF_VOCABULARIES_SQL = f"""
    SELECT 'bigrams' AS setting, * FROM {_vocabulary_sql(BIGRAMS)}
    UNION ALL SELECT 'trigrams', * FROM {_vocabulary_sql(TRIGRAMS)}"""

TFIDF_BIGRAMS_SQL = f"SELECT split, id, term, weight FROM {_weights_sql(BIGRAMS)}"

TFIDF_TRIGRAMS_SQL = f"SELECT split, id, term, weight FROM {_weights_sql(TRIGRAMS)}"

TFIDF_WITHIN_FOLDS_SQL = f"""
    WITH folded AS (
        SELECT id, text, fold
        FROM train_texts JOIN (SELECT DISTINCT id, fold FROM oof_probs WHERE model = 'ensemble') USING (id)),
    appearances AS {sql.terms("folded", 2)},
    folds AS (SELECT fold, (SELECT count(*) FROM folded) - count(*) AS n_others FROM folded GROUP BY fold),
    vocabularies AS (
        SELECT folds.fold, term, ln((1 + n_others) / (1 + count(DISTINCT id))) + 1 AS idf
        FROM folds JOIN appearances ON appearances.fold <> folds.fold GROUP BY folds.fold, n_others, term
        QUALIFY row_number() OVER (PARTITION BY folds.fold ORDER BY count(*) DESC, term) <= 5000)
    SELECT id, term, fold, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, fold, count(*) * max(idf) AS raw
          FROM appearances JOIN vocabularies USING (fold, term) GROUP BY ALL)"""

VOCABULARY_COVERAGE_SQL = f"""
    WITH cells AS (SELECT split, unnest([1, 2, 3]) AS n_words FROM (SELECT unnest(['train', 'test']) AS split))
    SELECT split, n_words, count(term) AS occurrences, count(term_index) AS covered,
        covered / nullif(count(term), 0) AS coverage
    FROM cells LEFT JOIN {sql.terms(sql.PASSAGES, 3)} USING (split, n_words)
        LEFT JOIN (SELECT term, term_index FROM {_vocabulary_sql(TRIGRAMS)}) USING (term)
    GROUP BY split, n_words"""

STATS_TFIDF_FEATURES_SQL = f"""
    SELECT * FROM (
        SELECT split, id, unnest(range(10))::INT AS feature_index, unnest([{", ".join(STYLE_FEATURES)}]) AS value
        FROM {sql.STYLE}
        UNION ALL SELECT split, id, term_index + 10, weight FROM {_weights_sql(BIGRAMS)})
    WHERE value <> 0"""
