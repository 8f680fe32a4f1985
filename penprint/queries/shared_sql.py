"""DuckDB SQL fragments shared by several ``*_SQL`` statements."""

WHITE_SPACE = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]"
PUNCTUATION = "[[:punct:]]"
# Upper-case letters, Roman numerals, and circled and squared capitals.
UPPER_CASE = r"[\p{Lu}\x{2160}-\x{216f}\x{24b6}-\x{24cf}\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]"
AUTHORS = "('dvk', 'lmr', 'tzo')"

TEXT_OR_NAN = "coalesce(text, 'nan')"
# DuckDB uses one-to-one case mapping, whereas full Unicode lower-casing keeps the dot of a dotted capital I.
LOWERED = f"lower(replace({TEXT_OR_NAN}, chr(304), 'i' || chr(775)))"
UNPUNCTUATED = f"regexp_replace({LOWERED}, '{PUNCTUATION}', '', 'g')"
TOKENS = rf"regexp_extract_all({UNPUNCTUATED}, '[\p{{L}}\p{{N}}]{{2,}}')"
WORDS = f"list_filter(regexp_split_to_array({LOWERED}, '{WHITE_SPACE}'), lambda piece: piece <> '')"

PASSAGES = """(
    SELECT 'train' AS split, id, text, author FROM train_texts
    UNION ALL SELECT 'test', id, text, NULL FROM test_texts)"""

STYLE = f"""(
    SELECT split, id, author, text,
        length(body)::INT AS char_count,
        len(words)::INT AS word_count,
        len(regexp_extract_all(body, '{PUNCTUATION}'))::INT AS punctuation_count,
        length(body) / (len(words) + 1) AS avg_word_len,
        len(regexp_extract_all(body, '{UPPER_CASE}')) / (length(body) + 1) AS upper_ratio,
        len(regexp_extract_all(body, '!'))::INT AS exclamation_count,
        len(regexp_extract_all(body, '[?]'))::INT AS question_count,
        len(regexp_extract_all(body, ','))::INT AS comma_count,
        len(list_filter(words, lambda piece: list_contains(stops, piece)))::INT AS stopword_count,
        len(list_distinct(words)) / (len(words) + 1) AS unique_word_ratio
    FROM (SELECT *, {TEXT_OR_NAN} AS body, {WORDS} AS words, (SELECT list(word) FROM stop_words) AS stops FROM {PASSAGES}))"""

PREDICTED = "CASE greatest(dvk, lmr, tzo) WHEN dvk THEN 'dvk' WHEN lmr THEN 'lmr' WHEN tzo THEN 'tzo' END"
TRUE_PROBABILITY = "CASE author WHEN 'dvk' THEN dvk WHEN 'lmr' THEN lmr ELSE tzo END"


def terms(source: str, max_words: int) -> str:
    """Build a subquery with one row per n-gram occurrence in the source's texts, keeping its other columns."""
    return f"""(
        SELECT * EXCLUDE (tokens), unnest(list_transform(range(1, len(tokens) - n_words + 2),
            lambda i: array_to_string(tokens[i:i + n_words - 1], ' '))) AS term
        FROM (SELECT * EXCLUDE (text), {TOKENS} AS tokens, unnest(range(1, {max_words + 1}))::INT AS n_words
              FROM {source}))"""


def imputed_probabilities(table: str) -> str:
    """Build a subquery that imputes null or NaN probabilities with 1/3 and deduplicates the rows."""
    missing_conditions = {
        name: f"coalesce(isnan({name}), true)" for name in ("dvk", "lmr", "tzo")
    }
    imputed_columns = ", ".join(
        f"if({is_missing}, 1 / 3, {name}) AS {name}"
        for name, is_missing in missing_conditions.items()
    )
    n_filled = " + ".join(
        f"{is_missing}::INT" for is_missing in missing_conditions.values()
    )
    return f"(SELECT DISTINCT model, id, fold, {n_filled} AS n_filled, {imputed_columns} FROM {table})"


def log_loss(probability: str) -> str:
    return f"-ln(greatest(1e-15, least(1 - 1e-15, {probability})))"


def scored_predictions(source: str) -> str:
    """Build a subquery that joins probabilities to their passages and adds the predicted author and log loss."""
    return f"""(
        SELECT *, {PREDICTED} AS predicted, {TRUE_PROBABILITY} AS truth, {log_loss(TRUE_PROBABILITY)} AS loss
        FROM {source} JOIN train_texts USING (id) WHERE author IN {AUTHORS})"""


def report_metrics(source: str, group_keys: str) -> str:
    """Build a query for the row count, accuracy, macro F1 and log loss of ``scored_predictions`` per group."""
    return f"""
        WITH scored AS {source},
        sides AS (SELECT {group_keys}, author = predicted AS hit, unnest([author, predicted]) AS class FROM scored),
        f1 AS (SELECT {group_keys}, avg(f1) AS f1_macro
               FROM (SELECT {group_keys}, class, avg(hit::INT) AS f1 FROM sides GROUP BY ALL) GROUP BY ALL)
        SELECT {group_keys}, count(*) AS n_rows, avg((author = predicted)::INT) AS accuracy, f1_macro, avg(loss) AS log_loss
        FROM scored JOIN f1 USING ({group_keys}) GROUP BY ALL"""


def softmax(source: str) -> str:
    """Build a subquery that converts ``logits`` to one probability column per author, null for invalid logits."""
    return f"""(
        SELECT * EXCLUDE (logits, z, e), e[1] / list_sum(e) AS dvk, e[2] / list_sum(e) AS lmr, e[3] / list_sum(e) AS tzo
        FROM (SELECT *, list_transform(z, lambda x: exp(x - list_max(z))) AS e
              FROM (SELECT *, if(len(logits) = 3 AND len(list_filter(logits, lambda x: isfinite(x))) = 3,
                                 logits::DOUBLE[], NULL) AS z FROM {source})))"""


OOF_SCORED_PREDICTIONS = scored_predictions(imputed_probabilities("oof_probs"))
LOGIT_PROBABILITIES = softmax("(SELECT DISTINCT * FROM epoch_logits)")
