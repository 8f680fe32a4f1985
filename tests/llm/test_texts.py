import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from penprint.llm.ragged import bounded_slices
from penprint.llm.sampling import sample_labelled_texts
from penprint.llm.texts import Words, map_text_blocks
from penprint.operators.ranking import with_running_total
from penprint.runtime import create_local_df, session_settings
from tests.llm.support import ascii_lower, make_documents


@settings(deadline=None)
@given(st.lists(st.text("aB \n\0é漢", max_size=40), min_size=1))
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words(pa.array(["unused", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", ascii_lower(text)) for text in texts]
    flattened = [word for text_words in expected for word in text_words]
    assert words.strings().to_pylist() == flattened and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


def test_bounded_slices_respect_size_limit_without_splitting_texts():
    assert list(bounded_slices(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_filter_does_not_reevaluate_udf_and_invalid_utf8_is_replaced(spark, capsys):
    # Synthetic text that is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(F.unhex(F.lit("61ff")).cast("string").alias("text"))
    result_df = map_text_blocks(
        docs_df, "text", lambda texts: [texts], "copy string"
    ).filter("copy != ''")
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert result_df.first()["copy"] == "a\ufffd"


def test_running_totals_span_range_partitions_and_include_ties(spark):
    df = spark.range(600).selectExpr("int(id < 500) as hot", "id div 2 as place")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_running_total(
            df, ["hot"], ["place"], F.lit(3), "through"
        ).collect()
    assert len(totals) == 600 and all(
        row.through == 6 * (row.place % 250 + 1) for row in totals
    )


def test_sampling_caps_rows_per_class_and_skips_invalid_labels(spark):
    docs_df = make_documents(spark, [str(i) for i in range(100)])
    labels = [
        *((doc_id, int(doc_id < 5)) for doc_id in range(90)),
        (0, 0),
        (95, None),
        (96, 7),
        (500, 1),
        (None, 1),
    ]
    sample = sample_labelled_texts(
        docs_df,
        create_local_df(spark, labels, "doc_id bigint, y int"),
        "y",
        10,
        per_class=True,
    ).collect()
    assert (
        sorted(row.text for row in sample if row.label) == list("01234")
        and len(sample) == 15
    )
