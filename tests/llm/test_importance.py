import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    hashed_ngrams,
    rank_by_importance,
    resample,
)
from platewise.llm.queries import select_by_importance
from platewise.llm.tables import read_corpus_table
from tests.comparing import rows, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    documents,
    generate_text,
    with_conflicting_columns,
)

# The second half simulates low-quality text with uppercase and exclamation marks.
TEXTS = [generate_text(seed, 200) for seed in range(40)] + [
    generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(40)
]


def target(spark, *ids):
    return table(spark, "doc_id bigint", *((doc_id,) for doc_id in ids))


def test_features_are_the_unigrams_and_bigrams_of_each_text():
    texts = ["b a, b a!!", None, "a", "A b é"]
    row_indices, bucket_ids = hashed_ngrams(pa.array(texts), 2**40)
    tokens = [re.findall(r"\w+|[^\w\s]+", text or "") for text in texts]
    ngrams = [[*doc_tokens, *pairwise(doc_tokens)] for doc_tokens in tokens]
    for i, expected in enumerate(ngrams):
        assert sorted(Counter(bucket_ids[row_indices == i]).values()) == sorted(
            Counter(expected).values()
        )
    assert len(set(bucket_ids)) == len(
        {ngram for doc_ngrams in ngrams for ngram in doc_ngrams}
    )


def test_weight_equals_likelihood_ratio(spark):
    docs, n_buckets = documents(spark, TEXTS), 256
    row_indices, bucket_ids = hashed_ngrams(pa.array(TEXTS), n_buckets)
    counts = np.array(
        [
            np.bincount(bucket_ids[row_indices == i], minlength=n_buckets)
            for i in range(len(TEXTS))
        ]
    )
    raw_probs = (counts.sum(axis=0) + 1) / (counts.sum() + n_buckets)
    target_probs = (counts[:3].sum(axis=0) + n_buckets * raw_probs) / (
        counts[:3].sum() + n_buckets
    )
    ranking = rank_by_importance(
        docs, fit_log_ratios(docs, target(spark, 0, 1, 2, 2, None, 999), n_buckets), 0.5
    )
    assert collect_in_id_order(ranking, "log_weight") == pytest.approx(
        counts @ np.log(target_probs) - counts @ np.log(raw_probs)
    )
    assert (
        np.argsort(collect_in_id_order(ranking, "rank")).tolist()
        == np.argsort(collect_in_id_order(ranking, "priority"))[::-1].tolist()
    )


def test_resampling_keeps_unlabelled_documents_similar_to_target(either):
    docs = with_conflicting_columns(documents(either, TEXTS))
    resampled = resample(docs, fit_log_ratios(docs, target(either, *range(10))), 0.5)
    assert resampled.columns == docs.columns
    assert sorted(resampled.collect()) == [
        (doc_id, TEXTS[doc_id], *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id in range(40)
    ]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights = spark.range(30_000).selectExpr(
        "id AS key", "ln(1 + id % 3) AS log_weight"
    )
    sampled = rows(gumbel_top_k(weights, 1_200).filter("selected"), "key")
    assert np.bincount([key % 3 for (key,) in sampled]) == pytest.approx(
        [200, 400, 600], abs=55
    )
    assert sampled == rows(
        gumbel_top_k(weights.repartition(5), 1_200).filter("selected"), "key"
    )
    assert sampled != rows(
        gumbel_top_k(weights, 1_200, seed=7).filter("selected"), "key"
    )


def test_edge_case_rows_with_empty_target(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "twice", "twice", "same id"]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 50])
    log_ratios = fit_log_ratios(docs, target(spark))
    ranking = rank_by_importance(docs, log_ratios, 1.0).collect()
    assert log_ratios == pytest.approx(0, abs=1e-9)
    assert len(ranking) == len(texts)
    assert all(
        row.selected == (row.n_ngrams > 0) == (row["rank"] is not None)
        for row in ranking
    )
    assert len({row["rank"] for row in ranking if row.doc_id == 50}) == 2


def test_empty_table_and_invalid_fraction(spark):
    docs = documents(spark, [])
    assert (
        rows(rank_by_importance(docs, fit_log_ratios(docs, target(spark, 1)), 0.5))
        == []
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        resample(docs, np.zeros(4), 2)


def test_selection_agrees_with_held_out_labels_on_sample_data(spark, sample_folder):
    docs, labels = (
        read_corpus_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    eval_df = rank_by_importance(docs, log_ratios, 0.85).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    selection_rates = dict(
        eval_df.groupBy("quality").agg(F.expr("avg(int(selected))")).collect()
    )
    assert selection_rates[1] >= 0.9 and selection_rates[0] <= 0.35
    assert select_by_importance(spark, sample_folder).count() == docs.count()
