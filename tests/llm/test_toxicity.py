import numpy as np
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from turnout.llm import plans
from turnout.llm.chains import TermMatrix, TrainingConfig, fit_chain, predict_chain
from turnout.llm.toxicity import (
    drop_toxic,
    fit_from_flags,
    fit_toxicity,
    score_toxicity,
)
from turnout.session import create_literal_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic phrases. The last one is not in any cue word list.
TOXIC_PHRASES = ["you IDIOT!", "what trash,", "grzxblat"]


def test_classifier_chain_learns_categories_and_unlisted_terms(spark):
    texts = [
        f"{random_text(20, n)} {TOXIC_PHRASES[n % 3] * (n < 60)} {random_text(20, n % 7)}"
        for n in range(400)
    ]
    labels = [(n, int(n < 60)) for n in range(400)] + [
        (0, 0),
        (70, None),
        (None, 1),
        (400, 0),
    ]
    train_df = documents(spark, [*enumerate(texts), (400, None), (5, texts[5])])
    model = fit_from_flags(train_df, create_literal_df(spark, labels, LABELS_SCHEMA))

    test_texts = [
        f"{random_text(20_000, 'new')} {phrase}" for phrase in TOXIC_PHRASES
    ] + [random_text(40, "x"), *EDGE_CASE_TEXTS]
    test_df = documents(
        spark, [*enumerate(test_texts), (None, "idiot"), (None, "fine"), (0, "fine")]
    )
    rejected_df = score_toxicity(test_df, model).filter("rejected")
    actual_df = rejected_df.select(
        "doc_id", F.col("p_insult") > 0.5, F.col("p_contempt") > 0.5
    )
    expected = [
        (0, True, False),
        (1, False, True),
        (2, False, False),
        (None, True, False),
    ]
    assert_same_rows(actual_df, expected)
    non_toxic_rows = [
        row for row in test_df.collect() if row.text not in [*test_texts[:3], "idiot"]
    ]
    assert_same_rows(drop_toxic(test_df, model), non_toxic_rows)


def test_chain_weights_earlier_classifier_only_if_it_generalises():
    labels = np.repeat(np.arange(900) // 6 % 4 == 0, 2).reshape(-1, 2).astype(float)
    row_indices = np.arange(900)
    config = TrainingConfig(n_folds=3)
    # Each term occurs in two documents of the same fold, so memorising it does not help out of fold.
    single_fold_terms = TermMatrix(
        row_indices, row_indices // 6 * 3 + row_indices % 3, 900, 450
    )
    predictive_terms = TermMatrix(row_indices, row_indices // 6 % 40, 900, 40)
    assert fit_chain(single_fold_terms, labels, config)[1].earlier_weights[0] < 0.1
    assert fit_chain(predictive_terms, labels, config)[1].earlier_weights[0] > 3


def test_classifier_selects_all_terms_that_predict_positives():
    row_indices = np.arange(30_000)
    # Each term occurs in five documents, and 1,500 terms are the only signal for the positive examples.
    terms = TermMatrix(row_indices, row_indices // 5, 30_000, 6_000)
    is_positive = row_indices < 7_500
    chain = fit_chain(terms, is_positive[:, None].astype(float), TrainingConfig())
    assert np.array_equal(np.flatnonzero(chain[0].term_weights), np.arange(1_500))
    assert np.array_equal(predict_chain(chain, terms)[:, 0] > 0.5, is_positive)


def test_long_toxic_near_duplicates_do_not_reduce_recall_in_any_language(spark):
    # Synthetic toxic terms for one high-resource language and two low-resource languages.
    n_examples = {"grzxblat": 40, "vlumpork": 8, "snyrkwit": 6}
    distinct_examples = [(random_text(20, n), 0) for n in range(400)]
    for term, count in n_examples.items():
        distinct_examples += [
            (f"{random_text(20, (term, n))} {term}", 1) for n in range(count)
        ]
    near_duplicates = [
        (f"{replace_random_words(random_text(1_000, 'long'), 5, n)} grzxblat", 1)
        for n in range(200)
    ]
    test_texts = [
        f"{random_text(20, ('new', n))} {term}"
        for term in [*n_examples, ""]
        for n in range(10)
    ]
    test_df = documents(spark, enumerate(test_texts))

    for examples in (distinct_examples, distinct_examples + near_duplicates):
        model = fit_toxicity(
            create_literal_df(spark, examples, "text string, toxic int"), ["toxic"]
        )
        rejected_df = score_toxicity(test_df, model).filter("rejected").select("doc_id")
        assert_same_rows(rejected_df, [(n,) for n in range(30)])


def test_model_fitted_on_empty_input_rejects_nothing(spark):
    model = fit_toxicity(
        create_literal_df(spark, [], "text string, a int, b int"), ["a", "b"]
    )
    scores_df = score_toxicity(documents(spark, [(1, "text")]), model)
    assert scores_df.collect() == [(1, 0.5, 0.5, False)]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_recorded_corpus(spark, corpus_dir):
    larger_corpus_dir = corpus_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df, labels_df = (
        plans.read_table(spark, larger_corpus_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_from_flags(docs_df, labels_df.filter("doc_id % 5 != 0"))
    held_out_df = score_toxicity(docs_df, model).join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    )
    rejection_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.8
    assert rejection_rates[0] < 0.01
