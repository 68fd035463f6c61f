from collections import Counter

import numpy as np
import pytest

from tabulark.plans.messages import mail, spam
from tabulark.sources.literal import from_rows
from tests.support import (
    VALID_MESSAGES_QUERY,
    assert_scored,
    verify_test_auc,
    pairwise_auc,
    sql_file,
    sql_rows,
)


def words_by_message(folder):
    lines = sql_rows(sql_file(mail.mail_labelled_union).read_text(), folder)
    return {(label, line_id): line.split(" ") for label, line_id, line in lines}


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approx_frequent_words_meet_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts = {0: Counter(), 1: Counter()}
    for (label, _), words in words_by_message(folder).items():
        counts[label].update(words)
    actual = mail.mail_frequent_words_approx(spark, folder).collect()
    for label, word, estimate, total in actual:
        assert total == counts[label].total() and counts[label][word] >= 0.001 * total
        assert abs(estimate - counts[label][word]) <= 0.001 * total
    for label, word_counts in counts.items():
        min_count = 0.002 * word_counts.total()
        required_words = {
            word for word, count in word_counts.items() if count >= min_count
        }
        assert required_words <= {row.word for row in actual if row.label == label}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_feature_hashing_is_deterministic_and_balanced(spark, request, folder):
    folder = request.getfixturevalue(folder)
    messages = words_by_message(folder)
    bucket_by_word = {}
    for row in mail.mail_hashed_features(spark, folder).collect():
        words = messages.pop((row.label, row.line_id))
        assert row.n_words == len(words)
        assert row.features == np.bincount(row.word_buckets, minlength=200).tolist()
        for word, bucket in zip(words, row.word_buckets, strict=True):
            assert bucket_by_word.setdefault(word, bucket) == bucket
    assert not messages
    assert max(Counter(bucket_by_word.values()).values()) <= 0.02 * len(bucket_by_word)


@pytest.mark.parametrize(
    "folder, least_accuracy", [("large_dir", 0.85), ("odd_dir", 0)]
)
def test_mail_classifier_meets_accuracy_threshold(
    spark, request, folder, least_accuracy
):
    folder = request.getfixturevalue(folder)
    scores = spam.spam_classifier(spark, folder).toPandas()
    messages = words_by_message(folder)
    keys = list(zip(scores.label, scores.line_id))
    assert sorted(keys) == sorted(messages)
    assert_scored(scores, train_share=0.8)
    bags_of_words = [" ".join(sorted(messages[key])) for key in keys]
    assert (scores.probability.groupby(bags_of_words).nunique() == 1).all()
    test_scores = scores[scores.split == "test"]
    [accuracy] = scores.test_accuracy.unique()
    assert accuracy == pytest.approx(
        (test_scores.label == test_scores.prediction).mean()
    )
    assert accuracy >= least_accuracy


def test_sms_classifier_meets_auc_threshold(spark, large_dir):
    scores = spam.sms_spam_classifier(spark, large_dir).toPandas()
    assert sorted(zip(scores.line_id)) == sorted(
        sql_rows(VALID_MESSAGES_QUERY, large_dir)
    )
    assert_scored(scores, train_share=0.8)
    assert verify_test_auc(scores) >= 0.88


def test_evaluated_model_is_saved_and_scores_new_messages(spark, large_dir, tmp_path):
    scores = spam.spam_saved_model_scoring(spark, large_dir, output=tmp_path).toPandas()
    test_scores, new_scores = (scores[scores.split == name] for name in ("test", "new"))
    assert_scored(scores[scores.source != "sms"], train_share=0.8)
    assert sorted(zip(new_scores.line_id)) == sorted(
        sql_rows(VALID_MESSAGES_QUERY, large_dir)
    )
    [accuracy] = scores.saved_accuracy.unique()
    assert (
        accuracy == pytest.approx((test_scores.label == test_scores.prediction).mean())
        and accuracy >= 0.85
    )
    assert pairwise_auc(new_scores.label, new_scores.probability) >= 0.88

    unlabelled_df = from_rows(spark, [("a b  c",), (" c b a",)], "text string")
    first, second = spam.score_messages(unlabelled_df, tmp_path).collect()
    assert (first.probability, first.saved_accuracy) == (second.probability, accuracy)
