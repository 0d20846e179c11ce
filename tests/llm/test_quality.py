"""Test the trigram models against a reference implementation and the quality classifier on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from airlag.llm import trigrams
from airlag.llm.kneser_ney import OPEN_VOCABULARY_SIZE, TrigramModels
from airlag.llm.packing import unpack
from airlag.llm.quality import filter_quality, score_quality, get_trusted_doc_ids
from airlag.sources.tables import read_tables
from tests.llm.support import (
    conflicting_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)

TEXT_SCHEMA = "id long, variant int, model long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def words_without_punctuation(text: str) -> list[str]:
    return [word[:-1] if word[-1] in ".,;:!?" else word for word in text.split()]


def repeated_words(texts: list[str]) -> list[str]:
    return [
        word
        for word, count in Counter(
            word for text in texts for word in words_without_punctuation(text)
        ).items()
        if count > 1
    ]


class ReferenceKneserNeyModel:
    """Dictionary-based trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], vocabulary: list[str]) -> None:
        self.vocabulary = set(vocabulary)
        trigram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        bigram_counts = Counter(ngram[1:] for ngram in trigram_counts)
        self.counts = {
            3: trigram_counts,
            2: bigram_counts,
            1: Counter(ngram[1:] for ngram in bigram_counts),
        }
        self.discounts = {
            order: self.estimate(Counter(counts.values()))
            for order, counts in self.counts.items()
        }
        self.followers = defaultdict(list)
        for ngram, count in (
            entry for counts in self.counts.values() for entry in counts.items()
        ):
            self.followers[ngram[:-1]].append(count)

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str) -> list[tuple]:
        words = words_without_punctuation(text)
        tokens = [
            (
                "<echo>"
                if word == prev_word
                else word if word in self.vocabulary else "<unknown>"
            )
            for prev_word, word in zip([None, *words], words)
        ]
        tokens = ["<s>", "<s>", *tokens, "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 4)
        backoff_prob = self.probability(ngram[1:])
        context_counts = self.followers[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(discounts[min(c, 3)] for c in context_counts)
        return (
            (count - discounts[min(count, 3)] + discount_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def perplexity(self, text: str) -> float:
        class_sizes = {
            "<echo>": OPEN_VOCABULARY_SIZE,
            "<unknown>": OPEN_VOCABULARY_SIZE,
        }
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(ngram) / class_sizes.get(ngram[2], 1))
                    for ngram in self.grams(text)
                ]
            )
        )


def random_texts(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(random_words(rng, rng.randrange(1, 120), 3000)) + "."
        for _ in range(count)
    ]


@pytest.mark.parametrize(("part_tokens", "split_tokens"), [(2**20, 2**20), (150, 25)])
def test_perplexities_match_reference_regardless_of_sharding(
    spark, part_tokens, split_tokens
):
    rng = random.Random(1)
    train_texts = random_texts(rng, 300)
    eval_texts = random_texts(rng, 60) + ["w1 w1 w1", "never seen"]

    def to_df(texts: list[str]):
        return table(
            spark, [(i, 0, i % 2, text) for i, text in enumerate(texts)], TEXT_SCHEMA
        )

    models = TrigramModels.train(
        to_df(train_texts), part_tokens=part_tokens, min_shards=1
    )
    repartitioned_df = to_df(eval_texts).repartition(3, "id")
    actual = (
        models.perplexities(repartitioned_df, split_tokens=split_tokens)
        .orderBy("id")
        .collect()
    )
    reference_models = [
        ReferenceKneserNeyModel(train_texts[model::2], repeated_words(train_texts))
        for model in (0, 1)
    ]
    expected = [
        reference_models[i % 2].perplexity(text) for i, text in enumerate(eval_texts)
    ]
    np.testing.assert_allclose([row.perplexity for row in actual], expected, rtol=1e-6)


def assert_perplexities_match_reference(
    spark, train_texts: list[str], eval_texts: list[str]
) -> None:
    def to_df(texts: list[str]):
        return table(
            spark, [(i, 0, 0, text) for i, text in enumerate(texts)], TEXT_SCHEMA
        )

    actual = (
        TrigramModels.train(to_df(train_texts))
        .perplexities(to_df(eval_texts))
        .orderBy("id")
        .collect()
    )
    reference = ReferenceKneserNeyModel(train_texts, repeated_words(train_texts))
    np.testing.assert_allclose(
        [row.perplexity for row in actual],
        list(map(reference.perplexity, eval_texts)),
        rtol=1e-6,
    )


def test_large_vocabulary_is_not_truncated(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 50))
        for start in range(0, 70_000, 50)
    ]
    eval_texts = [*texts[::200], texts[-1], "w9999 w69999 once w3 never"]
    assert_perplexities_match_reference(
        spark, [*texts, *texts, "w1 once w2"], eval_texts
    )


def test_model_with_empty_vocabulary_matches_reference(spark):
    assert_perplexities_match_reference(
        spark, ["each word once", "and no more"], ["each word", "other other words"]
    )


def test_conditional_probabilities_sum_to_one():
    vocabulary = {f"w{i}": trigrams.FIRST_WORD + i - 1 for i in range(1, 200)}
    words = trigrams.tokenize_words(pa.array(random_texts(random.Random(2), 200)))
    word_ids = np.array(
        [vocabulary.get(word, trigrams.UNKNOWN) for word in words.spellings.to_pylist()]
    )
    trigram_counts = trigrams.count_ngrams(
        trigrams.extract_trigrams(trigrams.tokens_of(words, word_ids)[0])
    )
    bigram_counts = trigrams.count_ngrams(trigram_counts[0][:, 1:])
    vocab_ids = range(len(vocabulary) + trigrams.FIRST_WORD)
    continuation_counts = np.bincount(bigram_counts[0][:, 1], minlength=len(vocab_ids))
    unigram_probs = trigrams.unigram_probabilities(
        continuation_counts,
        trigrams.build_count_histogram(continuation_counts),
        len(vocab_ids),
    )
    partition = trigrams.ModelPartition.of(
        trigram_counts,
        bigram_counts,
        trigrams.build_count_histogram(trigram_counts[1]),
        trigrams.build_count_histogram(bigram_counts[1]),
    )
    for first, middle in [(0, 0), (4, 5), (190, 4), (190, 191), (1, 1)]:
        ngrams = np.array([(first, middle, word) for word in vocab_ids])
        assert partition.probabilities(ngrams, unigram_probs).sum() == pytest.approx(1)


def test_skewed_corpus_is_fully_counted_in_bounded_partitions(spark):
    rng = random.Random(3)
    texts = [
        (i, 0, 0, " ".join(f"the w{rng.randrange(1000)}" for _ in range(50)))
        for i in range(200)
    ]
    models = TrigramModels.train(
        table(spark, texts, TEXT_SCHEMA), part_tokens=500, min_shards=1
    )
    counts = models.parts.toArrow()["trigram_counts"]
    assert unpack(counts).sum() == 200 * 101
    assert max(unpack(counts[row : row + 1]).sum() for row in range(len(counts))) < 750
    for shards in (
        models.vocabulary.table.toArrow()["hashes"],
        models.unigrams.toArrow()["unigram_counts"],
    ):
        assert len(unpack(shards)) >= len(repeated_words([text for *_, text in texts]))
        assert (
            max(len(unpack(shards[row : row + 1])) for row in range(len(shards))) < 750
        )


def test_classifier_predicts_held_out_labels(spark, medium_dir):
    docs, labels = read_tables(spark, medium_dir, "documents", "labels")
    scored_df = score_quality(
        docs, get_trusted_doc_ids(labels.filter("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1
    assert scored_df.select("lang", "max_perplexity").distinct().count() == 4


def test_quality_scoring_handles_edge_case_rows(spark, tight_limits):
    rng = random.Random(4)
    trusted_rows = [
        (100 + i, text, lang)
        for i, (text, lang) in enumerate(
            zip(random_texts(rng, 400), ["en", None] * 200)
        )
    ]
    clean_text = " ".join(random_words(rng, 80, 3000))
    # Includes synthetic low-quality text: a single repeated word, and out-of-vocabulary words.
    edge_case_rows = [
        (None, clean_text, "en"),
        (1, None, "en"),
        (2, " ", "en"),
        (3, "w1 " * 100, "en"),
        (4, " ".join(f"Z{i}!!" for i in range(100)), None),
        (5, "anything", "untrusted"),
        (6, clean_text, None),
        (6, clean_text, None),
        (7, " ".join(random_words(rng, 200_000, 3000)), "en"),
    ]
    docs = with_conflicting_columns(
        table(spark, trusted_rows + edge_case_rows, DOCUMENT_SCHEMA)
    )
    trusted_ids_df = table(
        spark,
        [(doc_id,) for doc_id in (None, 1, 2, 100, *range(100, 500))],
        "doc_id long",
    )
    rows = score_quality(docs, trusted_ids_df).orderBy("doc_id").collect()
    assert [row.keep for row in rows[:9]] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.doc_id for row in rows if row.perplexity is None] == [1, 2, 5]
    assert conflicting_columns_preserved(rows)
    assert filter_quality(docs, trusted_ids_df).count() == sum(row.keep for row in rows)


@pytest.mark.parametrize("docs", [[], [(1, "no one vouches for this", "en")]])
def test_filter_keeps_all_documents_when_trusted_set_is_empty(spark, docs):
    assert filter_quality(
        table(spark, docs, DOCUMENT_SCHEMA), table(spark, [], "doc_id long")
    ).count() == len(docs)
