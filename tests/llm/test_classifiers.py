import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfledger.llm import arrays, quality, queries, toxicity
from shelfledger.llm.training import labelled_sample
from tests.llm.support import create_df, prose, ragged

LABEL_SCHEMA = "doc_id long, label int"
VOCABULARY = prose(0, 300).split()


def generate_sentence(seed, words=40):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def fit_model(spark, fit_fn, texts):
    """Fit a model on texts with alternating 0/1 labels, mixed with duplicate, null and invalid rows."""
    docs = create_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (-1, None)]
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    return fit_fn(
        docs,
        create_df(
            spark,
            [*labels, (0, 0), (1, None), (2, 7), (None, 1), (-1, 0), (10**6, 1)],
            LABEL_SCHEMA,
        ),
    )


def collect_scores(spark, score_fn, model, texts):
    scored_df = score_fn(create_df(spark, list(enumerate(texts))), model)
    return [value for _, value in sorted(scored_df.select("doc_id", "score").collect())]


def test_toxicity_learns_words_stems_and_skip_grams(spark):
    # The insults are synthetic. "you" and "grump" are only toxic when separated by one word.
    insults = ["blorgish", "blorgest", "you {} grump"]
    phrases = [
        insults[seed % 3].format(seed) if seed % 2 else "grump you"
        for seed in range(400)
    ]
    texts = [
        f"{generate_sentence(seed)} {phrase} {generate_sentence(1000 + seed)}"
        for seed, phrase in enumerate(phrases)
    ]
    model = fit_model(spark, toxicity.fit_toxicity, texts)
    toxic = [
        "Blorgish!",
        f"{generate_sentence(900)} blorging",
        "you old grump",
        f"{generate_sentence(901, 80_000)} blorgish",
    ]
    non_toxic = [
        None,
        "",
        "grump you",
        generate_sentence(902),
        generate_sentence(903, 80_000),
    ]
    scores = collect_scores(spark, toxicity.score_toxicity, model, toxic + non_toxic)
    assert [score > 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        non_toxic
    )
    assert len(model["weights"]) < 200


def reference_features(text, start=0, end=None):
    """Return the unhashed word, stem and skip-gram features that begin in the word range [start, end)."""
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    counts = Counter()
    for pos, word in list(enumerate(words))[max(start, 0) : end]:
        counts.update(
            [
                word,
                *(("stem", word[:size]) for size in (4, 5, 6, 7) if len(word) >= size),
            ]
        )
        counts.update(
            (word, gap, other) for gap, other in enumerate(words[pos + 1 : pos + 4])
        )
    return {
        (feature, occurrence)
        for feature, count in counts.items()
        for occurrence in range(min(count, 3))
    }


def reference_ftrl(examples, learner):
    """Train FTRL with scalar updates and return each feature's contribution to the margin."""
    doc_freq, toxic_freq = (
        Counter(
            f for features, label in examples if label >= min_label for f in features
        )
        for min_label in (0, 1)
    )
    base_rate = (sum(label for _, label in examples) + 1) / (len(examples) + 2)
    values = {"bias": 1}
    for feature in (feature for feature in toxic_freq if toxic_freq[feature] > 1):
        lift = max(
            (toxic_freq[feature] + 3 * base_rate) / (doc_freq[feature] + 3) - base_rate,
            0,
        ) / (1 - base_rate)
        values[feature] = (2 * lift) ** 2 * (
            0.3 if isinstance(feature[0], tuple) and len(feature[0]) == 3 else 1
        )
    z, sq_grad_sum = Counter(), Counter()

    def compute_weight(feature):
        thresholded_z = math.copysign(max(abs(z[feature]) - learner.l1, 0), z[feature])
        return -thresholded_z / (
            (learner.beta + sq_grad_sum[feature] ** 0.5) / learner.alpha + learner.l2
        )

    for features, label in examples * learner.epochs:
        weights = {
            feature: compute_weight(feature)
            for feature in values.keys() & {"bias", *features}
        }
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[feature] * values[feature] for feature in weights)
                )
            )
            - label
        )
        for feature, prev_sum in (
            (feature, sq_grad_sum[feature]) for feature in weights
        ):
            sq_grad_sum[feature] += (gradient := error * values[feature]) ** 2
            z[feature] += (
                gradient
                - (sq_grad_sum[feature] ** 0.5 - prev_sum**0.5)
                / learner.alpha
                * weights[feature]
            )
    return {
        feature: compute_weight(feature) * value for feature, value in values.items()
    }


def test_toxicity_scores_match_unhashed_reference_ftrl(spark):
    # The insult is synthetic.
    texts = [
        f"{generate_sentence(seed, 12)} {'Blorg, you blorgish blorg' * (seed % 2)}"
        for seed in range(80)
    ]
    learner = toxicity.FtrlConfig(l1=0.05, min_updates=0)
    labels = create_df(spark, [(n, n % 2) for n in range(80)], LABEL_SCHEMA)
    model = toxicity.fit_toxicity(
        create_df(spark, list(enumerate(texts))), labels, learner=learner
    )
    order = sorted(range(80), key=lambda n: hashlib.sha256(texts[n].encode()).digest())
    weights = reference_ftrl(
        [(reference_features(texts[n]), n % 2) for n in order], learner
    )

    test_texts = [
        "",
        "you blorging",
        generate_sentence(90, 30),
        f"{generate_sentence(91, 300)} blorg {generate_sentence(92, 300)}",
    ]
    expected = []
    for text in test_texts:
        passages = [
            reference_features(text, start, start + 256)
            for start in range(-128, len(text.split()) + 1, 128)
        ]
        margin = weights["bias"] + max(
            sum(weights.get(feature, 0) for feature in passage) for passage in passages
        )
        expected.append(1 / (1 + math.exp(-margin)))
    assert collect_scores(
        spark, toxicity.score_toxicity, model, test_texts
    ) == pytest.approx(expected)


def plain_terms(text):
    """Count a text's hashed words and word shapes. Only the hashing is shared with the code under test."""
    words = text.encode().split()
    counts = np.zeros(2048)
    np.add.at(
        counts,
        arrays.hash_to_bucket(
            arrays.hash_words(ragged(words), arrays.NON_SPACE_MASK).values, 1024
        ),
        1,
    )
    shape_patterns = [
        b"[a-z]",
        b"^[A-Z]",
        b".[A-Z]",
        b"[0-9]",
        b"[.,;:'-]",
        rb"[^A-Za-z0-9.,;:'\x80-\xff-]",
    ]
    for prev_word, word in zip([b"", *words], words):
        shape_bits = sum(
            1 << bit
            for bit, pattern in enumerate(shape_patterns)
            if re.search(pattern, word)
        )
        counts[
            1024
            + shape_bits
            + 64 * (prev_word.lower() == word.lower())
            + 128 * min(len(word) // 4, 7)
        ] += 1
    return counts


def test_quality_scores_match_reference_knn_with_exact_svd(spark):
    def generate_text(seed):
        rng = random.Random(seed)
        transforms = [
            str,
            str.title,
            str.upper,
            "{0} {0}".format,
            "{}7!".format,
            "{}.".format,
        ]
        return " ".join(
            rng.choice(transforms)(word) for word in generate_sentence(seed).split()
        )

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    train_texts = [*map(generate_text, range(24))]
    test_texts = [*map(generate_text, range(30, 50))]
    labels = np.arange(24) % 2
    idf = 1 + np.log(
        25 / (1 + np.count_nonzero([*map(plain_terms, train_texts)], axis=0))
    )

    def tfidf(text):
        words, shapes = np.split(np.sqrt(plain_terms(text)) * idf, 2)
        return np.append(0.3 * normalize(words), normalize(shapes))

    components = np.linalg.svd([*map(tfidf, train_texts)], full_matrices=False).Vh[:12]
    cosines = np.array(
        [
            [
                normalize(components @ tfidf(a)) @ normalize(components @ tfidf(b))
                for b in train_texts
            ]
            for a in test_texts
        ]
    )
    expected = [
        np.average(labels, weights=row**16 * (row >= np.sort(row)[-15]))
        for row in cosines
    ]
    labels_df = create_df(spark, list(enumerate(labels.tolist())), LABEL_SCHEMA)
    model = quality.fit_quality(
        create_df(spark, list(enumerate(train_texts))), labels_df, dimensions=12
    )
    assert collect_scores(
        spark, quality.score_quality, model, test_texts
    ) == pytest.approx(expected, abs=1e-3)


def test_l1_penalty_keeps_uninformative_weights_at_zero():
    rng = np.random.default_rng(0)
    examples = [
        np.append(rng.choice(np.arange(2, 500), 5, replace=False), step % 2)
        for step in range(1000)
    ]
    weights = toxicity.FtrlConfig(l1=1, min_updates=0).fit(
        examples, np.arange(1000) % 2, np.ones(500)
    )
    assert weights[0] < -3 and weights[1] > 3
    assert not weights[2:].any()


def test_quality_separates_prose_from_junk(spark):
    def generate_junk(seed, words=40):
        corruptions = [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
            lambda word: f"{word} {word} {word}",
        ]
        return " ".join(
            map(corruptions[seed % 3], generate_sentence(seed, words).split())
        )

    model = fit_model(
        spark,
        quality.fit_quality,
        [
            generate_sentence(seed) if seed % 2 else generate_junk(seed)
            for seed in range(200)
        ],
    )
    good = [generate_sentence(900), generate_sentence(901, 80_000)]
    bad = [
        generate_junk(900),
        generate_junk(901),
        generate_junk(902, 30_000),
        None,
        "",
        " \n",
    ]
    scores = collect_scores(spark, quality.score_quality, model, good + bad)
    assert [round(score) for score in scores] == [1] * len(good) + [0] * len(bad)
    assert scores[-3:] == [0, 0, 0]


def test_batched_knn_matches_reference_and_includes_ties():
    rng = np.random.default_rng(0)
    num_terms = quality.WORD_TERMS + quality.FORM_TERMS
    vectors = np.repeat(quality._l2_normalize(rng.normal(size=(40, 3))), 2, axis=0)
    basis = rng.normal(size=(num_terms, 3))
    model = {
        "idf": np.ones(num_terms),
        "basis": basis,
        "vectors": vectors,
        "labels": rng.random(80),
    }
    texts = ragged([generate_sentence(seed, 5).encode() for seed in range(700)])
    expected = []
    for embedding in (
        quality._tfidf_vectors(quality._term_counts(texts), model["idf"])
        @ model["basis"]
    ):
        cosines = vectors @ embedding / np.linalg.norm(embedding)
        neighbours = np.argsort(-cosines)[:4]
        expected.append(
            np.average(
                model["labels"][neighbours],
                weights=cosines[neighbours] ** quality._VOTE_WEIGHT_EXPONENT,
            )
        )
    assert quality._knn_scores(texts, model, neighbours=3) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (quality.fit_quality, quality.score_quality),
        (toxicity.fit_toxicity, toxicity.score_toxicity),
    ],
)
def test_handles_empty_inputs(spark, fit, score):
    model = fit(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert collect_scores(spark, score, model, ["some text"]) == [0.5]
    assert collect_scores(spark, score, model, []) == []


def test_sampling_respects_row_and_byte_limits(spark):
    docs = create_df(spark, [(doc_id, f"{doc_id:0100}") for doc_id in range(500)])
    labels = create_df(spark, [(doc_id, 1) for doc_id in range(500)], LABEL_SCHEMA)
    assert 30 < labelled_sample(docs, labels, 50).count() <= 50
    assert len(quality.fit_quality(docs, labels, sample_bytes=1_000)["labels"]) == 10


@pytest.mark.parametrize(
    ("query", "column", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_accuracy(spark, test_data, query, column, least_recall):
    data_dir = f"{test_data}/sf0.1"
    rows = (
        query(spark, data_dir)
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    negatives, positives = (
        [row.predicted for row in held_out_rows if row[column] == label]
        for label in (0, 1)
    )
    assert np.mean(positives) >= least_recall
    assert np.mean(negatives) <= 0.02
