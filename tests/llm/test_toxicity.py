"""Tests for fuzzy matching, context weighting, and the trained toxicity model.

The insults and their misspellings in this file are made up for the tests.
"""

import gc
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import collect_sorted_rows
from voltledger.llm import queries
from voltledger.llm.fuzzy_lexicon import Lexicon, allowed_edits
from voltledger.llm.toxic_hits import OBFUSCATED_FORM, find_hits
from voltledger.llm.toxicity import ToxicityModel

INSULTS = ("blockhead", "nitwit", "dolt")


def edit_distance(source: str, target: str) -> int:
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source, 1):
        prev_row, row = rows[-1], [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
            if (
                i > 1
                and j > 0
                and (source[i - 2], source_char) == (target_char, target[j - 1])
            ):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


def distance_to_term(word: str, term: str) -> int:
    if not term.endswith("*"):
        return edit_distance(word, term)
    return min(edit_distance(word[:n], term[:-1]) for n in range(len(word) + 1))


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit on texts where every fifth is toxic, one has many near-duplicates, and "bolt" is benign."""
    rng, texts = random.Random(9), []
    for seed in range(300):
        words = [*generate_text(seed).split(), "bolt"]
        for insult in (
            rng.choices(INSULTS, k=rng.randint(2, 4)) if seed % 5 == 0 else ()
        ):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    texts += [f"{texts[0]} {copy}" for copy in range(30)]
    label_rows = [(i, int(i % 5 == 0 or i >= 300)) for i in range(len(texts))]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (901, 0), (5000, 1)]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    return ToxicityModel.fit(docs_df, labels(spark, label_rows + edge_case_labels))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=8),
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=3),
    st.lists(st.text("abé😀", max_size=12), max_size=30),
)
def test_automata_match_reference_edit_distance(terms, stems, words):
    terms = [
        *terms,
        "ab" * 14 + "a",
        *[f"{stem}*" for stem in (*stems, "éb" * 14 + "é")],
    ]
    words = [*words, "ab" * 15 + "a", "ab" * 16, "ba" * 14, "éb" * 14, "a" + "éb" * 40]
    expected = []
    for word in words:
        distances = [
            (distance_to_term(word, term), index) for index, term in enumerate(terms)
        ]
        matches = [
            (edits, n) for edits, n in distances if edits <= allowed_edits(terms[n])
        ]
        expected.append(min(matches, default=(-1, -1))[::-1])
    assert list(zip(*Lexicon(terms).nearest(pa.array(words)))) == expected


def test_obfuscation_costs_no_edits_and_transposition_costs_one():
    lexicon = Lexicon(["idiot", "moron", "stupid", "grump*", "sot", "n00b"])
    cases = {
        "id10t": ("idiot", OBFUSCATED_FORM),
        "m0r0n": ("moron", OBFUSCATED_FORM),
        "m**on": ("moron", OBFUSCATED_FORM),
        "stuipd": ("stupid", 1),
        "5tu1pd": ("stupid", OBFUSCATED_FORM),
        "9rumpy": ("grump*", OBFUSCATED_FORM),
        "s0t": ("sot", OBFUSCATED_FORM),
        "grump2": ("grump*", 0),
        "n00b": ("n00b", 0),
    }
    words = [*cases, "507", "m7r7n", "tsuipd"]
    hits = find_hits(pa.array(words), lexicon)
    actual = zip(hits.rows, hits.terms, hits.forms)
    assert {
        words[row]: (lexicon.terms[term], form) for row, term, form in actual
    } == cases


def test_matching_frees_arrays_without_garbage_collection():
    lexicon = Lexicon(INSULTS)
    words = pa.array(generate_text(1, 100_000).split())
    lexicon.nearest(words)
    gc.disable()
    tracemalloc.start()
    try:
        lexicon.nearest(words)
        lexicon_filter = tracemalloc.Filter(True, "*fuzzy_lexicon.py")
        retained_bytes = sum(
            trace.size
            for trace in tracemalloc.take_snapshot()
            .filter_traces([lexicon_filter])
            .traces
        )
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < len(words)


def test_context_distinguishes_quotation_from_abuse():
    cases = {
        "What a nitwit.": [1.0],
        "You utter nitwit!": [2.0],
        'The sign read "you utter nitwit", sadly.': [0.2],
        "Le panneau : « quel nitwit » !": [0.2],
        "She called him a nitwit": [0.4],
        "He said: “Go away at once, right now, nitwit!” What a nitwit.": [0.08, 1.0],
        '"Fine," nitwit, "go on."': [1.0],
        'It is 5" long, nitwit, and it all ends with "you said': [1.0],
        "nitwit\" it's the dolt's": [1.0, 1.0],
    }
    hits = find_hits(pa.array(cases), Lexicon(INSULTS))
    actual = [
        hits.context[hits.rows == row].round(2).tolist() for row in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_lexicon_learns_insults_but_not_other_words_from_near_duplicates(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)


def test_flags_misspellings_but_not_quotations_or_similar_benign_words(spark, model):
    cases = {
        "you nitwit": True,
        "what a blokhed, a real nittwit and a d0lt": True,
        "N1TWIT,bl*ckhe@d!!": True,
        generate_text(1, 400_000) + " you nitwit, you blockhead": True,
        'The word "nitwit" is milder than the word "blockhead".': False,
        "a bolt, a bolt and a third bolt": False,
    }
    scores = collect_sorted_rows(model.scores(documents(spark, enumerate(cases))))
    assert [score >= 0.5 for _, score in scores] == list(cases.values())
    hits_df = model.hits(documents(spark, [(1, "a blokhed or d0lt")]))
    assert collect_sorted_rows(hits_df, "word", "term", "form") == [
        ("blokhed", "blockhead", 2),
        ("d0lt", "dolt", OBFUSCATED_FORM),
    ]


def test_rare_forms_are_learned_from_shared_stem(spark):
    forms = [f"grump{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrst"]
    toxic_texts = [
        f"{generate_text(seed)} {form} {generate_text(seed + 1000, 5)}"
        for seed, form in enumerate(forms)
    ]
    toxic_texts += [
        f"{generate_text(seed)} grumpiness {generate_text(seed + 1000, 5)}"
        for seed in range(30, 40)
    ]
    texts = toxic_texts + [f"{generate_text(seed)} grumble" for seed in range(40, 300)]
    labels_df = labels(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    assert model.lexicon.terms == ("grump*", "grumpiness")
    cases = {"such grumpishness": True, "such gr*mpiness": True, "they grumbled": False}
    scores = collect_sorted_rows(model.scores(documents(spark, enumerate(cases))))
    assert [score >= 0.5 for _, score in scores] == list(cases.values())


def test_lexicon_excludes_words_unique_to_one_long_toxic_document(spark):
    rng = random.Random(4)
    outlier_text = " ".join(
        f"qwq{rng.choice('abcdefgh')}{rng.choice('abcd')}" for _ in range(20_000)
    )
    texts = [outlier_text] + [
        generate_text(seed) + " nitwit" * (seed < 20) for seed in range(1, 200)
    ]
    labels_df = labels(spark, [(i, int(i < 20)) for i in range(len(texts))])
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    assert model.lexicon.terms == ("nitwit",)


def test_edge_case_documents_get_the_same_non_toxic_score(spark, model):
    scores = [
        row.score
        for row in model.scores(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    ]
    assert scores == [scores[0]] * len(EDGE_CASE_DOCUMENTS) and 0 <= scores[0] < 0.1
    assert model.scores(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("known", "is_toxic"), [((), False), (("Nitwit",), True)])
def test_model_without_labels_flags_only_known_terms(spark, known, is_toxic):
    untrained = ToxicityModel.fit(documents(spark, []), labels(spark, []), known)
    assert (
        untrained.scores(documents(spark, [(1, "you nitwit")])).first().score > 0.5
    ) == is_toxic


def test_max_labelled_samples_from_all_labels(spark):
    texts = [generate_text(seed, 20) + " nitwit" * (seed >= 300) for seed in range(400)]
    labels_df = labels(spark, [(i, int(i >= 300)) for i in range(400)])
    sampled_model = ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels_df, max_labelled=80
    )
    assert sampled_model.lexicon.terms == ("nitwit",)
    assert 0.8 < sampled_model.term_weights[0, 0] < 0.95


def test_toxicity_scores_query_is_accurate_on_held_out_documents(
    spark, sample_dir, sample
):
    labels_by_id = dict(sample("labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    outcomes = [
        (labels_by_id[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels_by_id
    ]
    assert len(scores) == len(sample("documents", "doc_id"))
    assert outcomes.count((1, 1)) > 4 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
    assert sum(label == predicted for label, predicted in outcomes) >= 0.95 * len(
        outcomes
    )
