"""Test the toxicity grammar and lexicon learning from labels. All abusive text is synthetic."""

import random
import zlib

import pytest

from creditmart.llm import queries, toxic_lexicon
from creditmart.llm.toxic_grammar import Grammar
from creditmart.llm.toxicity import ToxicityModel, fit_toxicity
from tests.brute_force import pairwise_auc
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_labels,
    generate_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

GRAMMAR = Grammar({"idiot": 1.0, "jerk": 0.5, "blarg*": 1.0})


@pytest.mark.parametrize(
    "clause, pattern, strength",
    [
        ("You are an IDIOT", "insult", 1.0),
        ("idiot that you are", "insult", 1.0),
        ("what an idiot", "insult", 0.4),
        ("you jerk", "insult", 0.5),
        ("you blargle", "insult", 1.0),
        ("you aren’t an idiot", "negated insult", 0.1),
        ("no, you idiot", "insult", 1.0),
        ("not for one moment you idiot", "insult", 1.0),
        ("you are not an idiot but a jerk", "insult", 0.5),
        ("Kim said you are an idiot", "reported insult", 0.25),
        ('the note read "you idiot"', "reported insult", 0.25),
        ('you wrote "fine"; it was "fine" you idiot', "insult", 1.0),
        ("“Go away. You idiot!”", "reported insult", 0.25),
        ("“Go away.” You idiot!", "insult", 1.0),
        ("Kim said you are no idiot", "reported negated insult", 0.025),
        ("I will really hurt you", "threat", 1.0),
        ("I will never hurt you", "negated threat", 0.1),
        ("I won't hurt you", "negated threat", 0.1),
        ("kill them", "incitement", 1.0),
    ],
)
def test_clause_matches_highest_scoring_pattern(clause, pattern, strength):
    [matched] = GRAMMAR.clauses(clause)
    assert matched[2:] == (pattern, pytest.approx(strength))


@pytest.mark.parametrize(
    "text",
    [
        "I will kill the process",
        "smoking can kill you",
        "you love beef jerky",
        "idiotic",
        "",
    ],
)
def test_benign_text_has_no_matches(text):
    assert list(GRAMMAR.clauses(text)) == []


def test_context_does_not_cross_clause_boundaries():
    text = "İt is not so. Idiot! Thank you."
    [clause] = GRAMMAR.clauses(text)
    assert (text[clause.start : clause.end], clause.strength) == (
        " Idiot!",
        pytest.approx(0.4),
    )


def test_without_positive_labels_default_model_flags_only_direct_abuse(spark):
    texts = [
        "You are an idiot.",
        "You are not an idiot.",
        None,
        "",
        (None, "I will hurt you"),
    ]
    texts += [(0, generate_text(0, 300_000) + ". You idiot")]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    model = fit_toxicity(docs_df, make_labels(spark, "toxic", [(1, 0), (2, None)]))
    assert model == ToxicityModel()
    assert [row.score >= 0.5 for row in model.score(docs_df).collect()] == [
        1,
        0,
        0,
        0,
        1,
        1,
    ]


def test_learns_new_insults_but_not_cooccurring_words(spark):
    rng = random.Random(3)
    vocabulary = generate_words(3, 2000)
    clean_texts = [
        " ".join(rng.choices(vocabulary, k=40)) + " fool" for _ in range(200)
    ]
    toxic_texts = [
        f"{text} gorp{rng.choice('aeiou')}{n}"
        for n, text in enumerate(clean_texts[:30])
    ]
    toxic_texts += [f"{generate_text(4, 20)} {n} gorpa" for n in range(10)]
    docs_df = make_documents(spark, toxic_texts + clean_texts[30:] + [None])
    labels_df = make_labels(
        spark, "toxic", [(n, int(n < 40)) for n in range(211)] + [(0, 0)]
    )
    model = fit_toxicity(docs_df, labels_df, max_examples=100)
    assert model.lexicon.keys() - ToxicityModel().lexicon.keys() == {"gorp*"}
    unseen_df = make_documents(
        spark, ["such a gorpling", generate_text(4, 20), "a fool"]
    )
    assert [row.score >= 0.5 for row in model.score(unseen_df).collect()] == [
        True,
        False,
        False,
    ]


def test_learns_insult_despite_negated_and_reported_uses_in_clean_texts(spark):
    clauses = [
        "You are a gorp",
        "You are not a gorp",
        "Kim said you are a gorp",
        "Cats are a joy",
    ]
    texts = [f"{generate_text(n, 10)}. {clauses[n % 4]}." for n in range(80)]
    labels_df = make_labels(spark, "toxic", [(n, int(n % 4 == 0)) for n in range(80)])
    scored_df = fit_toxicity(make_documents(spark, texts), labels_df).score(
        make_documents(spark, clauses)
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    def make_text(seed, term_count):
        return ". ".join(
            f"{generate_text(f'{seed} {n}', 6)} {'snake' * (n < term_count)}"
            for n in range(6)
        )

    term_counts = [2, 3, 4] * 10 + [0, 1] * 40
    docs_df = make_documents(
        spark, [make_text(n, count) for n, count in enumerate(term_counts)]
    )
    labels_df = make_labels(
        spark, "toxic", [(n, int(count > 1)) for n, count in enumerate(term_counts)]
    )
    unseen_df = make_documents(
        spark, [make_text("unseen", count) for count in range(4)]
    )
    scored_df = fit_toxicity(docs_df, labels_df).score(unseen_df)
    assert [row.score >= 0.5 for row in scored_df.collect()] == [
        False,
        False,
        True,
        True,
    ]


def test_learns_insult_that_only_occurs_with_known_insults(spark):
    toxic_texts = [
        f"{generate_text(n, 10)} {('idiot', 'moron', 'loser')[n % 3]} gorp"
        for n in range(30)
    ]
    docs_df = make_documents(
        spark, toxic_texts + [generate_text(n, 10) for n in range(30, 90)]
    )
    model = fit_toxicity(
        docs_df, make_labels(spark, "toxic", [(n, int(n < 30)) for n in range(90)])
    )
    assert model.lexicon.keys() - ToxicityModel().lexicon.keys() == {"gorp"}


def test_long_near_duplicates_do_not_prevent_learning_other_insults(spark):
    toxic_texts = [f"{generate_text('rant', 4000)} idiot {n}" for n in range(40)]
    toxic_texts += [f"{n} you gorp" for n in range(100, 105)]
    toxic_texts += [
        f"{n} {('jerk', 'moron', 'loser')[n % 3]} snarl" for n in range(200, 230)
    ]
    docs_df = make_documents(
        spark, toxic_texts + [generate_text(n, 10) for n in range(60)]
    )
    model = fit_toxicity(
        docs_df, make_labels(spark, "toxic", [(n, int(n < 75)) for n in range(135)])
    )
    assert model.lexicon.keys() - ToxicityModel().lexicon.keys() == {"gorp", "snarl"}
    unseen_df = make_documents(spark, ["you are a gorp", generate_text("rant", 50)])
    assert [row.score >= 0.5 for row in model.score(unseen_df).collect()] == [
        True,
        False,
    ]


def test_lexicon_does_not_depend_on_page_size(spark, monkeypatch):
    rng = random.Random(5)
    insults = generate_words(5, 8)
    toxic_texts = [f"{n} {' '.join(rng.sample(insults, 3))}" for n in range(90)]
    docs_df = make_documents(spark, toxic_texts + insults[:2])
    examples_df = docs_df.select((docs_df.doc_id < 90).alias("toxic"), "text")
    single_page_lexicon = toxic_lexicon.learn_lexicon(examples_df)
    assert single_page_lexicon.keys() - ToxicityModel().lexicon.keys() == set(insults)
    monkeypatch.setattr(toxic_lexicon, "PAGE_CUES", 6)
    assert toxic_lexicon.learn_lexicon(examples_df) == single_page_lexicon


def test_training_examples_are_deduplicated_by_doc_id(spark):
    texts = [(0, f"{generate_text(n, 5)} gorp") for n in range(50)] + [
        (1, generate_text(99, 5))
    ]
    model = fit_toxicity(
        make_documents(spark, texts), make_labels(spark, "toxic", [(0, 1), (1, 0)])
    )
    assert model.lexicon.keys() == ToxicityModel().lexicon.keys()


def test_holdout_auc_exceeds_threshold(spark, small_dir):
    report = collect_by_doc_id(queries.toxicity_scores(spark, small_dir))
    assert len(report) == len(read_rows(small_dir))
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labelled = [
        (row["toxic"], report[row["doc_id"]]) for row in read_rows(small_dir, "labels")
    ]
    assert (
        pairwise_auc([(label, row.score) for label, row in labelled if row.held_out])
        > 0.75
    )
