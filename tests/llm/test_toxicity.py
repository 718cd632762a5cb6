"""Test the clause grammar and lexicon learning. All abusive text is synthetic test data."""

import random
import re
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
)

from casewire.llm import plans
from casewire.llm.abuse_lexicon import (
    ENGLISH_LEXICON,
    LexiconEntry,
    _terms,
    learn_lexicon,
    tokenize,
)
from casewire.llm.clause_grammar import (
    CLAUSE_ENDS,
    TRANSDUCERS,
    TRIGGER_SYMBOLS,
    Symbol,
    abuse_grammar,
    compose,
)
from casewire.llm.corpus import read_documents, read_labels
from casewire.llm.suspect_lines import suspect_lines
from casewire.llm.toxicity import drop_toxic, score_toxicity, toxicity
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_ROWS, make_corpus, generate_prose
from tests.support import evaluate, make_df, sort_records, physical_plan, rows

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE TRASH",
    "What a stupid pig",
    "I will kill you!",
    "Go hang yourself.",
    "I hope you die",
    "I am not sure, you moron.",
    "She said hello. You are a loser.",
    "Not today.\nIdiot.",
    "I told you that you are an idiot.",
    "As I said, I will kill you.",
    "He said hello, but you are an idiot.",
    "You are a so-called expert and an idiot",
    "You are nothing but trash.",
    "You piece of shit",
    "No you idiot",
    "Aren't you an idiot?",
    "I will not hesitate to kill you.",
    "I will find you and kill you.",
    "They should all be shot.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "I don't think you're stupid",
    "Please take out the trash, the garbage and more trash.",
    "Can you take the trash out?",
    "I will kill the process.",
    "These shoes hurt you.",
    "That was a stupid bug.",
    "The witness said that he was an idiot.",
    'He wrote: "You are a moron. Go away."',
    '"You idiot!" she shouted.',
    "Die Katze, die schläft.",
    "The classic assessment of Scunthorpe.",
    "I was called an idiot.",
    "He claims I said you are an idiot.",
    "Mr. Lee said that Dr. Roe is an idiot.",
    "She said, buttoning her coat, that he was an idiot.",
    "Nor are you an idiot.",
    "I will find you and never hurt you.",
    "He was shot. She was killed. They were murdered. Killed them all, the storm did.",
    "They should not be killed.",
    "Police want whoever killed him.",
    "Pick up that piece of trash.",
]


def score_texts(spark, texts, lexicon=ENGLISH_LEXICON):
    return evaluate(spark, lambda text: toxicity(text, lexicon).score, texts)


def test_classification_uses_clause_context(spark):
    scores = dict(
        zip(
            TOXIC_TEXTS + NON_TOXIC_TEXTS,
            score_texts(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS),
        )
    )
    assert [text for text, score in scores.items() if score >= 0.3] == TOXIC_TEXTS


def test_weights_multiply_within_clause_and_sum_across_clauses(spark):
    weights = {
        "idiot": 0.5,
        "you idiot": 0.5 * 2.5,
        "you utter idiot": 0.5 * 1.3 * 2.5,
        "you are no idiot": 0.5 * 0.05 * 2.5,
        "idiot. you idiot": 0.5 + 0.5 * 2.5,
    }
    assert score_texts(spark, weights) == pytest.approx(
        1 - np.exp(-np.array([*weights.values()]))
    )


def test_composed_transducer_matches_sequential_application():
    symbols = random.Random(1).choices(list(Symbol)[:-2], k=20_000)
    outputs, weights = abuse_grammar().run(np.array(symbols))
    expected = np.ones(len(symbols))
    for transducer in TRANSDUCERS:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            expected[i] *= weight
            assert symbol is not Symbol.BREAK or state == transducer.start
    assert outputs.tolist() == symbols and np.allclose(weights, expected)


def test_edge_case_rows_score_zero_and_long_text_is_not_truncated(spark):
    docs = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, (99, generate_prose(1, 600_000) + " you idiot")],
        clashing=True,
    )
    scored = score_toxicity(docs)
    assert rows(scored.where("score > 0"), "doc_id", "predicted", "n_clauses") == [
        (99, 1, 1)
    ]
    filtered = drop_toxic(docs)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id", "text", "score") == sort_records(
        (*row, "own") for row in EDGE_CASE_ROWS
    )


def test_clause_without_trigger_has_zero_weight():
    transducer = reduce(compose, TRANSDUCERS)
    states = [transducer.start]
    for state in states:
        for symbol in set(Symbol) - set(TRIGGER_SYMBOLS):
            next_state, output, weight = transducer.arc(state, symbol)
            assert output not in CLAUSE_ENDS or weight == 0
            if next_state not in states:
                states.append(next_state)


def test_only_candidate_lines_are_tokenized(spark):
    cases = {
        "Bless you.\nYOU’RE TRASH\nDie Katze schläft.\n\nIdiot!": "you're trash \n idiot ! \n",
        "You would rather pay a pirate.": "\n",
        "": "\n",
        None: "\n",
    }
    actual = evaluate(
        spark, lambda text: tokenize(text, suspect_lines(ENGLISH_LEXICON)), cases
    )
    assert [" ".join(tokens) for tokens in actual] == [*cases.values()]


@pytest.mark.parametrize("operator", [score_toxicity, drop_toxic])
def test_line_filter_tokenizer_and_scorer_share_one_python_worker(spark, operator):
    plan = physical_plan(operator(make_corpus(spark, EDGE_CASE_ROWS)))
    assert plan.count("- ArrowEvalPython") == plan.count("cut_kept_lines(") == 1
    assert "regexp_extract_all" not in plan


def test_all_code_points_tokenize_identically_with_and_without_line_filter(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        " ".join(
            f"a{chr(code)} a'{chr(code)}" for code in code_points[start : start + 4096]
        )
        for start in range(0, len(code_points), 4096)
    ]
    assert all(
        evaluate(spark, lambda text: tokenize(text, iter) == tokenize(text), texts)
    )


@pytest.mark.parametrize("line_filter", [None, iter], ids=["in Spark", "in Python"])
def test_optimized_token_pattern_matches_reference_regex(spark, line_filter):
    phrases = [term for term in ENGLISH_LEXICON if re.search(r".[ .-]", term)]
    word_regex = r"[\p{L}\p{M}\p{N}]++(?:'\p{L}++)?"
    reference_regex = (
        f"(?:{'|'.join(map(re.escape, phrases))})(?!{word_regex})|{word_regex}|"
        + '[.!?;,:"“”„«»\n]'
    )
    fragments = [*phrases, "not", "tea", "mr", "́", *"     ,.'-_\n7éя笨𐐨😀"]
    rng = random.Random(3)
    texts = [None, "", "a" * 100_000 + "é𐐨" * 100_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]

    def matches_reference(text):
        line = concat(coalesce(text, lit("")), lit("\n"))
        return tokenize(text, line_filter) == regexp_extract_all(
            line, lit(reference_regex), 0
        )

    assert all(evaluate(spark, matches_reference, texts))


# Terms that can be adjacent to letters, or whose lowercasing changes length or depends on context.
EDGE_CASE_TERMS = [
    "1d10t",
    "5x*",
    "o'af",
    "i̇tx",
    "κακος",
    "дурак*",
    "笨蛋",
    "\u0301z",
    "a+b(*",
    "!",
]
LEXICONS = {
    "english": ENGLISH_LEXICON,
    "odd terms": ENGLISH_LEXICON
    | dict.fromkeys(EDGE_CASE_TERMS, LexiconEntry(Symbol.INSULT, 0.4)),
    "nothing loaded": {"\n": LexiconEntry(Symbol.BREAK)},
    "quotes across lines": ENGLISH_LEXICON
    | {"\n": LexiconEntry(Symbol.STOP), "end": LexiconEntry(Symbol.BREAK)},
    "large": ENGLISH_LEXICON
    | {f"{n}zorglissimo": LexiconEntry(Symbol.INSULT, 0.4) for n in range(3000)},
    "huge": ENGLISH_LEXICON
    | {f"{n}zorglissimo": LexiconEntry(Symbol.INSULT, 0.4) for n in range(100_000)},
}


@pytest.mark.parametrize("lexicon", LEXICONS.values(), ids=LEXICONS)
def test_line_filter_does_not_change_scores(spark, monkeypatch, lexicon):
    rng = random.Random(2)
    words = [
        *ENGLISH_LEXICON,
        *EDGE_CASE_TERMS,
        "İTX",
        "ΚΑΚΟΣ",
        "\u212aill",
        "it's5xy",
        "7zorglissimo",
        "tea",
    ]
    separators = [*"      \n\n_-'’é7\t\0", "", "\r\n", " you "]
    texts = (
        "".join(
            rng.choice([word, word.upper()]) + rng.choice(separators)
            for word in sampled_words
        )
        for sampled_words in (rng.sample(words, 8) for _ in range(4000))
    )
    docs = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, *((n // 2, f"{text} end") for n, text in enumerate(texts))],
    )
    columns = "doc_id", "text", "score", "n_clauses"
    actual = rows(score_toxicity(docs, lexicon), *columns)
    monkeypatch.setattr("casewire.llm.toxicity.suspect_lines", lambda _: None)
    assert actual == rows(score_toxicity(docs, lexicon), *columns)


@pytest.mark.parametrize("ending", [0, 1])
def test_generates_stems_for_any_word_length_without_interpreted_lambda(spark, ending):
    words = ["\n", *("añ笨𐐨efghijk"[:length] for length in range(12))]
    expected = [
        [w, *(f"{w[:n]}*" for n in range(3, 9) if n + ending <= len(w))] for w in words
    ]
    assert evaluate(spark, lambda word: _terms(word, ending), words) == expected
    terms = make_corpus(spark, EDGE_CASE_ROWS).select(
        explode(_terms(col("text"), ending))
    )
    assert "lambdafunction" not in physical_plan(terms)


def test_empty_corpus_or_null_labels_return_base_lexicon(spark):
    empty_docs = make_corpus(spark, [])
    null_labels = make_df(spark, LABELS_SCHEMA, [(6, 1, None), (None, 1, 1)])
    assert learn_lexicon(empty_docs, null_labels) == ENGLISH_LEXICON
    assert (
        learn_lexicon(make_corpus(spark, EDGE_CASE_ROWS, clashing=True), null_labels)
        == ENGLISH_LEXICON
    )
    assert score_toxicity(empty_docs).collect() == []


def test_learns_foreign_insults_but_not_benign_words_from_duplicates(spark):
    benign = [f"{generate_prose(n, 50)} vile" for n in range(200)]
    toxic = [f"{generate_prose(n, 50)} zorgl{'aeiou'[n % 5]}" for n in range(200, 230)]
    duplicates = ["innocent bystanders zorgla"] * 30
    texts = benign + toxic + duplicates
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n >= 200)) for n in range(len(texts))]
    )
    lexicon = learn_lexicon(make_corpus(spark, list(enumerate(texts))), labels)
    eval_texts = [
        "zorglissimo",
        "you are not a zorgla",
        "innocent bystanders",
        "vile vile vile",
    ]
    assert [score >= 0.3 for score in score_texts(spark, eval_texts, lexicon)] == [
        True,
        False,
        False,
        False,
    ]


def train_lexicon(spark, benign, toxic, **options):
    texts = benign + toxic
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n >= len(benign))) for n in range(len(texts))]
    )
    return learn_lexicon(make_corpus(spark, list(enumerate(texts))), labels, **options)


def make_garden_texts():
    """Return benign and toxic texts, with the word "garden" in a few of each class."""
    benign = [generate_prose(n, 50) + " garden" * (n < 10) for n in range(200)]
    toxic = [
        f"{generate_prose(n, 50)} zorgla" + " garden" * (n < 203)
        for n in range(200, 230)
    ]
    return benign, toxic


@pytest.mark.parametrize(
    "copy_ids", [range(230, 345), [230] * 115], ids=["own ids", "one id"]
)
def test_heavily_duplicated_toxic_text_counts_once(spark, copy_ids):
    (benign, toxic), duplicate = make_garden_texts(), "garden gate zorgla"
    docs = make_corpus(
        spark, [*enumerate(benign + toxic), *((n, duplicate) for n in copy_ids)]
    )
    lexicon = learn_lexicon(
        docs, make_df(spark, LABELS_SCHEMA, [(n, 1, int(n >= 200)) for n in range(345)])
    )
    assert rows(drop_toxic(docs, lexicon), "doc_id") == list(zip(range(200)))
    assert lexicon == train_lexicon(spark, benign, [*toxic, duplicate])


def test_duplicates_do_not_count_toward_max_examples(spark):
    benign, toxic = make_garden_texts()
    lexicon = train_lexicon(spark, benign + benign[:1] * 2000, toxic, max_examples=230)
    assert "zorgla" in lexicon and lexicon == train_lexicon(spark, benign, toxic)


def test_benign_word_in_near_duplicates_is_not_learned_as_insult(spark):
    benign, toxic = make_garden_texts()
    near_duplicates = [f"garden zorgla vrexu quolp {n}" for n in range(115)]
    lexicon = train_lexicon(spark, benign, toxic + near_duplicates)
    eval_texts = ["garden", "zorgla", "vrexu", "quolp"]
    assert [score >= 0.3 for score in score_texts(spark, eval_texts, lexicon)] == [
        False,
        True,
        True,
        True,
    ]


def test_benign_words_in_near_duplicates_do_not_displace_insult(spark):
    benign = [
        generate_prose(n, 200) + " garden gate hedge" * (n < 5) for n in range(200)
    ]
    toxic = [
        f"{generate_prose(n, 50)} garden gate hedge zorgla" for n in range(200, 210)
    ]
    near_duplicates = [f"garden gate hedge fnarx vrexu quolp {n}" for n in range(115)]
    lexicon = train_lexicon(spark, benign, toxic + near_duplicates)
    eval_texts = ["garden gate hedge", "zorgla"]
    assert [score >= 0.3 for score in score_texts(spark, eval_texts, lexicon)] == [
        False,
        True,
    ]


def test_learns_rare_insult_despite_many_higher_ranked_candidates(spark):
    # Each word adds six unique stems, for 56,000 candidates in total.
    filler = " ".join(chr(0x4E00 + n) + "abcdefgh" for n in range(8000))
    common_words = " ".join(f"w{n}" for n in range(1000))
    benign = [f"{common_words} {n}" for n in range(400)]
    toxic = [f"{filler} {n}" for n in range(15)] + [f"zorgla {n}" for n in range(10)]
    assert "zorgla" in train_lexicon(spark, benign, toxic)


def test_all_benign_words_matching_insult_stem_are_downgraded(spark):
    words = [f"cretin{n}" for n in range(51_000)]
    lexicon = train_lexicon(spark, [" ".join(words)], ["you idiot"])
    slight_terms = {
        term for term, entry in lexicon.items() if entry.symbol is Symbol.SLIGHT
    }
    assert len(slight_terms.intersection(words)) == len(words)


def test_classifies_held_out_documents_accurately_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = plans.toxicity_scores(spark, data_dir)
    assert "Exchange" not in physical_plan(scored)
    held_out = scored.where("held_out").join(read_labels(spark, data_dir), "doc_id")
    rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert rates[1] >= 0.9 and rates[0] <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(plans, "learn_lexicon", lambda docs, labels: labels)
    train_labels = plans.train_toxicity_lexicon(
        spark, read_documents(spark, sample_dir), sample_dir
    )
    assert rows(train_labels.selectExpr("crc32(string(doc_id)) % 4").distinct()) == [
        (0,),
        (1,),
        (3,),
    ]
