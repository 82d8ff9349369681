"""Tests for text statistics and for the ordering and results of the quality rule cascade."""

import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from skytables.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from skytables.llm.text_statistics import compute_text_statistics
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, extract_words


def reference_statistics(text):
    words = extract_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def plainly_kept(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = reference_statistics(
        text
    )
    words = extract_words(text)
    return n_words >= 20 and not (
        n_repeat_words / n_words > 0.3
        or n_symbols / n_words > 0.2
        or not 2 <= word_chars / n_words <= 15
        or 2 * n_dup_lines > sum(bool(extract_words(line)) for line in text.split("\n"))
        or len(re.findall("[\x00-\x08\ufffd]", text)) / n_words > 0.1
        or "lorem ipsum" in text.lower()
        or sum(any(map(str.isalpha, word)) for word in words) / n_words < 0.7
        or len(re.findall(r"[A-Z]{2}\S*", text)) / n_words > 0.5
        or sum(word == next_word for word, next_word in zip(words, words[1:])) / n_words
        > 0.3
    )


def collect_cascade_results(docs_df, steps):
    return [
        result
        for _, result in sorted(
            collect_rows(docs_df.select("doc_id", apply_cascade("text", steps)))
        )
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a a a ", "a ", "A ", "é#\n", "\n", "\r"]), max_size=40
        ).map("".join)
    )
)
@example(EDGE_CASE_TEXTS)
def test_statistics_match_reference(texts):
    actual = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*actual.values())) == [reference_statistics(text) for text in texts]


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    clean_text = generate_text(np.random.default_rng(1), 80)
    # Deliberately corrupted texts, keyed by the rule expected to reject them.
    cases = {
        None: clean_text,
        "base": "too short",
        "symbols": clean_text.replace(" ", "## "),
        "word_length": clean_text.replace(" ", "x" * 20 + " "),
        "repeated_lines": clean_text + "\nagain" * 5,
        "garbled": clean_text.replace("e", "\ufffd"),
        "placeholder": f"Lorem ipsum {clean_text}",
        "few_letters": clean_text.replace(" ", " 7 "),
        "shouting": clean_text.upper(),
        "stutter": re.sub(r"(\w+)", r"\1 \1", clean_text),
    }
    docs_df = documents(spark, cases.values())
    steps = plan_cascade(docs_df)
    assert sorted(step.rule.name for step in steps) == sorted(
        rule.name for rule in DEFAULT_RULES
    )
    for ordered_steps in (steps, steps[::-1]):
        results = collect_cascade_results(docs_df, ordered_steps)
        assert [(result["rejected_by"], result["kept"]) for result in results] == [
            (name, name is None) for name in cases
        ]


def test_cascade_keeps_only_texts_that_pass_all_rules(spark):
    # Deliberately corrupt each text by applying one template to a random fraction of its words.
    noise_templates = [
        "{0}#",
        "{0}{0}{0}{0}{0}{0}{0}",
        "\nagain\nagain\n",
        "\ufffd{0}",
        "7{1}",
        "AB{0}",
        "{0} {0}",
    ]
    rng, texts = np.random.default_rng(2), []
    for template in noise_templates * 30:
        noise_rate, words = (
            rng.random(),
            generate_text(rng, rng.integers(15, 90)).split(),
        )
        texts.append(
            " ".join(
                template.format(word, index) if rng.random() < noise_rate else word
                for index, word in enumerate(words)
            )
        )
    docs_df = documents(spark, texts)
    assert [
        result["kept"]
        for result in collect_cascade_results(docs_df, plan_cascade(docs_df))
    ] == list(map(plainly_kept, texts))


def test_repeated_lines_rule_ignores_blank_lines(spark):
    clean_text = generate_text(np.random.default_rng(1), 80)
    separators = ["\n", "\n\n", "\r\n \t\r\n"]
    # Inject duplicates so they make up exactly half of the lines (n=3), then more than half (n=4).
    docs_df = documents(
        spark,
        [
            separator.join([clean_text, *["again"] * n, ""])
            for separator in separators
            for n in (3, 4)
        ],
    )
    results = collect_cascade_results(
        docs_df, [CascadeStep(rule, 0, 0) for rule in DEFAULT_RULES]
    )
    assert [result["rejected_by"] for result in results] == [
        None,
        "repeated_lines",
    ] * len(separators)


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "redundant", "idle")]
    rejection_mask = np.array(
        [[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool
    )
    steps = order_rules(rules, rejection_mask, np.array([10.0, 1.0, 2.0, 0.5]))
    expected = [("cheap", 0.5), ("dear", 0.5), ("idle", 0), ("redundant", 0)]
    assert [(step.rule.name, step.rejection_rate) for step in steps] == expected


def test_slow_rule_is_ordered_last_and_later_rules_skip_rejected_rows(spark):
    def is_even(batch):
        return batch["n_words"].to_numpy() % 2 == 0

    def is_even_with_delay(batch):
        time.sleep(0.3)
        return is_even(batch)

    def assert_all_odd(batch):
        assert not is_even(batch).any()
        return is_even(batch)

    docs_df = documents(
        spark, [generate_text(np.random.default_rng(n), n) for n in range(30, 50)]
    )
    steps = plan_cascade(
        docs_df, [Rule("slow", is_even_with_delay), Rule("fast", is_even)]
    )
    assert [(step.rule.name, step.rejection_rate) for step in steps] == [
        ("fast", 0.5),
        ("slow", 0),
    ]
    assert (
        sum(
            result["kept"]
            for result in collect_cascade_results(
                docs_df, [steps[0], CascadeStep(Rule("strict", assert_all_odd), 0, 0)]
            )
        )
        == 10
    )


def test_handles_edge_case_and_empty_tables(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    results = collect_cascade_results(
        docs_df,
        plan_cascade(documents(spark, EDGE_CASE_TEXTS, [(None, "no id"), (3, "one")])),
    )
    assert [tuple(result.values())[:5] for result in results] == [
        reference_statistics(text) for text in EDGE_CASE_TEXTS
    ]
    assert all(result["base_failed"] and not result["kept"] for result in results)
    steps = plan_cascade(docs_df.filter("doc_id < 0"))
    assert [step.rule for step in steps] == list(
        DEFAULT_RULES
    ) and collect_cascade_results(docs_df.filter("doc_id < 0"), steps) == []
