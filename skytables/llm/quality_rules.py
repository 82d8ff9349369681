"""Heuristic quality rules, applied as a filter cascade that short-circuits at each text's first rejection.

Each rule's cost and rejection rate are profiled on a sample. Rules are then ordered greedily by rejections
per second, and each runs only on the texts that passed the previous rules (Babu et al., "Adaptive ordering of
pipelined stream filters", 2004). Rule order affects the cost, but never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import from_list_array, row_sums, to_list_array
from skytables.llm.inputs import sample_ids, select_id_and_text
from skytables.llm.text_statistics import (
    STATISTICS,
    count_words_matching,
    get_non_blank_lines,
    compute_text_statistics,
)
from skytables.llm.words import as_bytes, split_words, make_text_udf
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_RESULT_FIELDS = [
    *(f"{name} long" for name in STATISTICS),
    "base_failed boolean",
    "kept boolean",
    "rejected_by string",
]


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` maps a batch with ``text`` and ``STATISTICS`` columns to a rejection mask."""

    name: str
    rejects: Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its measured cost per text and its rejection rate among texts that passed the previous steps."""

    rule: Rule
    seconds: float
    rejection_rate: float


def _per_word(counts: np.ndarray | pa.Array, rows: pa.RecordBatch) -> np.ndarray:
    return np.asarray(counts) / rows["n_words"].to_numpy()


def _has_many_symbols(rows: pa.RecordBatch) -> np.ndarray:
    return _per_word(rows["n_symbols"], rows) > 0.2


def _has_odd_word_length(rows: pa.RecordBatch) -> np.ndarray:
    mean_length = _per_word(rows["word_chars"], rows)
    return (mean_length < 2) | (mean_length > 15)


def _is_mostly_repeated_lines(rows: pa.RecordBatch) -> np.ndarray:
    n_lines = [
        len(get_non_blank_lines(text)) for text in as_bytes(rows["text"]).to_pylist()
    ]
    return 2 * rows["n_dup_lines"].to_numpy() > n_lines


def _is_garbled(rows: pa.RecordBatch) -> np.ndarray:
    return (
        _per_word(pc.count_substring_regex(rows["text"], r"[\x00-\x08\x{FFFD}]"), rows)
        > 0.1
    )


def _is_placeholder(rows: pa.RecordBatch) -> np.ndarray:
    return pc.match_substring(rows["text"], "lorem ipsum", ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _lacks_letters(rows: pa.RecordBatch) -> np.ndarray:
    return (
        _per_word(count_words_matching(split_words(rows["text"]), r"\pL"), rows) < 0.7
    )


def _has_excessive_uppercase(rows: pa.RecordBatch) -> np.ndarray:
    return (
        _per_word(pc.count_substring_regex(rows["text"], r"\p{Lu}{2}\S*"), rows) > 0.5
    )


def _has_repeated_words(rows: pa.RecordBatch) -> np.ndarray:
    words = split_words(rows["text"])
    repeats_previous = np.append(False, words.ids[1:] == words.ids[:-1])
    repeats_previous[words.bounds[:-1]] = False
    return _per_word(row_sums(repeats_previous, words.bounds), rows) > 0.3


DEFAULT_RULES = (
    Rule("symbols", _has_many_symbols),
    Rule("word_length", _has_odd_word_length),
    Rule("repeated_lines", _is_mostly_repeated_lines),
    Rule("garbled", _is_garbled),
    Rule("placeholder", _is_placeholder),
    Rule("few_letters", _lacks_letters),
    Rule("shouting", _has_excessive_uppercase),
    Rule("stutter", _has_repeated_words),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_size: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[CascadeStep]:
    """Order the rules by profiling them on the executors, using a sample of ``sample_size`` document ids.

    Rules that reject no additional texts come last, cheapest first. Empty input preserves the given order.
    Duplicate rows are sampled together, rows with a null id are never sampled, and other columns are ignored.
    Rule order never changes which texts are kept.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sample = texts.join(
        F.broadcast(sample_ids(texts.select("id"), sample_size)), "id", "left_semi"
    )
    profile_udf = make_text_udf(
        lambda chunk: _profile_rules(chunk, rules),
        "struct<rejected array<byte>, seconds array<double>>",
    )
    profiles = (
        sample.select(profile_udf("text").alias("profile"))
        .select("profile.*")
        .limit(sample_size)
        .toArrow()
    )
    rejected, seconds = (
        from_list_array(column)[0].reshape(profiles.num_rows, len(rules))
        for column in profiles.columns
    )
    evaluated = seconds.any(axis=1)
    return order_rules(
        rules, rejected[evaluated] == 1, seconds.sum(axis=0) / max(evaluated.sum(), 1)
    )


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, seconds: np.ndarray
) -> list[CascadeStep]:
    """Greedily order rules by remaining texts rejected per second, given the mask ``rejected[text, rule]``."""
    steps = []
    remaining = sorted(range(len(rules)), key=lambda rule_idx: seconds[rule_idx])
    while remaining:
        rates = rejected.sum(axis=0) / max(len(rejected), 1)
        best = max(
            remaining,
            key=lambda rule_idx: rates[rule_idx] / max(seconds[rule_idx], 1e-12),
        )
        steps.append(CascadeStep(rules[best], float(seconds[best]), float(rates[best])))
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def apply_cascade(text: Column | str, steps: Sequence[CascadeStep]) -> Column:
    """Return a struct of ``STATISTICS``, ``base_failed``, ``kept`` and ``rejected_by``, computed on the full text.

    A text fails the base check if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if
    more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated sequences. Rules run only on texts that
    pass. ``rejected_by`` is ``base``, the name of the first rule to reject the text, or null if it is kept.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        rows, base_failed = _run_base_check(texts)
        keep_mask = ~base_failed
        rejected_by = np.where(base_failed, "base", None)
        for step in steps:
            remaining_indices = np.flatnonzero(keep_mask)
            if len(remaining_indices):
                rejected_indices = remaining_indices[
                    step.rule.rejects(rows.take(remaining_indices))
                ]
                keep_mask[rejected_indices], rejected_by[rejected_indices] = (
                    False,
                    step.rule.name,
                )
        result = {
            "base_failed": base_failed,
            "kept": keep_mask,
            "rejected_by": pa.array(rejected_by, pa.string()),
        }
        return pa.record_batch(
            {name: rows[name] for name in STATISTICS} | result
        ).to_struct_array()

    return make_text_udf(evaluate_rules, f"struct<{', '.join(_RESULT_FIELDS)}>")(text)


def _run_base_check(texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
    stats = compute_text_statistics(texts)
    n_words = stats["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    return pa.record_batch({"text": texts, **stats}), failed


def _profile_rules(texts: pa.Array, rules: Sequence[Rule]) -> pa.Array:
    """Return a rejection flag and the rule's mean runtime per text for each (text, rule) pair."""
    rows, base_failed = _run_base_check(texts)
    valid_rows = rows.filter(~base_failed)
    rejected = np.zeros((len(texts), len(rules)), np.int8)
    seconds = np.zeros((len(texts), len(rules)))
    for rule_idx, rule in enumerate(rules if valid_rows.num_rows else ()):
        start_time = time.perf_counter()
        rejected[~base_failed, rule_idx] = rule.rejects(valid_rows)
        seconds[~base_failed, rule_idx] = (
            time.perf_counter() - start_time
        ) / valid_rows.num_rows
    offsets = len(rules) * np.arange(len(texts) + 1)
    list_arrays = [
        to_list_array(rejected.ravel(), offsets),
        to_list_array(seconds.ravel(), offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["rejected", "seconds"])
