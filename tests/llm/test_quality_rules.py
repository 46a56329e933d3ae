"""Test that quality metrics match the reference SQL and each rule flags its target defect."""

import re
import unicodedata
from collections import Counter

import pytest

from fleetkeeper.llm import queries
from fleetkeeper.llm.quality_rules import STOP_WORDS, Rule, apply_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    run_sql,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

CLEAN_TEXT = prose(200, seed=1)
# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": prose(49, seed=2),
    "repeated_words": "the same words " * 40,
    "word_length": " ".join(f"the {word * 9}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "few_stop_words": " ".join(f"{word}x" for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(
        f"{word} {n:07}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "capitals": CLEAN_TEXT.upper(),
    "repeated_lines": CLEAN_TEXT + "\nSubscribe-to-our-letter-today" * 30,
    "bullet_lines": "\n".join(f" - {line}" for line in CLEAN_TEXT.split("\n")),
    "ellipsis_lines": CLEAN_TEXT.replace(".", "... "),
}


def test_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a b c",
        "a a a a",
        "a b c x a b c",
        prose(30_000, seed=3),
    ]
    sample_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df = sample_df.union(documents(spark, enumerate(synthetic_texts, 1000)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    columns, expected = run_sql(
        queries.read_sql_file("rule_verdicts"), documents=docs_df
    )
    assert to_multiset(
        queries.rule_verdicts(spark, str(tmp_path)), *columns
    ) == to_multiset(expected)


def test_each_rule_flags_its_defect_and_clean_text_passes(spark):
    docs_df = documents(
        spark,
        enumerate([CLEAN_TEXT, prose(50, seed=4), None, *LOW_QUALITY_TEXTS.values()]),
    )
    results = apply_rules(docs_df).orderBy("doc_id").collect()
    assert [(row.kept, row.failed_rules) for row in results[:3]] == [
        (True, []),
        (True, []),
        (False, ["too_short"]),
    ]
    assert all(
        rule in row.failed_rules
        for rule, row in zip(LOW_QUALITY_TEXTS, results[3:], strict=True)
    )


def test_threshold_is_inclusive(spark):
    rule = Rule("symbols", "n_symbols", per="n_words", at_most=0.29)
    docs_df = documents(spark, [(n, "# " * n + "w " * (100 - n)) for n in (29, 30)])
    assert to_multiset(apply_rules(docs_df, [rule]), "doc_id", "kept") == to_multiset(
        [(29, True), (30, False)]
    )


def test_rejects_unknown_metric():
    with pytest.raises(ValueError, match="measures"):
        Rule("typo", "n_wrods")


def test_rules_agree_with_labels(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    verdicts_df = queries.rule_verdicts(spark, larger_sample_dir).filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(
        verdicts_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, sample_dir):
    input_df = add_conflicting_columns(
        documents(spark, [(None, CLEAN_TEXT)] * 2), "KEPT", "n_words", "a.b"
    )
    assert to_multiset(apply_rules(input_df), "doc_id", "`a.b`", "n_words", "kept") == {
        (None, "a.b", 200, True): 2
    }
    assert apply_rules(input_df.limit(0)).count() == 0
    plan = get_executed_plan(queries.rule_verdicts(spark, sample_dir))
    assert "Python" not in plan and "Exchange" not in plan


def passes_reference_rules(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        i for i in range(len(words)) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    category_counts = Counter(
        unicodedata.category(character) for character in "".join(words)
    )
    word_chars = category_counts.total()
    line_chars = sum(map(len, lines))
    bullet_lines = [line for line in lines if re.match(r"[ \t-\r]*[-*•‣◦] ", line)]
    ellipsis_lines = [
        line for line in lines if line.rstrip(" \t\r").endswith(("...", "…"))
    ]
    return (
        len(words) >= 50
        and 2 * len({start + offset for start in repeat_starts for offset in range(3)})
        <= len(words)
        and 3 * len(words) <= word_chars <= 12 * len(words)
        and 10 * sum(map(text.count, "#*$%&|<>")) <= len(words)
        and 50 * sum(word.lower() in STOP_WORDS for word in words) >= len(words)
        and 5
        * sum(
            count
            for category, count in category_counts.items()
            if category[0] not in "LM"
        )
        <= 2 * word_chars
        and 2 * category_counts["Lu"] <= word_chars
        and 10 * (line_chars - sum(map(len, set(lines)))) <= 3 * line_chars
        and 10 * len(bullet_lines) <= 9 * len(lines)
        and 10 * len(ellipsis_lines) <= 3 * len(lines)
    )


def test_rule_verdicts_query_matches_python_reference(spark, larger_sample_dir):
    rows = queries.read_table(spark, larger_sample_dir, "documents").collect()
    expected = to_multiset(
        (row.doc_id, passes_reference_rules(row.text)) for row in rows
    )
    assert {passed for _, passed in expected} == {False, True}
    assert (
        to_multiset(queries.rule_verdicts(spark, larger_sample_dir), "doc_id", "kept")
        == expected
    )
