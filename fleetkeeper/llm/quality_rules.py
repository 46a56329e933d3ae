"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_non_letters",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "dup_line_chars",
    "line_chars",
)

# Common function words by language, in alphabetical order.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())

# A word's place in its text fits this many bits.
_POSITION_BITS = 31


@dataclass(frozen=True)
class Rule:
    """``measure``, or its ratio to ``per``, must lie within the bounds, both included.

    Ratios are compared in whole numbers, so a text exactly at a bound passes, as does 0 of 0.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.measure not in METRIC_COLUMNS or self.per not in (
            None,
            *METRIC_COLUMNS,
        ):
            raise ValueError(
                f"rule {self.name} must use measures among {', '.join(METRIC_COLUMNS)}"
            )

    def broken(self, measures: Column) -> Column:
        def excess(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator()
            base = measures[self.per] if self.per else F.lit(1)
            return measures[self.measure] * ratio.denominator - base * ratio.numerator

        too_low = F.lit(False) if self.at_least is None else excess(self.at_least) < 0
        too_high = F.lit(False) if self.at_most is None else excess(self.at_most) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("few_letters", "n_non_letters", per="word_chars", at_most=0.4),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`MEASURES` of each whole ``text``, its ``failed_rules`` and ``kept``.

    ``n_repeat_words`` counts the words in three-word windows that occur more than once. Lines
    count only if they hold a word, and are duplicates if they equal an earlier one. The default
    stop words cover English, French, German and Spanish; pass others for other languages.

    Rows are judged one by one and nothing is shuffled, so repeated rows get equal results and no
    rows give no rows. A null text is an empty one, with all measures 0. Time grows as ``n log n``
    with a text's words. Input columns named like the new ones are replaced.
    """

    def judged(measures: Column) -> Column:
        names = F.array(*(F.when(rule.broken(measures), rule.name) for rule in rules))
        failed = F.array_compact(names.cast("array<string>"))
        values = (measures[name] for name in METRIC_COLUMNS)
        return F.struct(
            *values, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
        )

    verdict = let(_compute_metrics(text_or_empty(), sorted(stop_words)), judged)
    return with_struct_fields(
        documents, verdict, (*METRIC_COLUMNS, "failed_rules", "kept")
    )


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    def matching(characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    def of(words: Column, lines: Column) -> Column:
        distinct_lines = F.array_distinct(lines)
        values = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": matching("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda w: _is_in(F.lower(w), stop_words))
            ),
            "n_non_letters": matching(r"[^\p{L}\p{M}\s]"),
            "n_capitals": matching(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda x: x.rlike(f"^{WHITESPACE_PATTERN}*+[-*•‣◦] "))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
            "dup_line_chars": _count_chars(lines) - _count_chars(distinct_lines),
            "line_chars": _count_chars(lines),
        }
        return F.struct(
            *(values[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(all_words, lambda words: let(all_lines, lambda lines: of(words, lines)))


def _count_chars(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _is_in(word: Column, words: Sequence[str]) -> Column:
    return word.isin(list(words)) if words else F.lit(False)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in three-word windows that occur twice.

    Sorting the windows' hashes is cheap and rules out most. The rest are compared as text.
    """

    def hashed(word: Column, at: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(word, words[at + 1], words[at + 2]), _POSITION_BITS)
            + at
        )

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        joined = F.concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return F.struct(joined.alias("words"), at.alias("at"))

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), hashed
    )
    suspects = _find_duplicates_by_prefix(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    starts = _find_duplicates_by_prefix(
        F.transform(suspects, spelled), lambda window: window["words"]
    )["at"]
    places = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
    return F.size(F.array_distinct(places))


def _find_duplicates_by_prefix(
    items: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The items whose leading part another one shares. Sorting makes such items neighbours."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, rank: Column) -> Column:
            before, after = (
                leading_part(F.get(ordered, rank + step)) for step in (-1, 1)
            )
            return leading_part(item).eqNullSafe(before) | leading_part(
                item
            ).eqNullSafe(after)

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), twins)
