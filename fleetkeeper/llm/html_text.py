"""Extract the main text of web pages using the line-block text distribution.

With the markup stripped, an article is a dense run of long lines, while menus and sidebars are
sparse. Line lengths are summed over a sliding window. A run starts where the sum becomes positive
and ends where it returns to zero, and is considered *dense* if the sum reaches a threshold. The
article consists of the highest-scoring run and any runs that continue it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.llm.corpus import text_or_empty, with_struct_fields
from fleetkeeper.llm.html_lines import (
    BOILERPLATE_WEIGHT,
    Element,
    Line,
    extract_page_lines,
)
from fleetkeeper.llm.runtime import prepare_workers


@dataclass(frozen=True, eq=False)
class CandidateRun:
    """A run of lines over which the window sum stays positive, with its peak sum."""

    lines: Sequence[Line]
    peak: float

    @property
    def first(self) -> Line:
        return self.lines[0]

    @property
    def last(self) -> Line:
        return self.lines[-1]

    @property
    def flow(self) -> Element | None:
        return self.first.element.flow


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A run is dense if its sum over ``window`` lines reaches ``surge_chars``. A dense run containing
    the page's ``h1`` title is preferred. Otherwise, the run with the most text is selected, with
    the title run's length multiplied by ``title_bonus``. On a sparse page, the longest run is
    therefore selected even if it is not dense, unless it is boilerplate.
    """

    window: int = 3
    surge_chars: int = 200
    title_bonus: float = 4

    def main_text(self, html: str) -> str:
        lines = extract_page_lines(html)
        runs = list(self.runs(lines))
        eligible = (
            r
            for r in runs
            if not r.flow or r.peak >= BOILERPLATE_WEIGHT * self.surge_chars
        )
        if not (best := max(eligible, key=self._merit, default=None)):
            return ""
        start, end = self._extent(
            best, [run for run in runs if run.flow is best.flow], lines
        )
        dense_lines = {line for run in runs if self._surges(run) for line in run.lines}
        article_lines = lines[start : end + 1]
        selected = (
            line
            for line in article_lines
            if line.element.flow is best.flow or line in dense_lines
        )
        return "\n\n".join(line.text for line in selected)

    def runs(self, lines: Sequence[Line]) -> Iterator[CandidateRun]:
        padded = self._laid_out(lines)
        lengths = [line.length if line else 0 for line in padded]
        window_sums = [sum(lengths[i : i + self.window]) for i in range(len(padded))]
        for is_positive, indices in groupby(
            range(len(padded)), lambda i: window_sums[i] > 0
        ):
            if is_positive:
                start, *rest = indices
                end = start + len(rest) + 1
                yield CandidateRun(
                    padded[start + self.window - 1 : end], max(window_sums[start:end])
                )

    def _laid_out(self, lines: Sequence[Line]) -> list[Line | None]:
        """Group lines by page region and pad each region with ``window`` leading blank lines.

        Boilerplate is moved out of the surrounding text so that an advert doesn't split an article.
        """
        lines_by_flow: dict[Element | None, list[Line]] = {}
        for line in lines:
            lines_by_flow.setdefault(line.element.flow, []).append(line)
        padded: list[Line | None] = []
        for flow_lines in lines_by_flow.values():
            for _, region in groupby(flow_lines, lambda line: line.stretch):
                padded += [*[None] * self.window, *region]
        return padded

    def _surges(self, run: CandidateRun) -> bool:
        return run.peak >= self.surge_chars

    def _merit(self, run: CandidateRun) -> tuple[bool, float]:
        title_tags = [line.element.name for line in run.lines if line.is_title]
        length = sum(line.length for line in run.lines) * (
            self.title_bonus if title_tags else 1
        )
        return title_tags == ["h1"] and self._surges(run), length

    def _extent(
        self, best: CandidateRun, runs: Sequence[CandidateRun], lines: Sequence[Line]
    ) -> tuple[int, int]:
        """Return the article's inclusive line range, from its title to its last continuation run.

        A run continues the article if it is dense and in the same region, or if it directly follows
        and starts with a heading. Within an element that contains the title but not the whole page,
        runs in the same region need not be dense, and a directly following dense run needs no
        heading.
        """
        region_runs = [
            r for r in runs if r.first.stretch == best.first.stretch and self._surges(r)
        ]
        start = min(run.first.number for run in (best, *region_runs))
        end = best.last.number
        start = self._title_before(start, lines)
        container = lines[start].element.group
        while not container.holds(start, end):
            container = container.parent
        has_own_container = not container.holds(0, len(lines) - 1)
        regions = lines[start].stretch, best.first.stretch
        for previous, run in pairwise(runs):
            if end < run.first.number <= container.last:
                resumes_region = run.first.stretch in regions and (
                    has_own_container or self._surges(run)
                )
                starts_section = (
                    run.first.is_heading or has_own_container and self._surges(run)
                )
                if resumes_region or starts_section and previous.last.number == end:
                    end = run.last.number
        return start, end

    def _title_before(self, start: int, lines: Sequence[Line]) -> int:
        """Move ``start`` back to the title, unless the article has its own or a menu intervenes."""
        first = lines[start]
        preceding = [
            line for line in lines[:start] if line.element.flow is first.element.flow
        ]
        from_title = list(dropwhile(lambda line: not line.is_title, preceding))
        has_own_title = first.is_heading and first.element.in_article
        if (
            not from_title
            or has_own_title
            or sum(not line.length for line in from_title) >= self.window
        ):
            return start
        return from_title[0].number


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each full ``html`` page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null pages and pages with only links and boilerplate produce an empty string.
    Each page is processed independently, regardless of size, in linear time and without a shuffle.
    Duplicate rows get identical results, and empty input produces empty output. Ties between runs
    go to the first one.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(blocks.main_text, html_batch.to_pylist()), pa.string())

    return with_struct_fields(
        pages, F.struct(main_text(text_or_empty("html"))), ["text"]
    )
