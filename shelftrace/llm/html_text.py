"""Extract the main content of web pages using line-based text density.

Stripping the :mod:`markup <shelftrace.llm.markup>` produces one weighted line per block. Blank
lines are inserted between layout sections, and density is the sum of weighted line lengths over a
sliding window. Density rises where prose begins and drops to zero at section boundaries and link
lists. The main content runs from the first to the last dense region of the section that has the
most text in dense regions.

Tags and names only affect the weights. Text marked up like boilerplate is kept if dense enough.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelftrace.llm.corpus import text_or_empty
from shelftrace.llm.markup import Element, Line, strip_markup

WINDOW = 3
DENSITY_THRESHOLD = 80

# Down-weighted text below this fraction of the density threshold is never treated as an article,
# even if the page has no other text.
_MIN_DENSITY_RATIO = 1 / 16

# Fraction of the article's peak density that lower-weight text must reach to be included,
# inside the article and at its edges respectively.
_INNER_SHARE, _OUTER_SHARE = 1 / 8, 1 / 2

# Text associated with the title is preferred over other text up to this many times as long.
_TITLE_BONUS = 4


class _TextRegion(NamedTuple):
    start: int
    lines: list[Line]
    height: float

    @property
    def weight(self) -> float:
        return self.lines[0].weight

    @property
    def part(self) -> Element:
        return self.lines[0].element.part

    @property
    def has_title(self) -> bool:
        return any(line.is_title for line in self.lines)


def find_density_regions(
    lengths: list[float], window: int
) -> Iterator[tuple[range, float]]:
    """Yield the line range and peak density of each run of positive sliding-window sums."""
    densities = [sum(lengths[line : line + window]) for line in range(len(lengths))]
    for has_text, lines in groupby(
        range(len(lengths)), lambda line: densities[line] > 0
    ):
        if has_text:
            nonempty = [line for line in lines if lengths[line]]
            yield range(nonempty[0], nonempty[-1] + 1), max(
                densities[line] for line in nonempty
            )


def _build_text_regions(blocks: list[Line], window: int) -> Iterator[_TextRegion]:
    """Split blocks into regions, dropping any trailing subheading that introduces a link list."""
    lines = []
    for _, group in groupby(blocks, lambda line: (line.element.part, line.weight)):
        lines += [*group, *[Line()] * window]
    for span, peak_density in find_density_regions(
        [line.weight * line.length for line in lines], window
    ):
        last_line = lines[span[-1]]
        next_line = lines[span.stop]
        is_link_heading = (
            bool(last_line.heading and next_line.text) and not last_line.is_title
        )
        if region_lines := lines[span.start : span.stop - is_link_heading]:
            yield _TextRegion(span.start, region_lines, peak_density)


def _select_dense_regions(regions: list[_TextRegion], surge: int) -> list[_TextRegion]:
    """Return the regions that reach the density threshold ``surge``, or the densest if none do.

    Title-only regions are considered only when there are no other candidates.
    """
    candidates = [
        region
        for region in regions
        if region.weight == 1 or region.height >= _MIN_DENSITY_RATIO * surge
    ]
    prose = [
        region
        for region in candidates
        if not all(line.is_title for line in region.lines)
    ] or candidates
    threshold = min(surge, max((region.height for region in prose), default=0))
    return [region for region in prose if region.height >= threshold]


def _select_main_regions(
    regions: list[_TextRegion], dense_regions: list[_TextRegion]
) -> list[_TextRegion]:
    """Group dense regions by layout section and return the group with the most weighted text."""
    title_regions = (region for region in regions if region.has_title)
    title = max(
        title_regions,
        key=lambda region: (region.weight, len(region.lines) > 1),
        default=None,
    )
    lead = next(
        (region for region in dense_regions if title and region.start >= title.start),
        None,
    )

    def get_group_key(region: _TextRegion) -> int:
        """Return a key shared by sections with the same path or under a standalone title."""
        section = region.part
        if section.article or title and lead is title and section is title.part:
            return id(section)
        parent = section.parent and section.parent.part
        is_under_title = title and lead is not title and parent is title.part
        return parent.path if is_under_title and parent.tag != "body" else section.path

    scores = Counter()
    for region in dense_regions:
        scores[get_group_key(region)] += region.weight * sum(
            line.length for line in region.lines
        )
    if lead:
        scores[get_group_key(lead)] *= _TITLE_BONUS
    best_key = max(scores, key=scores.get)
    return [region for region in dense_regions if get_group_key(region) == best_key]


def _expand_article_regions(
    regions: list[_TextRegion], main_regions: list[_TextRegion], surge: int
) -> list[_TextRegion]:
    """Expand ``main_regions`` to include the related regions between and around them."""
    peak = max(main_regions, key=lambda region: region.height)
    sections = {
        region.part
        for region in regions
        if main_regions[0].start <= region.start <= main_regions[-1].start
    }
    paths = {section.path for section in sections - {peak.part}}
    candidates = [
        region
        for region in regions
        if region.part is peak.part or region.part.path in paths
    ]
    body_starts = [
        region.start for region in candidates if region.weight >= peak.weight
    ]

    def should_include(region: _TextRegion) -> bool:
        min_ratio = (
            _INNER_SHARE
            if body_starts[0] < region.start < body_starts[-1]
            else _OUTER_SHARE
        )
        return region.weight >= peak.weight or region.height >= min_ratio * max(
            peak.height, surge
        )

    return list(filter(should_include, candidates))


def _start_at_title(
    regions: list[_TextRegion], article: list[_TextRegion]
) -> list[Line]:
    """Start the article at its title by prepending a detached title or dropping a preamble."""
    first = article[0]
    lines = [line for region in article for line in region.lines]
    title_index = next((i for i, line in enumerate(lines) if line.is_title), None)
    if title_index is None:
        preceding = (
            region
            for region in regions
            if region.start < first.start and region.weight >= first.weight
        )
        return [line for region in preceding for line in region.lines if line.is_title][
            -1:
        ] + lines
    chars_before, chars_after = (
        sum(line.length for line in side)
        for side in (lines[:title_index], lines[title_index:])
    )
    return (
        lines
        if first.part.article or chars_before > chars_after
        else lines[title_index:]
    )


def extract_main_text(
    page: str, window: int = WINDOW, surge: int = DENSITY_THRESHOLD
) -> str:
    """Extract a page's main text, with one block per line.

    A region is dense if ``window`` consecutive lines total at least ``surge`` weighted characters.
    """
    regions = list(_build_text_regions(strip_markup(page), window))
    if not (dense_regions := _select_dense_regions(regions, surge)):
        return ""
    article = _expand_article_regions(
        regions, _select_main_regions(regions, dense_regions), surge
    )
    return "\n".join(line.text for line in _start_at_title(regions, article))


def extract_text(
    pages: DataFrame,
    column: str = "html",
    window: int = WINDOW,
    surge: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Add a ``text`` column with the main content of each full page, without a shuffle.

    Character references are decoded and whitespace within a block collapses to a single space.
    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and text without markup is treated as a single block.
    """

    @arrow_udf("string")
    def extract(contents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), window, surge) for page in contents],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty(pages, column)))
