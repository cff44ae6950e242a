"""Shuffle-free main content extraction from HTML using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, and two-means clustering sets the threshold between
dense and sparse lines. The articles or containers that enclose the dense lines are selected as content regions, so
titles and short paragraphs are retained with their article. Links count as markup rather than text.

The search is first narrowed to one section of the page, scored by its ratios and weighted by semantic markup. This
finds dense text inside a wrapper with a boilerplate-like name, or outside an ``article`` that is only a teaser.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.chunks import map_texts
from tillwise.llm.html_lines import Container, Line, parse_html_lines

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0

# Ratio multiplier, applied once per enclosing boilerplate block and for being outside the main or article element.
_BOILERPLATE_WEIGHT = 0.1

# Approximate ratio of a two-sentence paragraph. Boilerplate below this total is not a candidate unless in an article.
_PARAGRAPH_RATIO = 100


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Extract the main text of each full HTML page into ``output_col``, replacing any existing column of that name.

    Blocks are emitted in document order, one per line. Malformed HTML is tolerated, and plain text is a single block.
    Null or empty pages, and pages with only sparse boilerplate, produce an empty string. Rows are processed
    independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [html_to_main_text(html, smoothing) for html in html_batch.to_pylist()]

    return pages.withColumn(output_col, map_texts(extract_batch, "string", html_col))


def html_to_main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Return the text of the page's content regions, one block per line."""
    lines = parse_html_lines(html)
    ratios = np.array(
        [max(len(line.text) - line.n_linked, 1) / max(line.n_tags, 1) for line in lines]
    )
    eligible = _content_candidate_mask(lines, ratios)
    if not eligible.any():
        return ""
    ratios *= eligible
    smoothed = gaussian_smooth(ratios, smoothing)
    # Require both the raw and smoothed ratios to be high; otherwise an ad next to a long paragraph would pass.
    density = np.minimum(ratios, smoothed)
    is_dense = density >= min(two_means_threshold(smoothed), density.max())
    selected = np.zeros(len(lines), bool)
    for region in _find_content_regions([lines[i] for i in np.flatnonzero(is_dense)]):
        selected[region.first : region.stop] = True
    for i in np.flatnonzero(selected[1:] & ~selected[:-1]):
        selected[i] = lines[i].element.block == "h1"
    return "\n".join(lines[i].text for i in np.flatnonzero(selected & eligible))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a normalised Gaussian kernel truncated at three standard deviations."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the optimal two-means centroids, computed in log space.

    The log scale prevents one very long paragraph from pushing all the others into the sparse cluster.
    """
    if len(values) < 2:
        return 0.0
    sums = np.cumsum(np.sort(np.log1p(values)))
    counts = np.arange(1, len(values))
    low_means = sums[:-1] / counts
    high_means = (sums[-1] - sums[:-1]) / counts[::-1]
    best_split = (counts * counts[::-1] * (high_means - low_means) ** 2).argmax()
    return float(np.expm1((low_means[best_split] + high_means[best_split]) / 2))


def _content_candidate_mask(lines: Sequence[Line], ratios: np.ndarray) -> np.ndarray:
    """Return a mask of candidate content lines, based on the section with the highest weighted sum of ratios.

    Boilerplate blocks enclosing that section are treated as layout wrappers. If the section is inside a main or
    article element, candidates must also be inside an element of that type.
    """
    eligible = np.array(
        [not (line.is_byline or line.is_menu_item) for line in lines], bool
    )
    boilerplate_blocks = [line.element.mark for line in lines]
    depths = np.array(
        [block.depth if block else 0 for block in boilerplate_blocks], int
    )
    in_main = np.array([line.element.main is not None for line in lines], bool)
    in_article = np.array([line.element.article is not None for line in lines], bool)

    sections = list(zip(boilerplate_blocks, in_main.tolist(), in_article.tolist()))
    ratio_sums = Counter()
    for section, ratio in zip(sections, (eligible * ratios).tolist()):
        ratio_sums[section] += ratio
    totals = np.array([ratio_sums[section] for section in sections])
    candidates = np.flatnonzero(
        eligible & ((depths == 0) | in_article | (totals >= _PARAGRAPH_RATIO))
    )
    if not len(candidates):
        return np.zeros(len(lines), bool)
    n_penalties = _count_boilerplate_penalties(
        depths[candidates], in_main[candidates], in_article[candidates]
    )
    best = candidates[
        (
            np.log(totals[candidates]) + n_penalties * np.log(_BOILERPLATE_WEIGHT)
        ).argmax()
    ]

    wrappers, block = {None}, boilerplate_blocks[best]
    while block:
        wrappers.add(block)
        block = block.parent
    eligible &= [block in wrappers for block in boilerplate_blocks]
    return eligible & (in_main | ~in_main[best]) & (in_article | ~in_article[best])


def _count_boilerplate_penalties(
    depths: np.ndarray, in_main: np.ndarray, in_article: np.ndarray
) -> np.ndarray:
    """Return each line's boilerplate depth, plus one each for being outside the shallowest main and article."""
    n_penalties = depths.copy()
    preferred = np.ones(len(depths), bool)
    for in_element in (in_main, in_article):
        if (inside := preferred & in_element).any():
            min_depth = depths[inside].min()
            preferred = inside & (depths == min_depth)
            n_penalties += ~preferred & (depths >= min_depth)
    return n_penalties


def _find_content_regions(dense_lines: Sequence[Line]) -> set[Container]:
    """Return the containers of the dense lines, plus their lowest common ancestor unless it is the page root."""
    regions = {
        line.element.article or line.element.main or line.element.container
        for line in dense_lines
    }
    ancestor = min(regions, key=lambda region: region.first)
    last_start = max(region.first for region in regions)
    while ancestor.stop is not None and ancestor.stop <= last_start:
        ancestor = ancestor.parent
    return regions | {ancestor} if ancestor.parent else regions
