"""Extract the main text of a web page with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. Short blocks cannot
be classified reliably this way, so the second pass gives them the label of their nearest classified neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.documents import prepare_workers
from cohortcast.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from cohortcast.llm.stop_words import STOP_WORDS


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_below: int = 70
    long_from: int = 160
    some_stop_words: float = 0.06
    many_stop_words: float = 0.14
    max_link_density: float = 0.35
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block, in_article: bool) -> Label:
        length = len(block.text)
        if block.link_chars > length * (
            self.max_article_link_density if in_article else self.max_link_density
        ):
            return Label.BAD
        if length < self.short_below:
            return Label.SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_word_density >= self.many_stop_words and length >= self.long_from:
            return Label.GOOD
        if stop_word_density >= self.some_stop_words:
            return Label.NEARLY_GOOD
        # Tables, code and other languages also lack stop words, so defer to the second pass in a paragraph or article.
        return (
            Label.SHORT
            if in_article or block.element.name in ("p", "pre", *HEADING_TAGS)
            else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column of `pages` with `text`: the article's blocks, separated by blank lines.

    Null or empty pages, and pages without an article, produce an empty string. Pages are parsed in full, even if long
    or malformed. Rows are processed independently, so duplicate rows and null ids pass through. Other columns are
    preserved, except that an existing `text` column is overwritten.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (html_to_main_text(html.as_py() or "", rules) for html in batch),
                pa.string(),
                size=len(batch),
            )

    return pages.withColumn("text", extract_text(F.col("html").cast("string"))).drop(
        "html"
    )


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = parse_blocks(html)
    article_blocks = _find_article_blocks(blocks)
    blocks = article_blocks or blocks
    labels = [
        (
            Label.BAD
            if block.element.in_furniture
            else rules.judge(block, bool(article_blocks))
        )
        for block in blocks
    ]
    keep_mask = _classify_by_context(blocks, labels, in_article=bool(article_blocks))
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _find_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked up as the article, or an empty list if they look like teasers (little text, no h1)."""
    content_blocks = [block for block in blocks if not block.element.in_furniture]
    article_blocks = [block for block in content_blocks if block.element.in_article]
    article_chars, total_chars = (
        sum(len(block.text) - block.link_chars for block in subset)
        for subset in (article_blocks, content_blocks)
    )
    return (
        article_blocks
        if 4 * article_chars >= total_chars
        or any(block.element.name == "h1" for block in article_blocks)
        else []
    )


def _classify_by_context(
    blocks: list[Block], labels: list[Label], in_article: bool
) -> list[bool]:
    """Return a mask of blocks to keep. Explicit article boundaries count as good neighbours, page boundaries as bad."""
    if Label.GOOD not in labels:
        # If the page has no long prose, fall back to its NEARLY_GOOD blocks and its headline.
        labels = [
            (
                Label.GOOD
                if label is Label.NEARLY_GOOD
                or (label is Label.SHORT and block.element.name == "h1")
                else label
            )
            for block, label in zip(blocks, labels)
        ]
    # Give the start and end of the page the same depth as the strongest (shallowest) boundary between blocks.
    inner_depths = [block.shared_depth for block in blocks[1:]]
    boundary_depths = [
        min(inner_depths, default=0),
        *inner_depths,
        min(inner_depths, default=0),
    ]
    keep_mask = [label is Label.GOOD for label in labels]
    end = 0
    for is_undecided, run in groupby(
        labels, lambda label: label in (Label.SHORT, Label.NEARLY_GOOD)
    ):
        start, end = end, end + len(list(run))
        if not is_undecided:
            continue
        prev_is_good = keep_mask[start - 1] if start else in_article
        next_is_good = keep_mask[end] if end < len(labels) else in_article
        if prev_is_good == next_is_good or in_article:
            has_prose = in_article and Label.NEARLY_GOOD in labels[start:end]
            keep_mask[start:end] = [prev_is_good or next_is_good or has_prose] * (
                end - start
            )
            continue
        run_indices = (
            range(start, end) if prev_is_good else range(end - 1, start - 1, -1)
        )
        for index in run_indices[
            : _count_blocks_near_content(blocks, labels, boundary_depths, run_indices)
        ]:
            keep_mask[index] = True
    return keep_mask


def _count_blocks_near_content(
    blocks: list[Block],
    labels: list[Label],
    boundary_depths: list[int],
    run_indices: range,
) -> int:
    """Count the undecided blocks to keep, scanning a run from its good neighbour towards its bad one.

    The run is split where two adjacent blocks have the shallowest common ancestor in the element tree. On ties, the
    good side extends to include NEARLY_GOOD blocks, headings above the content, and plain paragraphs.
    """
    is_forward = run_indices.step > 0
    depths = [
        boundary_depths[index + (not is_forward)]
        for index in (*run_indices, run_indices.stop)
    ]
    first_split = depths.index(min(depths))
    last_split = len(run_indices) - depths[::-1].index(min(depths))
    keep_count = 0
    for distance, index in enumerate(run_indices[:last_split], start=1):
        block = blocks[index]
        is_heading = not is_forward and block.element.name in HEADING_TAGS
        is_sentence = (
            block.element.name == "p"
            and not block.link_chars
            and block.text[-1] in ".!?"
        )
        is_before_split = distance <= first_split
        if (
            labels[index] is Label.NEARLY_GOOD
            or is_heading
            or is_before_split
            or (is_sentence and keep_count == distance - 1)
        ):
            keep_count = distance
    return keep_count
