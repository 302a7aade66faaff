"""Extract the main text of a web page as its maximum-scoring subsequence of tokens.

A word's score is the probability that words of its type are content, which is positive. A tag's
score is the log probability that the content continues across it, which is negative. A linear scan
finds the contiguous region with the highest sum. See Pasternack and Roth, "Extracting Article Text
from the Web with Maximum Subsequence Segmentation" (WWW 2009).

Probabilities are estimated from labelled pages for three zones: inside a page's content markup,
outside it, and on pages without any. Marked pages are also used to train the third zone, with their
content marks masked.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName
from ladderlog.llm import markup
from ladderlog.llm.columns import map_texts, null_to_empty
from ladderlog.llm.markup import Token, tokenize

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# A (zone, token name) pair. There are only a few hundred distinct features, regardless of input.
Feature = tuple[str, str]

_TEXT_NAMES = (markup.TEXT, markup.LINK_TEXT)
_BOUNDARIES = markup.LAYOUT_BLOCKS | {markup.FURNITURE}
_TAG_NAMES = [
    slash + name for name in markup.BLOCKS | markup.INLINE for slash in ("", "/")
]
_LINE_BREAK_TAGS = frozenset(
    name for name in _TAG_NAMES if name.removeprefix("/") in markup.BLOCKS
)
# Probabilities are clipped this far from 0 and 1, so that no single tag rules out a region.
_DOUBT = 0.002
# Smoothing pseudocount: a feature's prior counts as this many labelled tokens.
_PRIOR_TOKENS = 20
# A mark covering less than this fraction of a page's words indicates a teaser or box, not content.
_MIN_MARKED_SHARE = 0.2


class ContentModel:
    """Token weights estimated from each feature's content count and total count."""

    def __init__(self, counts: Mapping[Feature, tuple[int, int]]):
        self.weights: dict[Feature, float] = {}
        for zone in (INSIDE, OUTSIDE, UNMARKED):
            for name in (*_TEXT_NAMES, *_TAG_NAMES):
                n_content, n_total = counts.get((zone, name), (0, 0))
                prob = (n_content + _PRIOR_TOKENS * _get_content_prior(zone, name)) / (
                    n_total + _PRIOR_TOKENS
                )
                prob = min(max(prob, _DOUBT), 1 - _DOUBT)
                self.weights[zone, name] = (
                    prob if name in _TEXT_NAMES else math.log(prob)
                )

    def extract(self, page: str) -> str:
        tokens = tokenize(page)
        scores = [
            self.weights[feature] * count
            for feature, count in _extract_features(tokens)
        ]
        start, end = find_max_sum_region(scores)
        start = _extend_to_title(tokens, start)
        lines = (
            text
            for first, last, text in _iter_text_blocks(tokens)
            if start <= last and first < end
        )
        return "\n".join(lines)


def extract_main_text(html: ColumnOrName, model: ContentModel) -> Column:
    """Extract the article text from a full HTML page, one line per block.

    Returns an empty string if the page is null or has no article. Character references are decoded,
    and whitespace within a block is collapsed to single spaces.
    """
    return map_texts(html, model.extract, "string")


def fit_content_model(
    pages_df: DataFrame, label_col: str | None = None
) -> ContentModel:
    """Fit a model by counting features in the `html` column of all labelled pages.

    `label_col` names a column with each page's article text, one line per block, or null. If it is
    omitted, labels are derived from pages that wrap their content in an `<article>` element.
    Unseen features fall back to their prior, so even an empty input produces a usable model.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    is_labelled = (
        label.isNotNull() if label_col else F.col("html").rlike(r"<(?i:article)\b")
    )
    labelled_df = pages_df.filter(is_labelled).select(
        F.make_valid_utf8(null_to_empty("html")), label
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for page, article in zip(*batch.columns):
                _count_page_features(
                    tokenize(page.as_py()),
                    article.as_py(),
                    content_counts,
                    total_counts,
                )
        rows = [
            {
                "zone": zone,
                "name": name,
                "content": content_counts[zone, name],
                "seen": count,
            }
            for (zone, name), count in total_counts.items()
        ]
        yield from pa.Table.from_pylist(rows).to_batches()

    counts_df = labelled_df.toDF("html", "article").mapInArrow(
        count_features, "zone string, name string, content bigint, seen bigint"
    )
    totals = counts_df.groupBy("zone", "name").sum("content", "seen").collect()
    return ContentModel(
        {
            (zone, name): (n_content, n_total)
            for zone, name, n_content, n_total in totals
        }
    )


def find_max_sum_region(scores: list[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the maximum-sum subarray, taking the first on ties."""
    max_sum, region = 0.0, (0, 0)
    current_sum, start = 0.0, 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > max_sum:
            max_sum, region = current_sum, (start, i + 1)
    return region


def _extend_to_title(tokens: list[Token], start: int) -> int:
    """Move a region's start back to include an `<h1>` that directly precedes it.

    Titles are too short to outweigh the tag penalties on their own.
    """
    is_title = False
    for i in reversed(range(start)):
        if tokens[i].words:
            return i if is_title and tokens[i].name == markup.TEXT else start
        if tokens[i].name == markup.FURNITURE or tokens[i].mark != tokens[start].mark:
            break
        is_title |= tokens[i].name == "/h1"
    return start


def _get_content_prior(zone: str, name: str) -> float:
    if zone != UNMARKED:
        return float(zone == INSIDE)
    element = name.removeprefix("/")
    if element in _BOUNDARIES:
        return 0.02
    return {markup.TEXT: 0.9, markup.LINK_TEXT: 0.2, "a": 0.4}.get(element, 0.8)


def _select_content_mark(tokens: list[Token]) -> int:
    """Return the strongest content mark that covers enough of the page's words."""
    word_counts = [0] * (markup.ARTICLE + 1)
    for token in tokens:
        if token.name == markup.TEXT:
            word_counts[token.mark] += token.words
    threshold = _MIN_MARKED_SHARE * sum(word_counts)
    marks = (markup.ARTICLE, markup.CONTAINER)
    return next(
        (mark for mark in marks if sum(word_counts[mark:]) > threshold), markup.UNMARKED
    )


def _extract_features(
    tokens: list[Token], mark: int | None = None
) -> Iterator[tuple[Feature, int]]:
    """Yield each token's feature and count: 1 for a tag, or the number of words for text."""
    mark = _select_content_mark(tokens) if mark is None else mark
    for name, token_mark, text, n_words in tokens:
        if mark == markup.UNMARKED:
            feature = UNMARKED, name.replace("article", "div").replace("main", "div")
        else:
            feature = INSIDE if token_mark >= mark else OUTSIDE, name
        yield feature, n_words if text else 1


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the first token index, last token index and text of each non-empty block."""
    first = 0
    for is_break, group in groupby(
        tokens, lambda token: token.name in _LINE_BREAK_TAGS
    ):
        texts = [token.text for token in group]
        if not is_break and (text := " ".join("".join(texts).split())):
            yield first, first + len(texts) - 1, text
        first += len(texts)


def _count_page_features(
    tokens: list[Token],
    article: str | None,
    content_counts: Counter,
    total_counts: Counter,
) -> None:
    mark = _select_content_mark(tokens)
    if article is not None:
        region = _find_labelled_region(tokens, article)
        labels = [i in region for i in range(len(tokens))]
    elif mark == markup.ARTICLE:
        labels = [token.mark == mark for token in tokens]
    else:
        return
    for visible_mark in {mark, markup.UNMARKED}:
        for (feature, count), is_content in zip(
            _extract_features(tokens, visible_mark), labels
        ):
            total_counts[feature] += count
            if is_content:
                content_counts[feature] += count


def _find_labelled_region(tokens: list[Token], article: str) -> range:
    """Return the token range that best matches the article's lines, including enclosing tags."""
    lines = {" ".join(line.split()) for line in article.split("\n")}
    match_scores = [0] * len(tokens)
    for first, last, text in _iter_text_blocks(tokens):
        match_scores[first] = match_scores[last] = (
            len(text) if text in lines else -len(text)
        )
    start, end = find_max_sum_region(match_scores)

    def is_prose_tag(token: Token) -> bool:
        return not token.words and token.element not in _BOUNDARIES

    while 0 < start < end and is_prose_tag(tokens[start - 1]):
        start -= 1
    while start < end < len(tokens) and is_prose_tag(tokens[end]):
        end += 1
    return range(start, end)
