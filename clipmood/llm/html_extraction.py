"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves a sequence of lines, with blank lines where the layout changes. Line
lengths are summed over a sliding window. This density rises where body text begins and drops to
zero where it ends. Everything in between is kept, including short paragraphs.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from clipmood.llm.batches import Columns, struct_udf
from clipmood.llm.html_lines import LayoutBox, Line, strip_markup
from clipmood.llm.rows import with_struct_fields

# Holding more than this fraction of a page's text is one signal that a box is the article.
# Lines outside the article are down-weighted.
_MIN_ARTICLE_FRACTION = 0.2
_OUTSIDE_WEIGHT = 0.2


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main text extractor based on text density over a sliding window of lines.

    ``surge`` is the density threshold: that many characters within ``window`` lines indicate body
    text, and a title gets a bonus of the same size. If a page never reaches the threshold, its peak
    density is used instead. A run of text that reaches the threshold is kept if its length is at
    least ``share`` of the longest run's.
    """

    window: int = 3
    surge: int = 80
    share: float = 0.5

    def main_text(self, page: str | None) -> str:
        lines, boxes = strip_markup(page or "")
        # Some pages wrap all content in a form, or in a container with a boilerplate-like name.
        if not lines and _find_article_range(
            *(fallback := strip_markup(page or "", trust_names=False))
        ):
            lines, boxes = fallback
        texts, lengths = self._lay_out(lines, boxes)
        densities = [sum(lengths[i : i + self.window]) for i in range(len(lengths))]
        threshold = min(self.surge, max(densities, default=0))
        runs = []
        for has_text, indices in groupby(
            range(len(densities)), key=lambda i: densities[i] > 0
        ):
            indices = list(indices)
            start, end = indices[0], indices[-1] + 1
            if has_text and max(densities[start:end]) >= threshold:
                runs.append((sum(lengths[start:end]), start, end))
        if not runs:
            return ""
        min_length = self.share * max(runs)[0]
        content_spans = [
            (start, end) for length, start, end in runs if length >= min_length
        ]
        return "\n\n".join(
            filter(None, texts[content_spans[0][0] : content_spans[-1][1]])
        )

    def _lay_out(
        self, lines: list[Line], boxes: list[LayoutBox]
    ) -> tuple[list[str], list[float]]:
        """Return line texts and weighted lengths, with ``window`` blank lines between boxes."""
        article_range = _find_article_range(lines, boxes)
        texts, lengths, prev_container = [], [], None
        for idx, line in enumerate(lines):
            container = "story" if idx in article_range else line.container
            if container != prev_container:
                texts += [""] * self.window
                lengths += [0] * self.window
            weight = (
                _OUTSIDE_WEIGHT if article_range and idx not in article_range else 1
            )
            texts.append(line.text)
            lengths.append(weight * (len(line.text) + self.surge * line.is_title))
            prev_container = container
        return texts, lengths


def extract_main_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Add ``text``, the article in each row's ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A page that is null, empty or has no article produces an empty string. Long and
    malformed pages are parsed in full. Rows are processed independently, with no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [extractor.main_text(page) for page in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages, struct_udf(extract_batch, "text string, n_chars long")("html")
    )


def _find_article_range(lines: list[Line], boxes: list[LayoutBox]) -> range:
    """Return the article's line range, including nested boxes, or an empty range if none is found.

    A box needs at least two of three signals: article markup, a title, and enough of the page's text.
    """
    cumulative_titles = [0, *accumulate(line.is_title for line in lines)]
    cumulative_chars = [
        0,
        *accumulate(0 if line.is_title else len(line.text) for line in lines),
    ]

    def score_box(box: LayoutBox) -> tuple[int, bool]:
        start, end = box.lines.start, box.lines.stop
        is_large = (
            cumulative_chars[end] - cumulative_chars[start]
            > _MIN_ARTICLE_FRACTION * cumulative_chars[-1]
        )
        return (
            box.is_article
            + (cumulative_titles[end] > cumulative_titles[start])
            + is_large,
            box.is_article,
        )

    best_box = max(boxes, key=score_box, default=None)
    return best_box.lines if best_box and score_box(best_box)[0] >= 2 else range(0)
