"""Extract the main text of web pages by classifying flat text blocks.

A page is read as a flat list of text blocks.  Each block is described by its number of words and
its share of linked words, by the same two figures of its neighbours, and by whether it lies in an
element that is marked as furniture of the page or as its article.  A decision tree, grown here on
a small table of labelled blocks, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailsieve.sources.tables import read_table
from mailsieve.workers import ship_by_value

#: Comments, declarations, elements whose content isn't text of the page, and single tags.  A quote that isn't closed soon
#: is a character like others, so that no tag is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<svg\b[^<>]*/>|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']|"[^"<]*"|'[^'<]*'|"[^"]{0,1000}"|'[^']{0,1000}'|["'])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold furniture or the article; other tags only separate blocks.
CONTAINERS = set("nav header footer aside form dialog menu article main section div ul ol table td".split())
FURNITURE = set("nav footer aside form dialog menu".split())
#: Words in class, id and role that mark an element as furniture.
FURNITURE_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|nav|navbar|navigation|"""
    r"""newsletter|notices?|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])""",
    re.IGNORECASE,
)
#: Names such as has-sidebar and no-menu tell how an element is laid out, not what it is.
LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]+", re.IGNORECASE)
#: In an article, names such as market-share, related-work and article-header may mean its sections.
SECTION_WORDS = r"(?:banner|disclaimer|header|menu|notices?|promo|related|search|share|sharing|social)"
SECTION_NAME = re.compile(rf"(?<![\w-])(?:(?:[a-z]+[-_])+{SECTION_WORDS}|{SECTION_WORDS}(?:[-_][a-z]+)+)(?![\w-])", re.IGNORECASE)
PLAIN, DOUBTFUL, MARKED = range(3)  # whether an element is furniture; if doubtful, its links decide
HEADING_WORDS = 15  # longer blocks in an article are its text, which has begun then
ARTICLE = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "furniture", "article")
#: Labelled blocks: the features in order, then 1 for main text.
LABELLED = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0), (3, 1.0, 2, 1.0, 12, 0.0, 1, 0, 0), (12, 0.0, 3, 1.0, 8, 0.0, 1, 0, 0),
    (40, 0.0, 12, 0.0, 60, 0.0, 1, 0, 0), (9, 0.1, 70, 0.0, 0, 0.0, 1, 0, 0), (25, 0.2, 40, 0.0, 0, 0.0, 1, 0, 0), (60, 0.0, 30, 0.0, 45, 0.0, 1, 1, 0),
    (15, 0.1, 80, 0.0, 20, 0.0, 1, 1, 0), (4, 1.0, 90, 0.0, 3, 1.0, 1, 1, 0), (110, 0.0, 15, 0.0, 0, 0.0, 1, 1, 0), (5, 0.0, 0, 0.0, 9, 0.5, 1, 0, 0),
    (8, 0.0, 3, 1.0, 60, 0.0, 0, 1, 1), (1, 0.0, 12, 0.0, 45, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 35, 0.0, 0, 1, 1), (35, 0.1, 60, 0.0, 3, 0.0, 0, 1, 1),
    (3, 0.0, 35, 0.1, 90, 0.0, 0, 1, 1), (90, 0.0, 3, 0.0, 10, 0.1, 0, 1, 1), (12, 1.0, 50, 0.0, 70, 0.0, 0, 1, 1), (200, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (2, 0.0, 1, 1.0, 0, 0.0, 0, 1, 1), (20, 0.3, 40, 0.0, 6, 0.0, 0, 1, 1), (6, 0.0, 2, 1.0, 2, 0.0, 0, 1, 1), (45, 0.0, 90, 0.0, 8, 1.0, 0, 1, 1),
    (50, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1), (70, 0.1, 50, 0.0, 40, 0.0, 0, 0, 1), (40, 0.0, 70, 0.1, 3, 1.0, 0, 0, 1), (25, 0.0, 40, 0.0, 60, 0.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 50, 0.0, 0, 0, 1), (120, 0.0, 0, 0.0, 5, 0.9, 0, 0, 1), (18, 0.0, 55, 0.0, 30, 0.0, 0, 0, 1), (30, 0.2, 18, 0.0, 45, 0.1, 0, 0, 1),
    (60, 0.0, 45, 0.0, 1, 0.0, 0, 0, 1), (35, 0.0, 50, 0.0, 2, 0.0, 0, 0, 1), (80, 0.0, 1, 0.0, 0, 0.0, 0, 0, 1), (14, 0.1, 60, 0.0, 0, 0.0, 0, 0, 1),
    (12, 0.0, 2, 0.0, 1, 1.0, 0, 0, 1), (10, 0.0, 30, 0.0, 2, 0.0, 0, 0, 1), (1, 0.0, 40, 0.0, 60, 0.0, 0, 0, 1), (2, 0.0, 30, 0.0, 3, 0.0, 0, 0, 1),
    (60, 0.0, 5, 1.0, 1, 0.0, 0, 0, 1), (30, 0.0, 8, 1.0, 0, 0.0, 0, 0, 1), (11, 0.0, 6, 1.0, 2, 1.0, 0, 0, 1), (1, 0.0, 6, 1.0, 60, 0.0, 0, 0, 1),
    (2, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0), (3, 0.0, 40, 0.0, 1, 0.0, 0, 0, 0), (4, 0.0, 2, 0.0, 2, 1.0, 0, 0, 0), (6, 0.0, 20, 0.0, 1, 1.0, 0, 0, 0),
    (2, 1.0, 3, 1.0, 4, 1.0, 0, 0, 0), (4, 1.0, 2, 1.0, 50, 0.0, 0, 0, 0), (10, 0.9, 40, 0.0, 5, 1.0, 0, 0, 0), (25, 0.8, 30, 0.0, 12, 0.7, 0, 0, 0),
    (3, 0.0, 4, 1.0, 2, 1.0, 0, 0, 0), (6, 0.0, 5, 1.0, 0, 0.0, 0, 0, 0), (40, 0.7, 10, 0.9, 20, 0.8, 0, 0, 0), (8, 0.6, 2, 1.0, 3, 1.0, 0, 0, 0),
)
Tree = tuple  # (feature, threshold, tree at or below it, tree above it), or (label,)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree with the least Gini impurity at each split; equal splits prefer the later feature."""
    if depth == 0 or labels.min() == labels.max():
        return (int(labels.mean() >= 0.5),)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            splits.append((impurity(labels[low]) + impurity(labels[~low]), -feature, threshold))
    if not splits:
        return (int(labels.mean() >= 0.5),)
    _, feature, threshold = min(splits)
    low = rows[:, -feature] <= threshold
    return (-feature, float(threshold), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def decide(tree: Tree, row: tuple[float, ...]) -> int:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Blocks of a page in order: text, words, share of linked words, in furniture, in an article.

    Tags that are never closed end with the element around them or with the page.  A form or named element
    around the page's article is a wrapper and no furniture.  So is any form on a page without an article.
    """
    blocks, parts, linked = [], [], []
    open_elements: list[tuple[str, int, bool]] = []
    at, link = 0, 0
    furniture_tags = FURNITURE if ARTICLE.search(page) else FURNITURE - {"form"}

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape("".join(linked)).split())
            furniture, article = (open_elements[-1][1], open_elements[-1][2]) if open_elements else (PLAIN, False)
            blocks.append((text, words, min(1.0, in_links / words), furniture == MARKED or furniture == DOUBTFUL and 2 * in_links >= words, article))
        parts.clear()
        linked.clear()

    def begun() -> bool:
        return any(inside and not furniture and words > HEADING_WORDS for _, words, _, furniture, inside in blocks)

    def add(text: str) -> None:
        parts.append(text)
        if link:
            linked.append(text)

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link = 0 if tag[2] else 1
        elif name == "br":
            add(" ")
        elif name and name not in INLINE:
            close()
            link = 0
            if name in CONTAINERS:
                if tag[2]:
                    if any(name == opened for opened, _, _ in open_elements):
                        while open_elements.pop()[0] != name:
                            pass
                else:
                    if name in ("article", "main") and not begun() and not any(opened in FURNITURE - {"form"} for opened, _, _ in open_elements):
                        open_elements = [(opened, PLAIN, inside) for opened, _, inside in open_elements]
                    furniture, article = (open_elements[-1][1], open_elements[-1][2]) if open_elements else (PLAIN, False)
                    names = LAYOUT_NAME.sub("", tag[4]) if name not in ("article", "main") else ""
                    if name in furniture_tags or (name == "header" and not article):
                        furniture = MARKED
                    elif FURNITURE_NAME.search(names):
                        sure = not article or FURNITURE_NAME.search(SECTION_NAME.sub("", names))
                        furniture = max(furniture, MARKED if sure else DOUBTFUL)
                    open_elements.append((name, furniture, article or name in ("article", "main")))
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks of ``page`` that ``tree`` takes for main text, one a line."""
    blocks = text_blocks(page or "")
    figures = [(0, 0.0), *((words, share) for _, words, share, _, _ in blocks), (0, 0.0)]
    kept = [
        text for k, (text, words, share, furniture, article) in enumerate(blocks)
        if decide(tree, (words, share, *figures[k], *figures[k + 2], furniture, article))
    ]
    return "\n".join(kept)


def extract_main_texts(pages: DataFrame, labelled: tuple[tuple[float, ...], ...] = LABELLED) -> DataFrame:
    """page_id, url, ``text`` and its length ``n_chars`` for each row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Repeated rows are kept.  An empty input gives no row.  Other columns
    are ignored.  ``labelled`` is the table that the decision tree is grown on.
    """
    table = np.array(labelled, float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_texts(read_table(spark, data_dir, "pages"))


ship_by_value(__name__)
