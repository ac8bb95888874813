"""Main-content extraction from web pages by comparing pages from the same host.

An inferred wrapper (see `wrappers`) separates a host's template from its data slots. The article is the region whose
slots contain most of the host's variable prose, so it is found even on a page where it is the shortest text.
"""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.page_tokens import HEADINGS, TEXT, Node, tokenize
from skillpulse.llm.rows import quoted_col, sanitize_utf8
from skillpulse.llm.urls import url_host
from skillpulse.llm.wrappers import Term, infer_wrapper
from skillpulse.runtime.scratch import materialize

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_MAIN_CONTENT_TAGS = {"article", "main"}
_LAYOUT_TAGS = _MAIN_CONTENT_TAGS | {
    "center",
    "div",
    "form",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
# Minimum number and fraction of distinct pages on which static text must appear to count as template. Text marked
# up as part of the article must appear on nearly all pages.
_TEMPLATE_PAGES = 3
_TEMPLATE_SHARE = 0.5
_TEMPLATE_SHARE_IN_ARTICLE = 0.9
# Link density above which a slot counts as a menu. Prose has a higher threshold and is exempt inside an article.
_MENU_LINKS, _MENU_LINKS_IN_PROSE = 0.5, 0.9
# When locating the article, boost <article> and <main> elements and penalize repeated records by this factor.
_MARKUP_FACTOR = 4


def extract_main_text(
    pages: DataFrame,
    pages_per_group: int = 100,
    bytes_per_group: int = 8 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page with `page_id`, `url` and `blocks`, the article's text blocks in document order.

    Removes the host's template, link lists, and anything marked up as a menu, header, footer, sidebar, notice, ad,
    form or comment. Character references are decoded and whitespace is collapsed. Large hosts are hash-partitioned
    into groups of about `pages_per_group` pages or `bytes_per_group` bytes, each with its own wrapper, so every page
    is aligned without one task loading the entire host.

    Null, empty and textless pages have no blocks; a page without tags is one block. A single-page host is analyzed
    from that page alone. Pages without a host are aligned with each other. Duplicate rows each get a result but
    count once for template inference. Other columns are ignored, and empty input produces empty output.
    """
    url = quoted_col(url_col).cast("string")
    normalized = pages.select(
        quoted_col(id_col).cast("long"), url, url_host(url), sanitize_utf8(html_col)
    )
    normalized = normalized.toDF("page_id", "url", "host", "html")

    num_groups = F.ceil(
        F.greatest(
            F.count("*") / pages_per_group,
            F.sum(F.octet_length("html")) / bytes_per_group,
        )
    )
    large_hosts = materialize(
        normalized.groupBy("host").agg(num_groups.alias("groups")).filter("groups > 1")
    )
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    salted = normalized.join(large_hosts, "host", "left").select(
        *normalized.columns, salt.alias("group")
    )
    return salted.groupBy("host", "group").applyInArrow(
        _extract_blocks, "page_id long, url string, blocks array<string>"
    )


def _extract_blocks(pages: pa.Table) -> pa.Table:
    html_docs = pages["html"].to_pylist()
    trees = {html: tokenize(html) for html in sorted(set(html_docs))}
    template = _Template.of(list(trees.values()))
    articles = {html: template.article(tree) for html, tree in trees.items()}
    blocks = pa.array(
        [articles[html] for html in html_docs], pa.list_(pages["html"].type)
    )
    return pages.select(["page_id", "url"]).append_column("blocks", blocks)


@dataclass
class _Template:
    """Node statistics derived from a wrapper: the mean text length of each data block's slot, and the repeated nodes."""

    weights: dict[Node, float] = field(default_factory=dict)
    repeated: set[Node] = field(default_factory=set)

    @classmethod
    def of(cls, pages: list[Node]) -> "_Template":
        template = cls()
        text_terms = []
        stack = [infer_wrapper(pages)]
        while stack:
            term = stack.pop()
            stack.extend(term.parts)
            if term.is_repeated:
                template.repeated.update(
                    node for part in term.parts for node in part.members
                )
            elif term.label == TEXT:
                text_terms.append(term)
        for slot in _find_data_slots(text_terms, pages):
            total_chars = sum(len(block.text) for block in slot.members)
            if not _is_menu(
                slot.members[0],
                sum(block.linked_chars for block in slot.members) / total_chars,
            ):
                template.weights.update(
                    dict.fromkeys(slot.members, total_chars / len(slot.members))
                )
        return template

    def article(self, page: Node) -> list[str]:
        """Return the page's headline and the data blocks of the smallest section that contains most of the weight."""
        self._weigh(page)
        region = page
        while subsection := self._dominant_section(region):
            region = subsection
        selected = set(region.blocks())
        blocks = [block for block in page.blocks() if block in self.weights]
        has_headline = any(block.tag == "h1" for block in selected)
        return [
            block.text
            for block in blocks
            if block in selected or (block.tag == "h1" and not has_headline)
        ]

    def _weigh(self, node: Node) -> float:
        if node.children and not node.is_furniture:
            weight = sum(map(self._weigh, node.children))
            if node.tag in _MAIN_CONTENT_TAGS:
                weight *= _MARKUP_FACTOR
            if (
                node in self.repeated
                and node.tag in _LAYOUT_TAGS
                and len(node.children) > 1
            ):
                weight /= _MARKUP_FACTOR
            self.weights[node] = weight
        return self.weights.get(node, 0.0)

    def _dominant_section(self, region: Node) -> Node | None:
        """Return the child that contains the whole article, or None if no single child does."""
        weights = {
            child: self.weights[child]
            for child in region.children
            if self.weights.get(child)
        }
        best = max(weights, key=weights.get, default=None)
        if (
            region.tag == "article"
            or best is None
            or best.text
            or best.tag not in _LAYOUT_TAGS
        ):
            return None
        siblings = weights.keys() - {best}
        spans_siblings = any(sibling.label == best.label for sibling in siblings) and (
            best in self.repeated or best.label not in ("div", "td", "tr")
        )
        has_sibling_prose = best.tag not in _MAIN_CONTENT_TAGS and any(
            sibling.tag == "p" for sibling in siblings
        )
        return (
            best
            if 2 * weights[best] > sum(weights.values())
            and not spans_siblings
            and not has_sibling_prose
            else None
        )


def _is_menu(block: Node, link_density: float) -> bool:
    if block.tag in _PROSE_TAGS:
        return not block.in_article and link_density > _MENU_LINKS_IN_PROSE
    return link_density > _MENU_LINKS


def _find_data_slots(text_terms: list[Term], pages: list[Node]) -> list[Term]:
    """Return the text terms that are not part of the template.

    Pages that differ only in boilerplate count as one page. If most of the text marked up as the article is static,
    the pages are treated as versions of the same article, and that text is not classified as template.
    """
    content_ids, content_id_by_block = {}, {}
    for page in pages:
        blocks = list(page.blocks())
        content_id = content_ids.setdefault(
            tuple(block.text for block in blocks), len(content_ids)
        )
        content_id_by_block.update(dict.fromkeys(blocks, content_id))

    def is_template(term: Term) -> bool:
        term_content_ids = {
            content_id_by_block[block]
            for block in term.members
            if block in content_id_by_block
        }
        min_share = (
            _TEMPLATE_SHARE_IN_ARTICLE
            if term.members[0].in_article
            else _TEMPLATE_SHARE
        )
        return term.fixed is not None and len(term_content_ids) >= max(
            _TEMPLATE_PAGES, min_share * len(content_ids)
        )

    def count_article_chars(terms) -> int:
        return sum(
            len(block.text)
            for term in terms
            for block in term.members
            if block.in_article
        )

    template_terms = set(filter(is_template, text_terms))
    if 2 * count_article_chars(template_terms) > count_article_chars(text_terms):
        template_terms = {
            term for term in template_terms if not term.members[0].in_article
        }
    return [term for term in text_terms if term not in template_terms]
