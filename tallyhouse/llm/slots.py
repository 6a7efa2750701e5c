"""Infer a host's template from nested equivalence classes and extract articles from its slots."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate

from tallyhouse.llm.markup import CONTAINERS, HEADINGS, Element, Page, TextBlock

# Text among a variable number of paragraphs must appear on this many pages to count as template.
_MIN_PAGES_FOR_LOOSE_TEXT = 8
# A child element contains the article if it exceeds this share of its parent's non-template text.
_MAIN_CONTENT_RATIO = 0.6
_MENU_LINK_DENSITY = 0.7


class Template:
    """The valid equivalence classes found on a subset of one host's pages.

    ``tokens`` lists their tokens in typical page order. Each row has the ``parent`` element, the
    occurrence ``vector``, the number of ``pages`` containing the token and its total text length
    across those pages, ``chars``. Elements containing template text from any class also have its
    length as ``fixed_chars``.

    Tokens with the same vector form a class. A valid class must include markup, so that duplicated
    articles do not form one. Classes must also nest: a token is dropped from its class unless its
    parent element belongs to that class or to the enclosing one.
    """

    def __init__(self, tokens: Iterable[Mapping]):
        self._tokens = tokens = {row["token"]: row for row in tokens}
        self._element_classes: dict[int, int] = {}
        enclosing_classes: dict[int, int] = {}
        elements = (row for row in tokens.values() if not row["is_text"])
        for row in sorted(elements, key=lambda element: element["depth"]):
            vector = row["vector"]
            parent_vector = (
                self._element_classes.get(row["parent"]) if row["depth"] else vector
            )
            if parent_vector is not None and parent_vector in (
                vector,
                enclosing_classes.setdefault(vector, parent_vector),
            ):
                self._element_classes[row["token"]] = vector

        self._texts_by_class: dict[int, list[int]] = defaultdict(list)
        # All text tokens per class, including those on too few pages to count as template text.
        self.shared_texts: dict[int, set[int]] = defaultdict(set)
        for row in tokens.values():
            if row["vector"] in enclosing_classes and row["is_text"]:
                self.shared_texts[row["vector"]].add(row["token"])
                if self._is_fixed_text(row):
                    self._texts_by_class[row["vector"]].append(row["token"])

        # Average number of non-template characters per page in each template element.
        self.slot_chars = {
            row["token"]: (row["chars"] - row.get("fixed_chars", 0)) / row["pages"]
            for row in map(tokens.get, self._element_classes)
        }

    def fixed_chars(self) -> Counter[tuple[int, int]]:
        """Count template text characters per (class, element), summed over all pages."""
        char_counts = Counter()
        for vector, text_tokens in self._texts_by_class.items():
            for token in text_tokens:
                node = text = self._tokens[token]
                while node["depth"]:
                    node = self._tokens[node["parent"]]
                    char_counts[vector, node["token"]] += text["chars"]
        return char_counts

    def without(self, vector: int) -> "Template":
        """Return a copy of the template without the given class and its nested classes."""
        return Template(row for row in self._tokens.values() if row["vector"] != vector)

    def _is_fixed_text(self, row: Mapping) -> bool:
        if row["parent"] not in self._element_classes:
            return False
        has_fixed_position = self._element_classes[row["parent"]] == row["vector"]
        return has_fixed_position or row["pages"] >= _MIN_PAGES_FOR_LOOSE_TEXT

    def fixed_texts(self, page: Page) -> set[int]:
        """Return the text tokens of classes that appear on the page in full and in order."""
        first_positions = {
            text.token: i for i, text in reversed(list(enumerate(page.texts)))
        }
        fixed_tokens = set()
        for text_tokens in self._texts_by_class.values():
            positions = [first_positions.get(token, -1) for token in text_tokens]
            if -1 not in positions and positions == sorted(positions):
                fixed_tokens.update(text_tokens)
        return fixed_tokens


NO_TEMPLATE = Template([])


class Layout:
    """Single-page heuristics for which text blocks can belong to the article.

    ``weights`` holds each block's count of non-link characters. It is 0 in page chrome and in
    listings, which are repeated multi-part records such as reader comments and teasers.
    """

    def __init__(self, page: Page):
        self.page = page
        self.children: dict[Element, list[Element]] = defaultdict(list)
        for element in page.elements[1:]:
            self.children[element.parent].append(element)
        self.repeats = Counter(element.token for element in page.elements)
        non_link_chars = [len(text.content) - text.linked for text in page.texts]

        self.in_furniture = self._covered(self._furniture(non_link_chars))
        self.weights = [
            0 if excluded else n
            for n, excluded in zip(non_link_chars, self.in_furniture)
        ]
        self.in_listing = self._covered(filter(self._is_record, page.elements))
        non_listing_weights = [
            0 if excluded else n for n, excluded in zip(self.weights, self.in_listing)
        ]
        if any(
            n and text.element.tag not in HEADINGS
            for n, text in zip(non_listing_weights, page.texts)
        ):
            self.weights = non_listing_weights
        else:
            self.in_listing = [False] * len(page.texts)

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        mask = [False] * len(self.page.texts)
        covered_end = 0
        for element in elements:
            if element.end > covered_end:
                mask[element.first : element.end] = [True] * (
                    element.end - element.first
                )
                covered_end = element.end
        return mask

    def _furniture(self, non_link_chars: list[int]) -> list[Element]:
        """Return page chrome elements, except those wrapping the title and most of the content."""
        wrappers = set()
        for element in [e for e in self.page.elements if e.tag in ("h1", "main")]:
            while element and element not in wrappers:
                wrappers.add(element)
                element = element.parent
        candidates = [element for element in self.page.elements if element.is_furniture]
        chrome_mask = self._covered(
            element for element in candidates if element not in wrappers
        )
        prefix_sums = list(
            accumulate(
                (
                    0 if excluded else n
                    for n, excluded in zip(non_link_chars, chrome_mask)
                ),
                initial=0,
            )
        )
        return [
            e
            for e in candidates
            if 2 * (prefix_sums[e.end] - prefix_sums[e.first]) <= prefix_sums[-1]
        ]

    def _is_record(self, element: Element) -> bool:
        """Return whether this is a short, repeated container starting with a label, e.g. a name."""
        count = self.repeats[element.token]
        if count < 2 or element.tag not in ("div", "li", "article"):
            return False
        if not 2 <= element.end - element.first <= 6:
            return False
        label, body = self.page.texts[element.first : element.first + 2]
        return (
            label.element.tag not in ("h1", "h2", "h3")
            and len(label.content) <= 60
            and label.element.token != body.element.token
            and self.repeats[label.element.token] == count
            and self.repeats[body.element.token] >= count
            and body.element.tag != "li"
        )


def extract_article_texts(layout: Layout, template: Template) -> list[TextBlock]:
    """Return the text blocks in the template's main slot, plus the title if it precedes the slot.

    If template text outweighs the remaining article text, the template was inferred from duplicates
    of that article, so extraction is retried without it. If a single class is responsible, as when
    the article has its own markup, the rest of the template still applies.
    """
    page = layout.page
    fixed_tokens = template.fixed_texts(layout.page)
    title_tokens = {text.token for text in page.texts if text.element.tag == "h1"}
    for vector, shared_tokens in template.shared_texts.items():
        if shared_tokens & title_tokens and _is_article_in_boilerplate(
            layout, shared_tokens, beside=fixed_tokens - shared_tokens
        ):
            return extract_article_texts(layout, template.without(vector))
    if fixed_tokens and _is_article_in_boilerplate(layout, fixed_tokens, beside=set()):
        return extract_article_texts(layout, NO_TEMPLATE)

    slot = _find_main_slot(
        layout, _weights_without_boilerplate(layout, fixed_tokens), template
    )
    content_indices = [
        i
        for i, text in enumerate(page.texts[: slot.end])
        if not (
            layout.in_furniture[i] or text.token in fixed_tokens or _is_menu(text, slot)
        )
    ]
    while (
        content_indices
        and layout.in_listing[content_indices[-1]]
        and not slot.is_article
    ):
        content_indices.pop()
    title_indices = [i for i in content_indices if page.texts[i].element.tag == "h1"]
    return [
        page.texts[i]
        for i in content_indices
        if i >= slot.first or i in title_indices[-1:]
    ]


def _weights_without_boilerplate(layout: Layout, fixed_tokens: set[int]) -> list[int]:
    return [
        0 if text.token in fixed_tokens else n
        for text, n in zip(layout.page.texts, layout.weights)
    ]


def _is_article_in_boilerplate(
    layout: Layout, fixed_tokens: set[int], beside: set[int]
) -> bool:
    """Return whether ``fixed_tokens`` make up the article, ignoring the tokens in ``beside``."""
    base_weights = _weights_without_boilerplate(layout, beside)
    remaining_weights = _weights_without_boilerplate(layout, fixed_tokens | beside)
    slot = _find_main_slot(layout, base_weights, NO_TEMPLATE)
    slot_range = slice(slot.first, slot.end)
    has_fixed_title = any(
        text.element.tag == "h1" and text.token in fixed_tokens
        for text in layout.page.texts[slot_range]
    )
    is_mostly_fixed = 2 * sum(remaining_weights[slot_range]) < sum(
        base_weights[slot_range]
    )
    return not any(remaining_weights) or (
        has_fixed_title and is_mostly_fixed and slot.parent is not None
    )


def _is_menu(text: TextBlock, slot: Element) -> bool:
    """Detect menus by link density, exempting paragraphs, headings and marked article slots."""
    is_prose = (
        slot.is_article or text.element.tag == "p" or text.element.tag in HEADINGS
    )
    return not is_prose and text.linked >= _MENU_LINK_DENSITY * len(text.content)


def _find_main_slot(layout: Layout, weights: list[int], template: Template) -> Element:
    """Descend from the body while a single container holds most of the non-template text.

    Template elements are weighted by their average across the host's pages, so a short article is
    not outweighed by an adjacent ad. The descent stops if the container has a sibling heading.
    """
    prefix_sums = list(accumulate(weights, initial=0))
    page_weights = {
        e: prefix_sums[e.end] - prefix_sums[e.first] for e in layout.page.elements
    }
    articles = [e for e in layout.page.elements if e.is_article and page_weights[e]]

    def get_weight(element: Element) -> float:
        if page_weights[element] and layout.repeats[element.token] == 1:
            return template.slot_chars.get(element.token, page_weights[element])
        return page_weights[element]

    def has_title(element: Element) -> bool:
        weighted_texts = zip(
            layout.page.texts[element.first : element.end], weights[element.first :]
        )
        return any(n and text.element.tag == "h1" for text, n in weighted_texts)

    if articles and has_title(candidate := max(articles, key=get_weight)):
        return candidate
    slot = layout.page.elements[0]
    while not slot.is_article and (children := layout.children[slot]):
        candidate = max(children, key=get_weight)
        total_weight = page_weights[slot] + sum(
            get_weight(child) - page_weights[child] for child in children
        )
        if (
            candidate.tag not in CONTAINERS
            or get_weight(candidate) <= _MAIN_CONTENT_RATIO * total_weight
        ):
            break
        siblings = (
            child
            for child in children
            if child is not candidate and page_weights[child]
        )
        if slot.parent and any(
            _is_article_continuation(child, candidate) for child in siblings
        ):
            break
        slot = candidate
    return slot


def _is_article_continuation(sibling: Element, candidate: Element) -> bool:
    """Return whether a sibling continues the article as a heading, paragraph or another section."""
    return (
        sibling.tag in HEADINGS
        or sibling.tag == "p"
        or sibling.tag == candidate.tag == "section"
    )
