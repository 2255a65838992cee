"""Match a host's template against a page, assign its text blocks to slots, and extract the article text."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.markup import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    Token,
)

register_pickle_by_value(__name__)

_HEADLINE_TAGS = ("h1", "h2")


class Template:
    """A host's token equivalence classes and each slot's mean prose length (``usual_prose``) on pages that have it."""

    def __init__(self, template_json: str | None):
        parsed = json.loads(template_json or "{}")
        classes = {entry["class"]: entry for entry in parsed.get("classes", ())}
        self.sizes = {
            class_id: len(entry["tokens"]) for class_id, entry in classes.items()
        }
        self.class_of = {
            token: class_id
            for class_id, entry in classes.items()
            for token in entry["tokens"]
        }
        self.usual_prose = {
            entry["slot"]: entry["prose"]
            / classes.get(self.class_of.get(entry["slot"]), parsed)["pages"]
            for entry in parsed.get("slots", ())
        }

    def match(
        self, codes: Sequence[int]
    ) -> tuple[list[int | None], set[tuple[int, int | None]]]:
        """Return the slot of each token and the token orders observed for each class on the page.

        A slot is a gap in the innermost open class, identified by the preceding template token. Template tokens have
        no slot. An order is a hash of the class's token sequence, or ``None`` if it is incomplete or improperly nested.
        """
        slots, orders = [], set()
        open_classes: dict[int, list[int]] = {}
        for code in codes:
            class_id = self.class_of.get(code)
            if class_id is None:
                slots.append(
                    next(reversed(open_classes.values()))[-1] if open_classes else 0
                )
                continue
            slots.append(None)
            seen = open_classes.setdefault(class_id, [])
            seen.append(code)
            for inner_class_id in reversed(open_classes):
                if inner_class_id == class_id:
                    break
                orders.add((inner_class_id, None))
            if len(seen) == self.sizes[class_id]:
                orders.add(
                    (
                        class_id,
                        hash(tuple(seen)) if len(set(seen)) == len(seen) else None,
                    )
                )
                del open_classes[class_id]
        return slots, orders | {(class_id, None) for class_id in open_classes}


def _sum_subtrees(page: Page, values: Counter) -> Counter:
    """Return each element's value plus the values of all its descendants."""
    totals = Counter(values)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    expanded = set(elements)
    for element in page.elements:
        if element.parent in expanded:
            expanded.add(element)
    return expanded


def _find_boilerplate(page: Page, blocks: list[Token]) -> set[Element]:
    """Return boilerplate elements and their descendants, ignoring containers or forms that wrap the main content."""
    flagged = {element for element in page.elements if element.is_furniture}
    boilerplate = _with_descendants(page, flagged)
    landmarks = Counter(
        element for element in boilerplate if element.tag in ("main", "h1")
    )
    if not landmarks:
        return boilerplate
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element] += block.prose
    prose_chars, landmarks = _sum_subtrees(page, prose_chars), _sum_subtrees(
        page, landmarks
    )
    containers = {
        element
        for element in flagged
        if element.tag == "form" or element.tag not in BOILERPLATE_TAGS
    }
    wrappers = {
        element
        for element in containers
        if landmarks[element]
        and 2 * prose_chars[element] > prose_chars[page.elements[0]]
    }
    return _with_descendants(page, flagged - wrappers)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_innermost_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its innermost enclosing container. A container maps to itself."""
    container_of = {}
    for element in page.elements:
        container_of[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else container_of.get(element.parent, element)
        )
    return container_of


def _find_core_container(
    page: Page, container_of: dict[Element, Element], weights: Counter
) -> Element:
    """Return the article's core container: the highest-weighted one near the headline, preferably in an ``article``."""
    direct_weights = Counter()
    for element, weight in weights.items():
        direct_weights[container_of[element]] += weight * (
            element.tag not in HEADING_TAGS
        )
    subtree_weights, candidates = (
        _sum_subtrees(page, direct_weights),
        list(+direct_weights or direct_weights) or page.elements[:1],
    )
    h1_elements, h2_elements = (
        [element for element in weights if element.tag == tag] for tag in _HEADLINE_TAGS
    )
    if headlines := h1_elements or h2_elements:
        headline_roots = {
            next(
                (
                    node
                    for node in _iter_self_and_ancestors(headline)
                    if subtree_weights[node]
                ),
                headline.parent,
            )
            for headline in headlines
        }
        near_headline = _with_descendants(page, headline_roots)
        candidates = [
            node for node in candidates if node in near_headline
        ] or candidates
    in_article = _with_descendants(
        page, {element for element in page.elements if element.tag == "article"}
    )
    best_candidate = max(
        candidates, key=lambda node: (node in in_article, direct_weights[node])
    )
    # Expand to the enclosing container, since a table or inset is part of the surrounding text.
    paragraph_containers = {
        container_of[element] for element in +weights if element.tag == "p"
    }
    enclosing = [
        node for node in _iter_self_and_ancestors(best_candidate) if node in in_article
    ]
    enclosing = enclosing or [
        node
        for node in _iter_self_and_ancestors(best_candidate)
        if node in paragraph_containers and node.tag not in ("", "html", "body")
    ]
    return enclosing[-1] if enclosing else best_candidate


def _is_article_continuation(
    blocks: list[Token], containers: set[Element], core: Element, template: Template
) -> bool:
    """Return whether the blocks of a branch next to the core continue the article, regardless of their size.

    The branch must contain more than links and bare ``div`` text, and no template text such as a sidebar title. Each of
    its containers known to the template must share the core's ``names`` or equivalence class, which excludes comment
    sections.
    """
    core_class = template.class_of.get(core.role)
    return (
        any(
            2 * block.prose > len(block.text) and block.element.tag != "div"
            for block in blocks
        )
        and not any(block.code in template.class_of for block in blocks)
        and all(
            template.class_of.get(node.role) in (None, core_class)
            or node.names == core.names != ""
            for node in containers
        )
    )


def _find_article_elements(
    page: Page, blocks: list[Token], weights: Counter, template: Template
) -> set[Element]:
    """Return the elements of the core container and of the neighboring branches that continue it.

    Branches must be within the same ``main``. If the core is an ``article``, they must be ``article`` elements too.
    """
    container_of = _find_innermost_containers(page)
    core, *path = _iter_self_and_ancestors(
        _find_core_container(page, container_of, weights)
    )
    ancestors = set(
        path[
            : next(
                (i for i, node in enumerate([core, *path]) if node.tag == "main"), None
            )
        ]
    )
    candidates = _with_descendants(page, ancestors) - ancestors
    branch_of = {}
    blocks_by_branch = defaultdict(list)
    for element in page.elements:
        if element.parent in branch_of:
            branch_of[element] = branch_of[element.parent]
        elif element in candidates and (
            core.tag != "article" or element.tag == "article"
        ):
            branch_of[element] = element
    for block in blocks:
        blocks_by_branch[branch_of.get(block.element)].append(block)
    article_roots = {core}
    for root, branch_blocks in blocks_by_branch.items():
        if root and _is_article_continuation(
            branch_blocks,
            {container_of[block.element] for block in branch_blocks} - ancestors,
            core,
            template,
        ):
            article_roots.add(root)
    return _with_descendants(page, article_roots)


def _compute_weights(
    page: Page, slot_blocks: list[tuple[Token, int | None]], template: Template
) -> Counter:
    """Weight elements by their slot's mean prose length on the host, so a short article outweighs a long sidebar."""
    prose_by_slot, weights = Counter(), Counter()
    for block, slot in slot_blocks:
        prose_by_slot[slot] += block.prose
    for block, slot in slot_blocks:
        if block.prose:
            weights[block.element] += (
                block.prose
                / prose_by_slot[slot]
                * template.usual_prose.get(slot, prose_by_slot[slot])
            )
    for token in page.tokens:
        if token.code in template.usual_prose and not prose_by_slot[token.code]:
            prose_by_slot[token.code] = template.usual_prose[token.code]
            weights[
                token.element if token.code >= 0 else token.element.parent
            ] += prose_by_slot[token.code]
    return weights


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article's non-template text blocks, joined in document order."""
    if not template.usual_prose:
        # If no page has unique prose, the shared text is the article, so ignore the template.
        template = Template(None)
    slots, _ = template.match([token.code for token in page.tokens])
    boilerplate = _find_boilerplate(
        page, [token for token, slot in zip(page.tokens, slots) if slot is not None]
    )
    content_blocks = [
        (token, slot)
        for token, slot in zip(page.tokens, slots)
        if token.text and token.element not in boilerplate
    ]
    slot_blocks = [(block, slot) for block, slot in content_blocks if slot is not None]
    article_elements = _find_article_elements(
        page,
        [block for block, _ in content_blocks],
        _compute_weights(page, slot_blocks, template),
        template,
    )
    headline, texts = [], []
    for block, _ in slot_blocks:
        if block.element in article_elements:
            headline = [] if block.element.tag == "h1" else headline
            texts.append(block.text)
        elif block.element.tag == "h1" and not texts:
            headline = [block.text]
    return "\n\n".join(headline + texts)


def count_content_chars(page: Page) -> list[int]:
    """Return each token's prose character count, with 0 for boilerplate text and -1 for tags."""
    boilerplate = _find_boilerplate(page, page.tokens)
    return [
        (token.element not in boilerplate) * token.prose if token.text else -1
        for token in page.tokens
    ]
