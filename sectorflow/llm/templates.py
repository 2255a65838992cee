"""Main text extraction, based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

Tokens with the same occurrence vector (count per page) across a host's pages come from the same part of its template
and form an equivalence class. A class is valid if its tokens always appear in the same order and it nests properly
within the other classes. The valid classes make up the template, and the gaps between their tokens are its slots.
Template text is dropped, and the article is extracted from the slots (see ``slots``).

No task needs all of a host's pages: each occurrence vector is reduced to a single sum, and class validity is
aggregated from per-page votes.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import valid_utf8_sql, slice_batches
from sectorflow.llm.markup import Page
from sectorflow.llm.slots import Template, extract_article_text, count_content_chars
from sectorflow.llm.url_filter import with_host_and_path
from sectorflow.operators.groups import GroupLookup, first_rows, join_lookup
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

# Minimum fraction of a host's pages a class must appear on. This caps a template at 10x the average page's token count.
MIN_SUPPORT = 0.1
# Articles can share sentences by chance, so text only counts as template if it appears on at least half of the pages
# and on at least this many. One more page is required if its element also contains other text.
MIN_TEXT_PAGES = 3


def _map_pages(
    pages: DataFrame,
    map_func: Callable[[dict, Template], list[tuple]],
    schema: str,
    size_col: str,
) -> DataFrame:
    """Flat-map ``map_func`` over each page and its parsed ``template``, which is empty if the page has none."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size_col):
            rows = batch.to_pylist()
            templates = {
                template_json: Template(template_json)
                for template_json in {row.get("template") for row in rows}
            }
            results = [
                result
                for row in rows
                for result in map_func(row, templates[row.get("template")])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return pages.mapInArrow(map_batches, schema)


def _outline_page(row: dict, _: Template) -> list[tuple]:
    page = Page(row["html"])
    codes = [token.code for token in page.tokens]
    elements = [token.element.role for token in page.tokens]
    return [(row["host"], row["page_key"], codes, elements, count_content_chars(page))]


def _emit_order_votes(row: dict, template: Template) -> list[tuple]:
    return [(row["host"], *order) for order in template.match(row["codes"])[1]]


def _measure_slot_prose(row: dict, template: Template) -> list[tuple]:
    prose_by_slot = Counter()
    for slot, prose_chars in zip(template.match(row["codes"])[0], row["prose"]):
        if slot is not None and prose_chars > 0:
            prose_by_slot[slot] += prose_chars
    return [(row["host"], *slot_total) for slot_total in prose_by_slot.items()]


def _extract_page_text(row: dict, template: Template) -> list[tuple]:
    return [
        (row["page_id"], row["url"], extract_article_text(Page(row["html"]), template))
    ]


def _find_equivalence_classes(outlines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return each host's frequent tokens with their equivalence ``class``.

    A class must contain a tag, since a text-only class indicates a copied article. Each occurrence adds its page's
    pseudorandom key to the token's sum, so equal sums identify equal occurrence vectors.
    """
    sorted_tokens_sql = "sort_array(arrays_zip(codes, elements, prose))"
    flag_first_sql = "transform(sorted, (one, at) -> struct(one, NOT one.codes <=> get(sorted, at - 1).codes AS is_first))"
    occurrences = outlines.selectExpr(
        "host", "page_key", f"{sorted_tokens_sql} AS sorted"
    ).selectExpr("host", "page_key", f"inline({flag_first_sql}) AS (one, is_first)")
    tokens = occurrences.groupBy(
        "host",
        *named_exprs(token="one.codes", element="one.elements", is_tag="one.prose < 0"),
    ).agg(
        *named_exprs(
            support="count_if(is_first)",
            **{"class": "xxhash64(sum(CAST(page_key AS DECIMAL(28))))"},
        )
    )
    recurring_tokens = join_lookup(tokens.where("support > 1"), hosts, ["host"])
    frequent_tokens = recurring_tokens.where(
        f"support >= if(is_tag, {MIN_SUPPORT}, 0.5) * pages"
    )
    classes = frequent_tokens.groupBy("host", "class", "support").agg(
        *named_exprs(
            tags="collect_list(token) FILTER (WHERE is_tag)",
            members="collect_list(struct(token, element, is_tag))",
        )
    )
    is_template_token = f"is_tag OR support >= {MIN_TEXT_PAGES} + int(NOT array_contains(tags, element))"
    members = classes.where("size(tags) > 0").selectExpr(
        "host", "class", "support", "tags", "inline(members)"
    )
    return members.where(is_template_token).drop("tags")


def _build_templates(tokens: DataFrame, hosts: DataFrame) -> DataFrame:
    class_tokens = tokens.groupBy("host", "class").agg(
        *named_exprs(pages="max(support)", tokens="collect_list(token)")
    )
    host_classes = class_tokens.groupBy("host").agg(
        *named_exprs(classes="collect_list(struct(class, pages, tokens))")
    )
    return hosts.join(host_classes, "host", "left")


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    serialized = templates.select(
        "host", to_json(struct(*templates.drop("host").columns)).alias("template")
    )
    return GroupLookup(serialized, ["host"]).join_to(pages, "page_key")


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Deduplicate each host's pages by prose, so an article served at many URLs is not mistaken for template text."""
    content_hash_cols = named_exprs(
        content="xxhash64(filter(codes, (code, at) -> prose[at] > 0))"
    )
    return first_rows(
        outlines.select("*", *content_hash_cols), ["host", "content"], "page_key", 1
    ).select(*outlines.columns)


def infer_templates(outlines: DataFrame) -> DataFrame:
    """Return each host's number of distinct ``pages``, its valid ``classes``, and the prose length of its ``slots``."""
    outlines = materialize(_deduplicate_pages(outlines))
    hosts = materialize(outlines.groupBy("host").agg(*named_exprs(pages="count(1)")))
    tokens = materialize(_find_equivalence_classes(outlines.where("host != ''"), hosts))
    with_candidates = _join_templates(
        outlines.select("host", "page_key", "codes"), _build_templates(tokens, hosts)
    )
    votes = _map_pages(
        with_candidates,
        _emit_order_votes,
        "host string, class long, order long",
        "template",
    ).groupBy("host", "class")
    class_validity = votes.agg(
        *named_exprs(is_valid="count(order) = count(1) AND min(order) = max(order)")
    )
    # Split invalid classes by element, since a single element's tags are ordered and properly nested on every page.
    refined_class = expr("if(is_valid, class, xxhash64(class, element))")
    templates = materialize(
        _build_templates(
            tokens.join(class_validity, ["host", "class"]).withColumn(
                "class", refined_class
            ),
            hosts,
        )
    )
    with_templates = _join_templates(outlines.drop("elements"), templates)
    slots = (
        _map_pages(
            with_templates,
            _measure_slot_prose,
            "host string, slot long, prose long",
            "template",
        )
        .groupBy("host", "slot")
        .agg(*named_exprs(prose="sum(prose)"))
        .groupBy("host")
        .agg(*named_exprs(slots="collect_list(struct(slot, prose))"))
    )
    return templates.join(slots, "host", "left")


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``html`` into per-token ``codes``, ``elements`` and ``prose`` arrays.

    The input also needs ``host`` and a pseudorandom ``page_key``, which are passed through.
    """
    schema = "host string, page_key long, codes array<long>, elements array<long>, prose array<int>"
    return _map_pages(
        pages.select("host", "page_key", "html"), _outline_page, schema, "html"
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with blocks separated by a blank line.

    Null ``html`` produces empty text. A page with no host, or the only page on its host, has no template and is
    extracted from its markup alone. Long pages are not truncated. Every input row produces a result, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    with_hosts = with_host_and_path(
        pages.select(
            *named_exprs(page_id="bigint(page_id)", url="make_valid_utf8(url)"), "html"
        )
    )
    content_cols = named_exprs(
        page_key="xxhash64(page_id, url, html)", html=valid_utf8_sql("html")
    )
    keyed_pages = with_hosts.select("page_id", "url", "host", *content_cols)
    templates = infer_templates(outline_pages(keyed_pages))
    with_templates = _join_templates(keyed_pages, templates).select(
        "page_id", "url", "html", "template"
    )
    return _map_pages(
        with_templates,
        _extract_page_text,
        "page_id long, url string, text string",
        "html",
    )
