"""Extract article text from web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A *token* is an element or text block, identified by its path in the page. Its *occurrence vector* holds its count on
each of the host's pages. Tokens that a template emits together have the same vector and form an *equivalence class*.
The template consists of the frequent classes that are ordered and properly nested. Their text is fixed, and the gaps
they leave are *slots*. The article is the slot with the most prose across the host. Elements marked up as menus,
ads or comments are always excluded.

A *layout* is the set of a page's elements. Statistics are aggregated over the whole host, but each layout gets only the
classes found on its pages. This bounds a template by the size of a page, however many layouts the host has.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from treewright.llm.batches import iter_block_slices
from treewright.llm.columns import fingerprint, temp_column_name, url_host
from treewright.llm.html_pages import FLOW_TAGS, TextBlock, Element, parse_page
from treewright.llm.lookup import LookupTable
from treewright.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

ROOT_TOKEN = 0
# One row per token and page. Text tokens also have their paragraph's container (``box``) and their position in the slot.
OCCURRENCE_COLUMNS = (
    "host",
    "page",
    "token",
    "parent",
    "slot",
    "count",
    "prose",
    "box",
    "from_start",
    "from_end",
)
# One row per element of a layout.
MEMBER_COLUMNS = ("layout", "host", "token")


@dataclass(frozen=True, kw_only=True)
class TemplateThresholds:
    """Support thresholds. A token is frequent if it is on at least ``min_pages`` pages of a host, regardless of host size.

    A class on less than ``min_share`` of the host's pages still counts, unless it looks like a duplicated article.
    Text that shares its element with other text, such as a closing paragraph, must appear on ``min_pages_in_flow``
    pages to count as fixed.
    """

    min_pages: int = 3
    min_share: float = 0.05
    min_pages_in_flow: int = 8


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Infer a JSON ``template`` per layout for hosts with enough pages. ``key`` is the fingerprint of host and layout."""
    host = url_host(col("url"))
    keyed_pages = pages.filter(host != "").select(
        fingerprint(host).alias("host"),
        fingerprint("url", "html").alias("page"),
        "html",
    )
    occurrences = keyed_pages.mapInArrow(
        _emit_occurrences,
        ", ".join(f"{name} bigint" for name in ("layout", *OCCURRENCE_COLUMNS)),
    )
    has_fixed_position = (F.min("from_start") == F.max("from_start")) | (
        F.min("from_end") == F.max("from_end")
    )
    tokens = occurrences.groupBy(*MEMBER_COLUMNS).agg(
        F.count("*").alias("support"),
        # Represent the occurrence vector as a sum of hashes to allow partial aggregation.
        F.sum(pmod(xxhash64("page", "count"), 2**26)).alias("vector"),
        *(F.sum(name).alias(name) for name in ("count", "prose")),
        *(F.max(name).alias(name) for name in ("parent", "slot", "box")),
        coalesce(has_fixed_position, lit(True)).alias("is_ordered"),
    )
    is_frequent = (col("support") >= thresholds.min_pages) & col("is_ordered")
    tokens = checkpoint(tokens.filter(is_frequent | col("box").isNull()))
    classes = checkpoint(
        _find_equivalence_classes(tokens.filter(col("layout").isNull()), thresholds)
    )

    # A page contains either all of a class or none of it, so any one element can represent the class.
    representative = array_min("elements.token").alias("token")
    fixed_totals = (
        classes.select("host", inline("texts"))
        .groupBy("host", "slot")
        .agg(F.sum("prose").alias("prose"))
    )
    parts = classes.select(
        "host", representative, struct("count", "elements", "texts").alias("class")
    ).unionByName(
        fixed_totals.select(
            "host",
            col("slot").alias("token"),
            struct("slot", "prose").alias("recurring"),
        ),
        allowMissingColumns=True,
    )
    join_key = struct("host", "token")
    members = tokens.filter(col("layout").isNotNull()).select(*MEMBER_COLUMNS)
    parts = LookupTable(parts.select(join_key.alias("key"), "class", "recurring"))
    layout_parts = parts.join(members, join_key, "inner", spread_by=col("layout"))
    aggregations = (collect_list(name).alias(name) for name in ("class", "recurring"))
    by_layout = layout_parts.groupBy("host", "layout").agg(*aggregations)
    template = arrow_udf(_build_templates, "string")("class", "recurring")
    return by_layout.select(
        fingerprint("host", "layout").alias("key"), template.alias("template")
    )


def extract_articles(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Append the article extracted from each full ``html`` page as ``text``, and its code point count as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty HTML, or a page without an article, yields an empty string. A page with no template,
    because its ``url`` has no host or its host has too few distinct pages, is extracted from its own content alone.
    Ties between slots go to the first. Duplicate rows get identical results.
    """
    temp_column = temp_column_name()
    url = col("url")
    templates = LookupTable(infer_templates(pages, thresholds))
    join_key = fingerprint(
        fingerprint(url_host(url)), arrow_udf(_hash_layouts, "bigint")("html")
    )
    joined = templates.join(
        pages, join_key, spread_by=fingerprint("url", "html"), into=temp_column
    )
    extracted = joined.withColumn(
        "text",
        arrow_udf(_extract_article_batch, "string")("html", col(temp_column).template),
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop(
        temp_column
    )


def _find_equivalence_classes(
    tokens: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each host's frequent equivalence classes, with their ``elements`` and fixed ``texts``."""
    support = col("support")
    is_text = col("box").isNotNull()
    hosts = tokens.filter(col("token") == ROOT_TOKEN).select(
        col("host").alias("key"), support.alias("n_pages")
    )
    hosts = LookupTable(hosts.filter(col("n_pages") >= thresholds.min_pages))
    frequent = tokens.filter(support >= thresholds.min_pages)
    # If a parent has a page-specific child on most pages, its children are named after the article, not the layout.
    rare_by_parent = tokens.filter(support < thresholds.min_pages).groupBy(
        "host", col("parent").alias("token")
    )
    dynamic_parents = rare_by_parent.agg(F.sum(support).alias("n_one_offs")).join(
        frequent.hint("merge"), ["host", "token"]
    )
    dynamic_parents = dynamic_parents.filter(2 * col("n_one_offs") > support)
    dynamic_parents = LookupTable(
        dynamic_parents.select(
            struct("host", "token").alias("key"), lit(True).alias("is_named")
        )
    )
    frequent = hosts.join(frequent, col("host"), spread_by=col("token"))
    frequent = dynamic_parents.join(
        frequent, struct("host", "parent"), spread_by=col("token")
    )

    token = struct("token", "parent", "slot", "prose", "box")
    classes = frequent.groupBy("host", "n_pages", "support", "count", "vector").agg(
        collect_list(when(~is_text, token)).alias("elements"),
        collect_list(when(is_text, token)).alias("texts"),
        (count_if(col("is_named") & ~is_text) > 0).alias("is_named"),
    )

    def in_class(element: Column) -> Column:
        return array_contains("elements.token", element)

    def sum_prose(members: Column) -> Column:
        return aggregate(
            members, lit(0).cast("bigint"), lambda acc, member: acc + member.prose
        )

    def is_fixed(text: Column) -> Column:
        """Check for template text. Text that does not co-occur with its container is data, such as a duplicated article."""
        return in_class(text.box) & (
            in_class(text.parent) | (support >= thresholds.min_pages_in_flow)
        )

    # A duplicated article's elements have no variable content, and are named after it or co-occur with its other text.
    has_variable_content = sum_prose(col("elements")) > sum_prose(
        F.filter("texts", lambda text: in_class(text.slot))
    )
    is_duplicate = ~has_variable_content & (
        col("is_named") | exists("texts", lambda text: ~in_class(text.box))
    )
    is_template = (size("elements") > 0) & (
        (support >= thresholds.min_share * col("n_pages")) | ~is_duplicate
    )
    return classes.filter(is_template).select(
        "host", "count", "elements", F.filter("texts", is_fixed).alias("texts")
    )


def _hash_layouts(markups: pa.Array) -> pa.Array:
    return pa.array(
        (_hash_layout(parse_page(markup.as_py())[0]) for markup in markups), pa.int64()
    )


def _hash_layout(elements: Sequence[Element]) -> int:
    return sum({element.token for element in elements}) % 2**63


def _assign_slots(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its slot. Paragraphs, repeated parts and parts of an article inherit their parent's slot."""
    slots = {elements[0]: elements[0]}
    parents = {element.parent for element in elements}
    for element in elements[1:]:
        parent_slot = slots[element.parent]
        is_repeated_part = element.is_repeated and (
            element.tag == "section" or element not in parents
        )
        inherits_slot = (
            element.tag in FLOW_TAGS
            or is_repeated_part
            or parent_slot.tag == "article" != element.tag
        )
        slots[element] = parent_slot if inherits_slot else element
    return slots


def _emit_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each page's tokens with a null ``layout``, plus each layout's elements once per batch slice."""
    for pages in (
        batch[block_slice]
        for batch in batches
        for block_slice in iter_block_slices(batch["html"])
    ):
        rows, seen_layouts, null_padding = (
            [],
            set(),
            (None,) * (len(OCCURRENCE_COLUMNS) - 3),
        )
        for host, page, markup in zip(
            *(values.to_pylist() for values in pages.columns)
        ):
            elements, blocks = parse_page(markup)
            rows += [
                (None, host, page, *token)
                for token in _collect_page_tokens(elements, blocks)
            ]
            if (layout := (_hash_layout(elements), host)) not in seen_layouts:
                seen_layouts.add(layout)
                rows += {
                    (*layout, None, element.token, *null_padding)
                    for element in elements
                }
        if rows:
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*rows)],
                ["layout", *OCCURRENCE_COLUMNS],
            )


def _collect_page_tokens(
    elements: Sequence[Element], blocks: Sequence[TextBlock]
) -> Iterable[tuple]:
    counts = Counter(node.token for node in (*elements, *blocks))
    slots = _assign_slots(elements)
    rows_by_token = {}
    slot_prose = Counter()
    blocks_by_slot: dict[Element, list[TextBlock]] = {}
    for block in blocks:
        if not block.element.is_furniture:
            blocks_by_slot.setdefault(slots[block.element], []).append(block)
    for slot, slot_blocks in blocks_by_slot.items():
        for position, block in enumerate(slot_blocks):
            token = block.token
            count = counts[block.token]
            container = block.element
            while container.tag in FLOW_TAGS:
                container = container.parent
            location = container.token, position, len(slot_blocks) - position
            rows_by_token[token] = (
                token,
                block.element.token,
                slot.token,
                count,
                count * block.n_prose_chars,
                *location,
            )
            slot_prose[slot.token] += block.n_prose_chars
    for element in elements:
        token = element.token
        parent = (element.parent or element).token
        rows_by_token[token] = (
            token,
            parent,
            slots[element].token,
            counts[token],
            slot_prose[token],
            None,
            None,
            None,
        )
    return rows_by_token.values()


def _build_templates(layouts: pa.Array, wordings: pa.Array) -> pa.Array:
    templates = (
        _build_template(_nest_classes(classes.as_py()), totals.as_py())
        for classes, totals in zip(layouts, wordings)
    )
    return pa.array(map(json.dumps, templates), pa.string())


def _nest_classes(pending: Sequence[Mapping]) -> list[Mapping]:
    """Return the classes that nest from the root down, dropping any with a parent that is unreachable from the root."""
    reachable, nested = {ROOT_TOKEN}, []
    while ready := [
        eq_class
        for eq_class in pending
        if _external_parents(eq_class["elements"]) <= reachable
    ]:
        pending = [
            eq_class
            for eq_class in pending
            if not _external_parents(eq_class["elements"]) <= reachable
        ]
        reachable.update(
            element["token"] for eq_class in ready for element in eq_class["elements"]
        )
        nested += ready
    return nested


def _build_template(
    classes: Sequence[Mapping], fixed_totals: Sequence[Mapping]
) -> dict[str, list]:
    """Return each slot's mean prose length, excluding the host's ``fixed_totals``, along with the fixed text tokens."""
    fixed_texts = [text for eq_class in classes for text in eq_class["texts"]]
    fixed_prose = Counter({total["slot"]: total["prose"] for total in fixed_totals})
    slots, duplicate_slots = [], set()
    for eq_class in classes:
        for token, prose in (
            (element["token"], element["prose"]) for element in eq_class["elements"]
        ):
            if (variable_prose := prose - fixed_prose[token]) > 0:
                slots.append((token, variable_prose / eq_class["count"]))
            # More fixed than variable text means the pages are near duplicates, so the text is not part of the template.
            if 0 < variable_prose < fixed_prose[token]:
                duplicate_slots.add(token)
    return {
        "slots": sorted(slots),
        "fixed": sorted(
            text["token"] for text in fixed_texts if text["slot"] not in duplicate_slots
        ),
    }


def _external_parents(elements: Sequence[Mapping]) -> set[int]:
    return {element["parent"] for element in elements} - {
        element["token"] for element in elements
    }


def _extract_article_batch(markups: pa.Array, templates: pa.Array) -> pa.Array:
    encoded = templates.fill_null('{"slots": [], "fixed": []}').dictionary_encode()
    decoded = [
        (dict(template["slots"]), set(template["fixed"]))
        for template in map(json.loads, encoded.dictionary.to_pylist())
    ]
    pages = zip(markups, encoded.indices.to_pylist())
    return pa.array(
        (
            _extract_article(markup.as_py(), *decoded[template_idx])
            for markup, template_idx in pages
        ),
        pa.string(),
    )


def _extract_article(
    markup: str | None, slot_prose: Mapping[int, float], fixed_tokens: Set[int]
) -> str:
    elements, blocks = parse_page(markup)
    slots = _assign_slots(elements)
    page_prose = Counter()
    blocks = [block for block in blocks if not block.element.is_furniture]
    if any(element.token in slot_prose for element in elements):
        blocks = [block for block in blocks if block.token not in fixed_tokens]
    for block in blocks:
        page_prose[slots[block.element]] += block.n_prose_chars

    def score_slot(slot: Element) -> float:
        """Weight the slot's mean prose length by its prose on this page. Unknown slots are scored on this page alone."""
        return slot_prose.get(slot.token, page_prose[slot]) * math.sqrt(
            page_prose[slot] + 1
        )

    main_slot = max(
        (slot for slot in slots.values() if not slot.is_furniture), key=score_slot
    )
    article_elements = {main_slot} if score_slot(main_slot) else set()
    for element in elements:
        is_headline = (
            element.tag == "h1"
            and element.parent is main_slot.parent
            and main_slot.tag != "article"
        )
        has_only_links = element.tag == "div" and page_prose.get(element) == 0
        is_excluded = slots[element] is element and (
            has_only_links or not main_slot.parent
        )
        if is_headline or element.parent in article_elements and not is_excluded:
            article_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )
