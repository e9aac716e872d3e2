"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages on the same host with adjacent paths tend to share a template. Each page's text lines are
aligned with its neighbour's by longest common subsequence (LCS), and the shared lines are removed.

Markup heuristics correct two failure modes of diffing alone. Ads and menus that vary between pages
are missed by the diff, so elements marked up as boilerplate are also removed. Two articles may
legitimately share a paragraph, so the diff never removes prose inside ``<article>`` or ``<main>``.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits already exceed the maximum code point, and Python refuses to parse thousands of them.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags, grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header "
    "hr main menu nav ol section summary table tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# ARIA roles that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
# Keywords in class names and IDs that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe "
    "toolbar".split()
)
# Position or layout qualifiers for a boilerplate keyword, as in "site-footer" or "share-buttons".
QUALIFIER_KEYWORDS = frozenset(
    "area article articles bar block bottom box button buttons container form global icons inline "
    "inner item js left link links list main page post posts primary reader right section signup "
    "site slot stories thread top unit user widget wrap wrapper".split()
)
# Prefixes of state or taxonomy classes, such as "has-sidebar" or "tag-ads", which are ignored.
DESCRIPTOR_KEYWORDS = frozenset("category has is no tag with without".split())
MENU_LINK_DENSITY = 0.7
# A neighbour is a near duplicate if it shares this fraction of a page's text, or if shared long
# lines make up at least half of that text.
NEAR_DUPLICATE_THRESHOLD = 0.9
LONG_LINE_BYTES = 60

PAGE, MAIN, ARTICLE = range(3)
# Boilerplate levels, from weakest to strongest: no signal, a partial class or ID match, a full
# class or ID match, or an explicit tag or role.
PLAIN, HINTED, NAMED, DECLARED = range(4)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its own and inherited text classification state."""

    tag: str
    parent: "Element | None" = None
    zone: int = PAGE
    mark: int = PLAIN
    # The innermost enclosing prose tag, and a sentinel that identifies the enclosing link.
    prose_tag: str | None = None
    link: object | None = None
    # Character count of the subtree, excluding links and nested boilerplate.
    weight: int = 0
    # Effective boilerplate level: the highest mark of this element and its ancestors.
    verdict: int = PLAIN


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``pages``, which has ``page_id``, ``url`` and ``html`` columns.

    Returns one row per input row, with ``page_id``, ``url`` and ``text``. The text has one line per
    block, with character references decoded and whitespace collapsed. Null or empty HTML produces
    empty text. Pages with no neighbour, including those with no URL, are cleaned using markup
    heuristics only. Duplicate rows get the same text. Other columns are ignored, and empty input
    produces an empty result.

    Pages are parsed in full regardless of length or nesting depth. Alignment uses linear memory,
    and its time is quadratic in the number of shared lines when two pages order them differently.
    """
    parsed_pages = pages.select(
        F.col("page_id").cast("long"), "url", "html"
    ).mapInArrow(
        _parse_pages,
        "page_id long, url string, line_hashes array<long>, is_prose array<boolean>, lines binary",
    )
    # The path includes the query string, which also identifies a page, but excludes the fragment.
    url_key = F.struct(
        F.lower(F.regexp_extract("url", URL_PATTERN, 1)).alias("host"),
        F.regexp_extract("url", URL_PATTERN, 2).alias("path"),
    )

    # Pages are parsed twice, which is cheaper than persisting all their text for reuse.
    # When pages share a URL key, use the one with the smallest ID as the representative.
    line_hashes_by_url = (
        parsed_pages.groupBy(url_key.alias("neighbour"))
        .agg(F.min(F.struct("page_id", "line_hashes")).alias("first"))
        .select("neighbour", "first.line_hashes")
    )
    url_keys = pages.select(url_key.alias("address")).select("address.*")
    # Checkpoint to make this a plain join input, so Spark can split partitions for skewed URL keys.
    neighbour_line_hashes = reliable_checkpoint(
        find_nearest_urls(url_keys.filter(F.col("host") != ""))
        .join(line_hashes_by_url, "neighbour")
        .groupBy("address")
        .agg(F.collect_list("line_hashes").alias("neighbours"))
    )
    return (
        parsed_pages.withColumn("address", url_key)
        .join(neighbour_line_hashes, "address", "left")
        .drop("address")
        .mapInArrow(_remove_template_lines, "page_id long, url string, text string")
    )


def find_nearest_urls(url_keys: DataFrame) -> DataFrame:
    """Pair each distinct (``host``, ``path``) as ``address`` with its nearest ``neighbour``.

    The neighbour is the previous or next path in the host's sorted paths, whichever shares more
    leading path segments. On a tie, both are returned as separate rows.
    """
    # Range-partition the paths to handle skew, as one host may have a third of all pages. Only the
    # first and last path of each range are shuffled together to link adjacent ranges.
    partitioned_urls = reliable_checkpoint(
        url_keys.distinct()
        .repartitionByRange("host", "path")
        .withColumn("range", F.spark_partition_id())
    )
    host_window = Window.partitionBy("host").orderBy("range")
    range_boundaries = (
        partitioned_urls.groupBy("host", "range")
        .agg(F.min("path").alias("first"), F.max("path").alias("last"))
        .withColumn("before_range", F.lag("last").over(host_window))
        .withColumn("after_range", F.lead("first").over(host_window))
    )
    range_window = Window.partitionBy("host", "range").orderBy("path")
    adjacent_paths = F.array(
        F.coalesce(F.lag("path").over(range_window), "before_range"),
        F.coalesce(F.lead("path").over(range_window), "after_range"),
    )
    segment_matches = F.zip_with(
        F.split("path", "/"),
        F.split("other", "/"),
        lambda left, right: left.eqNullSafe(right),
    )
    return (
        partitioned_urls.join(range_boundaries, ["host", "range"])
        .withColumn("adjacent", adjacent_paths)
        .select(
            "host",
            "range",
            "path",
            F.explode(F.array_compact("adjacent")).alias("other"),
        )
        .withColumn("nearness", F.array_position(segment_matches, False))
        .withColumn(
            "best", F.max("nearness").over(Window.partitionBy("host", "range", "path"))
        )
        .filter(F.col("nearness") == F.col("best"))
        .select(
            F.struct("host", "path").alias("address"),
            F.struct("host", F.col("other").alias("path")).alias("neighbour"),
        )
    )


def extract_text_lines(markup: str) -> list[tuple[str, bool]]:
    """Return the lines that pass the markup filters, each flagged if it is definitely main content.

    If ``<main>`` contains text, text outside it is dropped. The same applies to articles, unless
    they contain less text than their surroundings, in which case they are treated as teasers.
    """
    elements = [Element("")]
    blocks = list(_parse_blocks(markup, elements))
    _classify_elements(elements)

    lines, chars_by_zone = [], Counter()
    for block in blocks:
        block = [(text, parent) for text, parent in block if parent.verdict < NAMED]
        decoded = (
            html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) for text, _ in block
        )
        if not (line := " ".join("".join(decoded).split())):
            continue
        _, element = block[0]
        n_chars = sum(len(text.strip()) for text, _ in block)
        n_link_chars = sum(len(text.strip()) for text, parent in block if parent.link)
        is_link_dense = n_link_chars > MENU_LINK_DENSITY * n_chars
        if element.zone == PAGE:
            could_be_menu = (
                element.prose_tag != "p" and element.prose_tag not in HEADING_TAGS
            )
        else:
            could_be_menu = (
                not element.prose_tag and len({e.link for _, e in block} - {None}) > 1
            )
        if not (is_link_dense and could_be_menu):
            is_content = (
                element.zone > PAGE and element.verdict == PLAIN and not is_link_dense
            )
            lines.append((element, line, is_content and element.prose_tag is not None))
            chars_by_zone[element.zone] += n_chars - n_link_chars

    outer_zone = MAIN if MAIN in chars_by_zone else PAGE
    content_zone = (
        ARTICLE
        if ARTICLE in chars_by_zone
        and chars_by_zone[ARTICLE] >= chars_by_zone[outer_zone]
        else outer_zone
    )
    return [
        (line, is_content)
        for element, line, is_content in lines
        if element.zone >= content_zone
        or (element.zone, element.prose_tag) == (MAIN, "h1")
    ]


def _classify_elements(elements: list[Element]) -> None:
    """Set each element's effective boilerplate level (``verdict``) in place.

    Class and ID matches never remove the main content or its ancestors. The main content is
    ``<main>``, plus the largest article if it has more text than the rest of the page. On a page
    with neither, it may be an element with only a partial class or ID match.
    """

    def clear_marks_to_root(element: Element | None) -> None:
        while element and element not in cleared:
            cleared.add(element)
            element.mark, element = PLAIN, element.parent

    def propagate_marks() -> None:
        for element in descendants:
            # Outside the main content, treat a partial match as a full match.
            own_mark = (
                NAMED
                if (element.mark, element.zone) == (HINTED, PAGE)
                else element.mark
            )
            element.verdict = max(own_mark, element.parent.verdict)

    (root, *descendants), cleared = elements, set()
    containers = [
        element for element in descendants if element.zone > element.parent.zone
    ]
    for element in containers:
        if element.zone == MAIN:
            clear_marks_to_root(element)
    for element in reversed(descendants):
        if element.mark < (HINTED if element.zone == PAGE else NAMED):
            element.parent.weight += element.weight
    propagate_marks()

    if containers := [element for element in containers if element.verdict < DECLARED]:
        candidates = [element for element in containers if element.zone == ARTICLE]
    else:
        candidates = [
            e for e in descendants if e.mark == HINTED and e.verdict < DECLARED
        ]
    content = max(candidates, key=lambda element: element.weight, default=root)
    if content.verdict == HINTED or (
        content.verdict == NAMED and content.weight > root.weight
    ):
        clear_marks_to_root(content)
        propagate_marks()


def _parse_blocks(
    markup: str, elements: list[Element]
) -> Iterator[list[tuple[str, Element]]]:
    """Yield each block as a list of (text, parent element) pairs, tolerating malformed HTML.

    ``elements`` must initially hold the root. Each element is appended to it when its tag opens.
    """
    stack = elements.copy()
    open_tags = Counter()
    block = []
    position = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    while position < len(markup):
        match = MARKUP_PATTERN.search(markup, position)
        text = markup[position : match.start() if match else None]
        if text:
            block.append((text, stack[-1]))
            stack[-1].weight += 0 if stack[-1].link else len(text.strip())
        if not match:
            break
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCK_TAGS and block:
            yield block
            block = []
        if match["closes"]:
            close_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                markup, position
            )
            position = end_match.start() if end_match else len(markup)
        elif (
            tag
            and tag not in VOID_TAGS
            and not match[0].endswith((" />", '"/>', f"{tag}/>"))
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(_create_element(tag, match["attributes"], stack[-1]))
            elements.append(stack[-1])
            open_tags[tag] += 1
    yield block


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    tag_and_role = (tag, attributes.get("role"))
    zone = max(
        parent.zone,
        (
            ARTICLE
            if "article" in tag_and_role
            else MAIN if "main" in tag_and_role else PAGE
        ),
    )
    prose_tag = tag if tag in PROSE_TAGS else parent.prose_tag
    link = object() if tag == "a" else parent.link
    return Element(
        tag,
        parent,
        zone,
        _get_boilerplate_mark(tag, attributes, zone, prose_tag),
        prose_tag,
        link,
    )


def _get_boilerplate_mark(
    tag: str, attributes: dict[str, str], zone: int, prose_tag: str | None
) -> int:
    # A header is only boilerplate at page level; inside the main content it holds the title.
    if tag in BOILERPLATE_TAGS or (tag, zone) == ("header", PAGE):
        return DECLARED
    # Some sites wrap the whole page in a form, so rank it no higher than a class or ID match.
    mark = NAMED if tag == "form" else PLAIN
    if not attributes or tag in ("html", "body"):
        return mark
    is_hidden = "display:none" in attributes.get("style", "").replace(" ", "")
    if (
        is_hidden
        or "hidden" in attributes
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return DECLARED

    # Classes within prose or code, such as a syntax highlighter's "comment", are only for styling.
    if prose_tag in HEADING_TAGS or (
        prose_tag in ("p", "pre") and tag not in BLOCK_TAGS
    ):
        return mark
    classes = attributes.get("class", "").split()
    is_section = zone > PAGE and "section" in (tag, *classes)
    for name in (*classes, attributes.get("id", "")):
        words = re.findall("[a-z]+", name)
        matched_keywords = {
            w
            for w in words
            if w in BOILERPLATE_KEYWORDS or (w, zone) == ("header", PAGE)
        }
        if not matched_keywords or words[0] in DESCRIPTOR_KEYWORDS:
            continue
        is_full_match = QUALIFIER_KEYWORDS.issuperset(set(words) - matched_keywords)
        if is_full_match and matched_keywords & {"comment", "comments"}:
            return DECLARED
        # Sections and anchors are often named after their topic, which may be a boilerplate
        # keyword such as "cookies".
        may_be_topic = is_section or (zone == ARTICLE and name not in classes)
        mark = max(mark, NAMED if is_full_match and not may_be_topic else HINTED)
    return mark


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask over ``left`` selecting one longest common subsequence with ``right``.

    Uses linear memory (Hirschberg, 1975).
    """
    mask = np.zeros(len(left), bool)
    common_values = set(left.tolist()) & set(right.tolist())
    indices = np.flatnonzero([value in common_values for value in left.tolist()])
    left, right = (
        left[indices],
        right[np.array([v in common_values for v in right.tolist()], bool)],
    )
    if len(left) <= 1 or np.array_equal(left, right):
        mask[indices] = True
        return mask
    middle = len(left) // 2
    forward = _lcs_lengths(left[:middle], right)
    backward = _lcs_lengths(left[middle:][::-1], right[::-1])
    split = (forward + backward[::-1]).argmax()
    mask[indices[:middle]] = lcs_mask(left[:middle], right[:split])
    mask[indices[middle:]] = lcs_mask(left[middle:], right[split:])
    return mask


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (right == value))
        np.maximum.accumulate(extended, out=lengths[1:])
    return lengths


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_hashes = []
        prose_flags = []
        compressed_texts = []
        for markup in batch["html"]:
            lines = extract_text_lines(markup.as_py() or "")
            encoded_lines = [line.encode() for line, _ in lines]
            line_hashes.append(
                [xxhash.xxh3_64_intdigest(line) >> 1 for line in encoded_lines]
            )
            prose_flags.append([is_prose for _, is_prose in lines])
            # Spark's shuffle codec compresses prose poorly; zlib halves its size.
            compressed_texts.append(zlib.compress(b"\n".join(encoded_lines), 1))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "line_hashes": pa.array(line_hashes, pa.list_(pa.int64())),
                "is_prose": pa.array(prose_flags, pa.list_(pa.bool_())),
                "lines": pa.array(compressed_texts, pa.binary()),
            }
        )


def _remove_template_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page in batch.select(
            ["line_hashes", "is_prose", "lines", "neighbours"]
        ).to_pylist():
            line_hashes = np.array(page["line_hashes"], np.int64)
            shared_masks = [
                lcs_mask(line_hashes, np.array(neighbour_hashes, np.int64))
                for neighbour_hashes in page["neighbours"] or []
            ]
            lines = zlib.decompress(page["lines"]).split(b"\n")
            template_masks = [
                mask for mask in shared_masks if not _is_near_duplicate(lines, mask)
            ]
            is_template = (
                np.all(template_masks, axis=0)
                if template_masks
                else np.zeros(len(line_hashes), bool)
            )
            flagged_lines = zip(lines, is_template, page["is_prose"])
            texts.append(
                b"\n".join(
                    line
                    for line, is_shared, is_prose in flagged_lines
                    if is_prose or not is_shared
                )
            )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
            }
        )


def _is_near_duplicate(lines: list[bytes], shared_mask: np.ndarray) -> bool:
    """Check if a neighbour shares the main content, making it unusable for template detection."""
    total_bytes = sum(map(len, lines))
    shared_lengths = list(map(len, compress(lines, shared_mask)))
    shared_long_line_bytes = sum(
        length for length in shared_lengths if length >= LONG_LINE_BYTES
    )
    return (
        sum(shared_lengths) >= NEAR_DUPLICATE_THRESHOLD * total_bytes
        or 2 * shared_long_line_bytes >= total_bytes
    )
