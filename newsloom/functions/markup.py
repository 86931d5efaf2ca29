"""Extract attributes and text from real-world, possibly malformed HTML.

Spark's `xpath` functions need well-formed XML, so this is the only per-row step that runs in
Python. Tag and attribute names are case-insensitive, entities are decoded, and comments, scripts
and styles are skipped. An unclosed `p` or `li` ends at the next tag of the same type or when its
parent closes. An unmatched end tag is ignored, so it does not split a text node.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from html import unescape
from html.entities import html5
from itertools import batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Elements that have no end tag or content.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Only these elements and their descendants can be self-closing.
FOREIGN_TAGS = ("svg", "math")

_MARKUP_TOKEN = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (?P<opaque>script|style)(?=[\s/>]) .*? (?: </(?P=opaque)(?=[\s/>])[^>]*+>? | \Z )
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?: [^>=/]++ | /(?!>) | =\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) )*+)
             (?P<ending>/?>|\Z)
           | (?: (?P<doctype>!doctype) | [!?/] ) [^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")
_LONG_NUMERIC_ENTITY = re.compile(r"(?<=&#)[0-9]{9,}")
_SELECTOR_STEP = re.compile(r"\s*([\w-]+)(?:\[([\w:-]+)=([^\]]*)\])?\s*")


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract from each.

    `path` is a chain of direct parent-child steps, each with at most one exact attribute value:
    `ul[id=headlines] > li > a`. `take` is `@name` for an attribute, `runs` for each direct child
    text node, or `text` for all descendant text. With `first`, the result is the first value or
    null rather than a list.
    """

    path: str
    take: str
    first: bool = False

    def __post_init__(self) -> None:
        if not all(map(_SELECTOR_STEP.fullmatch, self.path.split(">"))):
            raise ValueError(
                f"not a path of tag or tag[name=value] steps: {self.path!r}"
            )
        if self.take not in ("runs", "text") and not self.take.startswith("@"):
            raise ValueError(
                f"take must be 'runs', 'text' or '@attribute', not {self.take!r}"
            )

    @cached_property
    def steps(self) -> list[tuple[str, str, str]]:
        """The path's `(tag, attribute, value)` steps, from the element up through its ancestors."""
        steps = (
            _SELECTOR_STEP.fullmatch(step).groups("")
            for step in reversed(self.path.split(">"))
        )
        return [(tag.lower(), name.lower(), value) for tag, name, value in steps]


def select_fields(html: Column, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with one field per selector, extracted in a single pass over the page."""
    schema = StructType(
        [
            StructField(
                name, StringType() if selector.first else ArrayType(StringType())
            )
            for name, selector in selectors.items()
        ]
    )
    arrow_type = to_arrow_type(schema)
    selectors = dict(selectors)

    @F.arrow_udf(schema)
    def extract(pages: pa.Array) -> pa.Array:
        empty_row = _extract_fields("", selectors)
        rows = [
            _extract_fields(page, selectors) if page else empty_row
            for page in pages.to_pylist()
        ]
        return pa.array(rows, arrow_type)

    # Mark the UDF nondeterministic so Catalyst does not re-parse pages for a filter on the result.
    return extract.asNondeterministic()(F.make_valid_utf8(html))


def may_match(html: Column, selectors: Iterable[Selector]) -> Column:
    """Build a cheap JVM-side prefilter that is false only for pages that no selector matches.

    A required attribute value must appear in the page either literally or entity-encoded.
    """
    values = [
        max((value for _, _, value in selector.steps), key=len)
        for selector in selectors
    ]
    char_class = "".join(
        f"\\x{{{ord(char):x}}}" for char in sorted(set("".join(values)))
    )
    return reduce(
        or_, [*map(html.contains, values), html.rlike(rf"""=\s*["'{char_class}]*&""")]
    )


def _extract_fields(page: str, selectors: Mapping[str, Selector]) -> dict:
    fields = {name: [] for name in selectors}
    selectors_by_tag = defaultdict(list)
    for name, selector in selectors.items():
        selectors_by_tag[selector.steps[0][0]].append((selector, fields[name]))

    # Each open element holds its tag, its raw attributes, the lists that collect its direct text
    # nodes, and the lists that collect all its descendant text.
    stack = [("", "", (), ())]
    depths = defaultdict(lambda: [0])

    def close_element(tag: str) -> None:
        if depth := depths[tag][-1]:
            while len(stack) > depth:
                depths[stack.pop()[0]].pop()

    def is_foreign(tag: str) -> bool:
        return any(tag == root or depths[root][-1] for root in FOREIGN_TAGS)

    tokens = batched(_MARKUP_TOKEN.split(page)[1:], _MARKUP_TOKEN.groups + 1)
    in_text_node = False
    for _, slash, tag, attributes, ending, doctype, text in tokens:
        in_text_node = in_text_node and (
            doctype or (slash and not depths[tag.lower()][-1])
        )
        if slash:
            close_element(tag.lower())
        elif ending:
            tag = tag.lower()
            if depth := depths[tag][-1]:
                if tag == "p" or (
                    tag == "li" and depth > max(depths["ul"][-1], depths["ol"][-1])
                ):
                    close_element(tag)
            stack.append((tag, attributes, (), stack[-1][3]))
            for selector, values in selectors_by_tag.get(tag, ()):
                if _matches(selector, stack):
                    stack[-1] = _capture_value(selector, stack[-1], values)
            if tag in VOID_TAGS or (ending == "/>" and is_foreign(tag)):
                stack.pop()
            else:
                depths[tag].append(len(stack) - 1)
        if text:
            for values in stack[-1][2] + stack[-1][3]:
                values.append(
                    (values.pop() if in_text_node else "") + _decode_entities(text)
                )
            in_text_node = True

    for name, selector in selectors.items():
        values = (
            list(map("".join, fields[name]))
            if selector.take == "text"
            else fields[name]
        )
        fields[name] = next(iter(values), None) if selector.first else values
    return fields


def _matches(selector: Selector, stack: list[tuple]) -> bool:
    for offset, (tag, name, value) in enumerate(selector.steps, 1):
        element_tag, attributes, _, _ = stack[-offset]
        may_contain = value in attributes or "&" in attributes
        if (
            tag != element_tag
            or not may_contain
            or (name and _get_attribute(attributes, name) != value)
        ):
            return False
    return True


def _capture_value(selector: Selector, element: tuple, values: list) -> tuple:
    """Capture a matching element's attribute, or register a list to collect its text."""
    tag, attributes, direct_collectors, descendant_collectors = element
    if selector.take == "runs":
        return tag, attributes, (*direct_collectors, values), descendant_collectors
    if selector.take == "text":
        values.append([])
        return tag, attributes, direct_collectors, (*descendant_collectors, values[-1])
    if (value := _get_attribute(attributes, selector.take[1:].lower())) is not None:
        values.append(value)
    return element


def _get_attribute(attributes: str, target_name: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
    return None


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
    """
    if "&#" in text:
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda digits: "0" + digits[0].lstrip("0")[:8], text
        )
    return unescape(text)


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric references and complete entity names, leaving `?a=1&copy=2` intact."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )
