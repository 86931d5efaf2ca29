"""Brute-force reference implementations on plain Python rows, for jobs SQL cannot express."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np

from tests.support.frames import read_table_rows

ITEM_FIELDS = ("link", "category", "title", "author", "date_text", "article")
REQUIRED = ("title", "author", "date_text")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: "Element | None"

    def lineage(self) -> list["Element"]:
        return [self, *self.parent.lineage()] if self.parent else []


@dataclass(eq=False)
class ParsedPage(HTMLParser):
    """A page parsed by the standard library into elements and `(parent, text)` text nodes."""

    html: str
    elements: list = field(default_factory=list)
    runs: list = field(default_factory=list)

    def __post_init__(self):
        super().__init__()
        self.current, self.in_run = Element("", {}, None), False
        self.feed(self.html)
        self.close()

    def handle_starttag(self, tag, attrs):
        list_tags = [
            e.tag for e in self.current.lineage() if e.tag in ("li", "ul", "ol")
        ]
        if tag == "p" or [tag] == list_tags[:1] == ["li"]:
            self.handle_endtag(tag)
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self.current, self.in_run = Element(tag, attributes, self.current), False
        self.elements.append(self.current)
        if tag in ("br", "hr", "img", "link", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if parent := next(
            (e.parent for e in self.current.lineage() if e.tag == tag), None
        ):
            self.current, self.in_run = parent, False

    def handle_comment(self, data):
        self.in_run = False

    def handle_data(self, data):
        previous_text = self.runs.pop()[1] if self.in_run else ""
        self.runs.append((self.current, previous_text + data))
        self.in_run = True

    def meta(self, name):
        tags = [e.attributes for e in self.elements if e.tag == "meta"]
        return next(
            (a["content"] for a in tags if a.get("name") == name and "content" in a),
            None,
        )

    def paragraphs(self):
        return [text for parent, text in self.runs if parent.tag == "p"]

    def title(self):
        element = next((e for e in self.elements if e.tag == "title"), None)
        return element and "".join(
            text for parent, text in self.runs if element in parent.lineage()
        )

    def hrefs(self, parents=(), required_attrs=None):
        """Return hrefs under `parents` (innermost first); the outermost must have `required_attrs`."""
        links = []
        for element in self.elements:
            path = element.lineage()[: len(parents) + 1]
            if [e.tag for e in path] == [
                "a",
                *parents,
            ] and "href" in element.attributes:
                if (required_attrs or {}).items() <= path[-1].attributes.items():
                    links.append(element.attributes["href"])
        return links


def extract_host(url):
    match = re.match(r"[A-Za-z][\w+.-]*://([^/?#:]+)", url or "")
    return match and match[1].lower()


def is_allowed(url):
    return f".{extract_host(url)}".endswith(".gazette.example")


def extract_category(url):
    return url.split("/")[-2] if url and "/" in url else None


def extract_item(url, page):
    values = (
        url,
        extract_category(url),
        *map(page.meta, ("hdl", "byl", "dat")),
        page.paragraphs(),
    )
    return dict(zip(ITEM_FIELDS, values))


def is_article(item):
    return all(item[name] is not None for name in REQUIRED)


def is_complete(item):
    return all(item[name] for name in ITEM_FIELDS)


class ReferenceCrawl:
    """Sequential reference implementation of the archive crawl."""

    def __init__(self, data_dir):
        self.start_urls = [
            row["url"] for row in read_table_rows(data_dir, "start_urls")
        ]
        fetches_by_id = {
            row["fetch_id"]: row for row in read_table_rows(data_dir, "crawl_pages")
        }
        self.fetches = sorted(
            fetches_by_id.values(), key=lambda f: (f["fetched_at"], f["fetch_id"])
        )
        self.good = [
            f for f in self.fetches if f["status"] == 200 and f["html"] is not None
        ]
        self.pages = {fetch["url"]: ParsedPage(fetch["html"]) for fetch in self.good}
        self.page_items = {
            url: extract_item(url, page) for url, page in self.pages.items()
        }

        self.month_links = [
            (start_url, position, "http://archive.gazette.example" + href)
            for start_url in self.pages.keys() & self.start_urls
            for position, href in enumerate(
                self.pages[start_url].hrefs(
                    ["li", "ul", "div"], {"class": "articlesMonth"}
                )
            )
        ]
        self.listings = {
            month_url: self.pages.get(month_url, ParsedPage("")).hrefs(
                ["li", "ul"], {"id": "headlines"}
            )
            for _, _, month_url in self.month_links
            if is_allowed(month_url)
        }
        self.listed = [url for urls in self.listings.values() for url in urls]
        crawled_items = [
            self.page_items[url] for url in self.listed if url in self.pages
        ]
        self.items = list(filter(is_article, crawled_items))


def words_of(article):
    text = "".join(filter(None, article or [])).lower()
    return re.findall(r"[^ \t\n\v\f\r.,!?]+", text)


def murmur3(text):
    """Return the signed MurmurHash3 (x86, 32-bit, seed 42) of the text's UTF-8 bytes."""

    def rotate_left(x, n_bits):
        return (x << n_bits | x % 2**32 >> (32 - n_bits)) % 2**32

    data, h = text.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        h ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            h = (rotate_left(h, 13) * 5 + 0xE6546B64) % 2**32
    h ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor % 2**32
    return h - 2**32 * (h >= 2**31)


def tokens_of(article):
    text = re.sub(
        r"[\t\n\v\f\r.,!?]", " ", "".join(filter(None, article or [])).lower()
    )
    return text.rstrip(" ").split(" ") if text.strip(" ") or not text else []


def hashed_counts(articles, stop_words, n_buckets=20, split=tokens_of):
    """Return a term-frequency matrix with one row per article and one column per hash bucket."""
    counts = np.zeros((len(articles), n_buckets))
    cached_hash = cache(murmur3)
    for row, article in zip(counts, articles):
        for token in split(article):
            row[cached_hash(token) % n_buckets] += token not in stop_words
    return counts


def compute_idf(counts):
    return np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))


def squared_distances(points, centres):
    return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres]).T


def run_lloyd(points, centres, max_iterations=20):
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for n_iterations in range(1, max_iterations + 1):
        labels, previous = squared_distances(points, centres).argmin(axis=1), centres
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(previous)
            ]
        )
        if np.linalg.norm(centres - previous, axis=1).max() <= 1e-4:
            break
    return centres, n_iterations


def best_kmeans_cost(points, k, n_runs=10):
    """Return the lowest cost over `n_runs` of standard k-means with k-means++ initialisation."""
    rng = np.random.default_rng(0)
    sq_norms = (points**2).sum(axis=1)
    costs = []

    def compute_sq_distances(centres):
        return (
            sq_norms[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
        ).clip(1e-300)

    for _ in range(n_runs):
        centres = rng.choice(points, 1)
        min_sq_dist = compute_sq_distances(centres)[:, 0]
        while len(centres) < k:
            centres = np.vstack(
                [centres, rng.choice(points, 1, p=min_sq_dist / min_sq_dist.sum())]
            )
            min_sq_dist = np.minimum(
                min_sq_dist, compute_sq_distances(centres[-1:])[:, 0]
            )
        for _ in range(20):
            labels = compute_sq_distances(centres).argmin(axis=1)
            membership = np.unique(labels)[:, None] == labels
            centres = membership @ points / membership.sum(axis=1, keepdims=True)
        costs.append(compute_sq_distances(centres).min(axis=1).sum())
    return min(costs)


def silhouette_scores(points, labels):
    """Return each point's silhouette score, using pairwise squared Euclidean distances."""
    scores = []
    for label, sq_distances in zip(labels, squared_distances(points, points)):
        other_means = [
            sq_distances[labels == other].mean() for other in set(labels) - {label}
        ]
        n_other_members = (labels == label).sum() - 1
        if not other_means or not n_other_members:
            scores.append(0.0)
            continue
        intra_dist = sq_distances[labels == label].sum() / n_other_members
        inter_dist = min(other_means)
        scores.append((inter_dist - intra_dist) / max(intra_dist, inter_dist))
    return np.array(scores)


def normalise_rows(vectors):
    vectors = np.array(vectors, dtype=float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)
