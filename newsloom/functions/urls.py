"""URL parsing functions. Malformed URLs return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.text import lower_case


def url_category(url: Column | str) -> Column:
    """Extract the article category from the second-to-last URL segment."""
    return F.try_element_at(F.split(url, "/"), F.lit(-2))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without the port; null unless the URL begins `scheme://host`."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)
    return lower_case(F.nullif(host, F.lit("")))


def in_domain(host: Column, domain: str) -> Column:
    """Check whether `host` is `domain` or one of its subdomains. A null host returns false."""
    domain = domain.lower()
    return F.coalesce((host == domain) | host.endswith(f".{domain}"), F.lit(False))


def resolve_href(page_url: Column | str, href: Column) -> Column:
    """Prefix hrefs starting with `/` with the page's origin, leaving other hrefs unchanged."""
    origin = F.substring_index(page_url, "/", 3)
    return F.when(href.startswith("/"), F.concat(origin, href)).otherwise(href)
