"""A small test archive of edge-case rows.

All data is synthetic, including the site, its articles and bylines, and the deliberately malformed
messages and pages.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2016, 1, 4, tzinfo=UTC)
ARCHIVE_URL = "http://archive.gazette.example"
HOT_LINK = "http://www.gazette.example/2015/asia/hot.html"
STOP_WORDS = ["a", "and", "it's", "of", "the"]
TOPICS = {
    "asia": "monsoon river delta harbour temple rice".split(),
    "film": "camera actor script studio scene premiere".split(),
    "sport": "goal match coach league sprint medal".split(),
}
EDGE_CASE_ARTICLES = [
    None,
    [],
    [None],
    [""],
    [" \t\n", "...!?"],
    ["The of AND", " a"],
    ["Rain, Wind.", "The end?"],
    ["x\ty", None, "The  A  b\r\nc\x0bd\x0ce"],
    [" leading, and trailing . . "],
    ["no break thin　wide", " ÉTÉ ЗИМА INDIA 七丆 📰 it's"],
    ["river " * 1_200, "w" * 3_000],
    ["quote \" back\\slash ${name} '", "line break\x85"],
    ["zero"],
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    " ",
    "Asia",
    "asia ",
    "07",
    "7",
    "x.html?from=",
    "é/%2F" * 80,
]
EDGE_CASE_DATES = [
    None,
    "",
    "MARCH 09, 2015",
    "APRIL 1, 2015",
    "february 29, 2016",
    "February 29, 2015",
    "March 0, 2015",
    "Mar 9, 2015",
    " March 9, 2015",
    "March 9, 2015\n",
    "March  9, 2015",
    "2015-03-09",
    "December 31, 2014",
    "January 1, 2015",
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "hello topic",
    "42",
    "null",
    '"ping"',
    '[{"link": "in a list"}]',
    '{"link": "cut off',
    "{'link': 'single quotes'}",
    '{"link": "followed by"} more',
    '{"link": "two"}{"link": "objects"}',
    '{"link": "x", "article": "a string"}',
    '{"link": "x", "article": "[\\"looks like a list\\"]"}',
    '{"link": "x", "article": {"link": "nested"}}',
]
SPARSE_VALUES = [
    "{}",
    ' {\n"article": null, "link": "", "trace": {"title": "nested"} } ',
    '{"Link": "other case", "date": 20150309, "article": [null, "goal \\u00e9\\n"]}',
]

_TABLE_SCHEMAS = {
    "news_docs": "doc_id TEXT, link TEXT, category TEXT, title TEXT, author TEXT, date_text TEXT, "
    "article TEXT[]",
    "news_messages": "msg_offset BIGINT, msg_partition INT, topic TEXT, sent_at TIMESTAMPTZ, "
    "msg_key TEXT, msg_value TEXT",
    "crawl_pages": "fetch_id BIGINT, url TEXT, fetched_at TIMESTAMPTZ, status INT, html TEXT",
    "start_urls": "url TEXT",
    "robots_files": "fetch_id BIGINT, host TEXT, fetched_at TIMESTAMPTZ, status INT, body TEXT",
    "word_queries": "query_id BIGINT, word TEXT",
    "token_phrases": "phrase_id BIGINT, tokens TEXT[]",
    "saved_searches": "search_id BIGINT, phrase TEXT",
    "stop_words": "word TEXT",
    "cluster_models": "model_id BIGINT, saved_at TIMESTAMPTZ, idf DOUBLE[], centres DOUBLE[][]",
    "word_vectors": "word TEXT, embedding FLOAT[]",
    "documents": "doc_id BIGINT, text TEXT, lang TEXT",
    "pages": "page_id BIGINT, url TEXT, html TEXT",
}


def make_tables() -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(7)
    documents = _documents(rng)
    phrases = [
        None,
        "",
        "the of",
        "unheard",
        "RIVER, delta!",
        "goal goal actor",
        "delta river",
    ]
    query_words = [
        None,
        "",
        "river",
        "river",
        "River",
        " river",
        "river delta",
        "zero",
        "twin",
        "goal",
    ]
    token_lists = [
        [],
        [None],
        ["", "River"],
        ["river", "unheard"],
        ["rice", "river"] * 750,
    ]
    start_paths = ["index", "index", "second", "unfetched"]
    return {
        "news_docs": documents,
        "news_messages": _make_messages(rng, documents),
        "crawl_pages": _make_fetches(rng),
        "start_urls": [(f"{ARCHIVE_URL}/{path}",) for path in start_paths],
        "robots_files": _make_robots_files(),
        "word_queries": [*enumerate(query_words), (2, "river"), (0, None)],
        "token_phrases": list(enumerate(token_lists)),
        "saved_searches": list(enumerate(phrases)),
        "stop_words": [(word,) for word in STOP_WORDS],
        "cluster_models": _make_models(rng),
        "word_vectors": _make_word_vectors(rng),
        "documents": [
            (i, text, None if i % 2 else "en") for i, text in enumerate(phrases * 2)
        ],
        "pages": _make_other_site_pages(),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as `NAME.parquet` and return the output directory."""
    with duckdb.connect() as conn:
        for name, rows in rows_by_table.items():
            conn.sql(f"CREATE TABLE {name} ({_TABLE_SCHEMAS[name]})")
            schema = conn.table(name).to_arrow_table().schema
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
    return str(output_dir)


def make_message(link, category, title, author, date, article) -> str:
    """Serialise an item in the crawler's JSON message format."""
    item = dict(link=link, category=category, title=title, author=author, date=date)
    return json.dumps({**item, "article": article, "spider": "gazette"})


def make_article_page(
    title="Title", author="By A B", date="March 9, 2015", body="<p>river</p>"
) -> str:
    """Build an HTML page with title, author and date meta tags, omitting any set to `None`."""
    metadata = {"hdl": title, "byl": author, "dat": date}
    tags = [
        f'<meta name="{n}" content="{v}">' for n, v in metadata.items() if v is not None
    ]
    return f"<html><head>{''.join(tags)}</head><body>{body}</body></html>"


def _make_text(rng: random.Random, category: str) -> str:
    return " ".join(
        rng.choices(TOPICS[category] * 2 + STOP_WORDS, k=rng.randint(3, 14))
    )


def _make_item(rng: random.Random, item_id: int) -> list:
    category = rng.choice(["asia", "asia", "film", "sport"])
    link = f"http://www.gazette.example/2015/{category}/{item_id}.html"
    date = f"{rng.choice(['March', 'April', 'June'])} {rng.randint(1, 28)}, 2015"
    article = [_make_text(rng, category).capitalize() + ". " for _ in range(2)]
    return [
        link,
        category,
        f"Story {item_id}",
        f"By WRITER {item_id % 3}",
        date,
        article,
    ]


def _documents(rng: random.Random) -> list[tuple]:
    items = [_make_item(rng, item_id) for item_id in range(30)]
    links = [None, None, "", "", " "]
    titles = [None, ""]
    authors = [None, "", " "]
    edge_case_values = (
        links,
        EDGE_CASE_CATEGORIES,
        titles,
        authors,
        EDGE_CASE_DATES,
        EDGE_CASE_ARTICLES,
    )
    for field_index, values in enumerate(edge_case_values):
        for value in values:
            items.append(_make_item(rng, len(items)))
            items[-1][1] = "asia"
            items[-1][field_index] = value
    items += [items[0], [items[1][0], *items[2][1:]]]
    # Simulate key skew: one link has a third of the rows, mostly exact duplicates plus some revisions.
    for copy_index in range(len(items) // 2):
        text = "Rice river" + " temple" * (copy_index % 7 == 0) * copy_index
        items.append([HOT_LINK, "asia", "Hot", "By DESK", "March 1, 2015", [text]])
    rng.shuffle(items)
    return [(f"{0x56860000 + i:08x}{i:016x}", *item) for i, item in enumerate(items)]


def _make_messages(rng: random.Random, documents: list[tuple]) -> list[tuple]:
    payloads = [make_message(*document[1:]) for document in documents[::2]]
    payloads += [
        make_message(*_make_item(rng, item_id)) for item_id in (*range(20, 45), 44, 44)
    ]
    revision = "asia", "Revised", "By X", "May 1, 2015", ["rice"]
    payloads += [make_message(document[1], *revision) for document in documents[:9]]
    payloads += [
        make_message("http://new/asia/x", "asia", " ", " ", " ", article)
        for article in EDGE_CASE_ARTICLES
    ]
    payloads += MALFORMED_VALUES + SPARSE_VALUES
    rng.shuffle(payloads)
    rows = []
    for i, payload in enumerate(payloads):
        delay = timedelta(
            hours=rng.choice([0, 0, 0, 0, 1, 6, 100]), microseconds=i % 11 == 0
        )
        sent_at = START + timedelta(hours=i // 2 * 5) - delay
        offset = i * 3 + (2**33 if i > 60 else 0)
        key = "key" if i % 9 == 0 else None
        rows.append((offset, rng.choice([0, 0, 1, 5]), "news", sent_at, key, payload))
    return rows + [
        (*rows[3][:2], topic, *rows[4][3:]) for topic in ("News", "news_trial")
    ]


def _make_fetches(rng: random.Random) -> list[tuple]:
    def render_links(hrefs):
        return "".join(f'<li><a href="{href}">link</a>' for href in hrefs)

    base_url = "http://www.gazette.example/2015"
    articles = {
        f"{base_url}/asia/{item_id}.html": make_article_page(
            body=f"<p>{_make_text(rng, 'asia')}</p>"
        )
        for item_id in range(14)
    }
    articles |= {
        HOT_LINK: make_article_page(
            "Hot &amp; new", body="<p>a<b>c</b>d<p> <a href='/deep/0'>more"
        ),
        f"{base_url}/film/no-byline.html": make_article_page(author=None),
        f"{base_url}/film/bare.html": "",
        f"{base_url}/film/empty-title.html": make_article_page(title=""),
        f"{base_url}/film/no-text.html": make_article_page(
            body="<p><b>bold only</b></p>"
        ),
        f"{base_url}//no-category.html": make_article_page(),
        f"{base_url}/film/query.html?a=1&from=/x": make_article_page(),
        "http://WWW.Gazette.example:8080/asia/port.html": make_article_page(),
        "http://www.othergazette.example/asia/look-alike.html": make_article_page(),
        "relative.html": make_article_page(),
    }
    article_hrefs = [url.replace("&", "&amp;") for url in articles]
    unfetched = [
        f"{base_url}/never.html",
        f"{base_url}/failing.html",
        "",
        "http://",
        "mailto:desk",
    ]
    month_hrefs = [
        "/m1",
        "/m1",
        "/m2",
        "/empty",
        "/lost",
        ".evil.example/m",
        f"{ARCHIVE_URL}/m1",
        "",
    ]
    pages = {
        f"{ARCHIVE_URL}/index": f'<div class="articlesMonth"><ul>{render_links(month_hrefs)}</ul></div>',
        f"{ARCHIVE_URL}/second": f"<DIV CLASS=articles&#77;onth><UL>{render_links(['/m2', '/m3'])}",
        f"{ARCHIVE_URL}/unlisted": f'<div class="articlesMonth"><ul>{render_links(["/m9"])}</ul></div>',
        f"{ARCHIVE_URL}/m1": f'<ul id="headlines">{render_links(article_hrefs + unfetched + [HOT_LINK] * 9)}</ul>',
        f"{ARCHIVE_URL}/m2": f"<ul id='headlines'>{render_links([HOT_LINK, article_hrefs[0], unfetched[1]])}</ul>",
        f"{ARCHIVE_URL}/m3": "<p>The list that an earlier fetch held is gone.</p>",
        f"{ARCHIVE_URL}/empty": '<ul id="headlines"></ul>',
        f"{ARCHIVE_URL}.evil.example/m": f'<ul id="headlines">{render_links(article_hrefs[:2])}</ul>',
        **{
            f"http://www.gazette.example/deep/{i}": render_links(
                [f"/deep/{i + 1}", f"{ARCHIVE_URL}/index"]
            )
            for i in range(4)
        },
        **articles,
    }
    noon = START + timedelta(hours=12)
    rows = [
        (100 + i, url, noon, 200, html) for i, (url, html) in enumerate(pages.items())
    ]
    rows += [
        (1, HOT_LINK, noon, 200, make_article_page("Same time, lower id")),
        (900, HOT_LINK, START, 200, make_article_page("Earlier, higher id")),
        (901, HOT_LINK, noon + timedelta(1), 503, make_article_page("Error page")),
        (902, HOT_LINK, noon + timedelta(2), 200, None),
        (
            903,
            f"{ARCHIVE_URL}/m3",
            START,
            200,
            f'<ul id="headlines">{render_links(article_hrefs[:2])}</ul>',
        ),
        (904, unfetched[1], START, 404, make_article_page()),
        (905, unfetched[1], noon, None, None),
    ]
    return rows + rows[-3:] + [rows[-6]] * 20


def _make_robots_files() -> list[tuple]:
    disallow_all = "User-agent: *\nDisallow: /"
    next_day = START + timedelta(1)
    agent_rules = "\N{BOM}User-agent: Gazette\r\nDisallow: /*/film/ # cinema\r\nAllow: /*/film/*?a="
    return [
        (1, "www.gazette.example", START, 200, disallow_all),
        *[(2, "www.gazette.example", START, 200, f"{agent_rules}\n{disallow_all}")] * 2,
        (3, "www.gazette.example", next_day, 503, disallow_all),
        (5, "archive.gazette.example", START, 200, disallow_all),
        (4, "archive.gazette.example", next_day, 404, disallow_all),
        (6, "www.othergazette.example", START, None, None),
        (7, "unlinked.example", START, 200, None),
    ]


def _make_models(rng: random.Random) -> list[tuple]:
    def make_model(model_id: int, offset_hours: int) -> tuple:
        idf = [0.0, *(rng.random() for _ in range(19))]
        centres = [[rng.random() ** 3 * 0.6 for _ in range(20)] for _ in range(8)]
        unused_centres = [centres[2], [9.0] * 20]
        return (
            model_id,
            START + timedelta(hours=offset_hours),
            idf,
            centres + unused_centres,
        )

    return [
        make_model(7, 20),
        make_model(5, 200),
        make_model(3, 200),
        make_model(9, 100),
    ]


def _make_word_vectors(rng: random.Random) -> list[tuple]:
    vectors = {"zero": [0.0] * 16}
    for words in (*TOPICS.values(), STOP_WORDS[:3]):
        base_vector = [rng.gauss(0, 1) for _ in range(16)]
        vectors |= {
            word: [x + rng.gauss(0, 0.6) for x in base_vector] for word in words
        }
    return [*vectors.items(), ("twin", vectors["delta"]), ("Émile", vectors["delta"])]


def _make_other_site_pages() -> list[tuple]:
    nav_html = "<nav><ul><li><a href='/a?x=1&amp;y=2'>a<li><a href=/a>b</a><li><a>none</ul></nav>"
    return [
        (
            1,
            "https://Blog.example.net:81/en/1",
            f"<title> A &amp; B </title>{nav_html}<p>text",
        ),
        (
            2,
            "https://Blog.example.net:81/en/1",
            "<title></title><title>2</title><p><b>x<br><p>y",
        ),
        (3, None, None),
        (4, "no-slash", "<script>var t='<title></p>'</script>"),
        (5, "http:///empty-host", ""),
    ]
