import html
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlake.llm import jobs
from cohortlake.llm.html import names, wrapper
from cohortlake.llm.html.extraction import extract_main_text, infer_wrappers
from cohortlake.llm.html.markup import TEXT, parse
from cohortlake.llm.html.wrapper import Term
from tests.compare import assert_rows, to_records
from tests.llm.corpora import random_words

# Synthetic site templates. The later ones have no semantic hints in their tags or class names.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1><p>By {number}</header>{first}<aside>{blurb}</aside>{second}<form>Mail
        </form></article><section id=comments>{comments}</section></main><footer>{ad}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=menu>{menu}</div>{notice}<div class=post>
        <h1>{title}</h1><div class="post-body post-{number}">{first}<div class=ad-box>{blurb}</div>
        {second}</div></div><div class=sidebar><p>{blurb}</p></div><div class=comments>{comments}
        </div></div>""",
    "opaque": """<div class=a1>{menu}</div>{notice}<div class=b2><h1>{title}</h1>{first}
        <div class=c3>{ad}</div>{second}<div class=f6>{menu}</div></div><div class=d4>{comments}
        </div><div class=e5><p>{ad}</p></div>""",
    "plain": """<div>{menu}</div>{notice}<div><div><h1>{title}</h1>{first}{second}</div>
        <div>{ad}</div></div><div>{comments}</div><div>{ad}</div>""",
    "sections": """<div>{menu}</div><div class=x><h1>{title}</h1><section>{first}</section>
        <section>{second}</section></div><div>{ad}</div>""",
    "table": """<form><table><tr><td colspan=2>{ad}<tr><td>{menu}<td><h1>{title}</h1>{first}{second}
        <tr><td>{ad}</table></form>""",
}
PARAGRAPHS = ["<p>{}</p>"] * 6 + [
    "<P>{}",
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
    "<pre>{}</pre>",
]


def make_page(template, seed):
    """Generate a page from the template and return its HTML and expected article text."""
    rng = random.Random(seed)

    def random_text(n_words):
        return " ".join(random_words(rng, n_words))

    blocks = [random_text(5)] + [
        random_text(rng.randint(8, 40)) for _ in range(rng.randint(2, 8))
    ]
    body = [rng.choice(PARAGRAPHS).format(block) for block in blocks[1:]]
    comment = "<div class=r7><div>{}</div><p>{}</p></div>"
    markup = template.format(
        number=seed,
        title=blocks[0],
        first="".join(body[: len(body) // 2]),
        second="".join(body[len(body) // 2 :]),
        menu=f"<ul>{f'<li><a href=/>{random_text(2)}</a>' * rng.randint(2, 6)}</ul>",
        notice=rng.choice(["", "<div>We keep a few crumbs about your visit.</div>"]),
        ad=f"Buy the finest thing number {seed % 3} while stocks last",
        blurb=random_text(20),
        comments="".join(
            comment.format(random_text(1), random_text(30))
            for _ in range(rng.randint(0, 9))
        ),
    )
    return markup, " ".join(blocks)


def get_tokens(element):
    tokens = {}
    for node in reversed(list(element.walk())):
        inner = "".join(map(tokens.pop, node.children))
        tokens[node] = TEXT if node.tag == TEXT else f"<{node.tag}>{inner}</{node.tag}>"
    return tokens[element]


def make_page_with_attributes(ad_attrs, post_attrs, seed):
    """Return the HTML and article text of a page with the given ad and post attributes."""
    rng = random.Random(seed)
    blocks = [" ".join(random_words(rng, n_words)) for n_words in (5, 30, 30)]
    template = f"<div {ad_attrs}>Buy now</div><div {post_attrs}><h2>{{}}</h2><p>{{}}<p>{{}}</div>"
    return template.format(*blocks, n=seed, hex=f"{rng.getrandbits(64):x}"), " ".join(
        blocks
    )


def render_layout(layout, article_seed, variant=0):
    """Return a page's HTML and article text: ``{0}`` to ``{3}`` and any text in square brackets."""
    rng = random.Random(article_seed)
    variant_rng = random.Random(f"{article_seed} {variant}")
    blocks = [" ".join(random_words(rng, n_words)) for n_words in (5, 20, 4, 30)]
    boilerplate = {
        "name": random_words(variant_rng, 1),
        "remark": random_words(variant_rng, 150),
        "teaser": random_words(variant_rng, 9),
    }
    markup = layout.format(
        *blocks, **{name: " ".join(words) for name, words in boilerplate.items()}
    )
    text = " ".join(re.findall(r"\{\d\}|\[.*\]", layout)).format(*blocks)
    return (
        f"<div class=m><a href=/>Home</a></div>{markup}<div class=z>Since 1901</div>",
        text,
    )


# Synthetic layouts that mislead heuristics based on names or text length.
LAYOUTS = {
    "listed words in ids": """<article><h1>{0}</h1><section id="side-effects"><p>{1}</p></section>
        <section id=related-work><h2 id=a-tv-ad>{2}</h2></section>
        <section id=discussion><p>{3}</section></article>""",
    "listed words in classes": """<article><h1>{0}</h1><p>{1}<div class=ad-hoc>{2}</div>
        <div class="share-price">{3}</div><div class=reader-comments>{teaser}</div></article>""",
    "generated class of the body": "<h1>{0}</h1><div class=css-1ad4k><p>{1}<p>{2}<p>{3}</div>",
    "generated class of a span": """<div><h1>{0}</h1><p>{1} <span class="css-1ad4k">{2}</span>
        <span class=inline-ad>{teaser}</span><p>{3}</div>""",
    "headings in headers": """<article><header><h2>{0}</h2>{name}</header><p>{1}</p>
        <section><header><h3>{2}</h3></header><p>{3}</p></section></article>""",
    "a header without an article": """<div><header><h1><a href=/>Site</a></h1></header></div>
        <div class=k><header><h2>{0}</h2></header><p>{1}<p>{2}<p>{3}</div>""",
    "the header of a table": """<article><div class=section-header>{0}</div><p>{1}
        <table><tr class=header><th>{2}<tr><td>{3}</table></article>""",
    "a long comment": """<div class=b2><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>
        <div class=d4><div class=r7><div>{name}</div><p>{remark}</p></div></div>""",
    "a long unsigned comment": """<div class=b2><h2>{0}</h2><p>{1} {2}<p>{3}</div>
        <div class=d4><p>{remark}<p>{teaser}</div>""",
    "a long comment on one paragraph": """<div class=b2><h2>{0}</h2><p>{1} {2} {3}</div>
        <div class=r7><h4>{name}</h4><p>{remark}</div>""",
    "a long fixed notice": "<div class=b><h2>{0}</h2><p>{1}<p>{3}</div><p>"
    + "No warranty. " * 60,
    "a title and a standfirst above the body": """<div class=t><h1>{0}</h1><p>{1}</p></div>
        <div class=u><p>{2}<p>{3}<p>{3}<p>{3}</div>""",
    "a lesser title above the body": "<div class=t><h2>{0}</h2><div><p>{1}<p>{2}<p>{3}</div></div>",
    "sections of different classes": """<div><h1>{0}</h1><section class=i><p>{1}</section>
        <section class=j><p>{3}<p>{3}</section><section class=k><p>{2}</section></div>""",
    "a form around everything": "<form><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div></form>",
    "a layout named for its sidebar": """<div class=right-sidebar><h2>{0}</h2><p>{1}<p>{2}<p>{3}
        <div class=sidebar><p>{name}<p>{name}</div></div>""",
    "an article named like furniture": "<div class=legal-text><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>",
    "comments that dwarf the article": """<div><p>{1}</div>
        <div class=responses><p>{remark}<p>{remark}</div>""",
    "a title above the article": "<main><h1>{0}</h1><article><p>{1}<p>{2}<p>{3}</article></main>",
    "a long sidebar before the article": """<div class=s><p>{remark}<p>{teaser}</div>
        <div class=b><h1>{0}</h1><p>{1}<p>{3}</div>""",
    "a summary between title and body": """<div><h1>{0}</h1></div>
        <div class=s><h3>{2}</h3><p>{1}<p>{1}</div><div class=b><p>{3}<p>{3}<p>{3}</div>""",
    "a table with fixed labels": """<article><h1>{0}</h1><p>{1}<table class=facts>
        <tr><th class=l>[What the makers of this product claim for it]<td>{2}</table></article>""",
    "a blog engine's markup": """<div id=page class=site><header id=masthead><p>{name}</header>
        <div id=content><main><article id=post-12 class="post-12 post category-ads">
        <header class=entry-header><h1>{0}</h1><div class=entry-meta>{name}</div></header>
        <div class=entry-content><p>{1}<h2 id={name}>{2}</h2><p>{3}<div class=sd>Like this</div>
        </div><footer>{name}</footer></article><div id=comments class=comments-area><ol>
        <li class=comment><article><p>{remark}<p>{teaser}</article></ol></div></main>""",
    "paragraphs in plain containers": "<div><h2>{0}</h2><div>{1} {2}</div><div>{3}</div></div>",
    "the site's name inside main": """<main><header><h1>The Daily Paper</h1></header>
        <h2>{0}</h2><p>{1}<p>{3}</main>""",
    "ids of the template": """<div id=k><h2>{0}</h2><p>{1}<p id=j>Read us daily.<p>{2}<p>{3}</div>
        <div id=l><h2>About</h2><p>We print news.<p>Since long.</div>""",
}
CLASS_BASED_LAYOUT = """<div><header><h1>The Daily Paper</h1></header><div class=b><h2>{0}</h2><p class=t>{1}
    <p class=t>{2}%s<p class=t>{3}</div><div>{teaser}</div></div>"""
STANDALONE_PAGES = [
    ("<p>a &amp;lt; b&#33; &eacute;&nbsp;\n c<b>d</b>e<br>f", "a &lt; b! é cde f"),
    ("<script>var t='</p><p>';</script><p title='a > b'>x<!-- <p>y --> < z", "x < z"),
    ("<article><p>a<p hidden>b<p>c<button>d</button></article></div><p", "a c"),
    ("<nav><p>menu</p></nav><footer>end</footer>", ""),
    ("<a name=top><form><article><p>framed</p></article></form>", "framed"),
    (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ("no markup at all", "no markup at all"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<p>x" * 20_000, " ".join("x" * 20_000)),
    ("".join(f"<p class=c{n}>x" for n in range(500)), " ".join("x" * 500)),
    make_page(TEMPLATES["semantic"], 1),
    make_page(TEMPLATES["classes"], 2),
]
PAGE_ATTRIBUTES = [
    ("class=ad id=slot{n}", "class=post"),
    ("id=advert{n}", "class=post id={hex}"),
    ("class='ad slot{n}'", "class=post"),
]


def generate_sites():
    """Yield each site's name and its pages as (HTML, expected article text) pairs."""
    for template_names in [[name] for name in TEMPLATES] + [["semantic", "opaque"]]:
        yield " and ".join(template_names), [
            make_page(TEMPLATES[template_names[n % len(template_names)]], n)
            for n in range(24)
        ]
    for name, depth in product(["semantic", "classes", "opaque"], [63, 2000]):
        nested_template = "<div>" * depth + TEMPLATES[name]
        yield f"{name} at depth {depth}", [
            make_page(nested_template, n) for n in range(24)
        ]
    for index, page in enumerate(STANDALONE_PAGES):
        yield f"lone page {index}", [page]
    for attrs, count in product(PAGE_ATTRIBUTES, [30, 200]):
        yield f"{count} pages with {attrs[0]}", [
            make_page_with_attributes(*attrs, n) for n in range(count)
        ]
    for sibling in ("<div class='ad c{}'>Buy</div>", "<div></div><nav>{}</nav>"):
        posts = [
            make_page_with_attributes("class=ad", "class=post", n) for n in range(4)
        ]
        prefixes = ["".join(map(sibling.format, range(300 + n))) for n in range(4)]
        yield f"hundreds of {sibling}", [
            (prefix + markup, article)
            for prefix, (markup, article) in zip(prefixes, posts)
        ]
    for (name, layout), count in product(LAYOUTS.items(), [2, 30]):
        yield f"{name}, {count} pages", [render_layout(layout, n) for n in range(count)]
    for count in (2, 3, 4, 30, 3000):
        yield f"two URLs, {count} pages", [
            render_layout(CLASS_BASED_LAYOUT % "", n // 2, n) for n in range(count)
        ]
        static_ad_layout = (
            CLASS_BASED_LAYOUT % "<div class=q>Buy the finest thing</div>"
        )
        yield f"a fixed advert, {count} pages", [
            render_layout(static_ad_layout, n) for n in range(count)
        ]
    for count in (3, 20):
        yield f"one article under {count} URLs", [
            render_layout(CLASS_BASED_LAYOUT % "", 0, n) for n in range(count)
        ]


SITES = dict(generate_sites())


def make_crawl_df(spark, sites):
    rows = [
        {"page_id": n, "url": f"https://{host}.test/{n}", "html": markup}
        for host, pages in enumerate(sites)
        for n, (markup, _) in enumerate(pages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module", params=[1 << 20, 2000])
def extracted(spark, request):
    """Return extracted texts by site name, from a single crawl with a large or small batch size."""
    texts_by_site = defaultdict(list)
    site_names = list(SITES)
    rows = to_records(
        extract_main_text(
            make_crawl_df(spark, SITES.values()), batch_bytes=request.param
        )
    )
    for row in sorted(rows, key=lambda row: row["page_id"]):
        texts_by_site[site_names[int(re.search(r"\d+", row["url"])[0])]].append(
            row["text"]
        )
    return texts_by_site


@pytest.mark.parametrize("site", SITES)
def test_extracts_articles_regardless_of_batch_size(extracted, site):
    assert extracted[site] == [article for _, article in SITES[site]]


def test_wrapper_matches_pages_and_is_independent_of_batch_size(spark):
    sites = [pages for name, pages in SITES.items() if "3000" not in name]
    unbatched, batched = (
        infer_wrappers(make_crawl_df(spark, sites), size) for size in (1 << 30, 1000)
    )
    assert_rows(batched, unbatched)
    assert unbatched.count() == len(sites)
    for host, pattern, count in unbatched.collect():
        pages = sites[int(host.partition(".")[0])]
        assert "|" not in pattern and count == len(pages)
        assert all(
            re.fullmatch(pattern, get_tokens(parse(markup))) for markup, _ in pages
        )


def test_pages_without_common_template_get_multiple_wrappers(cramped):
    layout = "<div class=c%dx><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>"
    pages = [render_layout(layout % n, n) for n in range(40)]
    wrappers = infer_wrappers(
        make_crawl_df(cramped, [pages]), 2000, max_terms=60
    ).collect()
    assert len(wrappers) > 2 and sum(row.pages for row in wrappers) == 40
    actual = extract_main_text(make_crawl_df(cramped, [pages]), 2000, max_terms=60)
    assert_rows(
        actual.select("page_id", "text"), enumerate(article for _, article in pages)
    )


@pytest.mark.parametrize("count", [0, 1, 5, 63, 70, 150])
def test_alignment_matches_dynamic_programming_reference(count):
    rng = random.Random(count)

    def make_siblings(count):
        tags = rng.choices(["div", "div", "div id=k", "div class=a", "ul"], k=count)
        bodies = [
            "".join(rng.sample(["<p>a", "<h2>b</h2>", "<ol></ol>", "c"], 2))
            for _ in tags
        ]
        return [
            Term.of(parse(f"<{tag}>{body}").children[0])
            for tag, body in zip(tags, bodies)
        ]

    def score_pair(left, right):
        similarity = wrapper._outline_similarity(
            left.tag, left.outline(), right.outline()
        )
        label_bonus = wrapper._LABEL_WEIGHT * (left.label == right.label)
        return (
            int(1 + wrapper._OUTLINE_WEIGHT * similarity) + label_bonus
            if left.key == right.key
            else 0
        )

    left_terms = make_siblings(count)
    right_terms = make_siblings(count + 3)
    dp = defaultdict(int)
    for (i, left), (j, right) in product(enumerate(left_terms), enumerate(right_terms)):
        dp[i, j] = max(
            dp[i - 1, j], dp[i, j - 1], dp[i - 1, j - 1] + score_pair(left, right)
        )
    pairs = wrapper._find_best_alignment(left_terms, right_terms)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert all(left_terms[i].key == right_terms[j].key for i, j in pairs)
    assert (
        sum(score_pair(left_terms[i], right_terms[j]) for i, j in pairs)
        == dp[count - 1, count + 2]
    )


def test_only_unambiguous_names_indicate_boilerplate():
    boilerplate = (
        "ad ad2 ad-box google-ad comments__item cookie-banner related-posts site-footer"
    )
    ambiguous = "side-effects related-work css-1ad4k ad-hoc ad123456 market-share comments-enabled"
    assert all(map(names.declares_furniture, boilerplate.split()))
    assert not any(map(names.declares_furniture, ambiguous.split()))


def test_wrapper_ignores_page_specific_ids(spark):
    attrs = "class=ad id=slot{n}", "class=post id={hex}"
    rows = [
        (n, "https://a.test/", make_page_with_attributes(*attrs, n)[0])
        for n in range(30)
    ]
    wrappers = infer_wrappers(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    pattern = "<body><div>#text</div><div><h2>#text</h2>(<p>#text</p>)+</div></body>"
    assert_rows(wrappers, [("a.test", pattern, 30)])


def test_batched_extraction_handles_large_host_and_edge_cases(cramped):
    rows = [
        (n, f"https://big.test/{n}", *make_page(TEMPLATES["opaque"], n))
        for n in range(120)
    ]
    rows += [rows[0]] * 30
    rows += [
        (None, None, "<p>a", "a"),
        (200, "::", None, ""),
        (201, "//x.test", "", ""),
    ]
    pages = cramped.createDataFrame(
        rows, "page_id long, url string, html string, host string"
    )
    actual = extract_main_text(pages, batch_bytes=8000).drop("blocks")
    assert_rows(actual, [(n, url, article) for n, url, _, article in rows])
    assert_rows(extract_main_text(pages.limit(0)), [])


def test_mismatches_become_optional_and_repeated_groups(spark):
    rows = [
        (1, "http://A.test/1", "<h1>a</h1><p>b"),
        (2, "https://a.test:80/2", "<p>c<p>d"),
    ]
    wrappers = infer_wrappers(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert_rows(
        wrappers, [("a.test", "<body>(<h1>#text</h1>)?(<p>#text</p>)+</body>", 2)]
    )


def test_job_extracts_article_text(spark, medium_dir):
    expected = []
    for row in pq.read_table(medium_dir / "pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(jobs.main_texts(spark, medium_dir), expected)
